"""All payloads are synthetic test data, and many are intentionally corrupted."""

import json
import random

import pytest

from tests.plain_codecs import decode_avro, decode_json, encode_avro
from txwatch.schemas import ALERT_SCHEMA, RULE_SCHEMA, TRANSACTION_SCHEMA
from txwatch.sources.codecs import AVRO, JSON

FIELDS = {
    "id": "1",
    "user_id": "2",
    "receiver": "3",
    "amount": "4.5",
    "created_at": "6",
    "card_type": '"GREEN"',
}


def message(**overrides: str | None) -> bytes:
    fields = {**FIELDS, **overrides}
    return (
        "{"
        + ",".join(
            f'"{name}":{text}' for name, text in fields.items() if text is not None
        )
        + "}"
    ).encode()


JSON_CASES = {
    "ok": [
        message(),
        b" \n" + message() + b"\t\r\n",
        message(id="-2147483648", amount="7", created_at="2147483647"),
        message(amount="1e-50", card_type='"\\u00e9\\"\\\\ \\ud83d\\udcb3"'),
        message(amount="123456789012345678901234567890", card_type='""'),
        message(
            extra='{"amount":"x","a":1,"a":[2,{}]}',
            unread='"x"',
            _seal='"x"',
            ID="null",
        ),
        message()
        .replace(b'"id":1', b'"id":1,"id":1')
        .replace(b'"amount"', b'"\\u0061mount"'),
    ],
    "malformed": [
        None,
        *(
            b"",
            b" ",
            b"null",
            b"7",
            b'"text"',
            b"plain text",
            b"[]",
            b"\xef\xbb\xbf" + message(),
        ),
        *(
            message()[:-1],
            b"[" + message() + b"]",
            message().replace(b'"', b"'"),
            message()[:-1] + b",}",
        ),
        *(
            message() + tail
            for tail in (
                b"x",
                b"}",
                b",",
                b"]}",
                b",{}",
                message(),
                b',{"_seal":0}]}',
                b"\x00",
            )
        ),
        *(message(amount=text) for text in ("NaN", "Infinity", "+1", ".5", "1.", "01")),
        *(message(card_type=text) for text in ('"a\tb"', '"\\x"', "GREEN")),
        *(message(extra=text) for text in ('"\\x"', "[1,]", "tru", '"a\nb"')),
        message().replace(b"GREEN", b"GR\xffEN"),
    ],
    "missing_field": [
        *(b"{}", message().upper(), message(id=None), message(card_type="null")),
        *(
            message(id='"1"', amount=None),
            message(amount="[]", card_type=None),
            message(id="null", card_type="3"),
        ),
    ],
    "bad_value": [
        *(
            message(id=text)
            for text in (
                '"1"',
                '""',
                "1.0",
                "1e2",
                "2147483648",
                "9" * 50,
                "true",
                "[1]",
                "{}",
            )
        ),
        *(
            message(amount=text)
            for text in ('"4.5"', '"NaN"', '""', "4e38", "-1e999", "false")
        ),
        *(message(card_type=text) for text in ("3", "true", '["GREEN"]', '{"a":1}')),
    ],
}

AVRO_RECORD = encode_avro(1, -2, 2**31 - 1, 4.5, -(2**31), "JADE é")
AVRO_CASES = {
    "ok": [
        AVRO_RECORD,
        encode_avro(0, 0, 0, -0.0, 0, ""),
        b"\x82\x80\x80\x80\x80\x00" + AVRO_RECORD[1:],
    ],
    "malformed": [
        *(
            None,
            AVRO_RECORD + b"\x00",
            message(),
            b"\x80" * 30,
            AVRO_RECORD[:-1] + b"\xff",
        ),
        *(AVRO_RECORD[:size] for size in range(len(AVRO_RECORD))),
        *(
            encode_avro(number, 2, 3, 4.5, 6, "")
            for number in (2**31, -(2**31) - 1, 2**35, 2**62)
        ),
        *(encode_avro(1, 2, 3, 4.5, 6, length) for length in (-1, 2**31 - 1)),
        encode_avro(1, 2, 3, float("nan"), 6, "") + b"x",
    ],
    "bad_value": [
        encode_avro(1, 2, 3, float(text), 6, "GREEN") for text in ("nan", "inf", "-inf")
    ],
}


def decode_payloads(spark, codec, payloads, schema=TRANSACTION_SCHEMA) -> list[tuple]:
    messages_df = spark.createDataFrame(
        list(enumerate(payloads)), "seq BIGINT, payload BINARY"
    )
    return [row[2:] for row in sorted(codec.decode(messages_df, schema).collect())]


@pytest.mark.parametrize(
    ("codec", "cases", "plain"),
    [(JSON, JSON_CASES, decode_json), (AVRO, AVRO_CASES, decode_avro)],
    ids=["json", "avro"],
)
def test_decode_assigns_expected_status(spark, codec, cases, plain):
    expected = [
        (payload, status) for status, payloads in cases.items() for payload in payloads
    ]
    payloads = [payload for payload, _ in expected]
    actual = decode_payloads(spark, codec, payloads)
    assert [(payload, row[0]) for payload, row in zip(payloads, actual)] == expected
    assert actual == [plain(payload, TRANSACTION_SCHEMA) for payload in payloads]


@pytest.mark.parametrize(
    ("codec", "original", "plain"),
    [
        (JSON, message(extra='{"a":["b",null]}'), decode_json),
        (AVRO, AVRO_RECORD, decode_avro),
    ],
    ids=["json", "avro"],
)
def test_decode_matches_reference_on_fuzzed_payloads(spark, codec, original, plain):
    rng, payloads = random.Random(0), []
    for _ in range(5000):
        payload = bytearray(original)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(payload))
            noise = rng.choices(b'{}[]",:\\ 0e-.9\x00\x02\x80\xff', k=rng.randint(0, 2))
            payload[offset : offset + rng.randint(0, 2)] = noise
        payloads.append(bytes(payload))
    actual = decode_payloads(spark, codec, payloads)
    assert [
        pair
        for pair in zip(payloads, actual)
        if pair[1] != plain(pair[0], TRANSACTION_SCHEMA)
    ] == []


def test_payloads_exceeding_parser_limits_are_validated_normally(spark):
    extremes = [
        '{"a":1,"a":2}',
        "[" * 50_000 + "]" * 50_000,
        "9" * 5000,
        "1e99999999999",
        '{"%s":1}' % ("n" * 60_000),
    ]
    oversized = {
        name: [message(**{name: text}) for text in extremes]
        for name in ("amount", "card_type", "extra")
    }
    long_amount = "4.5" + "0" * 1200 + "1"
    long_integer = extremes[2]
    cases = {
        "ok": [
            *oversized["extra"],
            message(amount=long_amount),
            message(**{"n" * 60_000: "1", "extra": '"\\ud800"'}),
        ],
        "bad_value": [
            *oversized["amount"][1:3],
            *oversized["card_type"][1:3],
            message(id=long_integer),
        ],
        "missing_field": [message(id=None, extra=long_integer)],
        "malformed": [
            *(
                message(extra=text)
                for text in (
                    "[" * 2000 + "1," + "]" * 2000,
                    "[" * 2000 + "}" * 2000,
                    "[" * 2000,
                )
            ),
            *(
                message(extra=long_integer) + tail
                for tail in (b"}", b"{}", b'"', b"\xff")
            ),
            message(extra=long_integer, other="NaN"),
        ],
    }
    expected = [
        (payload, status) for status, payloads in cases.items() for payload in payloads
    ]
    actual = decode_payloads(spark, JSON, [payload for payload, _ in expected])
    assert [row[0] for row in actual] == [status for _, status in expected]
    assert {row for row in actual if row[0] == "ok"} == {
        ("ok", 1, 2, 3, 4.5, 6, "GREEN")
    }
    invalid = [
        *oversized["amount"],
        *oversized["card_type"],
        message(amount='"\\ud800"'),
    ]
    assert "ok" not in [
        row[0]
        for row in decode_payloads(
            spark, JSON, [*invalid, message(card_type='"\\ud800"')]
        )[:-1]
    ]


def test_json_rule_type_is_optional_but_must_be_a_string(spark):
    overrides = [
        {},
        {"type": None},
        {"type": "mean"},
        {"type": 3},
        {"duration": -1},
        {"duration": None},
    ]
    payloads = [
        json.dumps({"amount": 5, "duration": 0, "card_type": "", **override}).encode()
        for override in overrides
    ]
    assert [row[:2] for row in decode_payloads(spark, JSON, payloads, RULE_SCHEMA)] == [
        *[("ok", None), ("ok", None), ("ok", "mean")],
        *[("bad_value", None), ("bad_value", None), ("missing_field", None)],
    ]


def test_rule_type_defaults_only_for_writer_version_1(spark):
    v1_payload = encode_avro(5.0, 60, "BLUE")
    v2_payload = encode_avro("MAX", 5.0, 60, "BLUE")
    rows = [
        (v1_payload, 1),
        (v2_payload, 2),
        (v2_payload, None),
        (v1_payload, 2),
        (v2_payload, 1),
        (None, 1),
        (encode_avro(5.0, -1, ""), 1),
    ]
    rules_df = AVRO.decode_rules(
        spark.createDataFrame(rows, "payload BINARY, writer_version INT")
    )
    assert [(rule.status, rule.type) for rule in rules_df.collect()] == [
        *[("ok", "AVG"), ("ok", "MAX"), ("ok", "MAX")],
        *[("malformed", None)] * 3,
        ("bad_value", None),
    ]


def test_avro_encoding_has_minimal_length(spark):
    numbers = [0, -1, 63, 64, -64, -65, 8191, 8192, 2**31 - 1, -(2**31)]
    amounts = [0.0, -0.0, 1e-45, 3.4e38, -1.5, 0.1, 2.0**-126, 1024.0, 99.99, 7.0]
    rows = [
        (n, n, n, amount, n, "é💳" * (i * 9))
        for i, (n, amount) in enumerate(zip(numbers, amounts))
    ]
    encoded = (
        spark.createDataFrame(rows, TRANSACTION_SCHEMA)
        .select(AVRO.encode(TRANSACTION_SCHEMA))
        .collect()
    )
    assert [row[0] for row in encoded] == [encode_avro(*row) for row in rows]


def test_alert_serialization_preserves_null_type_and_64_bit_user_id(spark, tmp_path):
    rows = [(2**63 - 1, 'a"\n', None, "text", -5), (1, "", "SUM", "text", 6)]
    alerts_df = spark.createDataFrame(rows, ALERT_SCHEMA)
    json_payloads, avro_payloads = zip(
        *alerts_df.select(
            JSON.encode(ALERT_SCHEMA), AVRO.encode(ALERT_SCHEMA)
        ).collect()
    )
    assert [json.loads(text) for text in json_payloads] == [
        dict(zip(ALERT_SCHEMA.names, row)) for row in rows
    ]
    assert avro_payloads == (
        encode_avro(2**63 - 1, 'a"\n', 0, "text", -5),
        encode_avro(1, "", 1, "SUM", "text", 6),
    )

    for name, codec in {"json": JSON, "avro": AVRO}.items():
        codec.write_files(alerts_df, ALERT_SCHEMA, "Alert", str(tmp_path / name))
        round_trip_df = codec.read_files(
            spark, ALERT_SCHEMA, "Alert", str(tmp_path / name)
        ).select(*ALERT_SCHEMA.names)
        assert sorted(round_trip_df.collect()) == sorted(rows)
