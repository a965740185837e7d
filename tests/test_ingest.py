import json
from collections import Counter

import pytest

from tests.plain_codecs import decode_message, encode_avro
from tests.support import (
    assert_same_rows,
    utc_datetime,
    run_sql,
    write_tables,
    read_rows,
)
from txwatch.plans import ingest
from txwatch.plans.inputs_sql import TRANSACTIONS
from txwatch.schemas import RULE_SCHEMA, TRANSACTION_SCHEMA


def reference_decode_table(data_dir: str, table: str) -> list[tuple]:
    record_type, payload_format = table.split("_")
    schema = {"transaction": TRANSACTION_SCHEMA, "rule": RULE_SCHEMA}[record_type]
    return [
        (message["seq"], *decode_message(message, payload_format, schema))
        for message in read_rows(data_dir, table)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest.ingest_transactions_json, "transaction_json"),
        (ingest.ingest_transactions_avro, "transaction_avro"),
        (ingest.ingest_rules_json, "rule_json"),
        (ingest.ingest_rules_avro, "rule_avro"),
    ],
)
def test_every_message_is_accepted_or_quarantined(
    spark, medium_dir, tmp_path, job, table
):
    expected = reference_decode_table(medium_dir, table)
    assert sorted(job(spark, medium_dir, str(tmp_path)).collect()) == sorted(expected)

    payloads = {
        message["seq"]: message["payload"] for message in read_rows(medium_dir, table)
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/{table}/table=quarantine").select(
        "seq", "status", "payload"
    )
    rejected = [
        (seq, status, payloads[seq]) for seq, status, *_ in expected if status != "ok"
    ]
    assert rejected and sorted(quarantine_df.collect()) == sorted(rejected)


def test_json_to_avro_transcoding_preserves_records(spark, medium_dir):
    json_sizes = {
        message["seq"]: len(message["payload"] or b"")
        for message in read_rows(medium_dir, "transaction_json")
    }
    decoded = reference_decode_table(medium_dir, "transaction_json")
    encoded = {
        seq: encode_avro(*fields) for seq, status, *fields in decoded if status == "ok"
    }
    expected = [
        (seq, payload, json_sizes[seq], len(payload))
        for seq, payload in encoded.items()
    ]
    assert sorted(ingest.transcode_json_to_avro(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_validation_routes_each_row_to_exactly_one_table(spark, awkward_dir, tmp_path):
    rejected_df = ingest.validate_transactions(spark, awkward_dir, str(tmp_path))
    output_seqs = [
        row.seq
        for df in (rejected_df, spark.read.parquet(f"{tmp_path}/clean"))
        for row in df.collect()
    ]
    assert sorted(output_seqs) == sorted(
        row["seq"] for row in read_rows(awkward_dir, "card_transactions")
    )


def test_strict_validation_fails_before_writing_clean_table(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ingest.InvalidTransactionsError):
        ingest.validate_transactions(
            spark, awkward_dir, str(tmp_path), fail_on_invalid=True
        )
    assert not (tmp_path / "clean").exists()


def test_ledger_keeps_latest_delivery_per_payment(spark, small_dir):
    typed_feed_sql = f"{TRANSACTIONS} SELECT id, user_id, receiver, amount, created_at, card_type, seq FROM transactions"
    deliveries = [
        (*row, "card_transactions") for row in run_sql(small_dir, typed_feed_sql)
    ]
    for feed in ("transaction_avro", "transaction_json"):
        decoded = reference_decode_table(small_dir, feed)
        deliveries += [
            (*fields, seq, feed) for seq, status, *fields in decoded if status == "ok"
        ]
    latest_by_id = {
        row[0]: row for row in sorted(reversed(deliveries), key=lambda row: row[6])
    }
    delivery_counts = Counter(row[0] for row in deliveries)
    expected = [
        (*row, delivery_counts[payment_id]) for payment_id, row in latest_by_id.items()
    ]
    assert_same_rows(
        ingest.merge_transaction_feeds(spark, small_dir).collect(), expected
    )


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    json_template = (
        b'{"id":%d,"user_id":2,"receiver":3,"amount":30,"created_at":5,"card_type":"A"}'
    )
    data_dir = write_tables(
        tmp_path / "in",
        card_transactions=[
            (10, 1, 2, 3, 10.0, 5, "A", utc_datetime(0)),
            (9, 1, 2, 3, 9.0, 5, "A", utc_datetime(0)),
        ],
        transaction_avro=[
            (seq, 0, seq, utc_datetime(0), encode_avro(seq // 10, 2, 3, 20.0, 5, "A"))
            for seq in (10, 20)
        ],
        transaction_json=[
            (seq, 0, seq, utc_datetime(0), json_template % (seq // 10))
            for seq in (10, 20, 30)
        ],
    )
    for feeds in (ingest.FEEDS[::-1], ("transaction_json",)):
        ledger_df = ingest.merge_transaction_feeds(
            spark, data_dir, str(tmp_path / "out"), feeds
        )
    assert sorted(
        ledger_df.select("id", "amount", "feed", "n_deliveries").collect()
    ) == [
        (1, 10.0, "card_transactions", 4),
        (2, 20.0, "transaction_avro", 2),
        (3, 30.0, "transaction_json", 1),
    ]
    assert sorted(
        row.id for row in spark.read.parquet(f"{tmp_path}/out/ledger/batch=3").collect()
    ) == [1, 2, 3]


def test_misformatted_messages_are_recovered_exactly_once(spark, tmp_path):
    # The payloads are synthetic and intentionally corrupted.
    def make_payload(**overrides: str) -> bytes:
        fields = {
            "id": 1,
            "user_id": 2,
            "receiver": 3,
            "amount": 4.5,
            "created_at": 6,
            "card_type": '"a\\"B"',
        }
        return (
            "{"
            + ", ".join(
                f'"{name}": {text}' for name, text in (fields | overrides).items()
            )
            + "}"
        ).encode()

    expected_timestamps = {
        b" [" + make_payload(extra='[[{"x": 1}]]') + b"]": 6,
        make_payload().replace(b"user_id", b"User_ID"): 6,
        make_payload(id='"1"', amount='"45e-1"'): 6,
        make_payload(created_at="100000000999"): 100_000_000,
        make_payload(created_at='"1.7e12"'): 1_700_000_000,
        make_payload(created_at="-0.5"): -1,
        make_payload(created_at="2147483647." + "9" * 60): 2_147_483_647,
    }
    unrecoverable = [
        None,
        b"",
        make_payload()[:-1],
        b"[%s,%s]" % (make_payload(), make_payload()),
        b"[[" + make_payload() + b"]]",
    ]
    unrecoverable += [
        make_payload(id=text)
        for text in ('" 1"', '"01"', "1.0", '"1.0"', "null", '"\u0661"')
    ]
    unrecoverable += [
        make_payload(created_at="99999999999"),
        make_payload(created_at="1e" + "9" * 30),
        make_payload(card_type="5"),
    ]
    payloads = [*expected_timestamps, *unrecoverable, make_payload()]
    data_dir = write_tables(
        tmp_path,
        transaction_json=[
            (seq, 0, seq, utc_datetime(0), payload)
            for seq, payload in enumerate(payloads)
        ],
    )

    expected = [
        ("recovered", 1, 2, 3, 4.5, created_at, 'a"B')
        for created_at in expected_timestamps.values()
    ]
    expected += [("unrecoverable", *[None] * 6)] * len(unrecoverable)
    for _ in range(2):
        result_df = ingest.recover_rejected_messages(spark, data_dir, f"{tmp_path}/out")
        assert [row[1:] for row in sorted(result_df.collect())] == expected
    recovered, quarantined = (
        sorted(spark.read.parquet(f"{tmp_path}/out/{table}").collect())
        for table in ("recovered", "quarantine")
    )
    assert [tuple(json.loads(row.payload).values()) for row in recovered] == [
        row[1:] for row in expected[: len(expected_timestamps)]
    ]
    assert [row.payload for row in quarantined] == unrecoverable


def test_largest_feed_is_written_to_ledger_only_once(spark, small_dir, tmp_path):
    ledger_df = ingest.merge_transaction_feeds(spark, small_dir, str(tmp_path))
    is_typed_feed = "feed = 'card_transactions'"
    assert (
        spark.read.parquet(f"{tmp_path}/ledger").filter(is_typed_feed).count()
        == ledger_df.filter(is_typed_feed).count()
        > 0
    )
