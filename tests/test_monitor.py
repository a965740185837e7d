import json
import time
from datetime import UTC, datetime

import pytest

from tests.plain_codecs import decode_message, encode_avro
from tests.support import assert_matches_sql, utc_datetime, write_tables, read_rows
from txwatch.cli import get_group_start_offsets, main, discover_jobs
from txwatch.schemas import (
    ALERT_SCHEMA,
    MESSAGE_SCHEMA,
    RULE_SCHEMA,
    TABLE_SCHEMAS,
    TRANSACTION_SCHEMA,
)
from txwatch.sources.codecs import CODECS, JSON
from txwatch.sources.kafka import (
    TRANSACTION_NUMBERS,
    Broker,
    as_messages,
    as_records,
    assign_sequence_numbers,
    parse_start,
)
from txwatch.sources.outputs import BatchLog
from txwatch.sources.sinks import AlertTextSink, AlertMessageSink
from txwatch.streaming import monitor
from txwatch.streaming.jobs import StreamOptions
from txwatch.streaming.monitor import Formats
from txwatch.streaming.replay import ReplaySchedule
from txwatch.streaming.scoring_sql import LIVE_ALERTS
from txwatch.workspace import create_small_dataframe

KAFKA_RECORD_SCHEMA = "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
NOW = 1_700_000_000


def encode_rule(limit: float, duration: int = 600) -> bytes:
    return json.dumps(
        {"type": "SUM", "amount": limit, "duration": duration, "card_type": "GREEN"}
    ).encode()


def encode_payment(user_id: int, amount: float, created_at: int) -> bytes:
    fields = {
        "id": 1,
        "user_id": user_id,
        "receiver": 9,
        "amount": amount,
        "created_at": created_at,
        "card_type": "GREEN",
    }
    return json.dumps(fields).encode()


class FakeTopic(BatchLog):
    """Fake Kafka topic backed by a directory."""

    def send(self, *records: tuple) -> None:
        self.append(
            create_small_dataframe(self.spark, records, self.schema.toDDL()),
            len(self.batches()),
        )


def make_stream_options(base_dir) -> StreamOptions:
    return StreamOptions(f"{base_dir}/checkpoint", shards=8, partitions=2).eager()


def reference_decode_feeds(
    data_dir: str, message_format: str, output_dir
) -> tuple[str, dict]:
    """Decode both feeds into typed tables and return their directory and the rejected messages by kind."""
    valid_rows, rejected = {}, {}
    for kind, schema in (("transaction", TRANSACTION_SCHEMA), ("rule", RULE_SCHEMA)):
        decoded = [
            (m, *decode_message(m, message_format, schema))
            for m in read_rows(data_dir, f"{kind}_{message_format}")
        ]
        valid_rows[kind] = [
            (m["seq"], *fields, m["arrived_at"])
            for m, status, *fields in decoded
            if status == "ok"
        ]
        rejected[kind] = sorted(
            (m["seq"], status, m["payload"])
            for m, status, *_ in decoded
            if status != "ok"
        )
    return (
        write_tables(
            output_dir,
            card_transactions=valid_rows["transaction"],
            rule_updates=valid_rows["rule"],
        ),
        rejected,
    )


@pytest.mark.parametrize(
    ("feed", "job"),
    [("json", monitor.monitor_json_stream), ("avro", monitor.monitor_avro_stream)],
)
def test_monitor_scores_valid_messages_and_quarantines_invalid_ones(
    spark, medium_dir, tmp_path, feed, job
):
    start_time = int(time.time())
    decoded_dir, rejected = reference_decode_feeds(medium_dir, feed, tmp_path / "typed")
    alerts_df = job(spark, medium_dir, str(tmp_path))
    n_alerts = assert_matches_sql(
        alerts_df.drop("message", "alerted_at"), decoded_dir, LIVE_ALERTS
    )
    assert n_alerts > 0 and all(
        start_time <= alert.alerted_at <= time.time() for alert in alerts_df.collect()
    )
    published_df = (
        AlertMessageSink(spark, f"{tmp_path}/messages", CODECS[feed])
        .read()
        .select(*ALERT_SCHEMA.names)
    )
    assert sorted(published_df.collect(), key=repr) == sorted(
        alerts_df.select(*ALERT_SCHEMA.names).collect(), key=repr
    )
    assert AlertTextSink(spark, f"{tmp_path}/printed").read().count() == n_alerts
    for kind, expected in rejected.items():
        quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/{kind}s")
        assert (
            sorted(quarantine_df.select("seq", "status", "payload").collect())
            == expected
        )


def test_kafka_records_end_to_end_with_mid_stream_rule_update(spark, tmp_path):
    transactions, rules = (
        FakeTopic(spark, str(tmp_path / name), KAFKA_RECORD_SCHEMA)
        for name in ("transactions", "rules")
    )
    published = []

    def publish(batch_df, _):
        published.extend(
            json.loads(record.value) for record in as_records(batch_df, JSON).collect()
        )

    streams = as_messages(transactions.stream()), as_messages(rules.stream())
    with monitor.start_monitor(
        *streams, Formats(), publish, make_stream_options(tmp_path)
    ) as job:
        rules.send((encode_rule(100), 0, 0, utc_datetime(NOW)))
        transactions.send(
            (encode_payment(1, 50, NOW), 1, 0, utc_datetime(NOW + 2)),
            (encode_payment(1, 60, NOW), 0, 7, utc_datetime(NOW + 1)),
        )
        job.catch_up()
        rules.send((encode_rule(5), 0, 1, utc_datetime(NOW + 4)))
        transactions.send(
            (encode_payment(2, 6, NOW), 0, 8, utc_datetime(NOW + 3)),
            (encode_payment(3, 6, NOW), 0, 9, utc_datetime(NOW + 5)),
        )
        job.catch_up()
    assert [(alert["user_id"], alert["message"]) for alert in published] == [
        (1, "Rule violated! 110.0 is greater than limit 100.0"),
        (3, "Rule violated! 6.0 is greater than limit 5.0"),
    ]


def test_timers_evict_idle_user_state_without_new_rule_messages(spark, tmp_path):
    transactions, rules = (
        FakeTopic(spark, str(tmp_path / name), MESSAGE_SCHEMA)
        for name in ("transactions", "rules")
    )
    sums = {}

    def collect_sums(batch_df, _):
        sums.update(batch_df.select("seq", "agg_value").collect())

    rules.send((0, 0, 0, utc_datetime(NOW), encode_rule(0)))
    streams = transactions.stream(), rules.stream()
    with monitor.start_unordered_monitor(
        *streams, Formats(), collect_sums, make_stream_options(tmp_path)
    ) as job:
        job.catch_up()
        events = [
            (1, NOW, NOW),
            (1, NOW + 1, NOW + 1),
            (2, NOW + 9000, NOW + 9000),
            (1, NOW + 2, NOW + 9000),
        ]
        for seq, (user_id, created_at, arrived_at) in enumerate(events, start=1):
            transactions.send(
                (
                    seq,
                    0,
                    seq,
                    utc_datetime(arrived_at),
                    encode_payment(user_id, 10, created_at),
                )
            )
            job.catch_up()
            if user_id == 2:
                state_df = spark.read.format("statestore").load(
                    f"{tmp_path}/checkpoint/windows", stateVarName="keys"
                )
                assert [row.user_map_key.user_id for row in state_df.collect()] == [2]
    assert sums == {1: 10, 2: 20, 3: 10, 4: 10}


def test_timers_use_current_rule_and_streams_advance_independently(spark, tmp_path):
    transactions, rules = (
        FakeTopic(spark, str(tmp_path / name), MESSAGE_SCHEMA)
        for name in ("transactions", "rules")
    )
    messages = [
        (rules, 0, encode_rule(100, duration=60)),
        (transactions, 1, encode_payment(1, 60, NOW + 1)),
        (rules, 6, encode_rule(100, duration=86_400)),
        (rules, 50_000, encode_rule(1000, duration=0)),
        (transactions, 7_200, encode_payment(2, 60, NOW + 7_200)),
        (rules, 7_000, encode_rule(50, duration=86_400)),
        (transactions, 10_800, encode_payment(1, 60, NOW + 10_800)),
    ]
    alerts = []
    streams = (transactions.stream(), rules.stream())

    def collect_alerts(batch_df, _):
        alerts.extend(batch_df.select("seq", "agg_value", "rule_amount").collect())

    with monitor.start_unordered_monitor(
        *streams, Formats(), collect_alerts, make_stream_options(tmp_path)
    ) as job:
        for topic, second, payload in messages:
            topic.send((second, 0, second, utc_datetime(NOW + second), payload))
            job.catch_up()
    assert alerts == [(10_800, 120, 50)]


def test_unordered_replay_delivers_rules_late_then_early(spark, tmp_path):
    rules = [
        (10 * i, 0, i, utc_datetime(NOW), encode_rule(limit))
        for i, limit in enumerate([1, 2, 3, 4])
    ]
    payments = [
        (10 * i + 5, 0, i, utc_datetime(NOW), encode_payment(i, 9, NOW))
        for i in range(4)
    ]
    alerts_df = monitor.monitor_unordered_feeds(
        spark, write_tables(tmp_path, rule_json=rules, transaction_json=payments)
    )
    assert [alert.rule_amount for alert in sorted(alerts_df.collect())] == [1, 1, 3, 4]


def test_sequence_numbers_preserve_kafka_order_for_any_partition_and_offset(spark):
    partition_offsets = [
        (0, 4095),
        (0, 4096),
        (0, 2**62),
        *((partition, 7) for partition in range(1, 1000)),
    ]
    records = [
        (b"", *position, utc_datetime(NOW)) for position in partition_offsets
    ] + [(b"", 0, 0, utc_datetime(NOW + 0.001))]
    actual = assign_sequence_numbers(
        as_messages(create_small_dataframe(spark, records[::-1], KAFKA_RECORD_SCHEMA)),
        TRANSACTION_NUMBERS,
    ).collect()
    assert [row[1:3] for row in sorted(actual)] == [*partition_offsets, (0, 0)] and len(
        {row.seq for row in actual}
    ) == len(records)


def test_latest_rule_applies_when_timestamps_tie_across_batches(spark, tmp_path):
    transactions, rules = (
        FakeTopic(spark, str(tmp_path / name), KAFKA_RECORD_SCHEMA)
        for name in ("transactions", "rules")
    )
    limits = []
    streams = (as_messages(transactions.stream()), as_messages(rules.stream()))

    def collect_limits(batch_df, _):
        limits.extend(alert.rule_amount for alert in batch_df.collect())

    with monitor.start_monitor(
        *streams, Formats(), collect_limits, make_stream_options(tmp_path)
    ) as job:
        for offsets in ([4094, 4095], [4096]):
            rules.send(
                *(
                    (encode_rule(offset), 512, offset, utc_datetime(NOW))
                    for offset in offsets
                )
            )
            job.catch_up()
        transactions.send((encode_payment(1, 5000, NOW), 0, 0, utc_datetime(NOW)))
        job.catch_up()
    assert limits == [4096]


def test_consumer_group_takeover_scores_backlog_then_resumes_from_checkpoint(
    spark, tmp_path
):
    message_metadata = [
        (0, 10, -9),
        (0, 11, -8),
        (1, 5, -7),
        (1, 9, -6),
        (1, 7, 0),
        (0, 12, 1),
        (1, 10, 2),
        (2, 0, 3),
        (2, 1, 4),
    ]
    messages = [
        (
            seq,
            partition,
            offset,
            utc_datetime(NOW + arrival_delta),
            encode_payment(1, 2**seq, NOW) if seq != 6 else b"rubbish",
        )
        for seq, (partition, offset, arrival_delta) in enumerate(message_metadata)
    ]
    commits = [
        (1, "scoring", 0, 13),
        (2, "scoring", 0, 11),
        (3, "scoring", 0, None),
        (4, "audit", 1, 0),
    ]

    def run_takeover(n_messages: int, *later_commits: tuple) -> dict[int, float]:
        data_dir = write_tables(
            tmp_path / "in",
            transaction_json=messages[:n_messages],
            rule_json=[(-1, 0, 0, utc_datetime(0), encode_rule(0))],
            offset_commits=[
                (*commit, utc_datetime(0)) for commit in (*commits, *later_commits)
            ],
        )
        now = datetime.fromtimestamp(NOW, UTC)
        alerts_df = monitor.monitor_group_takeover(
            spark, data_dir, f"{tmp_path}/out", ReplaySchedule(2), taken_over_at=now
        )
        return {alert.seq: alert.agg_value for alert in alerts_df.collect()}

    assert run_takeover(8) == {1: 2, 5: 34, 7: 162}
    assert run_takeover(9, (5, "scoring", 2, 99)) == {1: 2, 5: 34, 7: 162, 8: 418}
    offsets_df = spark.read.parquet(str(max((tmp_path / "out/positions").iterdir())))
    assert sorted(offsets_df.collect()) == [
        ("scoring", 0, 13),
        ("scoring", 1, 11),
        ("scoring", 2, 2),
    ]
    assert [
        row.seq
        for row in spark.read.parquet(
            f"{tmp_path}/out/quarantine/transactions"
        ).collect()
    ] == [6]


def test_group_start_offsets_include_every_partition(spark):
    commits = [
        (1, "scoring", 0, 13, utc_datetime(0)),
        (2, "scoring", 0, 11, utc_datetime(0)),
        (3, "audit", 2, 5, utc_datetime(0)),
    ]
    commits_df = create_small_dataframe(spark, commits, TABLE_SCHEMAS["offset_commits"])
    assert get_group_start_offsets(commits_df, "scoring") == {0: 11, 1: None, 2: None}
    assert get_group_start_offsets(commits_df, "audit", n_partitions=4) == {
        0: None,
        1: None,
        2: 5,
        3: None,
    }
    assert get_group_start_offsets(commits_df.limit(0), "scoring") == "latest"


@pytest.mark.parametrize(
    "formats", [("avro", "json", "json"), ("json", "avro", "avro")], ids="-".join
)
def test_mixed_formats_produce_identical_alerts(spark, tmp_path, formats):
    data_dir = write_tables(
        tmp_path / "in",
        rule_json=[(0, 0, 0, utc_datetime(NOW), encode_rule(5))],
        rule_avro=[
            (0, 0, 0, utc_datetime(NOW), encode_avro("SUM", 5.0, 600, "GREEN"), 2)
        ],
        transaction_json=[(1, 0, 0, utc_datetime(NOW), encode_payment(4, 6, NOW))],
        transaction_avro=[
            (1, 0, 0, utc_datetime(NOW), encode_avro(1, 4, 9, 6.0, NOW, "GREEN"))
        ],
    )
    alerts_df = monitor.monitor_mixed_formats(
        spark, data_dir, str(tmp_path), ReplaySchedule(1), *formats
    )
    assert alerts_df.collect() == [
        (1, 4, "GREEN", "SUM", 6, 5, "Rule violated! 6.0 is greater than limit 5.0")
    ]
    assert (
        AlertMessageSink(spark, f"{tmp_path}/messages", CODECS[formats[2]])
        .read()
        .first()
        .user_id
        == 4
    )


def test_broker_options():
    broker = Broker("one:9092,two:9092")
    assert broker.source_options(broker.rule_topic, "earliest") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "fraud.rule",
        "startingOffsets": "earliest",
    }
    resume_options = broker.source_options(
        broker.transaction_topic, parse_start("0=120,1=latest")
    )
    assert json.loads(resume_options["startingOffsets"]) == {
        "fraud.transaction": {"0": 120, "1": -1}
    }
    assert (
        "maxOffsetsPerTrigger" not in resume_options
        and broker.sink_options()["topic"] == "fraud.result"
    )


def test_cli_runs_monitor_on_directories(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "in",
        rule_avro=[
            (0, 0, 0, utc_datetime(NOW), encode_avro("SUM", 5.0, 600, "GREEN"), 2)
        ],
        transaction_json=[
            (seq, 0, seq, utc_datetime(NOW), encode_payment(seq, 6, NOW))
            for seq in (3, 4)
        ],
        offset_commits=[(1, "scoring", 0, 4, utc_datetime(NOW))],
    )
    dir_args = [
        "--data-dir",
        data_dir,
        "--output-dir",
        str(tmp_path),
        "--checkpoint",
        f"{tmp_path}/state",
    ]
    takeover_args = ["--commits", f"{data_dir}/offset_commits.parquet"]
    main(
        [
            "monitor",
            *dir_args,
            *takeover_args,
            "--rule-format",
            "avro",
            "--once",
            "--preview",
        ]
    )
    assert [
        alert.user_id
        for alert in AlertMessageSink(spark, f"{tmp_path}/messages", JSON)
        .read()
        .collect()
    ] == [4]
    assert "Rule violated! 6.0 is greater than limit 5.0" in capsys.readouterr().out


def test_cli_runs_job_with_options(spark, small_dir, tmp_path):
    assert {
        "fraud_alerts",
        "stream_deduplicate",
        "user_segments",
    } <= discover_jobs().keys()
    main(
        [
            "approx_amount_quantiles",
            small_dir,
            str(tmp_path),
            "--per-milles",
            "250",
            "750",
        ]
    )
    assert {
        row.per_mille for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == {250, 750}
