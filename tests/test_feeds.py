from collections import defaultdict

from tests.support import utc_datetime, write_tables, read_rows
from txwatch.schemas import MESSAGE_SCHEMA
from txwatch.streaming.feeds import (
    RAW_FEEDS,
    find_offset_gaps,
    resume_from_committed_offsets,
    stream_archive_messages,
)
from txwatch.workspace import create_small_dataframe


def reference_gaps(messages: list[dict]) -> list[tuple]:
    partitions, report = defaultdict(list), []
    for message in messages:
        partitions[message["feed"], message["partition_id"]].append(message)
    for partition, partition_messages in partitions.items():
        sizes = [len(message["payload"] or b"") for message in partition_messages]
        offsets = sorted({message["msg_offset"] for message in partition_messages})
        gaps = [
            next_offset - offset - 1
            for offset, next_offset in zip(offsets, offsets[1:])
            if next_offset - offset > 1
        ]
        volume_stats = len(partition_messages), sizes.count(0), sum(sizes)
        report.append(
            (*partition, *volume_stats, offsets[0], offsets[-1], len(gaps), sum(gaps))
        )
    return sorted(report)


def test_messages_are_archived_exactly_once_across_runs(spark, small_dir, tmp_path):
    messages = [
        {**message, "feed": feed}
        for feed in RAW_FEEDS
        for message in read_rows(small_dir, feed)
    ]
    for _ in range(2):
        assert sorted(
            stream_archive_messages(spark, small_dir, str(tmp_path)).collect()
        ) == reference_gaps(messages)
    archive_df = spark.read.parquet(f"{tmp_path}/archive")
    archive_df = archive_df.select(
        "feed", "seq", "payload", "writer_version", "arrival_date"
    )
    expected = [
        (
            m["feed"],
            m["seq"],
            m["payload"],
            m.get("writer_version"),
            m["arrived_at"].date(),
        )
        for m in messages
    ]
    assert sorted(archive_df.collect()) == sorted(expected)


def test_offset_gaps_are_counted_across_bitmask_boundaries(spark):
    offsets = [-2, -1, 0, 62, 63, 64, 64, 65, 127, 129, 191, 256, 2**62]
    rows = [
        ("feed", 0, offset, [None, b"", b"abc"][offset % 3]) for offset in offsets
    ] + [("feed", 1, 63, None)]
    df = create_small_dataframe(
        spark,
        rows,
        "feed STRING, partition_id BIGINT, msg_offset BIGINT, payload BINARY",
    )
    assert sorted(find_offset_gaps(df).collect()) == reference_gaps(
        [dict(zip(df.columns, row)) for row in rows]
    )


def test_resumes_from_last_committed_offset_without_reprocessing(spark, tmp_path):
    commits = [
        (1, "scoring", 0, 13),
        (2, "scoring", 0, 11),
        (2, "scoring", 0, 11),
        (3, "scoring", 0, None),
    ]
    commits += [(4, "audit", 1, 0), (5, "scoring", 2, 99), (6, "scoring", 8, 0)]
    data_dir = write_tables(
        tmp_path / "in", offset_commits=[(*row, utc_datetime(0)) for row in commits]
    )
    output_dir = str(tmp_path / "out")

    def append_messages(*partition_offsets: tuple[int, int]) -> None:
        messages = [
            (100 * partition + offset, partition, offset, utc_datetime(0), None)
            for partition, offset in partition_offsets
        ]
        create_small_dataframe(spark, messages, MESSAGE_SCHEMA).write.mode(
            "append"
        ).parquet(f"{data_dir}/transaction_json.parquet")

    append_messages((0, 10), (0, 11), (0, 13), (1, 5), (2, 7))
    assert sorted(
        resume_from_committed_offsets(spark, data_dir, output_dir).collect()
    ) == [
        (0, 11, True, 2, 11, 13, 14),
        (1, 6, False, 0, None, None, 6),
        (2, 99, True, 0, None, None, 99),
    ]
    append_messages((0, 13), (1, 6), (3, 4))
    assert sorted(
        resume_from_committed_offsets(spark, data_dir, output_dir).collect()
    ) == [
        (0, 11, True, 2, 11, 13, 14),
        (1, 6, False, 1, 106, 106, 7),
        (2, 99, True, 0, None, None, 99),
        (3, 4, False, 1, 304, 304, 5),
    ]
