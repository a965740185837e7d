"""Test streaming jobs against SQL or row-by-row references. Each job is stopped midway and resumed."""

from functools import partial

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_matches_sql, utc_datetime, run_sql, write_tables
from txwatch.plans.inputs import Inputs
from txwatch.plans.inputs_sql import LIVE_SCORED, TRANSACTIONS
from txwatch.settings import overridden
from txwatch.sources.tables import stream_table
from txwatch.streaming import (
    event_time,
    event_time_sql,
    scoring,
    scoring_sql,
    traffic,
    traffic_sql,
)
from txwatch.streaming.cooldown import stream_alert_cooldown
from txwatch.streaming.jobs import StreamOptions
from txwatch.streaming.replay import ReplaySchedule, replay

RESTART_PACE = ReplaySchedule(batches=3, stop_after=1)


def count_valid_transactions(data_dir: str) -> int:
    return run_sql(data_dir, f"{TRANSACTIONS} SELECT count(*) FROM transactions")[0][0]


def test_one_week_review_window_is_not_shortened_by_dst(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    with overridden(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        matches_df = traffic.match_reviews(
            inputs.deliveries, inputs.table("fraud_reviews")
        )
        assert_matches_sql(matches_df, awkward_dir, traffic_sql.MATCHED_REVIEWS)


def test_review_matching_salts_hot_keys_without_changing_results(
    spark, awkward_dir, short_runs, tmp_path
):
    matches_df = traffic.stream_review_matching(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(matches_df, awkward_dir, traffic_sql.MATCHED_REVIEWS)
    assert [
        (row.id, row.n_salts > 4)
        for row in spark.read.parquet(f"{tmp_path}/checkpoint/busy_ids").collect()
    ] == [(7, True)]


def test_review_matching_includes_rows_at_unix_epoch(spark, tmp_path):
    transactions = [
        (1, 7, 1, 2, 5.0, 0, "A", utc_datetime(0)),
        (2, 7, 1, 2, 5.0, 0, "A", utc_datetime(0.5)),
    ]
    data_dir = write_tables(
        tmp_path,
        card_transactions=transactions,
        fraud_reviews=[(9, 7, True, utc_datetime(0))],
    )
    assert traffic.stream_review_matching(spark, data_dir).collect() == [
        (1, 9, 7, 1, "A", True, 0)
    ]


def test_streaming_alerts_match_sql_on_first_run_and_checkpoint_restart(
    spark, medium_dir, tmp_path
):
    for _ in range(2):
        alerts_df = scoring.stream_alerts_restart(spark, medium_dir, str(tmp_path))
        assert_matches_sql(alerts_df, medium_dir, scoring_sql.LIVE_ALERTS)


def test_sinks_are_consistent_after_recovery_from_failure_between_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def make_failing_status_sink(status_table):
        def upsert(scored_df, batch_id):
            if batch_id == 1:
                raise OSError("status table unreachable")
            original_status_updates(status_table)(scored_df, batch_id)

        return upsert

    original_status_updates = scoring.status_updates
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="status table unreachable"
    ):
        patch.setattr(scoring, "status_updates", make_failing_status_sink)
        scoring.stream_alert_status(spark, awkward_dir, str(tmp_path))
    assert (tmp_path / "alert_log/batch=1").exists() and not spark.streams.active

    status_df = scoring.stream_alert_status(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(status_df, awkward_dir, scoring_sql.CARD_STATUS)
    assert_matches_sql(
        scoring.open_alert_log(spark, str(tmp_path)).read(),
        awkward_dir,
        scoring_sql.LIVE_ALERTS,
    )


def test_cache_eviction_does_not_double_count(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    alert_log = scoring.open_alert_log(spark, str(tmp_path))

    def clear_cache_and_append(scored_df, batch_id):
        spark.catalog.clearCache()
        alert_log.append(scored_df.filter("is_alert"), batch_id)

    start_job = partial(scoring.start_scoring, sink=clear_cache_and_append)
    replay(inputs, str(tmp_path), RESTART_PACE, scoring.TYPED_FEEDS, start_job)
    assert_matches_sql(alert_log.read(), awkward_dir, scoring_sql.LIVE_ALERTS)


def test_startup_failure_leaves_no_active_queries(spark, awkward_dir, tmp_path):
    missing_amount_df = stream_table(spark, awkward_dir, "card_transactions").drop(
        "amount"
    )
    rules_df = stream_table(spark, awkward_dir, "rule_updates")
    with pytest.raises(AnalysisException, match="amount"):
        scoring.start_scoring(
            missing_amount_df, rules_df, print, StreamOptions(str(tmp_path))
        )
    assert not spark.streams.active


def test_late_routing_preserves_all_rows(spark, awkward_dir, short_runs, tmp_path):
    late_df = event_time.stream_late_routing(
        spark, awkward_dir, str(tmp_path), RESTART_PACE
    )
    n_late = assert_matches_sql(late_df, awkward_dir, event_time_sql.LATE_TRANSACTIONS)
    assert (
        0
        < n_late
        == count_valid_transactions(awkward_dir)
        - spark.read.parquet(f"{tmp_path}/on_time").count()
    )


def test_event_time_scoring_flushes_all_buffered_rows(
    spark, awkward_dir, short_runs, tmp_path
):
    alerts_df = event_time.stream_event_time_alerts(
        spark, awkward_dir, str(tmp_path), RESTART_PACE
    )
    assert (
        assert_matches_sql(alerts_df, awkward_dir, event_time_sql.EVENT_TIME_ALERTS) > 0
    )
    late_rows_sql = f"""{TRANSACTIONS}
        SELECT seq FROM transactions QUALIFY created_at < max(arrival_second) OVER (ORDER BY seq) - 10"""
    assert (
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/late").select("seq"),
            awkward_dir,
            late_rows_sql,
        )
        > 0
    )


def test_duplicates_are_routed_to_side_output(spark, awkward_dir, tmp_path):
    payments_df = traffic.stream_deduplicate(
        spark, awkward_dir, str(tmp_path), RESTART_PACE
    )
    n_payments = assert_matches_sql(payments_df, awkward_dir, traffic_sql.PAYMENTS)
    assert (
        spark.read.parquet(f"{tmp_path}/repeats").count()
        == count_valid_transactions(awkward_dir) - n_payments
        > 0
    )


def test_alert_cooldown_matches_row_by_row_reference(spark, awkward_dir):
    alerts_sql = f"{LIVE_SCORED} SELECT seq, user_id, card_type, created_at FROM scored WHERE is_alert ORDER BY seq"
    last_sent_at = {}
    suppressed_counts = {}
    expected = []
    for seq, *card_key, created_at in run_sql(awkward_dir, alerts_sql):
        card_key = tuple(card_key)
        if card_key not in last_sent_at or created_at - last_sent_at[card_key] >= 3600:
            expected.append(
                (seq, *card_key, created_at, suppressed_counts.get(card_key, 0))
            )
            last_sent_at[card_key], suppressed_counts[card_key] = created_at, 0
        else:
            suppressed_counts[card_key] += 1
    assert (
        sorted(stream_alert_cooldown(spark, awkward_dir, pace=RESTART_PACE).collect())
        == expected
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"capacity": 400}, {"capacity": 1200}],
    ids=["default", "few", "many"],
)
def test_heavy_hitters_are_detected_with_bounded_state(
    spark, medium_dir, tmp_path, options
):
    exact_counts = {
        (side, account): n
        for side, account, n in run_sql(medium_dir, traffic_sql.EXACT_ACCOUNT_COUNTS)
    }
    actual = traffic.stream_heavy_hitters(
        spark, medium_dir, str(tmp_path), RESTART_PACE, **options
    ).collect()
    total = count_valid_transactions(medium_dir)
    capacity = options.get("capacity", 1000)
    assert {account for account, n in exact_counts.items() if n >= total / 200} <= {
        row[:2] for row in actual
    }
    for row in actual:
        assert row.n_total == total and exact_counts[row[:2]] >= total / 400
        assert 0 <= exact_counts[row[:2]] - row.estimated_count <= total / capacity
    assert spark.read.parquet(
        f"{tmp_path}/counters/batch=2"
    ).count() < 2 * capacity and 2 * 400 < len(exact_counts)
