import json
import re
import time
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    utc_datetime,
    get_executed_plan,
    run_sql,
    write_tables,
)
from txwatch.functions.aggregates import Aggregate
from txwatch.functions.clock import DAY
from txwatch.functions.measures import min_of
from txwatch.operators import rules
from txwatch.plans import alerts
from txwatch.plans.alerts_sql import REPLAYED_ALERTS
from txwatch.plans.history import IncrementalScorer
from txwatch.plans.history_sql import LIVE_ALERTS
from txwatch.plans.ingest_sql import INVALID_TRANSACTIONS
from txwatch.plans.inputs import Inputs
from txwatch.plans.reports import alert_evidence, daily_alert_summary
from txwatch.plans.reports_sql import DAILY_ALERT_SUMMARY
from txwatch.settings import BROADCAST_BYTES, overridden


def parse_alert_message(message: str) -> tuple[float, ...]:
    return tuple(
        map(
            float,
            re.fullmatch(
                r"Rule violated! (\S+) is greater than limit (\S+)", message
            ).groups(),
        )
    )


def test_alerts_have_message_and_timestamp_and_are_overwritten_on_rerun(
    spark, medium_dir, awkward_dir, tmp_path
):
    for data_dir in (medium_dir, awkward_dir):
        start_time = int(time.time())
        alerts_df = alerts.fraud_alerts(spark, data_dir, str(tmp_path))
        assert_matches_sql(
            alerts_df.drop("message", "alerted_at"), data_dir, REPLAYED_ALERTS
        )
        for alert in alerts_df.collect():
            assert parse_alert_message(alert.message) == (
                alert.agg_value,
                alert.rule_amount,
            )
            assert start_time <= alert.alerted_at <= time.time()
        quarantined_df = spark.read.parquet(
            f"{tmp_path}/quarantine/transactions"
        ).select("seq", "id", "bad_fields")
        assert_matches_sql(quarantined_df, data_dir, INVALID_TRANSACTIONS)


def test_scoring_shuffles_transactions_once_with_filter_pushdown_and_column_pruning(
    spark, medium_dir
):
    plan = get_executed_plan(Inputs(spark, medium_dir).alerts())
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "user_id",
        "card_type",
    ]
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("MapInArrow") == 1
    assert "PushedFilters: [IsNotNull(id)" in plan and "arrived_at" not in plan


def test_daily_summary_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, short_runs
):
    with overridden(
        spark, {BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        summary_df = daily_alert_summary(spark, awkward_dir)
        assert_matches_sql(summary_df, awkward_dir, DAILY_ALERT_SUMMARY)
        assert "Broadcast" not in get_executed_plan(summary_df)


def test_daily_summary_is_unaffected_by_long_rule_log_and_session_time_zone(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(rules, "MOST_VERSIONS_TO_SCAN", 2)
    with overridden(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert_matches_sql(
            daily_alert_summary(spark, awkward_dir), awkward_dir, DAILY_ALERT_SUMMARY
        )


@pytest.mark.parametrize("job", [alerts.export_alerts_json, alerts.export_alerts_avro])
def test_export_round_trips_and_is_overwritten_on_rerun(
    spark, small_dir, awkward_dir, tmp_path, job
):
    job(spark, small_dir, str(tmp_path))
    exported = [
        row.asDict() for row in job(spark, awkward_dir, str(tmp_path)).collect()
    ]
    passthrough_fields = ("user_id", "card_type", "alerted_at", "window_type")
    actual = [
        (*map(alert.get, passthrough_fields), *parse_alert_message(alert["message"]))
        for alert in exported
    ]
    assert_same_rows(actual, [row[2:] for row in run_sql(awkward_dir, REPLAYED_ALERTS)])
    if job is alerts.export_alerts_json:
        assert all(json.loads(alert.pop("payload")) == alert for alert in exported)


def write_daily_payments(
    output_dir, amounts: list[float], rule: tuple = ("SUM", 100.0, DAY)
) -> str:
    rows = [
        (day + 1, day, 1, 2, amount, day * DAY, "A", utc_datetime(0))
        for day, amount in enumerate(amounts)
    ]
    return write_tables(
        output_dir,
        card_transactions=rows,
        rule_updates=[(0, *rule, "A", utc_datetime(0))],
    )


def test_backfill_overwrites_only_the_requested_date_range(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    days = [date(1970, 1, day) for day in range(1, 6)]
    alerts.backfill_alert_days(
        spark,
        write_daily_payments(tmp_path / "old", [100.0] * 5),
        output_dir,
        days[0],
        days[4],
    )

    corrected_dir = write_daily_payments(tmp_path / "new", [70.0, 40.0, 1.0, 1.0, 1.0])
    for _ in range(2):
        assert (
            alerts.backfill_alert_days(
                spark, corrected_dir, output_dir, days[1], days[3]
            ).count()
            == 1
        )
        alerts_df = spark.read.parquet(f"{output_dir}/alerts_by_day").select(
            "alert_day", "agg_value"
        )
        assert sorted(alerts_df.collect()) == [
            (days[0], 100),
            (days[1], 110),
            (days[4], 200),
        ]


def test_evidence_preserves_max_bigint_account_number(spark, tmp_path):
    payment = (1, 1, 1, 2**63 - 1, 5.0, 0, "A", utc_datetime(0))
    data_dir = write_tables(
        tmp_path,
        card_transactions=[payment],
        rule_updates=[(0, "SUM", 1.0, 10, "A", utc_datetime(0))],
    )
    assert alert_evidence(spark, data_dir).collect() == [(1, 1, 1, 2**63 - 1, 5.0, 1)]


def test_supports_aggregate_with_custom_measure_and_predicate(spark, tmp_path):
    data_dir = write_daily_payments(
        tmp_path, [50.0, 52.0, 51.0, 90.0], ("TOO_STEADY", 5.0, 2 * DAY)
    )
    low_spread_aggregate = Aggregate(
        value=col("window_max") - col("window_least"),
        violated=lambda spread, limit: (spread < limit) & (col("window_count") >= 3),
        measures={"least": min_of("amount")},
    )
    alerts_df = alerts.custom_aggregate_alerts(
        spark, data_dir, {"TOO_STEADY": low_spread_aggregate}
    )
    assert alerts_df.select("seq", "agg_value").collect() == [(3, 2.0)]


def test_interrupted_incremental_run_recovers_without_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("interrupted")

    inputs = Inputs(spark, awkward_dir)
    scorer = IncrementalScorer(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(scorer.history, "append", fail)
        scorer.run(inputs.transactions, inputs.rules, 2**60 + 2000)
    for _ in range(2):
        scorer.run(inputs.transactions, inputs.rules, 2**61)
    assert_matches_sql(scorer.alerts.read(), awkward_dir, LIVE_ALERTS)
