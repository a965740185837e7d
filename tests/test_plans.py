"""Tests for the execution cost of batch jobs: shuffles, scans and intermediate table sizes."""

import re

import pytest

from tests.support import utc_datetime, get_executed_plan, write_tables
from txwatch.operators.deliveries import keep_first_deliveries
from txwatch.plans import patterns
from txwatch.plans.alerts import cross_card_alerts
from txwatch.plans.inputs import Inputs
from txwatch.plans.reconcile import eviction_differences, late_arrival_corrections
from txwatch.plans.reports import alert_evidence
from txwatch.plans.rule_audit import detection_delay
from txwatch.plans.spending import personal_baseline_outliers

TWO_WINDOW_JOBS = [
    late_arrival_corrections,
    eviction_differences,
    alert_evidence,
    cross_card_alerts,
]


@pytest.mark.parametrize("job", TWO_WINDOW_JOBS, ids=lambda job: job.__name__)
def test_two_windows_share_one_shuffle_and_one_pass(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(user_id", plan))
        == plan.count("MapInArrow")
        == 1
    )


@pytest.mark.parametrize(
    "job", [detection_delay, personal_baseline_outliers], ids=lambda job: job.__name__
)
def test_running_totals_over_split_key_read_materialized_input(
    spark, awkward_dir, short_runs, job
):
    result_df = job(spark, awkward_dir)
    assert "MapInArrow" not in get_executed_plan(result_df) and not any(
        awkward_dir in path for path in result_df.inputFiles()
    )


def test_deduplication_scans_once_and_reduces_rows_before_single_shuffle(
    spark, small_dir
):
    plan = get_executed_plan(
        keep_first_deliveries(Inputs(spark, small_dir).transactions)
    )
    assert (
        plan.count("Exchange") == plan.count("FileScan") == 1
        and "Partial" in plan.split("Exchange")[1]
    )


def test_round_trips_avoid_join_explosion_on_edge_shared_by_many_cycles(
    spark, tmp_path, monkeypatch
):
    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    edges = [(1, 2, second) for second in range(1000)]
    edges += [
        edge
        for third_user in range(10, 1010)
        for edge in ((2, third_user, 2000), (third_user, 1, 3000))
    ]
    transfers = [
        (seq, seq, payer, payee, 500.0, second, "A", utc_datetime(0))
        for seq, (payer, payee, second) in enumerate(edges)
    ]
    row_counts, materialize = [], patterns.materialize
    monkeypatch.setattr(patterns, "materialize", materialize_spy)
    actual = patterns.round_trip_payments(
        spark, write_tables(tmp_path, card_transactions=transfers)
    ).collect()
    assert sorted(actual) == [
        (1, 2, third_user, 1000, 0, 2001) for third_user in range(10, 1010)
    ]
    assert max(row_counts) <= 2 * len(transfers)
