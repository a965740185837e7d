"""Compare every batch job expressible in SQL with its reference query, on sample and edge-case tables."""

import pytest

from tests.support import assert_matches_sql, run_cases_concurrently
from txwatch.plans import (
    alerts,
    alerts_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    lag,
    lag_sql,
    networks,
    networks_sql,
    patterns,
    patterns_sql,
    reconcile,
    reconcile_sql,
    reports,
    reports_sql,
    rule_audit,
    rule_audit_sql,
    spending,
    spending_sql,
    tuning,
    tuning_sql,
)
from txwatch.settings import ROWS_PER_RUN

REFERENCE_SQL = {
    alerts.score_transactions: alerts_sql.AUDIT_TRAIL,
    alerts.fraud_alerts_current_rules: alerts_sql.ALERTS_UNDER_CURRENT_RULES,
    alerts.custom_aggregate_alerts: alerts_sql.ALERTS_WITH_MEDIAN_AND_COUNT,
    alerts.cross_card_alerts: alerts_sql.CROSS_CARD_ALERTS,
    alerts.backfill_alert_days: alerts_sql.BACKFILLED_ALERTS,
    ingest.validate_transactions: ingest_sql.INVALID_TRANSACTIONS,
    lag.consumer_lag: lag_sql.HOURLY_BACKLOG,
    history.history_snapshot: history_sql.HELD_HISTORY,
    history.expire_idle_history: history_sql.PURGED_HISTORY,
    history.incremental_alerts: history_sql.LIVE_ALERTS,
    reconcile.late_arrival_corrections: reconcile_sql.HINDSIGHT_SCORES,
    reconcile.eviction_differences: reconcile_sql.SCORES_WITHOUT_ERASED_ENTRIES,
    reconcile.redelivery_false_alerts: reconcile_sql.ALERTS_CAUSED_BY_REDELIVERY,
    rule_audit.rule_versions: rule_audit_sql.RULE_VERSIONS,
    rule_audit.rule_coverage_gaps: rule_audit_sql.UNCHECKED_TRAFFIC,
    rule_audit.rule_change_impact: rule_audit_sql.RULE_CHANGE_IMPACT,
    rule_audit.rule_precision_recall: rule_audit_sql.RULE_PRECISION_RECALL,
    rule_audit.detection_delay: rule_audit_sql.DETECTION_DELAY,
    tuning.backtest_candidate_rules: tuning_sql.CANDIDATE_LOAD,
    tuning.candidate_rule_overlap: tuning_sql.CANDIDATE_OVERLAP,
    tuning.limit_sweep: tuning_sql.LIMIT_SWEEP,
    tuning.calibrate_limits: tuning_sql.CALIBRATED_LIMITS,
    tuning.learned_rule_limits: tuning_sql.LEARNED_LIMITS,
    reports.daily_alert_summary: reports_sql.DAILY_ALERT_SUMMARY,
    reports.alert_episodes: reports_sql.ALERT_EPISODES,
    reports.alert_evidence: reports_sql.ALERT_EVIDENCE,
    reports.top_alerted_users: reports_sql.TOP_ALERTED_USERS,
    reports.near_limit_users: reports_sql.NEAR_LIMIT_USERS,
    spending.velocity_features: spending_sql.VELOCITY_FEATURES,
    spending.user_profiles: spending_sql.USER_PROFILES,
    spending.personal_baseline_outliers: spending_sql.BASELINE_OUTLIERS,
    spending.amount_drift: spending_sql.AMOUNT_DRIFT,
    patterns.receiver_fan_in: patterns_sql.RECEIVER_FAN_IN,
    patterns.card_testing_sequences: patterns_sql.CARD_TESTING_SEQUENCES,
    patterns.pass_through_payments: patterns_sql.PASS_THROUGH_PAYMENTS,
    patterns.round_trip_payments: patterns_sql.ROUND_TRIP_PAYMENTS,
    networks.alert_networks: networks_sql.ALERT_NETWORKS,
    networks.risk_propagation: networks_sql.PROPAGATED_RISK,
    networks.fraud_money_trail: networks_sql.MONEY_TRAIL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_dir, awkward_dir):
    short_runs_session = spark.newSession()
    short_runs_session.conf.set(ROWS_PER_RUN.key, "50")
    setups = {
        "sample": (spark, medium_dir),
        "awkward-and-cut": (short_runs_session, awkward_dir),
    }

    def compare(job, tables: str) -> int:
        session, data_dir = setups[tables]
        return assert_matches_sql(job(session, data_dir), data_dir, REFERENCE_SQL[job])

    yield from run_cases_concurrently(request, compare)


@pytest.mark.parametrize("tables", ["sample", "awkward-and-cut"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_matches_sql(comparisons, job, tables):
    assert comparisons[job, tables].result() > 0
