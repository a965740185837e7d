"""Test each batch job against hand-computed results, including boundary values and ties."""

import math
from datetime import date
from functools import partial

import pytest

from tests.support import utc_datetime, run_cases_concurrently, write_tables
from txwatch.plans import (
    alerts,
    history,
    ingest,
    lag,
    networks,
    patterns,
    reconcile,
    reports,
    rule_audit,
    spending,
    tuning,
)

HOUR, DAY, WEEK = 3_600, 86_400, 604_800
FIRST_DAY = date(1970, 1, 1)
SECOND_DAY = date(1970, 1, 2)


def make_payment(
    seq, amount, created_at=0, user=1, receiver=9, card="A", payment=None
) -> tuple:
    return (
        seq,
        payment or seq,
        user,
        receiver,
        float(amount),
        created_at,
        card,
        utc_datetime(110),
    )


def rules(*updates: tuple) -> list[tuple]:
    return [
        (seq, kind, float(limit), duration, card, utc_datetime(0))
        for seq, kind, limit, duration, card in updates
    ]


def verdicts(*reviews: tuple) -> list[tuple]:
    return [
        (review_id, *review, utc_datetime(0))
        for review_id, review in enumerate(reviews)
    ]


def payments(*rows: tuple, **other_tables: list) -> dict:
    """Build input tables, numbering transactions from 1. Each row holds the `make_payment` arguments after `seq`."""
    return {
        "card_transactions": [
            make_payment(seq, *row) for seq, row in enumerate(rows, start=1)
        ],
        **other_tables,
    }


# User 1 pays before any rule exists, reaches the limit exactly at the window boundary, uses a second card, and has
# a redelivered and a late payment. The rule is then resent, replaced by an AVG rule, and followed by an invalid update.
BASE_SCENARIO = {
    "rule_updates": rules(
        (10, "SUM", 100, 10, "A"),
        (11, "MAX", 1000, 10, "B"),
        (50, "SUM", 100, 10, "A"),
        (60, None, 40, 100, "A"),
        (65, "SUM", 1, -1, "A"),
    ),
    "card_transactions": [
        make_payment(5, 500, 0, receiver=2),
        make_payment(10, 75, 0, receiver=2),
        make_payment(20, 25, 10, receiver=2),
        make_payment(30, 80, 21),
        make_payment(35, 30, 21, card="B"),
        make_payment(40, 10, 21),
        make_payment(45, 10, 21, payment=40),
        make_payment(50, 20, 11),
        make_payment(60, 40, DAY, user=2, receiver=1),
        make_payment(70, -10, 100),
        make_payment(80, 7, user=3, card="a"),
        make_payment(90, math.nan, user=None),
    ],
    "fraud_reviews": verdicts(
        (10, True), (20, False), (20, True), (20, None), (40, False), (70, True)
    ),
    "candidate_rules": [
        (1, "SUM", 600.0, 10, "A"),
        (2, "SUM", 600.0, 10, "A"),
        (3, "MAX", 80.0, 0, "A"),
        (4, "SUM", 1.0, 10, "unused"),
        (5, "SUM", 1.0, -1, "A"),
    ],
}
FULL_HISTORY_MEANS = {
    5: 500,
    10: 287.5,
    20: 200,
    30: 170,
    40: 138,
    45: 700 / 6,
    50: 155,
    60: 40,
    70: 88.75,
}
SWEEP_ALERT_COUNTS = {25: 8, 50: 7, 75: 7, 100: 3, 125: 0, 150: 0, 200: 0, 400: 0}
BASE_SCENARIO_EXPECTED = {
    alerts.score_transactions: [
        (5, *[None] * 7, False),
        (10, 10, 1, 75, 75, 75, 75, 100, False),
        (20, 10, 2, 100, 50, 75, 100, 100, True),
        (30, 10, 1, 80, 80, 80, 80, 100, False),
        (35, 11, 1, 30, 30, 30, 30, 1000, False),
        (40, 10, 2, 90, 45, 80, 90, 100, False),
        (45, 10, 3, 100, 100 / 3, 80, 100, 100, True),
        (50, 50, 2, 45, 22.5, 25, 45, 100, False),
        (60, 60, 1, 40, 40, 40, 40, 40, True),
        (70, 60, 7, 210, 30, 80, 30, 40, False),
        (80, *[None] * 7, False),
    ],
    alerts.fraud_alerts_current_rules: [
        (seq, 2 if seq == 60 else 1, "A", None, mean, 40)
        for seq, mean in FULL_HISTORY_MEANS.items()
    ],
    alerts.cross_card_alerts: [(40, 1, "A", 90, 120, 100, 1)],
    partial(alerts.backfill_alert_days, first_day=SECOND_DAY, last_day=SECOND_DAY): [
        (60, 2, "A", None, 40, 40, SECOND_DAY)
    ],
    ingest.validate_transactions: [(90, 90, "user_id,amount")],
    history.history_snapshot: [
        (1, "A", 11, 1, [20], 50),
        (1, "A", 21, 3, [80, 10, 10], 45),
        (1, "A", 100, 1, [-10], 70),
        (1, "B", 21, 1, [30], 35),
        (2, "A", DAY, 1, [40], 60),
    ],
    history.expire_idle_history: [("A", 10, 7, 1, 2, 0), ("B", 100, 0, 1, 0, 1)],
    reconcile.late_arrival_corrections: [
        (30, 1, 80, False, 100, True),
        (40, 1, 90, False, 110, True),
        (45, 1, 100, True, 120, True),
    ],
    reconcile.eviction_differences: [
        (50, 1, 45, False, 20, False),
        (70, 2, 30, False, 22, False),
    ],
    rule_audit.rule_versions: [
        ("A", 1, 10, 50, "SUM", "SUM", 100, 10, False, False),
        ("A", 2, 50, 60, "SUM", "SUM", 100, 10, True, False),
        ("A", 3, 60, None, None, "AVG", 40, 100, False, True),
        ("B", 1, 11, None, "MAX", "MAX", 1000, 10, False, False),
    ],
    rule_audit.rule_coverage_gaps: [
        ("A", "before_first_rule", 1, 1, 500, 5, 5, 1 / 9),
        ("a", "never_ruled", 1, 1, 7, 80, 80, 1),
    ],
    rule_audit.rule_change_impact: [(50, "A", 1, 0, 0, 0), (60, "A", 2, 0, 1, 0)],
    rule_audit.rule_precision_recall: [
        (10, "A", 1, 1, 1, 1, 0.5, 0.5),
        (60, "A", 0, 0, 1, 0, None, 0),
    ],
    rule_audit.detection_delay: [(1, "A", 10, 20, 10, 75)],
    tuning.backtest_candidate_rules: [
        (1, 9, 1, 1, 25, 20),
        (2, 9, 1, 1, 25, 20),
        (3, 9, 5, 1, 675, 5),
        (4, 0, 0, 0, 0, None),
    ],
    tuning.candidate_rule_overlap: [(1, 2, 1, 0, 0, 1)],
    tuning.select_rule_set: [(1, 1, 1, 0, 1), (2, 3, 1, 2, 2)],
    tuning.limit_sweep: [
        *(
            ("A", percent, 8, n_alerts, min(n_alerts, 2))
            for percent, n_alerts in SWEEP_ALERT_COUNTS.items()
        ),
        *(("B", percent, 1, 0, 0) for percent in SWEEP_ALERT_COUNTS),
    ],
    tuning.learned_rule_limits: [("A", 575, 3, 2, 0, 0.75)],
    reports.daily_alert_summary: [
        (FIRST_DAY, "A", 7, 2, 1, 35, 2 / 7),
        (FIRST_DAY, "B", 1, 0, 0, 0, 0),
        (SECOND_DAY, "A", 1, 1, 1, 40, 1),
    ],
    reports.alert_evidence: [
        (20, 1, 10, 2, 75, 2),
        (20, 2, 20, 2, 25, 2),
        (45, 1, 30, 9, 80, 3),
        (45, 2, 40, 9, 10, 3),
        (45, 3, 45, 9, 10, 3),
        (60, 1, 60, 1, 40, 1),
    ],
    reports.near_limit_users: [(1, "A", 4, 7, 2, 0.9)],
    networks.alert_networks: [(1, 1, 2), (2, 1, 2)],
}

ALERT_ON_ANY_PAYMENT = rules((0, "MAX", 1, 0, "A"))
HOURLY_COMMITS = [(9, HOUR), (5, 2 * HOUR), (None, 2 * HOUR), (22, 3 * HOUR)]

# A week's only amount falls in one of eight bins, giving it a smoothed share of 2/9 versus 1/9 in the other week.
ONE_BIN_SHIFT_PSI = 2 / 9 * math.log(2)
# The source retains 0.15 of its risk and receives all of its payee's, so each iteration maps its risk r to 1 - 0.85 r.
SOURCE_RISK = (1 + 0.85**11) / 1.85

CASES = {
    **{
        job: (BASE_SCENARIO, expected)
        for job, expected in BASE_SCENARIO_EXPECTED.items()
    },
    reconcile.redelivery_false_alerts: (
        payments(
            (50,),
            (50, 0, 1, 9, "A", 1),
            (49,),
            (1,),
            rule_updates=rules((0, "SUM", 100, 10, "A")),
        ),
        [(2, 1, 1, "A", 100, "repeat", None), (3, 3, 1, "A", 149, "inflated", 99)],
    ),
    reports.alert_episodes: (
        payments(
            (5, HOUR),
            (6, 0),
            (0, HOUR + 9),
            (7, 2 * HOUR + 1),
            rule_updates=ALERT_ON_ANY_PAYMENT,
        ),
        [(1, "A", 0, HOUR, 2, 1, 11), (1, "A", 2 * HOUR + 1, 2 * HOUR + 1, 1, 4, 7)],
    ),
    reports.top_alerted_users: (
        payments(
            *((1, DAY, user) for user in range(1, 12)),
            (1, DAY - 1, 11),
            rule_updates=ALERT_ON_ANY_PAYMENT,
        ),
        [
            ("A", 1, 11, 2, 2 / 12, 2),
            *(("A", user + 1, user, 1, 1 / 12, 1) for user in range(1, 10)),
        ],
    ),
    tuning.calibrate_limits: (
        payments(*((amount, 0, amount) for amount in range(1, 102))),
        [
            ("A", kind, duration, 101, 100)
            for kind in ("AVG", "MAX", "SUM")
            for duration in (HOUR, DAY, WEEK)
        ],
    ),
    spending.velocity_features: (
        payments((-8, 0), (2, HOUR), (6, DAY + 1), (4, WEEK)),
        [
            (1, *(1, -8, -8, 0) * 3),
            (2, *(2, -6, -3, 2) * 3),
            (3, *(1, 6, 6, 6), *(2, 8, 4, 6), *(3, 0, 0, 6)),
            (4, *(1, 4, 4, 4) * 2, *(4, 4, 1, 6)),
        ],
    ),
    spending.user_profiles: (
        payments((900, 5, 1, 3), (-2, DAY - 1, 1, 8, "A", 1), (-5, DAY, 1, 7)),
        [(1, "A", 2, -7, -3.5, -2, 2, 7, 2, DAY - 1, DAY)],
    ),
    spending.personal_baseline_outliers: (
        payments(
            *((amount, 0, 1) for amount in (*[-1, 1] * 5, 0, 4.5)),
            *((amount, 0, 2) for amount in (*[-1, 1] * 5, 0, 3.99)),
            *((amount, 0, 3) for amount in (*[-1, 1] * 4, 0, 900)),
            *((amount, 0, 4) for amount in (*[7] * 10, 900)),
        ),
        [(12, 1, "A", 4.5, 11, 0, 1, 4.5)],
    ),
    spending.amount_drift: (
        payments((9.99, 4 * DAY - 1), (10, 4 * DAY), (24, 11 * DAY), (24, 25 * DAY)),
        [
            ("A", date(1969, 12, 29), 1, None),
            ("A", date(1970, 1, 5), 1, ONE_BIN_SHIFT_PSI),
            ("A", date(1970, 1, 12), 1, 0),
            ("A", date(1970, 1, 26), 1, None),
        ],
    ),
    patterns.receiver_fan_in: (
        payments((1, 0, 1), (2, 5, 2), (-4, 5, 2), (8, HOUR, 9), (16, HOUR + 1, 2)),
        [(4, 9, 3, 4, 7)],
    ),
    patterns.card_testing_sequences: (
        payments(
            (0, 0, 1, 7),
            (2, 1),
            (2.01, 2),
            (-1, 2),
            (100, 2),
            (1, 3),
            (99.99, 4),
            (100, 600),
            (100, 601),
        ),
        [(8, 1, "A", 100, 3, 2, 0)],
    ),
    patterns.pass_through_payments: (
        payments(
            *((900, 0, 3, 2), (200, 0, 1, 2)),
            *((200, 0, 2), (150, DAY, 2), (149, 5, 2), (201, 5, 2), (200, DAY + 1, 2)),
        ),
        [(4, 2, 9, 2, 1, DAY, 0.75)],
    ),
    patterns.round_trip_payments: (
        payments(
            *((100, second, 1, 2) for second in (9, 10, 10, 15, 20)),
            (100, 20, 2, 3),
            (100, DAY + 10, 3, 1),
        ),
        [(1, 2, 3, 3, 10, DAY - 5)],
    ),
    networks.risk_propagation: (
        payments(
            (5, 0, 1, 2),
            (5, 0, 2, 3),
            (0, 0, 3, 4),
            (5, 0, 3, 3),
            fraud_reviews=verdicts((1, True)),
        ),
        [(1, False, 0), (2, True, SOURCE_RISK), (3, False, 1 - SOURCE_RISK)],
    ),
    networks.fraud_money_trail: (
        payments(
            *((100, hop * DAY, hop, hop + 1) for hop in range(7)),
            *((100, 0, 1, 20), (100, DAY + 1, 1, 21), (99, 5, 1, 22), (100, 0, 30, 1)),
            fraud_reviews=verdicts((11, True), (1, True)),
        ),
        [
            *((hop + 1, hop, hop + 1, 100, hop, 1) for hop in range(6)),
            (11, 30, 1, 100, 0, 11),
        ],
    ),
    lag.consumer_lag: (
        {
            "transaction_json": [
                (seq, 0, offset, utc_datetime(arrived_at), None)
                for seq, (offset, arrived_at) in enumerate(
                    [(3, 0.9), (9, 10), (5, HOUR), (20, 2 * HOUR), (21, 3 * HOUR)]
                )
            ],
            "offset_commits": [
                (commit_id, "scoring", 0, offset, utc_datetime(committed_at))
                for commit_id, (offset, committed_at) in enumerate(HOURLY_COMMITS)
            ],
        },
        [
            ("scoring", 0, HOUR, None, 2, HOUR),
            ("scoring", 0, 2 * HOUR, 9, 1, 2 * HOUR - 10),
            ("scoring", 0, 3 * HOUR, 5, 3, 3 * HOUR - 10),
            ("scoring", 0, 4 * HOUR, 22, 0, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = {
        job: write_tables(tmp_path_factory.mktemp("case"), **tables)
        for job, (tables, _) in CASES.items()
    }
    yield from run_cases_concurrently(
        request, lambda job: sorted(job(spark, data_dirs[job]).collect())
    )


@pytest.mark.parametrize(
    "job", CASES, ids=lambda job: getattr(job, "func", job).__name__
)
def test_job_returns_expected_rows(results, job):
    assert [list(row) for row in results[(job,)].result()] == [
        list(map(pytest.approx, row)) for row in CASES[job][1]
    ]
