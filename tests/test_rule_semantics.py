"""Hand-computed scoring rule cases, run through the batch replay, incremental and streaming jobs."""

from collections import namedtuple

import pytest

from tests.support import utc_datetime, write_tables
from txwatch.plans.alerts import fraud_alerts
from txwatch.plans.history import incremental_alerts
from txwatch.streaming.replay import ReplaySchedule
from txwatch.streaming.scoring import stream_alerts_restart

Rule = namedtuple("Rule", "type limit duration card", defaults=["GREEN"])
Pay = namedtuple("Pay", "created_at amount user card", defaults=[1, "GREEN"])

# `alerts` maps each alerting input's 1-based position to its aggregate. `live` overrides it where state eviction matters.
Case = namedtuple("Case", "inputs alerts live", defaults=[None])
SUM = Rule("SUM", 100, 10)
CASES = {
    "meeting the limit alerts": Case(
        [Rule("MAX", 70.35, 86400), Pay(1_700_000_000, 70.35)], {2: 70.3499984741211}
    ),
    "no rule, no history": Case([Pay(0, 500), SUM, Pay(1, 60)], {}),
    "the window's start counts": Case(
        [SUM, Pay(0, 60), Pay(10, 40), Pay(21, 60)], {3: 100}
    ),
    "one second, in arrival order": Case([SUM, Pay(5, 60), Pay(5, 60)], {3: 120}),
    "cards are independent": Case(
        [
            SUM,
            SUM._replace(card="BLUE"),
            Pay(0, 60),
            Pay(1, 60, 2),
            Pay(2, 60, 1, "BLUE"),
        ],
        {},
    ),
    "alerts repeat": Case(
        [Rule("MAX", 100, 10), Pay(0, 150), Pay(5, 1), Pay(11, 1)], {2: 150, 3: 150}
    ),
    "a maximum is at least 0": Case([Rule("MAX", 0, 10), Pay(0, -5)], {2: 0}),
    "a mean rises and falls": Case(
        [Rule("AVG", 50, 10), Pay(0, 20), Pay(1, 80), Pay(2, 20)], {3: 50}
    ),
    "an unknown type is a mean": Case(
        [Rule("sum", 50, 10), Pay(0, 40), Pay(1, 40), Pay(2, 100)], {4: 60}
    ),
    "a null type is a mean": Case(
        [Rule(None, 50, 10), Pay(0, 40), Pay(1, 60)], {3: 50}
    ),
    "a new rule keeps history": Case(
        [Rule("SUM", 1000, 10), Pay(0, 60), Rule("MAX", 50, 10), Pay(1, 1)], {4: 60}
    ),
    "a bad update changes nothing": Case(
        [SUM, Rule("SUM", 1, -1), Pay(0, 60), Pay(1, 40)], {4: 100}
    ),
    "a late row is scored and kept": Case(
        [SUM, Pay(0, 60), Pay(8, 10), Pay(4, 50), Pay(9, 1)], {4: 110, 5: 121}
    ),
    "a duration of 0": Case(
        [Rule("SUM", 100, 0), Pay(0, 60), Pay(1, 60), Pay(1, 40)], {4: 100}
    ),
    "a longer duration": Case(
        [SUM, Pay(0, 60), Pay(20, 10), Rule("SUM", 100, 100), Pay(21, 40)], {5: 110}, {}
    ),
    "a very late row": Case([SUM, Pay(0, 60), Pay(50, 1), Pay(5, 50)], {4: 110}, {}),
    "very late rows see each other": Case(
        [SUM, Pay(50, 1), Pay(4, 60), Pay(5, 50)], {4: 110}
    ),
    "money has 32 bits": Case([Rule("SUM", 0.3, 10), Pay(0, 0.1), Pay(1, 0.2)], {}),
    "refunds subtract": Case([SUM, Pay(0, 90), Pay(1, -50), Pay(2, 50)], {}),
}


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    """Interleave all cases in shared transaction and rule tables, isolating each case by card type."""
    transactions, rules = [], []
    for case_index, (name, case) in enumerate(CASES.items()):
        for position, event in enumerate(case.inputs, start=1):
            seq = 100 * position + case_index
            card_type = f"{name}/{event.card}"
            if isinstance(event, Rule):
                rules.append(
                    (
                        seq,
                        event.type,
                        event.limit,
                        event.duration,
                        card_type,
                        utc_datetime(seq),
                    )
                )
            else:
                transactions.append(
                    (
                        seq,
                        1,
                        event.user,
                        9,
                        event.amount,
                        event.created_at,
                        card_type,
                        utc_datetime(seq),
                    )
                )
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        card_transactions=transactions,
        rule_updates=rules,
    )


def group_alerts_by_case(alerts) -> dict:
    alerts_by_case = {name: {} for name in CASES}
    for alert in alerts:
        alerts_by_case[alert.card_type.split("/")[0]][
            alert.seq // 100
        ] = alert.agg_value
    return alerts_by_case


def test_batch_replay_retains_full_history(spark, cases_dir):
    alerts = fraud_alerts(spark, cases_dir).collect()
    assert group_alerts_by_case(alerts) == {
        name: case.alerts for name, case in CASES.items()
    }

    alert_by_case = {alert.card_type.split("/")[0]: alert for alert in alerts}
    assert alert_by_case["an unknown type is a mean"].window_type == "sum"
    assert alert_by_case["a null type is a mean"].window_type is None
    assert (
        alert_by_case["a very late row"].message
        == "Rule violated! 110.0 is greater than limit 100.0"
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (incremental_alerts, {"runs": 4}),
        (stream_alerts_restart, {"pace": ReplaySchedule(batches=5, stop_after=2)}),
    ],
    ids=["scheduled", "live"],
)
def test_stateful_jobs_evict_history_outside_window(spark, cases_dir, job, options):
    expected = {
        name: case.alerts if case.live is None else case.live
        for name, case in CASES.items()
    }
    assert group_alerts_by_case(job(spark, cases_dir, **options).collect()) == expected
