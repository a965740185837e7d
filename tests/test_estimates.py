"""Tests for approximate, randomized and iterative batch jobs that have no exact SQL reference."""

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

from tests.support import run_sql, write_tables, read_rows
from txwatch.plans import reports, spending, tuning
from txwatch.plans.inputs_sql import FIRST_DELIVERIES, VERDICTS
from txwatch.plans.networks import payment_communities
from txwatch.plans.reports_sql import SAMPLING_STRATA
from txwatch.plans.spending_sql import EXACT_ACTIVE_USERS, SORTED_AMOUNTS
from txwatch.plans.tuning_sql import REVIEWED_CANDIDATE_ALERTS


def test_approx_active_users_are_within_five_percent(spark, any_dir):
    expected = {row[:2]: row[2:] for row in run_sql(any_dir, EXACT_ACTIVE_USERS)}
    actual = {
        row[:2]: row[2:]
        for row in spending.approx_active_users(spark, any_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, (n_transactions, *estimates) in actual.items():
        assert n_transactions == expected[key][0]
        assert all(
            abs(estimate - exact) <= max(2, exact / 20)
            for estimate, exact in zip(estimates, expected[key][1:])
        )


def test_approx_amount_quantiles_are_within_rank_error_bound(spark, any_dir):
    amounts = dict(run_sql(any_dir, SORTED_AMOUNTS))
    actual = spending.approx_amount_quantiles(spark, any_dir).collect()
    assert len(actual) == 4 * len(amounts)
    for card_type, per_mille, n, amount in actual:
        min_rank = bisect_left(amounts[card_type], amount) + 1
        max_rank = bisect_right(amounts[card_type], amount)
        assert n == len(amounts[card_type]) and min_rank <= max_rank
        assert (
            min_rank - (n / 2000 + 1)
            <= n * per_mille / 1000
            <= max_rank + (n / 2000 + 1)
        )


def test_rule_selection_matches_greedy_reference(spark, any_dir):
    uncovered, expected, cumulative_frauds = (
        run_sql(any_dir, REVIEWED_CANDIDATE_ALERTS),
        [],
        0,
    )
    while fraud_hits := [candidate for candidate, _, is_fraud in uncovered if is_fraud]:
        best_rule = min(
            set(fraud_hits),
            key=lambda candidate: (-fraud_hits.count(candidate), candidate),
        )
        covered = {seq for candidate, seq, _ in uncovered if candidate == best_rule}
        cumulative_frauds += fraud_hits.count(best_rule)
        expected.append(
            (
                len(expected) + 1,
                best_rule,
                fraud_hits.count(best_rule),
                len(covered) - fraud_hits.count(best_rule),
                cumulative_frauds,
            )
        )
        uncovered = [row for row in uncovered if row[1] not in covered]
    assert (
        len(expected) > 2
        and sorted(tuning.select_rule_set(spark, any_dir).collect()) == expected
    )


def test_learned_rules_never_exceed_the_learned_limit(spark, small_dir, tmp_path):
    limits = dict(
        row[:2]
        for row in tuning.learned_rule_limits(spark, small_dir, str(tmp_path)).collect()
    )
    written_rules = [
        json.loads(line.value)
        for line in spark.read.text(f"{tmp_path}/learned_rules").collect()
    ]
    rule_params = {
        rule["card_type"]: (rule["type"], rule["duration"]) for rule in written_rules
    }
    assert rule_params == dict.fromkeys(limits, ("SUM", 3600))
    amounts_df = spark.read.schema("card_type STRING, amount FLOAT").json(
        f"{tmp_path}/learned_rules"
    )
    for card_type, amount in amounts_df.collect():
        assert 0 <= limits[card_type] - amount <= abs(amount) * 1e-6


def test_review_sample_is_unbiased_and_independent_of_row_order(
    spark, any_dir, tmp_path
):
    strata = {
        (card_type, is_alert): sorted(members)
        for card_type, is_alert, members in run_sql(any_dir, SAMPLING_STRATA)
    }
    sample = sorted(reports.review_sample(spark, any_dir).collect())
    rows_by_stratum = defaultdict(list)
    for row in sample:
        rows_by_stratum[row.card_type, row.is_alert].append(row)
    assert rows_by_stratum.keys() == strata.keys()
    for stratum, rows in rows_by_stratum.items():
        size = len(strata[stratum])
        assert [row.draw for row in rows] == list(range(1, min(size, 100) + 1))
        assert len({row.seq for row in rows} & set(strata[stratum])) == len(rows)
        assert {(row.stratum_size, row.weight) for row in rows} == {
            (size, size / len(rows))
        }
    assert (
        0.45
        < mean(
            (strata[row[:2]].index(row.seq) + 0.5) / row.stratum_size for row in sample
        )
        < 0.55
    )

    tables = ("card_transactions", "rule_updates")
    reversed_dir = write_tables(
        tmp_path,
        **{
            name: [row.values() for row in read_rows(any_dir, name)[::-1]]
            for name in tables
        },
    )
    assert sorted(reports.review_sample(spark, reversed_dir).collect()) == sample


def test_communities_are_cohesive_and_fraud_rings_rank_highest(spark, medium_dir):
    actual = payment_communities(spark, medium_dir).collect()
    community_by_account = {row.account: row.community_id for row in actual}
    payments = run_sql(
        medium_dir,
        f"""{FIRST_DELIVERIES},{VERDICTS} SELECT user_id, receiver, is_fraud FROM firsts LEFT JOIN verdicts USING (id)
        WHERE amount > 0 AND user_id <> receiver AND receiver IN (SELECT user_id FROM transactions)""",
    )
    assert sorted(row.account for row in actual) == sorted(
        {account for payment in payments for account in payment[:2]}
    )

    internal_fraud_flags = defaultdict(list)
    for payer, payee, is_fraud in payments:
        if community_by_account[payer] == community_by_account[payee]:
            internal_fraud_flags[community_by_account[payer]].append(bool(is_fraud))
    representatives = [row for row in actual if row.account == row.community_id]
    for row in representatives:
        assert (row.n_payments, row.n_fraud) == (
            len(internal_fraud_flags[row.account]),
            sum(internal_fraud_flags[row.account]),
        )
        assert row.community_rank == 1 + sum(
            other.fraud_rate > row.fraud_rate for other in representatives
        )
    assert (
        sum(map(len, internal_fraud_flags.values())) > len(payments) / 2
        and max(row.n_members for row in actual) < 40
    )
    assert all(
        row.n_fraud > row.n_payments / 2
        for row in representatives
        if row.community_rank <= 3
    )
