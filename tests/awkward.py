"""Small synthetic input tables covering the edge cases the jobs must handle.

The data is skewed toward one card, one receiver and one payment id, and four accounts transfer money
in cycles. Rows are stored out of order, `seq` exceeds double precision, arrival times are not monotonic,
event times are wrong, fields are null or non-finite, and some card types are nearly identical.
"""

from __future__ import annotations

import random

from tests.support import utc_datetime, write_tables

START = 1_741_910_400
DAY = 86_400
FIRST_SEQ = 2**60
CARD_TYPES = (
    ["GREEN"] * 5 + ["BLUE"] * 3 + ["green", "", "A\x00B", "A\x00C", 'é"\\', "UNRULED"]
)
AMOUNTS = [
    0.0,
    0.5,
    1.0,
    2.0,
    -30.0,
    12.25,
    48.5,
    99.75,
    100.0,
    110.0,
    120.0,
    150.0,
    400.0,
]


def _generate_transactions(rng: random.Random, count: int) -> list[tuple]:
    rows, now = [], START
    for index in range(count):
        now += (
            rng.choice([0, 0, 1, 7, 40, 150])
            if index % 40
            else rng.choice([3600, DAY // 2, DAY + 3600, DAY])
        )
        user, card_type = (
            (1, "GREEN")
            if rng.random() < 0.35
            else (rng.randrange(2, 25), rng.choice(CARD_TYPES))
        )
        delay = rng.choice([0] * 24 + [3, 10, 11, 600, 3600, 2 * DAY, -30, -DAY])
        fields = [
            7 if rng.random() < 0.2 else rng.choice([index] * 9 + [max(index - 5, 0)]),
            user,
            rng.choice(
                [
                    3,
                    3,
                    rng.randrange(1, 25),
                    rng.randrange(1, 25),
                    rng.randrange(100, 110),
                ]
            ),
            rng.choice(AMOUNTS) if index % 97 else 50_000.0,
            now - delay if index % 211 else rng.choice([0, -5, 2**31 - 1, -(2**31)]),
            card_type,
        ]
        if index // 40 % 4 == 1 and index % 2:
            fields[1:4] = (
                rng.randrange(1, 5),
                rng.randrange(1, 5),
                rng.choice(AMOUNTS[-4:]),
            )
        if index % 29 == 0:
            fields[rng.randrange(6)] = None
        if index % 131 == 0:
            fields[3] = rng.choice([float("nan"), float("inf"), float("-inf")])
        rows.append(
            (
                FIRST_SEQ + 3 * index,
                *fields,
                utc_datetime(now + rng.choice([0.25] * 9 + [-40])),
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_rule(rng: random.Random) -> tuple:
    rule_type = rng.choice(["SUM", "SUM", "MAX", "AVG", "sum", None, "MEDIAN", "COUNT"])
    limit = {"SUM": 500.0, "MAX": 400.0, "COUNT": 3.0}.get(rule_type, 100.0)
    duration = rng.choice([0, 60, 600, 3600, 3600, DAY, 7 * DAY, 2**31 - 1, -1, None])
    limit = rng.choice([limit] * 9 + [0.0, None, float("nan")])
    return rule_type, limit, duration, rng.choice([*CARD_TYPES[:-1], None])


def write_edge_case_tables(output_dir, count: int = 1500, seed: int = 3) -> str:
    rng = random.Random(seed)
    transactions = _generate_transactions(rng, count)
    # Rules that share a `seq` with a transaction must apply to that transaction.
    rules = [
        (row[0], *_generate_rule(rng), row[-1])
        for row in rng.sample(transactions, min(80, count))
    ]
    rules.append((FIRST_SEQ - 1, "SUM", 900.0, DAY, "GREEN", utc_datetime(START - 5)))
    reviews = []
    for review_id, row in enumerate(rng.sample(transactions, count // 3)):
        delay = rng.choice([-5, 0, 90.5, DAY, 7 * DAY, 7 * DAY + 0.5])
        reviews.append(
            (
                review_id,
                row[1],
                rng.choice([True, False, False, None]),
                utc_datetime(row[-1].timestamp() + delay),
            )
        )
    # Offsets have duplicates and gaps and arrive out of order; commits are duplicated, null or rewound.
    messages = [
        (
            n,
            n % 7 % 3,
            FIRST_SEQ + n + rng.randint(-9, 9),
            utc_datetime(START + 90 * n),
            None,
        )
        for n in range(900)
    ]
    commits = []
    for commit_id, (_, partition, offset, arrived_at, _) in enumerate(
        rng.sample(messages, 120)
    ):
        group = rng.choice(["scoring", "scoring", "Scoring", "silent"])
        commits.append(
            (
                commit_id,
                group,
                partition * 2,
                None if group == "silent" else offset,
                arrived_at,
            )
        )
    return write_tables(
        output_dir,
        card_transactions=transactions,
        rule_updates=rules,
        candidate_rules=[(rule_id, *_generate_rule(rng)) for rule_id in range(24)],
        fraud_reviews=reviews + reviews[:40],
        transaction_json=messages,
        offset_commits=commits + commits[:10],
    )
