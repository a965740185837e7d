"""DuckDB reference queries for the expected output, or output bounds, of the jobs in `tracking`."""

from txwatch.plans.inputs_sql import (
    CANDIDATES,
    LIFETIMES,
    SAME_CARD,
    NOT_EVICTED,
    TRANSACTIONS,
    in_window,
    rule_value,
)

SHADOW_ALERTS = f"""{TRANSACTIONS},{CANDIDATES},
ruled AS (
    FROM transactions JOIN (SELECT card_type, max(duration) AS duration FROM candidates GROUP BY ALL) USING (card_type)
),{LIFETIMES},
tried AS (
    SELECT t.*, c.candidate_id, c.type AS window_type, c.amount::DOUBLE AS rule_amount, c.duration
    FROM transactions t JOIN candidates c USING (card_type)
),
fired AS (
    SELECT a.seq, a.user_id, a.card_type, a.candidate_id FROM tried a JOIN lives b ON {in_window()} AND {NOT_EVICTED}
    GROUP BY ALL HAVING {rule_value()} >= any_value(a.rule_amount)
)
SELECT seq, user_id, card_type, list(candidate_id ORDER BY candidate_id) AS candidate_ids, count(*)::INT AS n_fired
FROM fired GROUP BY ALL"""

SPENDING_BOUNDS = f"""{TRANSACTIONS}
SELECT a.seq, sum(b.amount::DOUBLE) FILTER (b.created_at BETWEEN a.created_at - 2592000 AND a.created_at) AS at_least,
       sum(b.amount::DOUBLE) AS at_most
FROM transactions a JOIN transactions b
  ON {SAME_CARD} AND b.seq <= a.seq AND b.created_at BETWEEN a.created_at - 2595600 AND a.created_at + 3600
WHERE a.amount > 0 AND b.amount > 0 GROUP BY a.seq"""
