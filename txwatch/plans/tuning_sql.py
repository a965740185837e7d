"""DuckDB reference queries for the `tuning` jobs."""

from txwatch.plans.inputs_sql import (
    CANDIDATES,
    SCORED,
    TRANSACTIONS,
    VERDICTS,
    in_window,
    rule_value,
)

CANDIDATE_ALERTS = f"""{TRANSACTIONS},{CANDIDATES},
tried AS (
    SELECT t.*, c.candidate_id, c.type AS window_type, c.amount::DOUBLE AS rule_amount, c.duration
    FROM transactions t JOIN candidates c USING (card_type)
),
fired AS (
    SELECT a.candidate_id, a.seq, a.id, a.user_id, a.amount FROM tried a JOIN transactions b ON {in_window()}
    GROUP BY a.candidate_id, a.seq, a.id, a.user_id, a.amount HAVING {rule_value()} >= any_value(a.rule_amount)
)"""

CANDIDATE_LOAD = f"""{CANDIDATE_ALERTS}
SELECT candidate_id, (SELECT count(*) FROM transactions t WHERE t.card_type = c.card_type) AS n_scored,
       count(seq) AS n_alerts, count(DISTINCT user_id) AS n_users,
       coalesce(sum(fired.amount::DOUBLE), 0) AS alerted_amount, min(seq) AS first_alert_seq
FROM candidates c LEFT JOIN fired USING (candidate_id) GROUP BY candidate_id, c.card_type"""

CANDIDATE_OVERLAP = f"""{CANDIDATE_ALERTS},
sized AS (SELECT *, count(*) OVER (PARTITION BY candidate_id) AS n FROM fired)
SELECT a.candidate_id AS candidate_a, b.candidate_id AS candidate_b, count(*) AS n_both,
       a.n - n_both AS n_only_a, b.n - n_both AS n_only_b, n_both / (a.n + b.n - n_both) AS jaccard
FROM sized a JOIN sized b ON a.seq = b.seq AND a.candidate_id < b.candidate_id
GROUP BY a.candidate_id, b.candidate_id, a.n, b.n"""

REVIEWED_CANDIDATE_ALERTS = f"""{CANDIDATE_ALERTS},{VERDICTS}
SELECT candidate_id, seq, is_fraud FROM fired JOIN verdicts USING (id)"""

LIMIT_SWEEP = f"""{SCORED}
SELECT card_type, limit_percent, count(*) AS n_scored,
       count(*) FILTER (agg_value >= rule_amount * limit_percent / 100) AS n_alerts,
       count(DISTINCT user_id) FILTER (agg_value >= rule_amount * limit_percent / 100) AS n_users
FROM (SELECT *, unnest([25, 50, 75, 100, 125, 150, 200, 400]) AS limit_percent FROM scored) GROUP BY ALL"""

CALIBRATED_LIMITS = f"""{TRANSACTIONS},
windows AS (
    SELECT a.seq, a.card_type, a.duration, sum(b.amount::DOUBLE) AS "SUM", avg(b.amount::DOUBLE) AS "AVG",
           greatest(max(b.amount::DOUBLE), 0) AS "MAX"
    FROM (SELECT *, unnest([3600, 86400, 604800]) AS duration FROM transactions) a
    JOIN transactions b ON {in_window()} GROUP BY ALL
)
SELECT card_type, type, duration, count(*) AS n_scored,
       list(value ORDER BY value)[(99 * count(*) + 99) // 100] AS proposed_limit
FROM windows UNPIVOT (value FOR type IN ("SUM", "AVG", "MAX")) GROUP BY ALL"""

LEARNED_LIMITS = f"""{TRANSACTIONS},{VERDICTS},
examples AS (
    SELECT a.seq, a.card_type, a.is_fraud, sum(b.amount::DOUBLE) AS value
    FROM (FROM transactions JOIN verdicts USING (id)) a JOIN transactions b ON {in_window(3600)} GROUP BY ALL
),
tried AS (
    SELECT card_type, learned_limit, count(*) FILTER (is_fraud AND value >= learned_limit) AS n_caught,
           count(*) FILTER (NOT is_fraud AND value >= learned_limit) AS n_false,
           count(*) FILTER (is_fraud AND value < learned_limit) AS n_missed
    FROM (SELECT DISTINCT card_type, value AS learned_limit FROM examples) JOIN examples USING (card_type)
    GROUP BY ALL
)
SELECT *, 2 * n_caught / (2 * n_caught + n_false + n_missed) AS f1 FROM tried WHERE n_caught + n_missed > 0
QUALIFY row_number() OVER (PARTITION BY card_type ORDER BY f1 DESC, learned_limit DESC) = 1"""
