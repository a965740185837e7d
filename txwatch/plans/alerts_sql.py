"""DuckDB reference queries for the jobs in `alerts`. Messages and wall-clock timestamps are omitted."""

from txwatch.plans.inputs_sql import (
    RULED,
    RULES,
    SCORED,
    SELECT_ALERTS,
    TRANSACTIONS,
    in_window,
    rule_value,
    scored,
)

REPLAYED_ALERTS = f"""{SCORED}
SELECT seq, id, user_id, card_type, created_at, window_type, agg_value, rule_amount FROM scored WHERE is_alert"""

AUDIT_TRAIL = f"""{RULED},
windows AS (
    SELECT a.seq, a.rule_seq, count(*) AS window_count, sum(b.amount::DOUBLE) AS window_sum,
           avg(b.amount::DOUBLE) AS window_avg, greatest(max(b.amount::DOUBLE), 0) AS window_max,
           {rule_value()} AS agg_value, a.rule_amount
    FROM ruled a JOIN ruled b ON {in_window()} GROUP BY ALL
)
SELECT seq, windows.* EXCLUDE (seq), coalesce(agg_value >= rule_amount, false) AS is_alert
FROM transactions LEFT JOIN windows USING (seq)"""

ALERTS_UNDER_CURRENT_RULES = f"""{TRANSACTIONS},{RULES},
ruled AS (
    SELECT t.*, r.type AS window_type, r.amount::DOUBLE AS rule_amount, r.duration
    FROM transactions t
    JOIN (FROM rules QUALIFY seq = max(seq) OVER (PARTITION BY card_type)) r USING (card_type)
),{scored()}{SELECT_ALERTS}"""

ALERTS_WITH_MEDIAN_AND_COUNT = f"""{RULED},
valued AS (
    SELECT a.seq, a.user_id, a.card_type, a.window_type,
           CASE any_value(a.window_type) WHEN 'MEDIAN' THEN median(b.amount::DOUBLE)
                WHEN 'COUNT' THEN count(*) ELSE {rule_value()} END AS agg_value, a.rule_amount
    FROM ruled a JOIN ruled b ON {in_window()} GROUP BY ALL
)
SELECT * FROM valued WHERE if(window_type = 'COUNT', agg_value > rule_amount, agg_value >= rule_amount)"""

CROSS_CARD_ALERTS = f"""{SCORED}
SELECT a.seq, a.user_id, a.card_type, a.agg_value, {rule_value()} AS user_value, a.rule_amount,
       count(*) FILTER (b.card_type <> a.card_type) AS n_other
FROM scored a JOIN ruled b ON {in_window(same="b.user_id = a.user_id")}
WHERE NOT a.is_alert GROUP BY ALL HAVING user_value >= a.rule_amount"""

BACKFILLED_ALERTS = f"""{SCORED}
SELECT seq, user_id, card_type, window_type, agg_value, rule_amount, created_day AS alert_day
FROM scored WHERE is_alert AND created_day BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'"""
