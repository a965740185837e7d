"""DuckDB reference queries for the expected output of the jobs in `scoring`."""

from txwatch.plans.inputs_sql import (
    LIVE_SCORED,
    LIFETIMES,
    RULED,
    RULES,
    SELECT_ALERTS,
    NOT_EVICTED,
    TRANSACTIONS,
    in_window,
    rule_value,
    ruled,
    scored,
)

_SEEN = "WHERE arrived_at >= TIMESTAMPTZ '2025-03-17 00:00:00+00'"

LIVE_ALERTS = LIVE_SCORED + SELECT_ALERTS

ALERTS_AFTER_COLD_START = f"""{TRANSACTIONS},{RULES},{ruled(f"(FROM transactions {_SEEN})", f"(FROM rules {_SEEN})")},
{LIFETIMES},{scored("lives", NOT_EVICTED)}{SELECT_ALERTS}"""

ALERTS_AFTER_WARM_START = f"""{LIVE_ALERTS}
AND seq >= (SELECT min(seq) FROM card_transactions WHERE arrived_at >= TIMESTAMPTZ '2025-04-07 00:00:00+00')"""

LIVE_ALERTS_WITH_MEDIAN_AND_DISTINCT_COUNT = f"""{RULED},{LIFETIMES},
valued AS (
    SELECT a.seq, a.user_id, a.card_type, a.window_type,
           CASE any_value(a.window_type) WHEN 'MEDIAN' THEN median(b.amount::DOUBLE)
                WHEN 'COUNT' THEN count(DISTINCT b.amount) ELSE {rule_value()} END AS agg_value, a.rule_amount
    FROM ruled a JOIN lives b ON {in_window()} AND {NOT_EVICTED} GROUP BY ALL
)
SELECT * FROM valued WHERE if(window_type = 'COUNT', agg_value > rule_amount, agg_value >= rule_amount)"""

CARD_STATUS = f"""{LIVE_SCORED}
SELECT user_id, card_type, count(*) AS n_scored, count(*) FILTER (is_alert) AS n_alerts, max(seq) AS last_seq,
       arg_max(agg_value, seq) AS last_value, arg_max(is_alert, seq) AS in_violation
FROM scored GROUP BY ALL"""

HELD_TOTALS = f"""{RULED},{LIFETIMES}
SELECT user_id, card_type, created_at, count(*) AS n_entries, sum(amount::DOUBLE) AS total_amount,
       max(amount::DOUBLE) AS max_amount
FROM lives WHERE erased_by IS NULL GROUP BY ALL"""
