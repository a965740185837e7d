"""DuckDB SQL reference queries for the jobs in `event_time`."""

from txwatch.plans.inputs_sql import LIFETIMES, RULES, NOT_EVICTED, TRANSACTIONS, scored

LATE_TRANSACTIONS = f"""{TRANSACTIONS}
SELECT seq, user_id, card_type, created_at,
       max(least(created_at, arrival_second)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS progress,
       progress - created_at AS seconds_behind
FROM transactions QUALIFY seconds_behind > 10"""

# On-time rows are renumbered in event-time order, then scored with the usual streaming semantics.
EVENT_TIME_ALERTS = f"""{TRANSACTIONS},{RULES},
kept AS (SELECT * FROM transactions QUALIFY created_at >= max(arrival_second) OVER (ORDER BY seq) - 10),
ruled AS (
    SELECT t.* EXCLUDE (seq), t.seq AS arrival, row_number() OVER (ORDER BY t.created_at, t.seq) AS seq,
           r.type AS window_type, r.amount::DOUBLE AS rule_amount, r.duration
    FROM kept t ASOF JOIN rules r ON t.card_type = r.card_type AND t.seq >= r.seq
),{LIFETIMES},{scored("lives", NOT_EVICTED)}
SELECT arrival AS seq, user_id, card_type, window_type, agg_value, rule_amount FROM scored WHERE is_alert"""
