"""DuckDB reference queries for the jobs in `history`."""

from txwatch.plans.inputs_sql import LIVE_SCORED, LIFETIMES, RULED, SELECT_ALERTS

LIVE_ALERTS = LIVE_SCORED + SELECT_ALERTS

HELD_HISTORY = f"""{RULED},{LIFETIMES}
SELECT user_id, card_type, created_at, count(*) AS n_entries, list(amount ORDER BY seq) AS amounts,
       max(seq) AS last_seq
FROM lives WHERE erased_by IS NULL GROUP BY ALL"""

PURGED_HISTORY = f"""{RULED},
cutoffs AS (
    SELECT card_type, (SELECT max(arrival_second) FROM ruled) - arg_max(duration, seq) AS cutoff
    FROM rules GROUP BY card_type
)
SELECT card_type, cutoff, count(*) FILTER (created_at >= cutoff) AS n_kept,
       count(*) FILTER (created_at < cutoff) AS n_purged,
       count(DISTINCT user_id) FILTER (created_at >= cutoff) AS n_users_kept,
       count(DISTINCT user_id) - n_users_kept AS n_users_cleared
FROM ruled JOIN cutoffs USING (card_type) GROUP BY card_type, cutoff"""
