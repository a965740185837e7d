"""DuckDB reference queries for the jobs in `reconcile`."""

from txwatch.plans.inputs_sql import (
    LIFETIMES,
    SAME_CARD,
    SCORED,
    NOT_EVICTED,
    in_window,
    rule_value,
)

HINDSIGHT_SCORES = f"""{SCORED}
SELECT a.seq, count(*) FILTER (b.seq > a.seq) AS n_late, a.agg_value, a.is_alert AS alerted,
       {rule_value()} AS hindsight_value, {rule_value()} >= any_value(a.rule_amount) AS hindsight_alerted
FROM scored a JOIN ruled b ON {SAME_CARD} AND b.created_at BETWEEN a.created_at - a.duration AND a.created_at
WHERE b.seq <= a.seq OR b.created_at < a.created_at
GROUP BY ALL HAVING n_late > 0"""

SCORES_WITHOUT_ERASED_ENTRIES = f"""{SCORED},{LIFETIMES}
SELECT a.seq, count(*) FILTER (NOT {NOT_EVICTED}) AS n_erased, a.agg_value, a.is_alert AS alerted,
       {rule_value(only=NOT_EVICTED)} AS live_value,
       {rule_value(only=NOT_EVICTED)} >= any_value(a.rule_amount) AS live_alerted
FROM scored a JOIN lives b ON {in_window()} GROUP BY ALL HAVING n_erased > 0"""

ALERTS_CAUSED_BY_REDELIVERY = f"""{SCORED},
once AS (SELECT * FROM ruled WHERE seq IN (SELECT min(seq) FROM transactions GROUP BY id)),
again AS (SELECT a.seq, {rule_value()} AS deduplicated_value FROM once a JOIN once b ON {in_window()} GROUP BY ALL)
SELECT seq, id, user_id, card_type, agg_value, if(again.seq IS NULL, 'repeat', 'inflated') AS cause,
       deduplicated_value
FROM scored LEFT JOIN again USING (seq)
WHERE is_alert AND (again.seq IS NULL OR deduplicated_value < rule_amount)"""
