"""DuckDB reference queries for the jobs in `rule_audit`."""

from txwatch.plans.inputs_sql import (
    RULED,
    RULES,
    SCORED,
    VERDICTS,
    in_window,
    rule_value,
)

RULE_VERSIONS = f"""WITH {RULES}
SELECT card_type, (row_number() OVER w)::INT AS version, seq AS from_seq, lead(seq) OVER w AS to_seq, type,
       if(type IN ('SUM', 'MAX'), type, 'AVG') AS effective_type, amount, duration,
       coalesce(type IS NOT DISTINCT FROM lag(type) OVER w AND amount = lag(amount) OVER w
                AND duration = lag(duration) OVER w, false) AS is_repeat,
       coalesce(duration > lag(duration) OVER w, false) AS duration_grew
FROM rules WINDOW w AS (PARTITION BY card_type ORDER BY seq)"""

UNCHECKED_TRAFFIC = f"""{RULED}
SELECT card_type, if(card_type IN (SELECT card_type FROM rules), 'before_first_rule', 'never_ruled') AS reason,
       count(*) AS n_unchecked, count(DISTINCT user_id) AS n_users, sum(amount::DOUBLE) AS total_amount,
       min(seq) AS first_seq, max(seq) AS last_seq, count(*) / any_value(n_all) AS unchecked_share
FROM (SELECT *, count(*) OVER (PARTITION BY card_type) AS n_all FROM transactions) ANTI JOIN ruled USING (seq)
GROUP BY card_type"""

RULE_CHANGE_IMPACT = f"""{SCORED},
changes AS (
    SELECT r.seq AS rule_seq, r.card_type, o.type AS old_type, o.amount::DOUBLE AS old_amount,
           o.duration AS old_duration
    FROM rules r ASOF JOIN rules o ON r.card_type = o.card_type AND r.seq > o.seq
),
compared AS (
    SELECT a.seq, a.rule_seq, a.is_alert, {rule_value("a.old_type")} >= any_value(a.old_amount) AS was_alert
    FROM (FROM scored JOIN changes USING (rule_seq, card_type)) a JOIN ruled b ON {in_window("a.old_duration")}
    GROUP BY ALL
)
SELECT rule_seq, card_type, count(seq) AS n_scored, count(*) FILTER (is_alert AND was_alert) AS n_both,
       count(*) FILTER (is_alert AND NOT was_alert) AS n_gained, count(*) FILTER (was_alert AND NOT is_alert) AS n_lost
FROM changes LEFT JOIN compared USING (rule_seq) GROUP BY ALL"""

RULE_PRECISION_RECALL = f"""{SCORED},{VERDICTS}
SELECT rule_seq, card_type,
       count(*) FILTER (is_alert AND is_fraud) AS n_caught, count(*) FILTER (is_alert AND NOT is_fraud) AS n_false,
       count(*) FILTER (NOT is_alert AND is_fraud) AS n_missed,
       count(*) FILTER (NOT is_alert AND NOT is_fraud) AS n_clear,
       n_caught / nullif(n_caught + n_false, 0) AS alert_precision,
       n_caught / nullif(n_caught + n_missed, 0) AS alert_recall
FROM scored JOIN verdicts USING (id) GROUP BY rule_seq, card_type"""

DETECTION_DELAY = f"""{SCORED},{VERDICTS},
frauds AS (SELECT * FROM scored JOIN verdicts USING (id) WHERE is_fraud),
spans AS (
    SELECT f.user_id, f.card_type, f.seq AS fraud_seq, a.seq AS alert_seq, a.created_at - f.created_at AS delay_seconds
    FROM (FROM frauds QUALIFY seq = min(seq) OVER (PARTITION BY user_id, card_type)) f
    ASOF LEFT JOIN (FROM scored WHERE is_alert) a
      ON f.user_id = a.user_id AND f.card_type = a.card_type AND f.seq <= a.seq
)
SELECT spans.*, sum(if(alert_seq IS NULL OR seq < alert_seq, amount::DOUBLE, 0)) AS lost_amount
FROM spans JOIN frauds USING (user_id, card_type) GROUP BY ALL"""
