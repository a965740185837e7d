"""DuckDB reference queries for the jobs in `reports`."""

from txwatch.plans.inputs_sql import SCORED, in_window

DAILY_ALERT_SUMMARY = f"""{SCORED}
SELECT created_day, card_type, count(*) AS n_scored, count(*) FILTER (is_alert) AS n_alerts,
       count(DISTINCT user_id) FILTER (is_alert) AS n_alerted_users,
       sum(if(is_alert, amount::DOUBLE, 0)) AS alerted_amount, n_alerts / n_scored AS alert_rate
FROM scored GROUP BY created_day, card_type"""

ALERT_EPISODES = f"""{SCORED},
paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_id, card_type ORDER BY created_at) AS pause
    FROM scored WHERE is_alert
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY user_id, card_type ORDER BY created_at) AS episode
    FROM paused
)
SELECT user_id, card_type, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n_alerts,
       min(seq) AS first_seq, sum(amount::DOUBLE) AS alerted_amount
FROM numbered GROUP BY user_id, card_type, episode"""

ALERT_EVIDENCE = f"""{SCORED}
SELECT a.seq AS alert_seq, (row_number() OVER (PARTITION BY a.seq ORDER BY b.amount DESC, b.seq))::INT AS evidence_rank,
       b.seq AS evidence_seq, b.receiver, b.amount, a.window_count
FROM scored a JOIN ruled b ON {in_window()} WHERE a.is_alert QUALIFY evidence_rank <= 3"""

TOP_ALERTED_USERS = f"""{SCORED}
SELECT card_type, (row_number() OVER (PARTITION BY card_type ORDER BY count(*) DESC, user_id))::INT AS user_rank,
       user_id, count(*) AS n_alerts, count(*) / sum(count(*)) OVER (PARTITION BY card_type) AS alert_share,
       count(DISTINCT created_day) AS n_days
FROM scored WHERE is_alert GROUP BY card_type, user_id QUALIFY user_rank <= 10"""

NEAR_LIMIT_USERS = f"""{SCORED}
SELECT user_id, card_type, count(*) FILTER (is_near) AS n_near, count(*) AS n_scored,
       count(*) FILTER (is_alert) AS n_alerts, max(agg_value / rule_amount) FILTER (is_near) AS closest_ratio
FROM (SELECT *, 0.75::DOUBLE * rule_amount <= agg_value AND agg_value < rule_amount AS is_near FROM scored)
GROUP BY ALL HAVING n_near >= 3"""

SAMPLING_STRATA = f"{SCORED} SELECT card_type, is_alert, list(seq) AS members FROM scored GROUP BY ALL"
