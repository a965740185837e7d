"""DuckDB reference queries for the results that the `spending` jobs compute or estimate."""

from txwatch.plans.inputs_sql import TRANSACTIONS, in_window

_HORIZON = """
       count(*) FILTER ({within}) AS count_{name}, sum(b.amount::DOUBLE) FILTER ({within}) AS sum_{name},
       avg(b.amount::DOUBLE) FILTER ({within}) AS avg_{name},
       greatest(max(b.amount::DOUBLE) FILTER ({within}), 0) AS max_{name}"""
_HORIZONS = ",".join(
    _HORIZON.format(name=name, within=f"a.created_at - b.created_at <= {seconds}")
    for name, seconds in (("1h", 3600), ("1d", 86400), ("7d", 604800))
)

VELOCITY_FEATURES = f"""{TRANSACTIONS}
SELECT a.seq,{_HORIZONS}
FROM transactions a JOIN transactions b ON {in_window(604800)} GROUP BY a.seq"""

USER_PROFILES = f"""{TRANSACTIONS},
latest AS (SELECT * FROM transactions QUALIFY seq = max(seq) OVER (PARTITION BY id))
SELECT user_id, card_type, count(*) AS n_payments, sum(amount::DOUBLE) AS total_amount,
       median(amount::DOUBLE) AS median_amount, max(amount::DOUBLE) AS max_amount,
       count(DISTINCT receiver) AS n_receivers, first(receiver ORDER BY n_paid DESC, receiver) AS top_receiver,
       count(DISTINCT created_day) AS n_active_days, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, card_type, receiver) AS n_paid FROM latest) GROUP BY ALL"""

BASELINE_OUTLIERS = f"""{TRANSACTIONS}
SELECT seq, user_id, card_type, amount, count(*) OVER w AS n_before, avg(amount::DOUBLE) OVER w AS baseline_mean,
       stddev_samp(amount::DOUBLE) OVER w AS baseline_stddev,
       (amount::DOUBLE - baseline_mean) / baseline_stddev AS z_score
FROM transactions
WINDOW w AS (PARTITION BY user_id, card_type ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY n_before >= 10 AND min(amount) OVER w < max(amount) OVER w AND z_score > 4"""

AMOUNT_DRIFT = f"""{TRANSACTIONS},
binned AS (
    SELECT card_type, date_trunc('week', created_day)::DATE AS week_start, amount,
           unnest(['-inf'::DOUBLE, 0, 10, 25, 50, 100, 250, 1000]) AS low,
           unnest([0, 10, 25, 50, 100, 250, 1000, 'inf'::DOUBLE]) AS high
    FROM transactions
),
shares AS (
    SELECT card_type, week_start, low, count(*) AS n,
           (count(*) FILTER (amount >= low AND amount < high) + 1) / (count(*) + 8) AS part
    FROM binned GROUP BY ALL
)
SELECT p.card_type, p.week_start, p.n AS n_transactions, sum((p.part - q.part) * ln(p.part / q.part)) AS stability_index
FROM shares p LEFT JOIN shares q ON p.card_type = q.card_type AND p.low = q.low AND q.week_start = p.week_start - 7
GROUP BY ALL"""

EXACT_ACTIVE_USERS = f"""{TRANSACTIONS}
SELECT a.card_type, a.created_day, count(*) FILTER (b.created_day = a.created_day) AS n_transactions,
       count(DISTINCT b.user_id) FILTER (b.created_day = a.created_day) AS users_1d,
       count(DISTINCT b.user_id) AS users_7d
FROM (SELECT DISTINCT card_type, created_day FROM transactions) a
JOIN transactions b ON a.card_type = b.card_type AND b.created_day BETWEEN a.created_day - 6 AND a.created_day
GROUP BY ALL"""

SORTED_AMOUNTS = f"{TRANSACTIONS} SELECT card_type, list(amount ORDER BY amount) FROM transactions GROUP BY ALL"
