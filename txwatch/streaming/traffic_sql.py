"""DuckDB reference queries for the results that the jobs in `traffic` compute or estimate."""

from txwatch.plans.inputs_sql import FIRST_DELIVERIES, RULES, TRANSACTIONS

CURRENT_RULES = f"""WITH {RULES}
SELECT card_type, seq, type, amount, duration, count(*) OVER (PARTITION BY card_type) AS n_updates
FROM rules QUALIFY seq = max(seq) OVER (PARTITION BY card_type)"""

PAYMENTS = f"{FIRST_DELIVERIES} SELECT id, seq, user_id, receiver, amount, created_at, card_type FROM firsts"

HOURLY_VOLUME = f"""{TRANSACTIONS}
SELECT floor(created_at / 3600)::BIGINT * 3600 AS hour_start, card_type, count(*) AS n_transactions,
       sum(amount::DOUBLE) AS total_amount, max(amount::DOUBLE) AS max_amount,
       count(*) FILTER (arrival_second - created_at > 10) AS n_late, max(arrival_second - created_at) AS max_delay
FROM transactions GROUP BY ALL"""

EXACT_ACCOUNT_COUNTS = f"""{TRANSACTIONS}
SELECT 'payer' AS side, user_id AS account, count(*) AS n FROM transactions GROUP BY ALL
UNION ALL SELECT 'receiver', receiver, count(*) FROM transactions GROUP BY ALL"""

MATCHED_REVIEWS = f"""{TRANSACTIONS}
SELECT DISTINCT seq, review_id, id, user_id, card_type, is_fraud,
       (epoch_us(reviewed_at) - epoch_us(arrived_at)) // 1000000 AS wait_seconds
FROM transactions JOIN fraud_reviews ON transaction_id = id
WHERE is_fraud IS NOT NULL AND epoch_us(reviewed_at) - epoch_us(arrived_at) BETWEEN 0 AND 604800000000"""
