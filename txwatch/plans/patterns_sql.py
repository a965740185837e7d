"""DuckDB reference queries for the jobs in `patterns`."""

from txwatch.plans.inputs_sql import (
    FIRST_DELIVERIES,
    TRANSACTIONS,
    TRANSFERS,
    in_window,
)

RECEIVER_FAN_IN = f"""{TRANSACTIONS}
SELECT a.seq, a.receiver, count(DISTINCT b.user_id) AS n_payers, count(*) AS n_payments,
       sum(b.amount::DOUBLE) AS window_sum
FROM transactions a JOIN transactions b ON {in_window(3600, "b.receiver = a.receiver")}
GROUP BY ALL HAVING n_payers >= 3"""

CARD_TESTING_SEQUENCES = f"""{FIRST_DELIVERIES}
SELECT a.seq, a.user_id, a.card_type, a.amount, count(*) AS n_probes,
       count(DISTINCT b.receiver) AS n_probe_receivers, min(b.created_at) AS first_probe_at
FROM firsts a JOIN firsts b ON {in_window(600)}
WHERE a.amount >= 100 AND b.amount BETWEEN 0 AND 2 GROUP BY ALL HAVING n_probes >= 3"""

PASS_THROUGH_PAYMENTS = f"""{TRANSFERS}
SELECT a.seq, a.user_id AS account, a.receiver, b.seq AS source_seq, b.user_id AS source_user,
       a.created_at - b.created_at AS held_seconds, a.amount::DOUBLE / b.amount::DOUBLE AS passed_share
FROM transfers a JOIN transfers b ON b.receiver = a.user_id AND b.created_at < a.created_at
QUALIFY row_number() OVER (PARTITION BY a.seq ORDER BY b.created_at DESC, b.seq DESC) = 1
    AND held_seconds <= 86400 AND a.amount::DOUBLE BETWEEN 0.75 * b.amount::DOUBLE AND b.amount::DOUBLE"""

ROUND_TRIP_PAYMENTS = f"""{TRANSFERS}
SELECT a.user_id AS account_a, b.user_id AS account_b, c.user_id AS account_c, count(DISTINCT a.seq) AS n_starts,
       min(a.created_at) AS first_started_at, min(c.created_at - a.created_at) AS shortest_seconds
FROM transfers a
JOIN transfers b ON b.user_id = a.receiver AND b.created_at > a.created_at
JOIN transfers c ON c.user_id = b.receiver AND c.receiver = a.user_id AND c.created_at > b.created_at
WHERE c.created_at <= a.created_at + 86400 GROUP BY ALL"""
