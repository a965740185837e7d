"""DuckDB reference queries for the jobs in `networks`."""

from txwatch.plans.inputs_sql import FIRST_DELIVERIES, SCORED, TRANSFERS, VERDICTS

ALERT_NETWORKS = f"""{SCORED.replace("WITH", "WITH RECURSIVE", 1)},
paid AS (
    SELECT user_id, receiver FROM scored
    WHERE is_alert AND user_id <> receiver AND receiver IN (SELECT user_id FROM transactions)
),
links(account, other) AS MATERIALIZED (SELECT user_id, receiver FROM paid UNION SELECT receiver, user_id FROM paid),
reached(account, origin) AS (
    SELECT account, account FROM links GROUP BY account HAVING account < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (account) WHERE other > origin
)
SELECT account, min(origin) AS network_id, count(*) OVER (PARTITION BY min(origin)) AS network_size
FROM reached GROUP BY account"""

_RISK_STEP = """
flows{next} AS MATERIALIZED (
    SELECT receiver AS account, sum(0.85 * risk * part) AS inflow
    FROM risks{step} JOIN parts ON account = user_id GROUP BY receiver
),
risks{next} AS MATERIALIZED (
    SELECT account, is_source,
           coalesce(inflow, 0) + risk * (SELECT 1 - coalesce(sum(inflow), 0) FROM flows{next}) AS risk
    FROM risks0 LEFT JOIN flows{next} USING (account)
)"""

PROPAGATED_RISK = f"""{FIRST_DELIVERIES},{VERDICTS},
payments AS (SELECT * FROM firsts LEFT JOIN verdicts USING (id) WHERE amount > 0 AND user_id <> receiver),
parts AS MATERIALIZED (
    SELECT user_id, receiver, sum(amount::DOUBLE) / sum(sum(amount::DOUBLE)) OVER (PARTITION BY user_id) AS part
    FROM payments GROUP BY user_id, receiver
),
accounts AS (
    SELECT account, account IN (SELECT receiver FROM payments WHERE is_fraud) AS is_source
    FROM (SELECT user_id AS account FROM payments UNION SELECT receiver FROM payments)
),
risks0 AS MATERIALIZED (
    SELECT *, if(is_source, 1 / count(*) FILTER (is_source) OVER (), 0) AS risk FROM accounts
),{",".join(_RISK_STEP.format(step=step, next=step + 1) for step in range(10))}
SELECT * FROM risks10"""

MONEY_TRAIL = f"""{TRANSFERS.replace("WITH", "WITH RECURSIVE", 1)},{VERDICTS},
trail AS (
    SELECT seq, user_id, receiver, amount, created_at, 0 AS hops, seq AS origin_seq
    FROM transfers JOIN verdicts USING (id) WHERE is_fraud
    UNION
    SELECT t.seq, t.user_id, t.receiver, t.amount, t.created_at, hops + 1, origin_seq
    FROM trail JOIN transfers t ON t.user_id = trail.receiver AND t.created_at - trail.created_at BETWEEN 1 AND 86400
    WHERE hops < 5
)
SELECT * EXCLUDE (created_at) FROM trail QUALIFY row_number() OVER (PARTITION BY seq ORDER BY hops, origin_seq) = 1"""
