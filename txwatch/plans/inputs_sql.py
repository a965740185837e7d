"""Shared parts of the DuckDB statements that the tests compare the jobs with.

They spell windows out as self-joins, so they share no method with the jobs and suit small data only.
"""

TRANSACTIONS = """
WITH transactions AS (
    SELECT * REPLACE (created_at::BIGINT AS created_at),
           DATE '1970-01-01' + floor(created_at / 86400)::INT AS created_day,
           epoch_us(arrived_at) // 1000000 AS arrival_second
    FROM card_transactions
    WHERE id IS NOT NULL AND user_id IS NOT NULL AND receiver IS NOT NULL AND isfinite(amount)
      AND created_at IS NOT NULL AND card_type IS NOT NULL
)"""

RULES = """
rules AS (SELECT * FROM rule_updates WHERE isfinite(amount) AND duration >= 0 AND card_type IS NOT NULL)"""

CANDIDATES = """
candidates AS (SELECT * FROM candidate_rules WHERE isfinite(amount) AND duration >= 0 AND card_type IS NOT NULL)"""

VERDICTS = """
verdicts AS (
    SELECT transaction_id AS id, arg_max(is_fraud, review_id) AS is_fraud
    FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY transaction_id
)"""

FIRST_DELIVERIES = f"""{TRANSACTIONS},
firsts AS (SELECT * FROM transactions QUALIFY seq = min(seq) OVER (PARTITION BY id))"""

TRANSFERS = f"""{FIRST_DELIVERIES},
transfers AS (SELECT * FROM firsts WHERE amount >= 100 AND user_id <> receiver)"""

SAME_CARD = "b.user_id = a.user_id AND b.card_type = a.card_type"


def in_window(duration: object = "a.duration", same: str = SAME_CARD) -> str:
    """Row `b` is in the window of row `a`."""
    return f"{same} AND b.seq <= a.seq AND b.created_at BETWEEN a.created_at - {duration} AND a.created_at"


def rule_value(rule_type: str = "a.window_type", only: str = "true") -> str:
    """The aggregate that a rule names, over the rows `b` for which `only` holds."""
    amounts = f"(b.amount::DOUBLE) FILTER ({only})"
    return (
        f"CASE any_value({rule_type}) WHEN 'SUM' THEN sum{amounts} "
        f"WHEN 'MAX' THEN greatest(max{amounts}, 0) ELSE avg{amounts} END"
    )


def ruled(transactions: str = "transactions", rules: str = "rules") -> str:
    return f"""
ruled AS (
    SELECT t.*, r.seq AS rule_seq, r.type AS window_type, r.amount::DOUBLE AS rule_amount, r.duration
    FROM {transactions} t ASOF JOIN {rules} r ON t.card_type = r.card_type AND t.seq >= r.seq
)"""


def scored(history: str = "ruled", held: str = "true") -> str:
    return f"""
scored AS (
    SELECT a.*, count(*) AS window_count, {rule_value()} AS agg_value,
           {rule_value()} >= any_value(a.rule_amount) AS is_alert
    FROM ruled a JOIN {history} b ON {in_window()} AND {held}
    GROUP BY ALL
)"""


RULED = f"{TRANSACTIONS},{RULES},{ruled()}"
SCORED = f"{RULED},{scored()}"

# Each ruled transaction with the `seq` of the one that erases it, if any does.
LIFETIMES = f"""
lives AS (
    SELECT b.*, min(a.seq) AS erased_by
    FROM ruled b LEFT JOIN ruled a ON {SAME_CARD} AND a.seq > b.seq AND b.created_at < a.created_at - a.duration
    GROUP BY ALL
)"""
NOT_EVICTED = "(b.erased_by IS NULL OR a.seq < b.erased_by)"
LIVE_SCORED = f"{RULED},{LIFETIMES},{scored('lives', NOT_EVICTED)}"

SELECT_ALERTS = "\nSELECT seq, user_id, card_type, window_type, agg_value, rule_amount FROM scored WHERE is_alert"
