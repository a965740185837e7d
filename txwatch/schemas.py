"""Schemas for wire messages and stored input tables."""

from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Transaction history is scored per user and card type.
CARD_KEYS = ("user_id", "card_type")

# The transaction columns required by window aggregations over a card's amounts.
WINDOW_INPUT_COLUMNS = ("seq", *CARD_KEYS, "created_at", "amount")

# Message schemas, with fields in wire order. Times and durations are in seconds; amounts are 32-bit floats.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("id", IntegerType(), nullable=False),
        StructField("user_id", IntegerType(), nullable=False),
        StructField("receiver", IntegerType(), nullable=False),
        StructField("amount", FloatType(), nullable=False),
        StructField("created_at", IntegerType(), nullable=False),
        StructField("card_type", StringType(), nullable=False),
    ]
)
RULE_SCHEMA = StructType(
    [
        StructField("type", StringType(), nullable=True),
        StructField("amount", FloatType(), nullable=False),
        StructField("duration", IntegerType(), nullable=False, metadata={"minimum": 0}),
        StructField("card_type", StringType(), nullable=False),
    ]
)
ALERT_SCHEMA = StructType(
    [
        StructField("user_id", LongType(), nullable=False),
        StructField("card_type", StringType(), nullable=False),
        StructField("window_type", StringType(), nullable=True),
        StructField("message", StringType(), nullable=False),
        StructField("alerted_at", LongType(), nullable=False),
    ]
)

# `seq` is the arrival order. It is unique within a table and comparable across tables; a rule
# comes before a transaction with the same `seq`.
MESSAGE_SCHEMA = "seq BIGINT, partition_id BIGINT, msg_offset BIGINT, arrived_at TIMESTAMP, payload BINARY"
TABLE_SCHEMAS = {
    "card_transactions": (
        "seq BIGINT, id BIGINT, user_id BIGINT, receiver BIGINT, amount FLOAT, created_at INT, "
        "card_type STRING, arrived_at TIMESTAMP"
    ),
    "rule_updates": "seq BIGINT, type STRING, amount FLOAT, duration INT, card_type STRING, arrived_at TIMESTAMP",
    "transaction_json": MESSAGE_SCHEMA,
    "transaction_avro": MESSAGE_SCHEMA,
    "rule_json": MESSAGE_SCHEMA,
    "rule_avro": f"{MESSAGE_SCHEMA}, writer_version INT",
    "candidate_rules": "candidate_id BIGINT, type STRING, amount FLOAT, duration INT, card_type STRING",
    "fraud_reviews": "review_id BIGINT, transaction_id BIGINT, is_fraud BOOLEAN, reviewed_at TIMESTAMP",
    "offset_commits": (
        "commit_id BIGINT, consumer_group STRING, partition_id BIGINT, next_offset BIGINT, committed_at TIMESTAMP"
    ),
}
