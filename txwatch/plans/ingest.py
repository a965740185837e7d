"""Ingest raw feeds into typed tables. Rejected records are quarantined with a reason, never dropped."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    find_in_set,
    greatest,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from txwatch.functions.validity import bad_fields, is_valid
from txwatch.schemas import MESSAGE_SCHEMA, RULE_SCHEMA, TRANSACTION_SCHEMA
from txwatch.sources import json_text
from txwatch.sources.codecs import AVRO, BAD_VALUE, JSON, OK, rewrite_payloads
from txwatch.sources.outputs import BatchLog, KeyedTable, latest_by, write_routed
from txwatch.sources.tables import find_invalid_rows, read_table
from txwatch.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    stored_bytes,
    write_table,
)

# The ledger's source feeds in priority order. When two deliveries have the same `seq`, the feed listed first wins.
FEEDS = ("card_transactions", "transaction_avro", "transaction_json")
DELIVERY_COLUMNS = (
    "user_id",
    "receiver",
    "amount",
    "created_at",
    "card_type",
    "seq",
    "feed",
)
LEDGER_SCHEMA = (
    "id BIGINT, user_id BIGINT, receiver BIGINT, amount FLOAT, created_at BIGINT, card_type STRING, "
    f"seq BIGINT, feed STRING, {', '.join(f'n_{feed} BIGINT' for feed in FEEDS)}"
)


class InvalidTransactionsError(ValueError):
    """Raised when the input contains invalid rows and `fail_on_invalid` is set."""


def ingest_transactions_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode JSON transaction messages into a typed table and a quarantine table; return one row per message."""
    decoded_df = JSON.decode_transactions(
        read_table(spark, data_dir, "transaction_json")
    )
    return _ingest(
        decoded_df,
        TRANSACTION_SCHEMA.names,
        f"{resolve_output_folder(spark, output_dir)}/transaction_json",
    )


def ingest_transactions_avro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode Avro transaction messages into a typed table and a quarantine table; return one row per message."""
    decoded_df = AVRO.decode_transactions(
        read_table(spark, data_dir, "transaction_avro")
    )
    return _ingest(
        decoded_df,
        TRANSACTION_SCHEMA.names,
        f"{resolve_output_folder(spark, output_dir)}/transaction_avro",
    )


def ingest_rules_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode JSON rule messages into a typed rule log and a quarantine table; return one row per message."""
    decoded_df = JSON.decode_rules(read_table(spark, data_dir, "rule_json"))
    return _ingest(
        decoded_df,
        RULE_SCHEMA.names,
        f"{resolve_output_folder(spark, output_dir)}/rule_json",
    )


def ingest_rules_avro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode Avro rule messages of both writer schema versions into one rule log and a quarantine table."""
    decoded_df = AVRO.decode_rules(read_table(spark, data_dir, "rule_avro"))
    return _ingest(
        decoded_df,
        RULE_SCHEMA.names,
        f"{resolve_output_folder(spark, output_dir)}/rule_avro",
    )


def _route_by_status() -> Column:
    return when(col("status") == OK, "accepted").otherwise("quarantine")


def _ingest(decoded_df: DataFrame, fields: list[str], path: str) -> DataFrame:
    """Write the accepted and quarantine tables in one pass, and read back each message's status and fields."""
    envelope_cols = [
        name for name in decoded_df.columns if name not in (*fields, "payload")
    ]
    accepted_df, quarantine_df = write_routed(
        decoded_df.withColumn("payload", when(col("status") != OK, col("payload"))),
        path,
        _route_by_status(),
        {
            "accepted": [*envelope_cols, *fields],
            "quarantine": [*envelope_cols, "payload"],
        },
    )
    return accepted_df.unionByName(quarantine_df, allowMissingColumns=True).select(
        "seq", "status", *fields
    )


def validate_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fail_on_invalid: bool = False,
) -> DataFrame:
    """Split typed transactions into `clean` and `quarantine`, and return each rejected row's invalid fields.

    With `fail_on_invalid`, any rejected row raises an error before the clean table is written.
    """
    output_path = resolve_output_folder(spark, output_dir)
    transactions = read_table(spark, data_dir, "card_transactions")
    quarantine_df = write_table(
        find_invalid_rows(transactions, TRANSACTION_SCHEMA),
        f"{output_path}/quarantine/transactions",
    )
    if fail_on_invalid and (n_invalid := quarantine_df.count()):
        raise InvalidTransactionsError(
            f"{n_invalid} invalid transactions; see {output_path}/quarantine/transactions"
        )
    write_table(
        transactions.filter(is_valid(TRANSACTION_SCHEMA)), f"{output_path}/clean"
    )
    return quarantine_df.select("seq", "id", "bad_fields")


def transcode_json_to_avro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the JSON transaction feed to Avro messages, preserving each message's arrival sequence number."""
    messages = read_table(spark, data_dir, "transaction_json")
    transcoded_df = JSON.decode_transactions(messages).withColumns(
        {
            "json_bytes": octet_length("payload"),
            "payload": when(
                col("status") == OK, AVRO.encode(TRANSACTION_SCHEMA)
            ).otherwise(col("payload")),
        }
    )
    accepted_df, _ = write_routed(
        transcoded_df.drop(*TRANSACTION_SCHEMA.names),
        f"{resolve_output_folder(spark, output_dir)}/transcoded",
        _route_by_status(),
        {
            "accepted": [*messages.columns, "json_bytes"],
            "quarantine": [*messages.columns, "status"],
        },
    )
    return accepted_df.select(
        "seq", "payload", "json_bytes", octet_length("payload").alias("avro_bytes")
    )


def recover_rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair JSON transactions rejected only for formatting errors; return one row per rejected message.

    Messages that become valid are appended to `recovered` with their original `seq`; the append is
    idempotent across reruns. The rest stay in `quarantine` with their original payload.
    """
    messages = read_table(spark, data_dir, "transaction_json")
    output_path = resolve_output_folder(spark, output_dir)
    rejected_df = JSON.decode_transactions(messages).filter(col("status") != OK)
    rejected_df = materialize(
        rejected_df.select(
            *messages.columns, struct("status", "payload").alias("sent")
        ),
        "rejected",
    )

    numeric_fields = [
        field.name
        for field in TRANSACTION_SCHEMA
        if isinstance(field.dataType, NumericType)
    ]
    repair = partial(
        json_text.repaired,
        names=TRANSACTION_SCHEMA.names,
        numeric=numeric_fields,
        time="created_at",
    )
    repaired_df = rejected_df.withColumn(
        "payload", rewrite_payloads(col("payload"), repair)
    )
    decoded_df = materialize(JSON.decode_transactions(repaired_df), "repaired")
    is_recovered = col("status") == OK

    recovered_log = BatchLog(spark, f"{output_path}/recovered", MESSAGE_SCHEMA)
    recovered_log.append(
        decoded_df.filter(is_recovered).join(recovered_log.read(), "seq", "left_anti"),
        len(recovered_log.batches()),
    )
    write_table(
        decoded_df.filter(~is_recovered).select(
            *messages.drop("payload").columns, "sent.*"
        ),
        f"{output_path}/quarantine",
    )
    status = when(is_recovered, "recovered").otherwise("unrecoverable")
    return decoded_df.select("seq", status.alias("status"), *TRANSACTION_SCHEMA.names)


def merge_transaction_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: tuple[str, ...] = FEEDS,
) -> DataFrame:
    """Upsert the typed, Avro and JSON feeds into one `ledger` that holds each payment's latest delivery.

    The ledger counts deliveries per feed and keeps the greater count on a merge, so merges are
    idempotent and order-independent. Each merge publishes a full new version of the ledger, so
    smaller feeds are merged first and the largest feed is shuffled and rewritten only once.
    """
    output_path = resolve_output_folder(spark, output_dir)
    ledger = KeyedTable(
        spark, f"{output_path}/ledger", LEDGER_SCHEMA, _merge_deliveries
    )

    def ingest_feed(feed: str) -> DataFrame:
        validated_df = _validate_feed(read_table(spark, data_dir, feed), feed)
        columns_by_table = {
            "accepted": ["seq", *TRANSACTION_SCHEMA.names],
            "quarantine": validated_df.columns,
        }
        accepted_df, _ = write_routed(
            validated_df, f"{output_path}/{feed}", _route_by_status(), columns_by_table
        )
        return accepted_df.withColumns(
            {"feed": lit(feed), **{f"n_{name}": lit(None) for name in FEEDS}}
        )

    accepted_dfs = run_concurrently(
        spark, *(partial(ingest_feed, feed) for feed in dict.fromkeys(feeds))
    )
    for deliveries in sorted(accepted_dfs, key=stored_bytes):
        ledger.upsert(deliveries)
    n_deliveries = sum(col(f"n_{feed}") for feed in FEEDS)
    return ledger.read().select(
        "id", *DELIVERY_COLUMNS, n_deliveries.alias("n_deliveries")
    )


def _validate_feed(rows: DataFrame, feed: str) -> DataFrame:
    if feed == "card_transactions":
        return rows.withColumns(
            {
                "status": when(is_valid(TRANSACTION_SCHEMA), OK).otherwise(BAD_VALUE),
                "bad_fields": bad_fields(TRANSACTION_SCHEMA),
                "created_at": col("created_at").cast("long"),
            }
        )
    decoded_df = {"transaction_avro": AVRO, "transaction_json": JSON}[
        feed
    ].decode_transactions(rows)
    return decoded_df.withColumn("payload", when(col("status") != OK, col("payload")))


def _merge_deliveries(rows: DataFrame) -> DataFrame:
    """Merge existing ledger rows and new deliveries by `id` in one shuffle. New deliveries have null counts."""

    def count_deliveries(feed: str) -> Column:
        name = f"n_{feed}"
        return greatest(
            F.max(name), count_if(col(name).isNull() & (col("feed") == feed))
        ).alias(name)

    precedence = struct("seq", -find_in_set("feed", lit(",".join(FEEDS))))
    merged_df = rows.groupBy("id").agg(
        latest_by(precedence, *DELIVERY_COLUMNS), *map(count_deliveries, FEEDS)
    )
    return merged_df.select("id", "latest.*", *(f"n_{feed}" for feed in FEEDS))
