"""Jobs that replay stored transactions against the rules, without evicting history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit

from txwatch.functions.aggregates import Aggregate, median_amount, payment_count
from txwatch.functions.alerts import (
    ALERT_COLUMNS,
    alert_message,
    reaches_limit,
    rule_value,
    window_mean,
    window_peak,
)
from txwatch.functions.clock import (
    DAY,
    created_date,
    epoch_seconds,
    current_epoch_seconds,
)
from txwatch.operators.lookup import join_lookup
from txwatch.operators.rules import (
    join_effective_rules,
    get_latest_rules,
    select_rule_terms,
)
from txwatch.operators.runs import find_skew_splits
from txwatch.operators.scoring import (
    SCORING_COLUMNS,
    evaluate_rules,
    rule_window,
    score,
    score_custom,
)
from txwatch.operators.windows import add_multi_window_totals
from txwatch.plans.inputs import Inputs
from txwatch.schemas import ALERT_SCHEMA, CARD_KEYS, RULE_SCHEMA, TRANSACTION_SCHEMA
from txwatch.sources.codecs import AVRO, JSON, Codec
from txwatch.sources.tables import find_invalid_rows
from txwatch.workspace import (
    Folder,
    run_concurrently,
    resolve_output_folder,
    write_table,
)


def fraud_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every transaction against the rule in effect when it arrived, and write the alerts.

    A transaction raises an alert when the rule's aggregate of amounts for that user and card type
    reaches the limit. The window covers the rule's duration and only rows that had already arrived.
    Writes `alerts`, and the invalid input rows to `quarantine`; a rerun overwrites both.
    """
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    alerts = inputs.alerts("id").select(
        "seq",
        "id",
        *CARD_KEYS,
        "created_at",
        "window_type",
        "agg_value",
        "rule_amount",
        alert_message().alias("message"),
        current_epoch_seconds().alias("alerted_at"),
    )
    written_alerts, *_ = run_concurrently(
        spark,
        lambda: write_table(alerts, f"{output_path}/alerts"),
        lambda: write_table(
            find_invalid_rows(inputs.deliveries, TRANSACTION_SCHEMA),
            f"{output_path}/quarantine/transactions",
        ),
        lambda: write_table(
            find_invalid_rows(inputs.table("rule_updates"), RULE_SCHEMA),
            f"{output_path}/quarantine/rules",
        ),
    )
    return written_alerts


def score_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the `audit` trail: each valid transaction's rule, window aggregates and alert decision.

    Transactions with no matching rule are included with nulls and do not raise alerts.
    """
    inputs = Inputs(spark, data_dir)
    joined_df = join_effective_rules(
        inputs.transactions, select_rule_terms(inputs.rules), keep_unruled=True
    )
    has_rule = col("rule_seq").isNotNull()
    scored_df = score(
        joined_df.filter(has_rule).select(*SCORING_COLUMNS, "rule_seq"),
        inputs.card_cuts,
    ).select(
        "seq",
        "rule_seq",
        "window_count",
        "window_sum",
        window_mean().alias("window_avg"),
        window_peak().alias("window_max"),
        "agg_value",
        "rule_amount",
        "is_alert",
    )
    unmatched_df = joined_df.filter(~has_rule).select(
        "seq", lit(False).alias("is_alert")
    )
    audit_df = scored_df.unionByName(unmatched_df, allowMissingColumns=True)
    return write_table(audit_df, f"{resolve_output_folder(spark, output_dir)}/audit")


def fraud_alerts_current_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that the full transaction history would have raised under the latest rules."""
    inputs = Inputs(spark, data_dir)
    joined_df = join_lookup(
        inputs.transactions,
        select_rule_terms(get_latest_rules(inputs.rules)).drop("seq"),
        ["card_type"],
    )
    return (
        score(joined_df.select(*SCORING_COLUMNS), inputs.card_cuts)
        .filter("is_alert")
        .select(*ALERT_COLUMNS)
    )


def custom_aggregate_alerts(
    spark: SparkSession,
    data_dir: str,
    aggregates: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Return alerts, allowing rules to also reference custom `aggregates` (MEDIAN and COUNT by default)."""
    if aggregates is None:
        aggregates = {"MEDIAN": median_amount(), "COUNT": payment_count()}
    inputs = Inputs(spark, data_dir)
    return (
        score_custom(inputs.ruled(), inputs.rules, aggregates)
        .filter("is_alert")
        .select(*ALERT_COLUMNS)
    )


def cross_card_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that stay under their limit only because the user spreads payments across card types."""
    inputs = Inputs(spark, data_dir)
    user_window = rule_window("user", ["user_id"])
    return (
        evaluate_rules(
            add_multi_window_totals(
                inputs.ruled(),
                find_skew_splits(inputs.deliveries, ["user_id"]),
                rule_window(),
                user_window,
            )
        )
        .withColumns(
            {
                "user_value": rule_value("user"),
                "n_other": col("user_count") - col("window_count"),
            }
        )
        .filter(
            ~col("is_alert") & (col("n_other") > 0) & reaches_limit(col("user_value"))
        )
        .select("seq", *CARD_KEYS, "agg_value", "user_value", "rule_amount", "n_other")
    )


def backfill_alert_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2025, 3, 24),
    last_day: date = date(2025, 3, 30),
) -> DataFrame:
    """Backfill a date range in the `alerts_by_day` table, leaving other partitions untouched.

    Only transactions created in the range, or within a lookback of their card type's longest rule
    duration, are shuffled. Partitions in the range that no longer have alerts are emptied.
    """
    inputs = Inputs(spark, data_dir)
    table_dir = Folder(
        spark, f"{resolve_output_folder(spark, output_dir)}/alerts_by_day"
    ).create()
    start = epoch_seconds(first_day)
    end = epoch_seconds(last_day) + DAY
    created_at = col("created_at")

    lookback_df = inputs.rules.groupBy("card_type").agg(
        (start - F.max("duration").cast("long")).alias("needed_from")
    )
    lookback_start = lookback_df.agg(
        coalesce(F.min("needed_from"), lit(start))
    ).first()[0]
    in_range_df = inputs.ruled().filter(
        (created_at >= lookback_start) & (created_at < end)
    )
    required_df = join_lookup(in_range_df, lookback_df, ["card_type"]).filter(
        created_at >= col("needed_from")
    )
    scored_df = score(required_df.select(*SCORING_COLUMNS), inputs.card_cuts)
    alerts = scored_df.filter(col("is_alert") & (created_at >= start))
    alerts = alerts.select(*ALERT_COLUMNS, created_date().alias("alert_day"))

    observation = Observation()
    writer = alerts.observe(
        observation, collect_set("alert_day").alias("days")
    ).write.partitionBy("alert_day")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table_dir.path
    )
    backfill_days = {
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    }
    for day in backfill_days - set(observation.get["days"]):
        if (stale_partition := table_dir / f"alert_day={day}").exists():
            write_table(
                alerts.drop("alert_day").filter(lit(False)), stale_partition.path
            )
    return (
        spark.read.schema(alerts.schema)
        .parquet(table_dir.path)
        .filter(col("alert_day").between(first_day, last_day))
    )


def export_alerts_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export replayed alerts to `alerts_json`, one five-field message per line, and read them back."""
    return _export_alerts(
        Inputs(spark, data_dir),
        JSON,
        f"{resolve_output_folder(spark, output_dir)}/alerts_json",
    )


def export_alerts_avro(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export replayed alerts to `alerts_avro` as five-field Avro records, and read them back."""
    return _export_alerts(
        Inputs(spark, data_dir),
        AVRO,
        f"{resolve_output_folder(spark, output_dir)}/alerts_avro",
    )


def _export_alerts(inputs: Inputs, codec: Codec, path: str) -> DataFrame:
    """Write alerts and read them back. `alerted_at` is the transaction's event time, so reruns are deterministic."""
    alerts = inputs.alerts().withColumns(
        {"message": alert_message(), "alerted_at": col("created_at")}
    )
    codec.write_files(alerts, ALERT_SCHEMA, "Alert", path)
    return codec.read_files(inputs.spark, ALERT_SCHEMA, "Alert", path)
