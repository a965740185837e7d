"""Readers for the input tables at `<data_dir>/<name>.parquet`, each a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txwatch.functions.validity import bad_fields, is_valid
from txwatch.schemas import RULE_SCHEMA, TABLE_SCHEMAS, TRANSACTION_SCHEMA

# By default, Spark skips a newly added file whose modification time is over a week old.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `path`, oldest first, including files added later."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a growing table. Each micro-batch reads the whole backlog so that jobs can sort all of it."""
    # The file stream source rejects a single file path, but accepts a glob that matches only that file.
    return stream_files(spark, f"{data_dir}/{name}[.]parquet", TABLE_SCHEMAS[name])


def filter_valid_transactions(transactions: DataFrame) -> DataFrame:
    """Return complete transactions with a finite amount, casting `created_at` to long for arithmetic."""
    return transactions.filter(is_valid(TRANSACTION_SCHEMA)).withColumn(
        "created_at", col("created_at").cast("long")
    )


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(is_valid(RULE_SCHEMA))


def find_invalid_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the rows that fail validation, unchanged, with their invalid field names in `bad_fields`."""
    return df.filter(~is_valid(schema)).withColumn("bad_fields", bad_fields(schema))
