"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txwatch.llm.tables import TABLE_SCHEMAS

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "  spaces   before, between\n\n and after  ",
    "no\u00a0break\u2003here \x1c \x00 İstanbul ÉCOLE 日本語 😀😀",
    "12345 !!!",
    "a" * 70_000,
    "a long text with ever new words "
    + " ".join(f"w{index}" for index in range(70_000)),
)


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls. `schema` is a DDL string or a stored table's name."""
    spark_schema = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(n_partitions)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "documents")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, names that operators use internally, and a dotted name."""
    default_names = (
        "row",
        "key",
        "id",
        "cell",
        "tile",
        "lot",
        "shard",
        "n",
        "place",
        "a.b",
    )
    return df.withColumns({name: lit("extra") for name in (*default_names, *names)})


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ta ne ri so lu ka mi do ve pa"
) -> str:
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return (
        "".join(
            word + rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 1, 1])[0]
            for word in words
        ).strip()
        + "."
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def has_python_operator(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return any(node in plan for node in ("Python", "InPandas", "InArrow"))
