"""Lookup table joins on keys that may be heavily skewed, such as the card type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from txwatch.settings import BROADCAST_BYTES
from txwatch.workspace import stored_bytes

SALT_BUCKETS = 64

# Assumed upper bound on the ratio of a table's uncompressed size to its compressed file size.
MAX_EXPANSION_FACTOR = 1000


def table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates table size as the total bytes of its rows in JSON."""
    return coalesce(F.sum(octet_length(to_json(struct(*df.columns)))), lit(0))


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its estimated size in bytes."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def measure(cls, df: DataFrame) -> Lookup:
        """Estimate a table's size, skipping the scan if its worst-case uncompressed size is small enough to broadcast."""
        worst_case = cls(df, stored_bytes(df) * MAX_EXPANSION_FACTOR)
        return (
            worst_case
            if worst_case.fits_broadcast
            else cls(df, df.agg(table_bytes(df)).first()[0])
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES.of(self.table.sparkSession)

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        condition: Column | None = None,
    ) -> DataFrame:
        """Use a broadcast join if the lookup table is small enough, otherwise a salted sort-merge join.

        Salting spreads each key's rows over `SALT_BUCKETS` buckets and replicates the key's lookup
        rows to each. `how` must be a join type that drops unmatched lookup rows.
        """
        lookup_df, keys = self.table, list(keys)
        if self.fits_broadcast:
            lookup_df = broadcast(lookup_df)
        else:
            df = df.withColumn("_salt", pmod(F.hash(*df.columns), lit(SALT_BUCKETS)))
            lookup_df = lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
            ).hint("merge")
            keys.append("_salt")
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        join_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
        if condition is not None:
            join_conditions.append(condition)
        return df.join(
            lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
        ).drop("_salt", *key_aliases.values())


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Estimate the size of `lookup_df`, which should be cheap to read twice, and join it to `df`."""
    return Lookup.measure(lookup_df).join_to(df, keys, how)
