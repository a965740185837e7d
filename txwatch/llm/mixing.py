"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are concatenated in a seeded order, once per epoch, and the resulting token stream is
split into fixed-size blocks. The blocks of the mix are allocated to sources by highest quotient, which gives
each output shard a whole number of blocks from each source. Quotas consume the stream in order, so the seed
determines which blocks are selected, and no document repeats until its entire source has been used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from txwatch.operators.lookup import join_lookup
from txwatch.workspace import materialize, materialize_with_metrics

# The block size is reduced until the smallest target spans this many blocks, to limit per-source rounding error.
MIN_BLOCKS_PER_SOURCE = 256

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


@dataclass(frozen=True)
class MixPlan:
    """The shard quotas and document positions computed by `mix_sources`."""

    block_tokens: int
    _quotas: DataFrame
    _placed: DataFrame

    def quotas(self) -> DataFrame:
        """Return the `n_blocks` that each `shard` reads from each `source` stream, starting at `first_block`."""
        return self._quotas.select("shard", "key.source", "first_block", "n_blocks")

    def documents(self) -> DataFrame:
        """Return every input row with its `size`, `source_size`, source `target` and sampled token count `taken`."""
        return _unpack_row_struct(
            self._placed, "size", "source_size", "target", "taken"
        )

    def pieces(self) -> DataFrame:
        """Return the mix as token spans: `n_tokens` starting at `first_token`, per input row, `shard` and `epoch`."""
        return _unpack_row_struct(
            self._pieces(), "shard", "epoch", "first_token", "n_tokens"
        )

    def whole_copies(self) -> DataFrame:
        """Round the mix to whole rows: one per `epoch` that samples the row's middle token, in that token's `shard`."""
        middle_offset = expr("size DIV 2") - col("first_token")
        return _unpack_row_struct(
            self._pieces().filter(
                (middle_offset >= 0) & (middle_offset < col("n_tokens"))
            ),
            "shard",
            "epoch",
        )

    def _pieces(self) -> DataFrame:
        """Range join documents to quotas on each source's token stream, using bins (strides) about one quota long."""
        epoch = col("epoch")
        size = col("size")
        stride = col("stride")

        def explode_strides(
            ranges: DataFrame, start_col: str, end_col: str
        ) -> DataFrame:
            strides = expr(
                f"sequence({start_col} DIV stride_tokens, ({end_col} - 1) DIV stride_tokens)"
            )
            return ranges.withColumn("stride", explode(strides))

        start = epoch * col("source_size") + col("position")
        document_ranges = (
            self._placed.filter("taken > 0")
            .withColumn("epoch", explode(expr("sequence(0, (taken - 1) DIV size)")))
            .withColumns(
                {
                    "start": start,
                    "stop": start + least(size, col("taken") - epoch * size),
                }
            )
        )
        quota_ranges = self._quotas.select(
            "key",
            "shard",
            "stride_tokens",
            (col("first_block") * self.block_tokens).alias("low"),
            ((col("first_block") + col("n_blocks")) * self.block_tokens).alias("high"),
        )
        overlap_start = greatest("start", "low")
        overlap_end = least("stop", "high")
        return (
            explode_strides(document_ranges, "start", "stop")
            .join(
                explode_strides(quota_ranges, "low", "high").drop("stride_tokens"),
                ["key", "stride"],
            )
            .filter(
                (overlap_start < overlap_end)
                & (overlap_start >= stride * col("stride_tokens"))
            )
            .withColumns(
                {
                    "first_token": overlap_start - col("start"),
                    "n_tokens": overlap_end - overlap_start,
                }
            )
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    block_tokens: int = 2048,
    shard_tokens: int = 1 << 22,
    seed: int = 0,
) -> MixPlan:
    """Sample `share` times the total token count, weighted by `source`, with at most `max_epochs` epochs per source.

    `weights` is either a mapping, which excludes unlisted sources, or a sequence cycled over the sources in code
    point order. A source's shortfall is redistributed to the others by weight. `size` is a row's token count,
    by default the word count of its `text`; it is evaluated twice. Blocks have at most `block_tokens` tokens, and
    a source's last block is truncated at the end of its last epoch. Only the small per-source summary table is
    processed in a single task.

    Null is a valid source and sorts last. A row of size 0, such as a null or empty text, is never sampled; a long
    row spans multiple blocks. Quotient ties go to the earlier source. Rows with a duplicate or null `doc_id` are
    treated as separate documents. Output columns replace input columns of the same name, and all others are
    preserved. Empty input produces an empty mix. The result is deterministic for a given input and `seed`.
    """
    keyed_docs = documents.select(
        struct(col("source").alias("source")).alias("key"),
        greatest(
            (word_count("text") if size is None else size).cast("long"), lit(0)
        ).alias("size"),
        xxhash64(lit(seed), "doc_id").alias("lot"),
        struct("*").alias("row"),
    )
    keyed_docs, buckets = _split_into_buckets(keyed_docs)
    sources = _compute_token_targets(
        buckets.groupBy("key").agg(F.sum("size").alias("source_size")),
        weights,
        share,
        max_epochs,
    )
    positive_target = when(col("target") > 0, col("target"))
    sources, metrics = materialize_with_metrics(
        sources,
        "sources",
        n=count("*"),
        total=F.sum(positive_target),
        least=F.min(positive_target),
    )

    total_tokens = metrics["total"] or 0.0
    block_tokens = max(
        1,
        min(
            block_tokens,
            shard_tokens,
            int((metrics["least"] or 0) / MIN_BLOCKS_PER_SOURCE),
        ),
    )
    quotas = _compute_shard_quotas(
        sources,
        metrics["n"],
        total_tokens,
        round(total_tokens / block_tokens),
        shard_tokens // block_tokens,
    )
    stride_tokens = greatest(
        ceil(col("target") * shard_tokens / (total_tokens or 1)), lit(block_tokens)
    )
    quotas = materialize(quotas.withColumn("stride_tokens", stride_tokens), "quotas")

    allocations = quotas.groupBy("key").agg(
        (F.sum("n_blocks") * block_tokens).alias("granted")
    )
    capped_tokens = least(
        coalesce("granted", lit(0)), floor(col("source_size") * max_epochs)
    )
    sources = sources.join(allocations, "key", "left").withColumns(
        {"granted": capped_tokens, "stride_tokens": stride_tokens}
    )
    buckets = materialize(join_lookup(buckets, sources, ["key"]), "granted-stretches")
    return MixPlan(block_tokens, quotas, _assign_positions(keyed_docs, buckets))


def apportion_sainte_lague(
    parties: DataFrame, n_parties: int, total_votes: float
) -> DataFrame:
    """Add the number of `seats` that each party wins with its `votes`, out of `house` seats in total.

    A party's `k`-th seat has the quotient `votes / (2k - 1)`, and ties go to the lower `rank`. The rounded exact
    shares sum to within half the number of parties of the house size. Rounding for a house that much smaller or
    larger thus gives lower and upper bounds on each party's seats, and only the few seats in between are ranked.
    """

    def round_share(total_seats: Column) -> Column:
        return floor(col("votes") / total_votes * greatest(total_seats, lit(0)) + 0.5)

    house_size = col("house")
    seat = col("seat")
    margin = n_parties / 2 + 1
    is_guaranteed = seat == round_share(house_size - margin)
    house_window = Window.partitionBy(house_size)
    quotient_window = house_window.orderBy(
        is_guaranteed, desc(col("votes") / (2 * seat - 1)), "rank"
    )
    is_awarded = row_number().over(quotient_window) <= house_size - F.sum(
        when(is_guaranteed, seat)
    ).over(house_window)
    return (
        parties.withColumn(
            "seat",
            explode(
                sequence(
                    round_share(house_size - margin), round_share(house_size + margin)
                )
            ),
        )
        .withColumn("seat", when(is_guaranteed | is_awarded, seat))
        .groupBy(*parties.columns)
        .agg(F.max(seat).alias("seats"))
    )


def _unpack_row_struct(df: DataFrame, *added_cols: str) -> DataFrame:
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *added_cols
    )


def _split_into_buckets(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash a source's n rows into sqrt(n) buckets, so that each running total covers only about sqrt(n) rows."""
    bucket_counts = documents.groupBy("key").agg(
        ceil(sqrt(count("*"))).alias("n_stretches")
    )
    bucketed = join_lookup(
        documents, materialize(bucket_counts, "source-counts"), ["key"]
    )
    bucketed = bucketed.withColumn("stretch", pmod("lot", "n_stretches")).drop(
        "n_stretches"
    )
    bucket_sizes = bucketed.groupBy("key", "stretch").agg(F.sum("size").alias("size"))
    bucket_offset = F.sum("size").over(
        Window.partitionBy("key").orderBy("stretch")
    ) - col("size")
    return bucketed, materialize(
        bucket_sizes.withColumn("before", bucket_offset), "stretches"
    )


def _source_weight(weights: Weights) -> Column:
    """Look up a source's weight by `key` or `rank`, returning null unless it is positive."""
    if isinstance(weights, Mapping):
        source = col("key.source")
        weight = coalesce(
            *(
                when(source.eqNullSafe(name), float(value))
                for name, value in weights.items()
            ),
            lit(0.0),
        )
    else:
        weight = lit([float(value) for value in weights])[col("rank") % len(weights)]
    return when(weight > 0, weight)


def _compute_token_targets(
    sources: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget by water-filling: each source gets `level * weight` tokens, up to its capacity.

    With sources sorted in order of exhaustion, the level is the maximum ratio of remaining budget to remaining weight.
    """
    ranked = sources.withColumn(
        "rank", row_number().over(Window.orderBy(asc_nulls_last("key.source"))) - 1
    )
    weight = col("weight")
    global_window = Window.partitionBy()
    capacity = when(
        weight.isNotNull(), col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    exhaustion_order = (capacity / weight, col("rank"))
    preceding_capacity = (
        F.sum(capacity).over(Window.orderBy(*exhaustion_order)) - capacity
    )
    remaining_weight = F.sum(weight).over(Window.orderBy(*map(desc, exhaustion_order)))
    return (
        ranked.withColumn("weight", _source_weight(weights))
        .withColumn(
            "rate",
            (
                F.sum("source_size").over(global_window) * float(share)
                - preceding_capacity
            )
            / remaining_weight,
        )
        .select(
            "key",
            "rank",
            "source_size",
            least(capacity, F.max("rate").over(global_window) * weight).alias("target"),
        )
    )


def _compute_shard_quotas(
    sources: DataFrame,
    n_sources: int,
    total_tokens: float,
    n_blocks: int,
    blocks_per_shard: int,
) -> DataFrame:
    """Compute per-shard quotas by apportioning the cumulative block count at the end of each shard.

    A source's allocation never decreases as the total grows (house monotonicity), so its quotas are the differences
    between consecutive allocations, and the mix stays proportional after any number of shards.
    """
    n_shards = max(1, -(-n_blocks // blocks_per_shard))
    shard = col("shard")
    source_shards = (
        sources.filter("target > 0")
        .select("key", "rank", col("target").alias("votes"))
        .withColumn("shard", explode(sequence(lit(0).cast("long"), lit(n_shards - 1))))
        .withColumn("house", least((shard + 1) * blocks_per_shard, lit(n_blocks)))
        .repartition("house")
    )
    bounds = apportion_sainte_lague(
        source_shards, n_sources, total_tokens or 1.0
    ).withColumn("shard", explode(array(shard, shard + 1)))
    first_block = when(shard > 0, F.min("seats")).otherwise(0)
    quotas = bounds.groupBy("key", col("votes").alias("target"), shard).agg(
        first_block.alias("first_block"),
        (F.max("seats") - first_block).alias("n_blocks"),
    )
    return quotas.filter("n_blocks > 0")


def _assign_positions(documents: DataFrame, buckets: DataFrame) -> DataFrame:
    """Add each row's `position` in its source's token stream, and its token count in allocated blocks as `taken`."""
    size = col("size")
    allocated_tokens = col("granted")
    source_size = col("source_size")
    bucket_window = (
        Window.partitionBy("key", "stretch")
        .orderBy("lot", size)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_epoch_tokens = greatest(
        least(allocated_tokens % source_size - col("position"), size), lit(0)
    )
    return (
        documents.join(buckets.drop("size"), ["key", "stretch"])
        .withColumn("position", col("before") + F.sum(size).over(bucket_window) - size)
        .withColumn(
            "taken",
            when(
                size > 0, expr("granted DIV source_size") * size + partial_epoch_tokens
            ).otherwise(0),
        )
    )
