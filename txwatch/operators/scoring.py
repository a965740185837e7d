"""Score transactions that have already been joined to their rule."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from txwatch.functions.aggregates import Aggregate
from txwatch.functions.alerts import reaches_limit, rule_value
from txwatch.functions.measures import amount_measures, max_of
from txwatch.operators.lookup import Lookup
from txwatch.operators.running import running_totals
from txwatch.operators.runs import SkewSplits
from txwatch.operators.window_ranks import nth_in_window
from txwatch.operators.window_tasks import FUNCTION_VALUE
from txwatch.operators.windows import (
    WindowFunctions,
    WindowSpec,
    trailing_span,
    add_window_totals,
)
from txwatch.schemas import CARD_KEYS, WINDOW_INPUT_COLUMNS
from txwatch.workspace import materialize

# Transaction and rule columns required for scoring.
SCORING_COLUMNS = (*WINDOW_INPUT_COLUMNS, "window_type", "rule_amount", "duration")


def rule_window(
    span_name: str = "window", keys: Sequence[str] = CARD_KEYS, erasing: bool = False
) -> WindowSpec:
    """Build the window spec for count, sum and maximum over the rule's duration.

    A replay keeps all history. The live job sets `erasing`: each transaction permanently evicts rows
    older than its own window, so neither a late row nor a longer duration can recover them.
    """
    start, end = trailing_span(col("duration"))
    return WindowSpec(
        keys,
        {span_name: (start, end)},
        amount_measures(),
        erase_before=start if erasing else None,
    )


def evaluate_rules(totals_df: DataFrame) -> DataFrame:
    """Add `agg_value` and `is_alert` to rows that have the `rule_window` totals."""
    return totals_df.withColumn("agg_value", rule_value()).withColumn(
        "is_alert", reaches_limit(col("agg_value"))
    )


def score(enriched_df: DataFrame, splits: SkewSplits | None = None) -> DataFrame:
    """Score transactions against the full history, without eviction."""
    return evaluate_rules(add_window_totals(enriched_df, rule_window(), splits))


def custom_window(
    custom_aggs: Mapping[str, Aggregate], erasing: bool = False
) -> WindowSpec:
    """Extend `rule_window` for `custom_aggs`, prefixing each aggregate's measures with its index."""
    spec = rule_window(erasing=erasing)
    indexed_aggs = enumerate(custom_aggs.values())
    custom_measures = {
        f"{idx}_{name}": measure
        for idx, agg in indexed_aggs
        for name, measure in agg.measures.items()
    }
    functions = {
        rule_type: agg.function
        for rule_type, agg in custom_aggs.items()
        if agg.value is None
    }
    function_idx = array_position(lit(list(functions)), col("window_type")) - 1
    window_functions = (
        WindowFunctions("sum", function_idx, list(functions.values()))
        if functions
        else None
    )
    return replace(
        spec, measures={**spec.measures, **custom_measures}, functions=window_functions
    )


def evaluate_custom_rules(
    totals_df: DataFrame, custom_aggs: Mapping[str, Aggregate]
) -> DataFrame:
    """Like `evaluate_rules`, but for rows that have the `custom_window` totals."""
    scored_df = evaluate_rules(totals_df)
    for idx, (rule_type, agg) in enumerate(custom_aggs.items()):
        if agg.value is None:
            value, input_names = col(FUNCTION_VALUE), ()
        else:
            value, input_names = agg.value.cast("double"), (*agg.measures, *agg.ranks)
        aliased_df = scored_df.withColumn("_row", struct("*"))
        aliased_df = aliased_df.withColumns(
            {f"window_{name}": col(f"window_{idx}_{name}") for name in input_names}
        )
        is_violated = agg.violated(value, col("rule_amount"))
        evaluated_row = (
            col("_row").withField("agg_value", value).withField("is_alert", is_violated)
        )
        row = when(col("window_type") == rule_type, evaluated_row).otherwise(
            col("_row")
        )
        scored_df = aliased_df.select(inline(array(row)))
    return scored_df


def score_custom(
    enriched_df: DataFrame, rules_df: DataFrame, custom_aggs: Mapping[str, Aggregate]
) -> DataFrame:
    """Like `score`, but the rule log `rules_df` may also reference `custom_aggs`.

    Order statistics need extra passes, so they are only computed for card types that ever had such a rule.
    """
    spec = custom_window(custom_aggs)
    if rank_rule_types := [
        rule_type for rule_type, agg in custom_aggs.items() if agg.ranks
    ]:
        card_types = Lookup.measure(
            rules_df.filter(col("type").isin(*rank_rule_types)).select("card_type")
        )
        to_rank_df, other_df = (
            card_types.join_to(enriched_df, ["card_type"], how)
            for how in ("left_semi", "left_anti")
        )
        ranked_df = _with_ranked_amounts(
            add_window_totals(to_rank_df, spec), custom_aggs
        )
        totals_df = ranked_df.unionByName(
            add_window_totals(other_df, spec), allowMissingColumns=True
        )
    else:
        totals_df = add_window_totals(enriched_df, spec)
    return evaluate_custom_rules(totals_df, custom_aggs)


def _with_ranked_amounts(
    totals_df: DataFrame, custom_aggs: Mapping[str, Aggregate]
) -> DataFrame:
    """Add `window_<index>_<rank>` for the rows whose rule needs that order statistic."""
    positions = {
        f"window_{idx}_{name}": when(
            col("window_type") == rule_type, position_fn(col("window_count"))
        )
        for idx, (rule_type, agg) in enumerate(custom_aggs.items())
        for name, position_fn in agg.ranks.items()
    }
    rank_structs = (
        struct(lit(name).alias("rank"), nth.alias("nth"))
        for name, nth in positions.items()
    )
    totals_df = materialize(totals_df, "totalled")
    requests_df = totals_df.select(
        "seq", *CARD_KEYS, "created_at", "duration", inline(array(*rank_structs))
    ).dropna(subset="nth")
    nth_df = nth_in_window(
        totals_df,
        requests_df,
        CARD_KEYS,
        trailing_span(col("duration")),
        "nth",
        ["amount", "seq"],
        ["amount"],
    )
    amount = col("nth_amount").cast("double")
    amount_cols = (
        F.max(when(col("rank") == name, amount)).alias(name) for name in positions
    )
    return totals_df.join(nth_df.groupBy("seq").agg(*amount_cols), "seq", "left")


def get_retained_history(
    enriched_df: DataFrame, splits: SkewSplits | None = None
) -> DataFrame:
    """Return the rows left in the live job's state after all input: those that no later row evicts."""
    cutoff, _ = trailing_span(col("duration"))
    horizon_df = running_totals(
        enriched_df,
        CARD_KEYS,
        ["seq"],
        onward={"_horizon": max_of(cutoff)},
        cuts=splits,
    )
    return horizon_df.filter(
        coalesce(col("created_at") >= col("_horizon"), lit(True))
    ).drop("_horizon")
