"""Convert chat transcripts to prefix-target training examples using only DataFrame operations.

Each turn is formatted as `<turn>role<text>text</turn>` followed by a newline. Any of these three markers in a
role or text, even if already escaped, is escaped by inserting a backslash after its `<`. Nothing else is changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from txwatch.llm.texts import sanitize_text

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
MARKER_NAME_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"


def escape(text: Column) -> Column:
    return regexp_replace(text, "<" + MARKER_NAME_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\" + MARKER_NAME_LOOKAHEAD, "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(OPEN) + 1)), BODY, 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, CLOSE), ""), parse_turn)


def trainable_text() -> Column:
    """Return the unescaped reply covered by an example's loss mask."""
    return unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def expand_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 64,
) -> DataFrame:
    """Build one training example per `trained_role` turn.

    `turns` has columns `conv_id`, `turn`, `role` and `text`. Each example has its `conv_id` and a `text` with the
    first `n_turns` turns, ending with the reply. Only the reply is trainable: the code points from `loss_start`
    (inclusive) to `loss_end` (exclusive). `is_whole` marks an example that contains the full conversation. With
    `keep_unanswered`, a conversation that ends without a reply also gets such an example, with an empty loss mask.

    A conversation must fit in one row, since its last example is a single row. Output size is quadratic in
    conversation length, so long conversations are spread across tasks in batches of `examples_per_task` examples.

    A null role or text is treated as empty, and an empty reply has an empty loss mask. Turns are ordered by `turn`
    (nulls last), then by role and text; duplicate rows count as separate turns. Rows with a null `conv_id` form
    one conversation. Other columns are ignored, and empty input produces no examples.
    """
    short_examples, long_examples = expand_by_length(
        turns, trained_role, keep_unanswered, examples_per_task
    )
    return short_examples.unionByName(long_examples)


def expand_by_length(
    turns: DataFrame,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    examples_per_task: int = 64,
) -> tuple[DataFrame, DataFrame]:
    """Return the examples of `expand_conversations` as two DataFrames, for short and for long conversations.

    The first is still partitioned by `conv_id`, so per-conversation operations on it need no further shuffle.
    """
    conversation_window = _turn_order_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_turns = (
        turns.select(
            "conv_id",
            "turn",
            sanitize_text("role").alias("role"),
            sanitize_text("text").alias("text"),
        )
        .repartition("conv_id")
        .withColumn(
            "is_long",
            count_if(col("role") == trained_role).over(conversation_window)
            > examples_per_task,
        )
    )
    batch_start = col("first")
    long_batches = (
        _build_transcripts(
            flagged_turns.filter("is_long"), trained_role, keep_unanswered
        )
        .withColumn(
            "first", explode(sequence(lit(1), size("targets"), lit(examples_per_task)))
        )
        .withColumn("targets", F.slice("targets", batch_start, examples_per_task))
        .withColumn("transcript", left("transcript", element_at("targets", -1)["end"]))
        .repartition("conv_id", batch_start)
        .drop("first")
    )
    return _build_examples(
        _build_transcripts(
            flagged_turns.filter("NOT is_long"), trained_role, keep_unanswered
        )
    ), _build_examples(long_batches)


def _turn_order_window() -> WindowSpec:
    return Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "role", "text")


def _build_examples(transcripts: DataFrame) -> DataFrame:
    loss_end = col("end") - len(CLOSE)
    return transcripts.select(
        "conv_id", "transcript", "all_turns", inline("targets")
    ).select(
        "conv_id",
        "n_turns",
        left("transcript", "end").alias("text"),
        (loss_end - coalesce("reply_chars", lit(0))).alias("loss_start"),
        loss_end.alias("loss_end"),
        (col("n_turns") == col("all_turns")).alias("is_whole"),
    )


def _build_transcripts(
    turns: DataFrame, trained_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once and collect its `targets`, each with the `end` offset of an example."""
    role = col("role")
    turn_window = _turn_order_window()
    formatted_turn = concat(lit(OPEN), escape(role), lit(BODY), "body", lit(CLOSE))
    target = struct(
        row_number().over(turn_window).alias("n_turns"),
        F.sum(length(formatted_turn))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
        .alias("end"),
        when(role == trained_role, length("body")).alias("reply_chars"),
    )
    conversations = (
        turns.withColumn("body", escape(col("text")))
        .select("conv_id", target.alias("target"), formatted_turn.alias("written"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list(struct("target", "written"))).alias("turns"))
    )

    def ends_example(turn: Column) -> Column:
        return turn["reply_chars"].isNotNull() | (
            lit(keep_unanswered) & (turn["n_turns"] == size("turns"))
        )

    return conversations.select(
        "conv_id",
        array_join("turns.written", "").alias("transcript"),
        size("turns").alias("all_turns"),
        F.filter("turns.target", ends_example).alias("targets"),
    )
