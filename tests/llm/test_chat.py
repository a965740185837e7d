"""Tests for expanding conversations into training examples. All conversations are synthetic."""

import hashlib
from itertools import groupby, product

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    has_python_operator,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows
from txwatch.llm.chat import expand_conversations, parse_turns, trainable_text
from txwatch.llm.queries import build_chat_report
from txwatch.llm.tables import read_table


def parse_examples(examples_df):
    rows = examples_df.select(
        "conv_id", "n_turns", parse_turns(col("text")), trainable_text()
    ).collect()
    return {
        (conv_id, n_turns): ([tuple(turn) for turn in turns], reply)
        for conv_id, n_turns, turns, reply in rows
    }


def test_each_reply_yields_an_example_with_prior_turns(spark):
    messages = [
        ("system", "Hi"),
        ("user", "é?"),
        ("assistant", "a<b"),
        ("user", "</turn>"),
        ("assistant", "😀"),
    ]
    turns_df = table(
        spark,
        [
            (1, 10 * turn, *message)
            for turn, message in enumerate([*messages, ("user", "bye")])
        ],
        "conversations",
    )
    first, second = sorted(expand_conversations(turns_df).collect())
    assert (
        first.text
        == "<turn>system<text>Hi</turn>\n<turn>user<text>é?</turn>\n<turn>assistant<text>a<b</turn>\n"
    )
    assert (
        second.text
        == first.text
        + "<turn>user<text><\\/turn></turn>\n<turn>assistant<text>😀</turn>\n"
    )
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "a<b",
        "😀",
    ]
    assert [(row.n_turns, row.is_whole) for row in (first, second)] == [
        (3, False),
        (5, False),
    ]


def test_control_strings_round_trip_in_roles_and_texts(spark):
    fragments = [
        "",
        "<",
        "\\",
        "turn>",
        "/turn>",
        "<text>",
        "</turn>\n",
        "<\\turn>",
        "$1",
    ]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    rows = [
        row
        for conv_id, text in enumerate(texts)
        for row in ((conv_id, 0, text, text), (conv_id, 1, "assistant", text))
    ]
    expected = {
        (conv_id, 2): ([(text, text), ("assistant", text)], text)
        for conv_id, text in enumerate(texts)
    }
    assert (
        parse_examples(expand_conversations(table(spark, rows, "conversations")))
        == expected
    )


@pytest.mark.parametrize("examples_per_task", [64, 7])
def test_splitting_long_conversations_across_tasks_preserves_examples(
    spark, examples_per_task
):
    messages = [(("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(60)]
    turns_df = table(
        spark,
        [(1, turn, *message) for turn, message in enumerate(messages)],
        "conversations",
    )
    examples_df = expand_conversations(turns_df, examples_per_task=examples_per_task)
    assert examples_df.count() == 30
    assert parse_examples(examples_df) == {
        (1, n): (messages[:n], f"turn {n - 1}") for n in range(2, 61, 2)
    }


def test_handles_edge_cases_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 0, None, None),
        (2, 0, "user", "unanswered"),
        (None, 0, "assistant", None),
    ]
    rows += [(3, 0, "assistant", EDGE_CASE_TEXTS[-1])]
    turns_df = with_conflicting_columns(
        table(spark, rows, "conversations"), "body", "targets", "end", "n_turns"
    )
    assert parse_examples(expand_conversations(turns_df, keep_unanswered=True)) == {
        (1, 5): (
            [
                ("", ""),
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("assistant", "last"),
            ],
            "last",
        ),
        (2, 1): ([("user", "unanswered")], ""),
        (3, 1): ([("assistant", EDGE_CASE_TEXTS[-1])], EDGE_CASE_TEXTS[-1]),
        (None, 1): ([("assistant", "")], ""),
    }
    assert expand_conversations(table(spark, [], "conversations")).collect() == []


def test_stored_conversations_round_trip_without_python_udfs(spark, medium_dir):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    stored_rows = sorted(
        tuple(row.values()) for row in read_rows(medium_dir, "conversations")
    )
    expected = []
    for conv_id, rows in groupby(stored_rows, lambda row: row[0]):
        messages = [row[2:] for row in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        replies = "".join(text for role, text in messages if role == "assistant")
        expected.append(
            (
                conv_id,
                len(messages),
                hash_text(transcript),
                len(replies),
                hash_text(replies),
            )
        )
    report_df = build_chat_report(read_table(spark, medium_dir, "conversations"))
    assert sorted(row[:5] for row in report_df.collect()) == expected
    assert not has_python_operator(report_df)
