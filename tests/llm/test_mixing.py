import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    has_python_operator,
    table,
    with_conflicting_columns,
)
from tests.support import read_rows
from txwatch.llm.mixing import mix_sources, apportion_sainte_lague
from txwatch.llm.queries import source_mix


def reference_seat_order(votes, n_seats):
    """Return the winning party for each seat under sequential Sainte-Lague apportionment."""
    seats, order = Counter(), []
    for _ in range(n_seats):
        order.append(
            max(votes, key=lambda party: votes[party] / (2 * seats[party] + 1))
        )
        seats[order[-1]] += 1
    return order


def reference_targets(sizes, weights, budget_ratio=1.5):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        rate = (budget_ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            source: 2 * sizes[source]
            for source in remaining
            if rate * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {source: rate * weights[source] for source in remaining}
    return targets


def assert_matches_mix_targets(actual, input_rows):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source, *_ in input_rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)},
    )
    assert len(actual) == len(input_rows)
    for row in actual:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.005, abs=1)


def test_apportionment_matches_sequential_reference(spark):
    votes = dict(enumerate([5300.0, 2400.0, 2400.0, 800.0, 800.0, 35.0, 1.0]))
    seat_counts = [0, 1, 2, 3, 7, 8, 9, 10, 100, 169, 9000]
    rows = [
        (n_seats, *party_votes)
        for n_seats in seat_counts
        for party_votes in votes.items()
    ]
    result_df = apportion_sainte_lague(
        table(spark, rows, "house INT, rank INT, votes DOUBLE"),
        len(votes),
        sum(votes.values()),
    )
    order = reference_seat_order(votes, max(seat_counts))
    assert sorted(map(tuple, result_df.collect())) == [
        (*row, order[: row[0]].count(row[1])) for row in rows
    ]


def test_shards_match_quotas_and_seed_determines_sample(spark):
    rng = random.Random(1)
    weights = {"books": 3, "web": 4.3, None: 1.1}
    sources = rng.choices(["books", "web", None, "unlisted"], [3, 12, 3, 1], k=900)
    rows = [
        (doc_id, source, rng.choice([0, 5, 40, 90, 3000]))
        for doc_id, source in enumerate(sources)
    ]

    def build_mix(n_partitions, seed):
        df = table(spark, rows, "doc_id BIGINT, source STRING, n INT", n_partitions)
        return mix_sources(
            df, weights, 0.7, 3, col("n"), block_tokens=50, shard_tokens=1000, seed=seed
        )

    mix = build_mix(3, seed=0)
    allocations = sorted(mix.documents().collect())
    pieces = mix.pieces().collect()
    order = reference_seat_order(weights, round(0.7 * sum(row[2] for row in rows) / 50))
    quotas = Counter((block // 20, source) for block, source in enumerate(order))
    assert mix.block_tokens == 50
    assert {
        (row.shard, row.source): row.n_blocks for row in mix.quotas().collect()
    } == quotas

    tokens_by_shard_source = Counter()
    tokens_by_doc = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.epoch, piece.first_token)):
        assert piece.epoch * piece.n + piece.first_token == tokens_by_doc[piece.doc_id]
        tokens_by_shard_source[piece.shard, piece.source] += piece.n_tokens
        tokens_by_doc[piece.doc_id] += piece.n_tokens
    assert tokens_by_shard_source == {
        key: 50 * n_blocks for key, n_blocks in quotas.items()
    }
    assert all(tokens_by_doc[row.doc_id] == row.taken for row in allocations)

    copy_counts = Counter(row.doc_id for row in mix.whole_copies().collect())
    assert all(
        abs(copy_counts[row.doc_id] * row.size - row.taken) <= (row.size + 1) / 2
        for row in allocations
    )
    assert (
        sorted(build_mix(1, seed=0).documents().collect())
        == allocations
        != sorted(build_mix(3, seed=1).documents().collect())
    )


def test_handles_edge_cases_and_duplicate_rows(spark):
    sources = ["silent", "silent", "b", None, "Z", "", "😀", "\uffff", None, "é"]
    rows = [
        (doc_id, text, None, source)
        for doc_id, (text, source) in enumerate(zip(EDGE_CASE_TEXTS, sources))
    ]
    rows += [rows[4], rows[4], (None, "no id at all", None, "b")]
    corpus_df = with_conflicting_columns(
        table(spark, rows, "documents"), "Size", "taken", "position", "epoch", "stretch"
    )
    actual = mix_sources(corpus_df, (5, 2, 1), 1.5, 2).documents().collect()
    assert_matches_mix_targets(actual, rows)
    assert {(row.position, row.key, row["a.b"]) for row in actual} == {("extra",) * 3}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_or_empty_texts(spark, texts):
    mix = mix_sources(documents(spark, texts), (5, 2, 1), 1.5, 2)
    assert [(row.target, row.taken) for row in mix.documents().collect()] == [
        (0, 0)
    ] * len(texts)
    assert mix.whole_copies().collect() == []


def test_stored_documents_are_mixed_without_python_udfs(spark, small_dir):
    result_df = source_mix(spark, small_dir)
    assert_matches_mix_targets(
        result_df.collect(),
        [list(row.values()) for row in read_rows(small_dir, "documents")],
    )
    assert not has_python_operator(result_df)
