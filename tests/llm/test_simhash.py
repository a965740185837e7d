import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import create_map, lit
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, read_rows
from txwatch.llm.queries import duplicate_texts
from txwatch.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_by_simhash,
)
from txwatch.llm.tables import read_table
from txwatch.settings import overridden


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hash_bits = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        )
        or "0",
        2,
    )


def reference_simhash_components(fingerprints, max_distance=4):
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


@pytest.mark.parametrize(
    "max_distance, tile_rows", [(4, 65_536), (4, 8), (3, 50), (0, 50)]
)
def test_components_match_all_pairs_reference(spark, max_distance, tile_rows):
    rng = random.Random(max_distance)
    values = [0, 2**64 - 1]

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(400):
        values += [
            base := rng.getrandbits(64),
            flip_random_bits(base, abs(max_distance + rng.randint(-1, 1))),
        ]
    for _ in range(100):
        values.append(flip_random_bits(values[-1], rng.randint(2, 5)))
    values += [flip_random_bits(0, rng.randint(0, 4)) for _ in range(300)]
    fingerprints = dict(enumerate(rng.sample(values, len(values))))

    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63)
        for doc_id, value in fingerprints.items()
    ]
    result_df = cluster_fingerprints(
        table(spark, signed_rows, "doc_id BIGINT, fingerprint BIGINT"),
        max_distance,
        tile_rows,
    )
    assert {
        row.doc_id: row.component_id for row in result_df.collect()
    } == reference_simhash_components(fingerprints, max_distance)


def test_clusters_sharing_low_32_bits_merge_only_via_a_bridging_fingerprint(spark):
    rng, mask = random.Random(7), 0xFF << 40
    cluster = sorted(
        {0} | {rng.getrandbits(4) | rng.getrandbits(6) << 32 for _ in range(400)}
    )
    values = [
        *cluster,
        *(value | mask for value in cluster),
        *(value | mask << 8 for value in cluster),
        0xF << 40,
    ]
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    result_df = cluster_fingerprints(
        table(spark, fingerprints.items(), "doc_id BIGINT, fingerprint BIGINT")
    )
    expected = reference_simhash_components(fingerprints)
    assert {
        row.doc_id: row.component_id for row in result_df.collect()
    } == expected and len(set(expected.values())) == 2


def test_handles_edge_cases_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "Two WORDS"),
        (11, "two words"),
        (None, "one"),
        (None, "alone"),
    ]
    actual = cluster_by_simhash(
        with_conflicting_columns(
            table(spark, rows, "documents"), "fingerprint", "component_id"
        )
    ).collect()
    min_doc_ids = {
        reference_fingerprint(text): doc_id
        for doc_id, text in reversed(rows)
        if doc_id is not None
    }
    expected = [
        (doc_id, (simhash := reference_fingerprint(text)), min_doc_ids.get(simhash))
        for doc_id, text in rows
    ]
    assert sorted(
        repr((doc_id, simhash % 2**64, component))
        for doc_id, simhash, component in actual
    ) == sorted(map(repr, expected))


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(5)
    text = generate_text(rng, 3000)
    other_text = generate_text(rng, 3000)
    rows = [
        (7, text),
        (7, text),
        (8, text.upper()),
        (9, text + " more"),
        (10, other_text),
        (None, other_text),
    ]
    corpus_df = with_conflicting_columns(table(spark, rows, "documents")).withColumn(
        "tags", create_map(lit(1), lit(2))
    )
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (7, text),
        (10, other_text),
    ]


def test_deduplicates_by_text_not_doc_id(spark):
    rng = random.Random(6)
    first, second, third, fourth = (generate_text(rng, 3000) for _ in range(4))
    expected = [(1, first), (1, second), (None, third), (None, fourth), (3, None)]
    rows = [
        *expected,
        (2, second + " more"),
        (None, first + " more"),
        (None, third),
        (4, ""),
    ]
    actual = drop_near_duplicates(table(spark, rows, "documents")).collect()
    assert sorted((row[:2] for row in actual), key=repr) == sorted(expected, key=repr)


def test_texts_are_shuffled_once_when_broadcast_is_disabled(spark, small_dir):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(
            drop_near_duplicates(read_table(spark, small_dir, "documents"))
        )
    assert plan.count("Exchange") == plan.count("FileScan") == 2


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_stored_documents_match_brute_force(spark, small_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(small_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component)
        for doc_id, component in reference_simhash_components(fingerprints).items()
    ]
    assert sorted(map(tuple, duplicate_texts(spark, small_dir).collect())) == sorted(
        expected
    )
