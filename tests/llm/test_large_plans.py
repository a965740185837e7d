"""Force large-table query plans on small inputs and check that the results are unchanged."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.llm.corpus import generate_text, table
from txwatch.llm.embedding_dedup import cluster_embeddings
from txwatch.llm.joins import tile_cells
from txwatch.llm.mixing import mix_sources
from txwatch.llm.quality import score_quality
from txwatch.llm.queries import MIX_CONFIG, document_site
from txwatch.llm.simhash import cluster_by_simhash
from txwatch.settings import BROADCAST_BYTES, ROWS_PER_RUN, overridden
from txwatch.workspace import materialize

LARGE_INPUT_CONF = {
    BROADCAST_BYTES.key: 0,
    ROWS_PER_RUN.key: 20,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def make_skewed_documents(spark):
    """Build a corpus where a third of the rows are exact duplicates, a third are near-duplicates, and half share a source."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 50)
    base_text = generate_text(rng, 300)
    texts = [
        text
        for _ in range(200)
        for text in (
            duplicate_text,
            f"{base_text} {generate_text(rng, 3)}",
            generate_text(rng, 50),
        )
    ]
    rows = [
        (doc_id, text, "en", f"s{doc_id % 2 and doc_id % 7}")
        for doc_id, text in enumerate(texts)
    ]
    return materialize(table(spark, rows, "documents"), "skewed")


def text_classes(spark):
    return cluster_by_simhash(make_skewed_documents(spark))


def vector_classes(spark):
    vectors = (
        np.random.default_rng(1).standard_normal((600, 16))
        * np.repeat([0, 0.1, 5], 200)[:, None]
        + 1
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    return cluster_embeddings(materialize(table(spark, rows, "embeddings"), "skewed"))


def mixed_pieces(spark):
    return mix_sources(
        make_skewed_documents(spark), **MIX_CONFIG, shard_tokens=10_000
    ).pieces()


def site_posteriors(spark):
    scored_df = score_quality(
        make_skewed_documents(spark),
        table(spark, [(0, 1), (1, 1)], "labels"),
        *document_site(),
    )
    return scored_df.select("doc_id", F.round("path_quality", 9))


@pytest.mark.parametrize(
    "operator", [text_classes, vector_classes, mixed_pieces, site_posteriors]
)
def test_results_do_not_depend_on_query_plan(spark, operator):
    expected = sorted(operator(spark).collect())
    with overridden(spark, LARGE_INPUT_CONF):
        assert sorted(operator(spark).collect()) == expected


def test_oversized_cell_splits_into_balanced_tiles_covering_each_pair_once(spark):
    rows = [
        (cell, row_id, is_probe)
        for cell, n in ((1, 300), (2, 2))
        for row_id in range(n)
        for is_probe in (False, True)
    ]
    tiled_df = tile_cells(
        table(spark, [*rows, (3, 0, True)], "cell BIGINT, id BIGINT, is_probe BOOLEAN"),
        50,
        100,
    )
    tile_sizes = (
        tiled_df.groupBy("cell", "tile")
        .agg(count_if(~col("is_probe")), count_if("is_probe"))
        .collect()
    )
    assert (
        sum(n_build * n_probe for _, _, n_build, n_probe in tile_sizes) == 300**2 + 2**2
    )
    assert all(
        n_build <= 75 and n_probe <= 150 for _, _, n_build, n_probe in tile_sizes
    )
