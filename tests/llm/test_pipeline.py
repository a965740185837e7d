"""The low-quality documents and the credential in this module are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from txwatch.llm.tables import read_table
from txwatch.llm.tokens import default_vocabulary_path
from txwatch.workspace import materialize

CLEAN, JUNK = range(120), range(120, 160)
COPY = 200
NEAR_COPY = 201
LEAK = 202
NO_TEXT = 203


def write_corpus(spark, output_dir, documents, labels):
    for name, rows in {"documents": documents, "labels": labels}.items():
        table(spark, rows, name).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    texts = {
        doc_id: generate_text(rng, rng.randint(50, 300) if doc_id else 5000)
        for doc_id in CLEAN
    }
    texts |= {doc_id: generate_text(rng, 100).replace(" ", "### ") for doc_id in JUNK}
    texts |= {COPY: texts[1], NEAR_COPY: texts[0] + " ta.", NO_TEXT: None}
    texts[LEAK] = f"{generate_text(rng, 200)} token: abcdefgh ne."
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in range(0, 160, 2)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[5]], labels
    )


def test_stage_outputs_and_end_to_end_run(spark, corpus_dir):
    df = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"), "spans", "epoch", "size"
    )
    stage_outputs = []
    input_dtypes = df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, corpus_dir), name)
        stage_outputs.append(df.collect())
    filtered, deduplicated, redacted, mixed, chunks = stage_outputs

    assert sorted(row.doc_id for row in filtered) == sorted(
        [*CLEAN, 5, COPY, NEAR_COPY, LEAK]
    )
    assert sorted(row.doc_id for row in deduplicated) == [*CLEAN, LEAK]
    (changed_row,) = set(redacted) - set(deduplicated)
    assert changed_row.text.endswith(
        " token: [ASSIGN] ne."
    ) and changed_row.n_chars == len(changed_row.text)
    assert len(redacted) == len(deduplicated) and set(mixed) < set(redacted)
    assert set(Counter(mixed).values()) == {1, 2}

    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    token_ids = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids.setdefault(chunk.entry, []).extend(
            np.frombuffer(chunk.tokens, "<u4").tolist()
        )
    assert Counter(tokenizer.decode(ids[:-1]) for ids in token_ids.values()) == Counter(
        row.text for row in mixed
    )
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(chunks)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
