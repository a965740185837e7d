import pytest
from pyspark.sql.functions import array, array_compact, col

from tests.brute_force import (
    PAYMENT_SCHEMA,
    generate_edge_case_payments,
    own_cutoff,
    own_span,
    compute_totals,
    compute_windows,
)
from txwatch.functions.measures import amount_measures, count_of, max_of, min_of
from txwatch.operators import groups, runs, window_ranks
from txwatch.operators.window_distinct import window_distinct
from txwatch.operators.window_ranks import nth_in_window
from txwatch.operators.windows import WindowSpec, trailing_span, add_window_totals
from txwatch.settings import overridden

PAYMENTS = generate_edge_case_payments(3000)


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame(PAYMENTS, PAYMENT_SCHEMA).cache()


@pytest.fixture(autouse=True)
def narrow_searches(spark, monkeypatch):
    """Lower fanouts and batch sizes so the small test dataset exercises multi-step searches and chunking."""
    monkeypatch.setattr(runs, "SEARCH_FANOUT", 3)
    monkeypatch.setattr(window_ranks, "BAND_FANOUT", 3)
    monkeypatch.setattr(groups, "CHUNK_ROWS", 50)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        yield


def totals_by_seq(result, span):
    totals = result.select("seq", f"{span}_count", f"{span}_sum", f"{span}_max")
    return {row.seq: row[1:] for row in totals.collect()}


@pytest.mark.parametrize("erasing", [False, True], ids=["kept", "erased"])
def test_window_totals_match_brute_force(payments, any_run_size, erasing):
    row_span = trailing_span(col("duration"))
    spec = WindowSpec(
        ["key"],
        {"own": row_span, "short": trailing_span(2)},
        amount_measures(),
        erase_before=row_span[0] if erasing else None,
    )
    result = add_window_totals(payments, spec).cache()
    for name, span in {
        "own": own_span,
        "short": lambda row: (row.created_at - 2, row.created_at),
    }.items():
        windows = compute_windows(PAYMENTS, span, own_cutoff if erasing else None)
        assert totals_by_seq(result, name) == {
            seq: compute_totals(window) for seq, window in windows.items()
        }


def test_window_excluding_current_row_can_be_empty(payments, any_run_size):
    spec = WindowSpec(
        ["key"],
        {"own": trailing_span(col("duration"))},
        amount_measures(),
        include_current=False,
    )
    expected = {
        seq: compute_totals(window[:-1])
        for seq, window in compute_windows(PAYMENTS, own_span).items()
    }
    assert (0, 0, None) in expected.values()
    assert totals_by_seq(add_window_totals(payments, spec), "own") == expected


def test_splits_hot_key_with_identical_timestamps(spark, any_run_size):
    df = spark.range(2000).selectExpr("id AS seq", "'pooled' AS key", "7 AS created_at")
    result = add_window_totals(
        df, WindowSpec(["key"], {"own": trailing_span(0)}, {"count": count_of()})
    )
    assert sorted(map(tuple, result.select("seq", "own_count").collect())) == [
        (n, n + 1) for n in range(2000)
    ]


def test_empty_input_returns_no_totals(payments):
    spec = WindowSpec(["key"], {"own": trailing_span(5)}, amount_measures())
    assert add_window_totals(payments.filter(col("seq") < 0), spec).collect() == []


def test_top_rows_match_sorted_window(payments, any_run_size):
    ranking = {"amount": max_of("amount"), "seq": min_of("seq")}
    spec = WindowSpec(["key"], {"own": trailing_span(col("duration"))}, ranking, top=3)
    top_seqs = array_compact(array("own_seq_1", "own_seq_2", "own_seq_3"))
    result = add_window_totals(payments, spec).select("seq", top_seqs)
    windows = compute_windows(PAYMENTS, own_span)
    top_rows = {
        seq: sorted(rows, key=lambda row: (-row.amount, row.seq))[:3]
        for seq, rows in windows.items()
    }
    assert dict(result.collect()) == {
        seq: [row.seq for row in rows] for seq, rows in top_rows.items()
    }


def test_nth_row_matches_sorted_window(spark, payments, any_run_size):
    windows = compute_windows(PAYMENTS, own_span)
    ranks = {seq: seq % len(window) + 1 for seq, window in windows.items() if seq % 5}
    requests = payments.join(
        spark.createDataFrame(list(ranks.items()), "seq BIGINT, wanted INT"), "seq"
    )
    result = nth_in_window(
        payments,
        requests,
        ["key"],
        trailing_span(col("duration")),
        "wanted",
        by=["amount", "seq"],
        fetch=["seq"],
    )
    expected = {
        seq: sorted((row.amount, row.seq) for row in windows[seq])[rank - 1][1]
        for seq, rank in ranks.items()
    }
    assert sorted(map(tuple, result.select("seq", "nth_seq").collect())) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("duration", [0, 6])
def test_distinct_counts_match_brute_force(payments, any_run_size, duration):
    result = window_distinct(payments, ["key"], "tag", duration, {"count": count_of()})
    windows = compute_windows(
        PAYMENTS, lambda row: (row.created_at - duration, row.created_at)
    )
    expected = {
        seq: (len({row.tag for row in rows} - {None}), len(rows))
        for seq, rows in windows.items()
    }
    assert {
        row.seq: (row.window_distinct, row.window_count) for row in result.collect()
    } == expected
