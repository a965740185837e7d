"""Scoring a run of a hot key allocates memory for its own rows' windows, with little overhead for history rows."""

import numpy as np
from pyspark.sql.functions import col, when

from tests.processors import measure_peak_memory_mb, generate_uniform_payments
from txwatch.functions.measures import amount_measures
from txwatch.operators.window_tasks import ENTRY, ROLE, ROW
from txwatch.operators.windows import WindowSpec, trailing_span


def test_skips_window_computation_for_history_rows(spark):
    spec = WindowSpec(
        ["key"],
        {f"last{n}": trailing_span(n) for n in range(100, 1000, 100)},
        amount_measures(),
    )
    role = when(col("seq") < 150_000, ENTRY).otherwise(ROW)
    rows = (
        spec.prepare(generate_uniform_payments(spark, 0, 170_000))
        .withColumn(ROLE, role)
        .toArrow()
    )
    scored = []
    assert (
        measure_peak_memory_mb(
            lambda: scored.append(spec.layout.score(rows, np.zeros(170_000, np.int64)))
        )
        < 60
    )
    assert scored[0]["last900_count"].to_pylist() == [901] * 20_000
