"""Helpers for running a stateful processor in-process to measure memory usage and count state store calls."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.brute_force import PAYMENT_SCHEMA
from txwatch.operators.runs import RUN, UNSPLIT_RUN
from txwatch.operators.window_tasks import ROLE, ROW
from txwatch.operators.windows import WindowSpec
from txwatch.streaming.window_state import WindowProcessor, plain_name
from txwatch.workspace import create_small_dataframe


class FakeMapState:
    """In-memory MapState that counts reads, writes and removals. Lists are stored as arrays to save memory."""

    def __init__(self, calls: Counter):
        self._calls, self._held = calls, {}

    def exists(self):
        return bool(self._held)

    def getValue(self, key):
        self._calls["read"] += 1
        if key in self._held:
            return tuple(
                field.tolist() if isinstance(field, np.ndarray) else field
                for field in self._held[key]
            )

    def updateValue(self, key, value):
        self._calls["written"] += 1
        self._held[key] = [
            np.array(field) if isinstance(field, list) else field for field in value
        ]

    def removeKey(self, key):
        self._calls["removed"] += 1
        self._held.pop(key, None)

    def iterator(self):
        return ((key, self.getValue(key)) for key in list(self._held))

    def clear(self):
        self._held.clear()


class FakeProcessorHandle:
    def __init__(self):
        self.calls = Counter()

    def getMapState(self, *_):
        return FakeMapState(self.calls)

    def getValueState(self, *_):
        return None


class LocalShard:
    """A single in-process shard of the streaming window aggregation over payments."""

    def __init__(self, spark, spec: WindowSpec):
        self._spec = spec
        self.handle = FakeProcessorHandle()
        input_schema = self._prepared(
            create_small_dataframe(spark, [], PAYMENT_SCHEMA)
        ).schema
        output_schema = StructType(
            [*input_schema, *spec.total_fields(input_schema)]
        ).toNullable()
        self._queued = to_arrow_schema(input_schema.toNullable())
        self._processor = WindowProcessor(
            spec.layout, spec.order, input_schema, output_schema
        )
        self._processor.init(self.handle)

    def _prepared(self, payments_df: DataFrame) -> DataFrame:
        metadata_columns = {
            RUN: lit(UNSPLIT_RUN),
            ROLE: lit(ROW),
            "batch": lit(0).cast("long"),
        }
        return self._spec.prepare(payments_df).withColumns(metadata_columns)

    def rows(self, payments_df: DataFrame) -> pa.Table:
        return self._prepared(payments_df).toArrow()

    def summary(self, rows: pa.Table) -> pa.Table:
        """Return the pre-aggregated summary that is queued instead of the given rows of a single hot key."""
        return self._spec.layout.summarize(
            rows, np.zeros(rows.num_rows, np.int64)
        ).drop_columns(RUN)

    def answers(self, input_table: pa.Table) -> Iterator[pa.Table]:
        missing_columns = [
            field.name
            for field in self._queued
            if field.name not in input_table.column_names
        ]
        chunks = (
            batch.to_pandas().assign(**dict.fromkeys(missing_columns, 0))
            for batch in input_table.to_batches(10_000)
        )
        renamed_chunks = (chunk.rename(columns=plain_name) for chunk in chunks)
        return map(
            pa.Table.from_pandas,
            self._processor.handleInputRows((0,), renamed_chunks, None),
        )

    def n_answers(self, input_table: pa.Table) -> int:
        return sum(output.num_rows for output in self.answers(input_table))


def generate_uniform_payments(
    spark, start: int, stop: int, n_keys: int = 1, duration: int = 60
) -> DataFrame:
    """Generate one synthetic payment of 1.0 per second, assigning keys round-robin."""
    exprs = "id", f"string(id % {n_keys})", "id", "1", str(duration), "0"
    schema = StructType.fromDDL(PAYMENT_SCHEMA)
    columns = (
        F.expr(expr).cast(field.dataType).alias(field.name)
        for expr, field in zip(exprs, schema)
    )
    return spark.range(start, stop).select(*columns)


def measure_peak_memory_mb(func: Callable[[], object]) -> float:
    """Return the peak memory, in MB, allocated for Python objects and NumPy arrays while running `func`."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
