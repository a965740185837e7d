"""Map state that switches to bulk reads and writes when a batch touches many keys.

Every state access is a round trip to the JVM, which costs far more than scoring a card. A batch that touches a
large fraction of a shard's keys therefore stores them in a few pages, each a state entry holding an Arrow table.
A smaller batch writes an individual entry for each updated key, which overrides the value in its page.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.types import BinaryType, IntegerType, StructType

# Pages per shard. Changing this breaks existing checkpoints.
PAGES = 16

# A batch rewrites pages only if it touches at least 1 / KEYS_PER_CHANGE of the keys stored in them.
KEYS_PER_CHANGE = 8


class PagedMap:
    """Paged map with a `MapState` interface. Use between `open` and `flush` within a single processor call."""

    def __init__(
        self,
        handle: StatefulProcessorHandle,
        name: str,
        key: StructType,
        value: StructType,
    ):
        page_schemas = StructType().add("page", IntegerType()), StructType().add(
            "entries", BinaryType()
        )
        self._singles = handle.getMapState(name, key, value)
        self._pages = handle.getMapState(f"{name}_pages", *page_schemas)
        self._schema = to_arrow_schema(StructType([*key, *value]))
        self._key_width = len(key)

    def open(self, n_keys: int = 0) -> None:
        """Initialize the map for the current shard, expecting updates to about `n_keys` keys."""
        self._opened: dict[int, dict[tuple, tuple]] = {}
        self._changed_pages: set[int] = set()
        self._changed_singles: dict[tuple, tuple] = {}
        self._has_singles, self._has_pages = (
            self._singles.exists(),
            self._pages.exists(),
        )
        self._in_bulk = n_keys > PAGES and n_keys * KEYS_PER_CHANGE >= PAGES * len(
            self._page(0)
        )
        if self._in_bulk and self._has_singles:
            for key, value in self._singles.iterator():
                self.updateValue(tuple(key), tuple(value))
            self._singles.clear()
            self._has_singles = False

    def flush(self) -> None:
        for key, value in self._changed_singles.items():
            self._singles.updateValue(key, value)
        for page_id in self._changed_pages:
            if page := self._opened[page_id]:
                self._pages.updateValue((page_id,), (self._packed(page),))
            else:
                self._pages.removeKey((page_id,))

    def exists(self) -> bool:
        return bool(
            self._has_singles
            or self._has_pages
            or self._changed_singles
            or self._changed_pages
        )

    def getValue(self, key: tuple) -> tuple | None:
        override = self._changed_singles.get(key) or (
            self._has_singles and self._singles.getValue(key)
        )
        return override or self._page(_page_for_key(key)).get(key)

    def updateValue(self, key: tuple, value: tuple) -> None:
        if self._in_bulk:
            self._changed_pages.add(page_id := _page_for_key(key))
            self._page(page_id)[key] = value
        else:
            self._changed_singles[key] = value

    def removeKey(self, key: tuple) -> None:
        self._changed_singles.pop(key, None)
        if self._has_singles:
            self._singles.removeKey(key)
        if self._page(page_id := _page_for_key(key)).pop(key, None):
            self._changed_pages.add(page_id)

    def iterator(self) -> Iterator[tuple[tuple, tuple]]:
        paged_entries = {
            key: value
            for page_id in range(PAGES)
            for key, value in self._page(page_id).items()
        }
        overrides = (
            {tuple(key): value for key, value in self._singles.iterator()}
            if self._has_singles
            else {}
        )
        return iter((paged_entries | overrides | self._changed_singles).items())

    def _page(self, page_id: int) -> dict[tuple, tuple]:
        if page_id not in self._opened:
            stored = self._has_pages and self._pages.getValue((page_id,))
            columns = (
                [_to_pylist(column) for column in _deserialize_page(stored[0]).columns]
                if stored
                else []
            )
            self._opened[page_id] = dict(
                zip(zip(*columns[: self._key_width]), zip(*columns[self._key_width :]))
            )
        return self._opened[page_id]

    def _packed(self, page: dict[tuple, tuple]) -> bytes:
        columns = (*zip(*page), *zip(*page.values()))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, self._schema) as writer:
            writer.write_batch(
                pa.record_batch(
                    list(map(pa.array, columns, self._schema.types)),
                    schema=self._schema,
                )
            )
        return sink.getvalue().to_pybytes()


def _page_for_key(key: tuple) -> int:
    return zlib.crc32(ascii(key).encode()) % PAGES


def _deserialize_page(page_bytes: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(page_bytes).read_next_batch()


def _to_pylist(column: pa.Array) -> list:
    """Convert `column` to a Python list, avoiding the per-element overhead of `to_pylist` on numeric lists."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    flat_values = column.values.to_numpy().tolist()
    return [
        flat_values[start:stop]
        for start, stop in pairwise(column.offsets.to_numpy().tolist())
    ]


def _read_state(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    return spark.read.format("statestore").option("stateVarName", name).load(checkpoint)


def read_map_state(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """Read the keys and values of a map state from a query's checkpoint."""
    return _read_state(spark, checkpoint, name).select(
        "user_map_key.*", "user_map_value.*"
    )


def read_paged_map(
    spark: SparkSession, checkpoint: str, name: str, key_cols: list[str]
) -> DataFrame:
    """Read the checkpointed keys and values of a `PagedMap`, or of a plain map state not yet migrated to one.

    Rows are grouped by page because a single Arrow batch would load thousands of pages into a task at once.
    """

    def unpack_page(page: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_deserialize_page(entries.as_py()) for entries in page["entries"]]
        )

    overrides_df = read_map_state(spark, checkpoint, name)
    metadata_df = spark.read.format("state-metadata").load(checkpoint)
    if metadata_df.where(
        metadata_df["operatorProperties"].contains(f"{name}_pages")
    ).isEmpty():
        return overrides_df
    pages_df = _read_state(spark, checkpoint, f"{name}_pages").select(
        "key.*", "user_map_key.*", "user_map_value.*"
    )
    entries_df = pages_df.groupBy(*pages_df.drop("entries").columns).applyInArrow(
        unpack_page, overrides_df.schema.toNullable()
    )
    return entries_df.join(
        overrides_df,
        [entries_df[key].eqNullSafe(overrides_df[key]) for key in key_cols],
        "left_anti",
    ).unionByName(overrides_df)
