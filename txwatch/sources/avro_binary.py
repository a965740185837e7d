"""Vectorized Avro binary encoding and decoding of flat records over Arrow batches.

`from_avro` needs an extra package, and it accepts trailing bytes and invalid UTF-8, which must
be quarantined here. Strings are passed as bytes, and Spark validates their encoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A varint stores seven bits per byte, least significant group first, in at most ten bytes.
VARINT_SHIFTS = range(0, 70, 7)


def _build_binary_array(sizes: np.ndarray, data: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())],
    )


class RecordReader:
    """Decodes a batch of payloads one field at a time, tracking which are well-formed in `intact`."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        self._data = np.append(np.frombuffer(data, np.uint8), np.uint8(0))
        self._at = offsets[:-1].copy()
        self._end = offsets[1:]
        self._intact = np.ones(len(payloads), bool)

    @property
    def intact(self) -> np.ndarray:
        """Boolean mask of the payloads that decoded without errors or trailing bytes."""
        return self._intact & (self._at == self._end)

    def read(self, avro_type: str) -> pa.Array:
        return pa.array(
            {"int": self._int, "float": self._float, "string": self._bytes}[avro_type]()
        )

    def _int(self) -> np.ndarray:
        zigzag = np.zeros(len(self._at), np.int64)
        active_rows = np.arange(len(self._at))
        for shift in VARINT_SHIFTS:
            byte = self._data.take(self._at[active_rows], mode="clip").astype(np.int64)
            zigzag[active_rows] |= (byte & 0x7F) << min(shift, 32)
            self._at[active_rows] += 1
            active_rows = active_rows[byte >= 0x80]
        self._intact[active_rows] = False
        self._intact &= zigzag < 2**32
        return ((zigzag >> 1) ^ -(zigzag & 1)).astype(np.int32)

    def _float(self) -> np.ndarray:
        raw_bytes = self._data.take(self._at[:, None] + np.arange(4), mode="clip")
        self._at += 4
        return raw_bytes.view("<f4").ravel()

    def _bytes(self) -> pa.Array:
        sizes = self._int()
        self._intact &= (sizes >= 0) & (sizes <= self._end - self._at)
        sizes = np.where(self._intact, sizes, 0)
        self._at += sizes
        return _build_binary_array(
            sizes,
            self._data[
                np.repeat(self._at - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            ],
        )


def _write_longs(values: np.ndarray) -> pa.Array:
    values = values.astype(np.int64)
    groups = ((values << 1) ^ (values >> 63)).view(np.uint64)[:, None] >> np.array(
        VARINT_SHIFTS, np.uint64
    )
    byte_mask = groups > 0
    byte_mask[:, 0] = True
    groups = groups[byte_mask]
    return _build_binary_array(
        byte_mask.sum(axis=1),
        np.where(groups > 0x7F, groups | 0x80, groups).astype(np.uint8),
    )


def concat_binary(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def write_field(values: pa.Array, avro_type: str, nullable: bool) -> pa.Array:
    """Return the shortest Avro encoding of each value. A nullable field is a union of null and its type."""
    is_not_null = values.is_valid()
    if avro_type == "string":
        utf8_bytes = values.cast(pa.binary()).fill_null(b"")
        encoded = concat_binary(
            _write_longs(pc.binary_length(utf8_bytes).to_numpy()), utf8_bytes
        )
    elif avro_type == "float":
        encoded = _build_binary_array(
            np.full(len(values), 4), values.fill_null(0).to_numpy().astype("<f4")
        )
    else:
        encoded = _write_longs(values.fill_null(0).to_numpy())
    if not nullable:
        return pc.if_else(is_not_null, encoded, None)
    return concat_binary(
        _write_longs(is_not_null.to_numpy(zero_copy_only=False)),
        pc.if_else(is_not_null, encoded, b""),
    )
