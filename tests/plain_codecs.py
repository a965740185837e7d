"""Single-message reference decoders and an encoder in plain Python, used to verify the codecs."""

from __future__ import annotations

import io
import json
import math
import struct

import numpy as np
from pyspark.sql.types import FloatType, StringType, StructType


def _validate_record(values: list, record: StructType) -> tuple:
    for value, field in zip(values, record):
        if (
            isinstance(value, float)
            and not math.isfinite(value)
            or field.name == "duration"
            and value < 0
        ):
            return _rejected_row("bad_value", record)
    return "ok", *values


def _rejected_row(status: str, record: StructType) -> tuple:
    return status, *[None] * len(record)


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def decode_json(payload: bytes | None, record: StructType) -> tuple:
    try:
        parsed = json.loads(
            (payload or b"").decode(), parse_constant=_reject_json_constant
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return _rejected_row("malformed", record)
    if any(parsed.get(field.name) is None for field in record if not field.nullable):
        return _rejected_row("missing_field", record)

    values = []
    for field in record:
        value = parsed.get(field.name)
        if isinstance(field.dataType, StringType):
            is_valid = value is None or type(value) is str
        elif isinstance(field.dataType, FloatType):
            with np.errstate(over="ignore"):
                is_valid = type(value) in (int, float)
                value = is_valid and float(np.float32(float(str(value))))
        else:
            is_valid = type(value) is int and -(2**31) <= value < 2**31
        if not is_valid:
            return _rejected_row("bad_value", record)
        values.append(value)
    return _validate_record(values, record)


def _read_exactly(stream: io.BytesIO, size: int) -> bytes:
    if size < 0 or len(data := stream.read(size)) < size:
        raise ValueError("cut off")
    return data


def _read_int(stream: io.BytesIO) -> int:
    zigzag = 0
    for byte_index in range(10):
        byte = _read_exactly(stream, 1)[0]
        zigzag += byte % 128 * 128**byte_index
        if byte < 128:
            break
    if byte >= 128 or zigzag >= 2**32:
        raise ValueError("too large")
    return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2


def decode_avro(payload: bytes | None, record: StructType) -> tuple:
    stream, values = io.BytesIO(payload or b""), []
    try:
        for field in record:
            if isinstance(field.dataType, StringType):
                values.append(_read_exactly(stream, _read_int(stream)).decode())
            elif isinstance(field.dataType, FloatType):
                values.extend(struct.unpack("<f", _read_exactly(stream, 4)))
            else:
                values.append(_read_int(stream))
    except ValueError:
        return _rejected_row("malformed", record)
    return (
        _rejected_row("malformed", record)
        if stream.read()
        else _validate_record(values, record)
    )


def decode_message(message: dict, feed: str, record: StructType) -> tuple:
    if feed == "json":
        return decode_json(message["payload"], record)
    default_type = encode_avro("AVG") if message.get("writer_version") == 1 else b""
    return decode_avro(default_type + (message["payload"] or b""), record)


def encode_avro(*values) -> bytes:
    encoded = b""
    for value in values:
        if isinstance(value, str):
            encoded += encode_avro(len(value.encode())) + value.encode()
        elif isinstance(value, float):
            encoded += struct.pack("<f", value)
        else:
            zigzag = 2 * value if value >= 0 else -2 * value - 1
            while zigzag >= 128:
                encoded = encoded + bytes([128 + zigzag % 128])
                zigzag = zigzag // 128
            encoded += bytes([zigzag])
    return encoded
