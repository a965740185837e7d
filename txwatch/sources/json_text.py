"""Row-at-a-time JSON parsing for the rare payloads that exceed Spark's parser limits or need repair."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Collection, Mapping
from decimal import ROUND_FLOOR, Context
from itertools import chain

# Approximate limits of Spark's parser on number length, nesting depth and field name length.
MOST_DIGITS_OR_LEVELS, LONGEST_NAME = 900, 40_000

NUMBER_PATTERN = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++', re.DOTALL)

# Timestamps at or above this value are interpreted as epoch milliseconds.
MIN_EPOCH_MILLIS = 10**11


class RawNumber(str):
    """A JSON number preserved as its original text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not standard JSON")


def _parse_tokens(tokens: list[str]) -> object:
    return json.loads(
        "".join(tokens),
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=_reject_constant,
    )


def read_shallow(payload: bytes, levels: int) -> object:
    """Parse a standard JSON payload of any size, returning None if it is invalid.

    Containers nested deeper than `levels` are validated and replaced with empty arrays.
    """
    stack: list[list[str]] = [[]]
    try:
        for token in TOKEN_PATTERN.findall(payload.decode()):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 1:
                container_tokens = stack.pop()
                if len(stack) > levels:
                    _parse_tokens(container_tokens)
                    container_tokens = ["[]"]
                stack[-1] += container_tokens
        return _parse_tokens(list(chain(*stack))) if len(stack) == 1 else None
    except ValueError:
        return None


def write_fields(fields: Mapping[str, object], names: Collection[str]) -> bytes:
    """Serialize the named fields as a JSON object. Overlong numbers are shortened to a float approximation."""

    def serialize_value(value: object) -> str:
        if not isinstance(value, RawNumber):
            return json.dumps([] if isinstance(value, list | dict) else value)
        return (
            value
            if len(value) < MOST_DIGITS_OR_LEVELS
            else repr(float(value)).replace("inf", "1e999")
        )

    return (
        "{"
        + ",".join(
            f'"{name}":{serialize_value(fields[name])}'
            for name in names
            if name in fields
        )
        + "}"
    ).encode()


def within_limits(payload: bytes, names: Collection[str]) -> bytes | None:
    """Return a payload that decodes equivalently within Spark's parser limits, or None if it is not an object."""
    fields = read_shallow(payload, levels=1)
    return write_fields(fields, names) if isinstance(fields, dict) else None


def repaired(
    payload: bytes, names: Collection[str], numeric: Collection[str], time: str
) -> bytes | None:
    """Fix common producer errors in a well-formed payload, returning None if it contains no object.

    Unwraps a single-object array, lowercases field names, unquotes `numeric` fields, and converts
    the `time` field from milliseconds or fractional seconds to whole seconds.
    """
    parsed = read_shallow(payload, levels=2)
    parsed = parsed[0] if isinstance(parsed, list) and len(parsed) == 1 else parsed
    if not isinstance(parsed, dict):
        return None
    fields = {name.lower(): value for name, value in parsed.items() if name.isascii()}
    for name in numeric:
        if isinstance(fields.get(name), str) and NUMBER_PATTERN.fullmatch(fields[name]):
            fields[name] = RawNumber(fields[name])
    if (
        isinstance(fields.get(time), RawNumber)
        and abs(float(fields[time])) < MIN_EPOCH_MILLIS**2
    ):
        timestamp = math.floor(
            Context(prec=40, rounding=ROUND_FLOOR, traps=[]).create_decimal(
                fields[time]
            )
        )
        fields[time] = timestamp // 1000 if timestamp >= MIN_EPOCH_MILLIS else timestamp
    return write_fields(fields, names)
