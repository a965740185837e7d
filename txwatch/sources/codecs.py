"""JSON and Avro codecs that convert between raw broker messages and typed records, in batch or streaming.

Decoding preserves every message and its columns, and adds a `status` and the record's fields. The
fields are null unless the status is 'ok'.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    isnull,
    lit,
    octet_length,
    regexp_count,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from txwatch.functions.validity import is_valid
from txwatch.operators.groups import prefetch_batches
from txwatch.schemas import RULE_SCHEMA, TRANSACTION_SCHEMA
from txwatch.sources import avro_binary, json_text

OK = "ok"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_VALUE = "bad_value"


def _evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns through a generator so that predicate pushdown cannot duplicate their evaluation."""
    evaluated = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(evaluated)))


def rewrite_payloads(
    payload: Column, rewrite: Callable[[bytes], bytes | None]
) -> Column:
    """Apply a Python function to each non-null payload."""

    @arrow_udf("binary")
    def rewrite_batch(payloads: pa.Array) -> pa.Array:
        rewritten = pa.array(
            map(rewrite, payloads.drop_null().to_pylist()), payloads.type
        )
        return pc.replace_with_mask(payloads, payloads.is_valid(), rewritten)

    return rewrite_batch(payload)


def _variant_type_sql(variant: str) -> str:
    """Return a SQL expression for a variant's type, which is null for both a JSON null and a missing field."""
    return f"nullif(schema_of_variant({variant}), 'VOID')"


class Codec(ABC):
    """Base class for encoding and decoding a message format."""

    def decode_transactions(self, messages_df: DataFrame) -> DataFrame:
        int_fields = [
            field.name
            for field in TRANSACTION_SCHEMA
            if isinstance(field.dataType, IntegerType)
        ]
        return self.decode(messages_df, TRANSACTION_SCHEMA).withColumns(
            {name: col(name).cast("long") for name in int_fields}
        )

    def decode_rules(self, messages_df: DataFrame) -> DataFrame:
        return self.decode(messages_df, RULE_SCHEMA)

    def decode(
        self, messages_df: DataFrame, schema: StructType, payload: Column | None = None
    ) -> DataFrame:
        parsed_df = self._parse(
            messages_df, schema, col("payload") if payload is None else payload
        )
        status = coalesce("_problem", when(is_valid(schema), OK).otherwise(BAD_VALUE))
        validated_fields = (
            when(col("status") == OK, col(name)).alias(name) for name in schema.names
        )
        return _evaluate_once(parsed_df, {"status": status}).select(
            *messages_df.columns, "status", *validated_fields
        )

    @abstractmethod
    def _parse(
        self, messages_df: DataFrame, schema: StructType, payload: Column
    ) -> DataFrame:
        """Add the schema's fields (null on type mismatch) and a `_problem` code for payloads that fail to parse."""

    @abstractmethod
    def encode(self, schema: StructType) -> Column:
        """Serialize the columns in `schema` to one binary message per row. Required columns must not be null."""

    @abstractmethod
    def write_files(
        self, df: DataFrame, schema: StructType, record_name: str, path: str
    ) -> None:
        """Write records of type `record_name` to a directory of files for downstream readers."""

    @abstractmethod
    def read_files(
        self,
        spark: SparkSession,
        schema: StructType,
        record_name: str,
        path: str | list[str],
    ) -> DataFrame:
        """Recursively read the output of `write_files` under `path`."""


class JsonCodec(Codec):
    """Codec for exactly one standard UTF-8 JSON object per message. Types are not coerced: "5" is not a number."""

    STRICT = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "unread",
    }

    def _parse(
        self, messages_df: DataFrame, schema: StructType, payload: Column
    ) -> DataFrame:
        # Spark coerces numbers to strings, so parse string fields as variants to preserve their JSON type.
        string_fields = [
            field.name for field in schema if isinstance(field.dataType, StringType)
        ]
        field_types = {
            field.name: (
                "VARIANT"
                if field.name in string_fields
                else field.dataType.simpleString()
            )
            for field in schema
        }
        parsed_df = _evaluate_once(
            messages_df, {"_readable": self._readable(payload, schema)}
        )
        payload = col("_readable")
        parsed_df = _evaluate_once(
            parsed_df, {"_typed": self._sole_object(payload, field_types)}
        )
        # Reparse the few payloads that fail typed parsing as variants to classify the error.
        untyped_record = self._sole_object(
            payload, dict.fromkeys(field_types, "VARIANT")
        )
        parsed_df = _evaluate_once(
            parsed_df, {"_untyped": when(isnull("_typed"), untyped_record)}
        )

        required_fields = [field.name for field in schema if not field.nullable]
        missing_typed_sql = " OR ".join(
            f"{_variant_type_sql(f'_typed.{n}') if n in string_fields else f'_typed.{n}'} IS NULL"
            for n in required_fields
        )
        missing_untyped_sql = " OR ".join(
            f"{_variant_type_sql(f'_untyped.{name}')} IS NULL"
            for name in required_fields
        )
        non_string_sql = " OR ".join(
            f"{_variant_type_sql(f'_typed.{name}')} <> 'STRING'"
            for name in string_fields
        )
        error_sql = f"""CASE
            WHEN _typed IS NULL AND _untyped IS NULL THEN '{MALFORMED}'
            WHEN IF(_typed IS NULL, {missing_untyped_sql}, {missing_typed_sql}) THEN '{MISSING_FIELD}'
            WHEN _typed IS NULL OR {non_string_sql} THEN '{BAD_VALUE}' END AS _problem"""
        field_exprs = (
            f"CAST(_typed.{field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return parsed_df.selectExpr(*messages_df.columns, error_sql, *field_exprs)

    def _readable(self, payload: Column, schema: StructType) -> Column:
        """Shrink the rare payloads that might exceed Spark's parser limits, leaving the rest unchanged."""
        size = octet_length(payload)
        digits_or_levels = regexp_count(payload.cast("string"), lit(r"[0-9\[{]"))
        may_exceed_limits = (size > json_text.MOST_DIGITS_OR_LEVELS) & (
            digits_or_levels > json_text.MOST_DIGITS_OR_LEVELS
        )
        is_oversized = (size > json_text.LONGEST_NAME) | may_exceed_limits
        reduced_payload = rewrite_payloads(
            when(is_oversized, payload),
            partial(json_text.within_limits, names=schema.names),
        )
        return when(is_oversized, reduced_payload).otherwise(payload)

    def _sole_object(self, payload: Column, field_types: dict[str, str]) -> Column:
        """Parse the payload into a struct, or null unless it is exactly one object matching `field_types`.

        Spark's parser stops after the first value, so parse [payload, sentinel] to detect trailing
        content. The sentinel is the payload's hash, which the payload cannot embed to forge it.
        """
        sentinel = xxhash64(payload).cast("string")
        text = try_validate_utf8(payload.cast("string"))
        fields_ddl = ", ".join(
            f"{name}: {data_type}" for name, data_type in field_types.items()
        )
        wrapped = concat(
            lit('{"pair":['), text, lit(',{"_seal":'), sentinel, lit("}]}")
        )
        parsed = from_json(
            wrapped,
            f"pair ARRAY<STRUCT<{fields_ddl}, _seal: STRING>>, unread STRING",
            self.STRICT,
        )

        def unwrap_if_valid(envelope: Column) -> Column:
            record = get(envelope["pair"], 0)
            trailer = get(envelope["pair"], 1)
            return when(
                envelope["unread"].isNull() & (trailer["_seal"] == sentinel), record
            )

        return transform(array(parsed), unwrap_if_valid)[0]

    def encode(self, schema: StructType) -> Column:
        return to_json(struct(*schema.names), {"ignoreNullFields": "false"}).cast(
            "binary"
        )

    def write_files(
        self, df: DataFrame, schema: StructType, record_name: str, path: str
    ) -> None:
        df.select(self.encode(schema).cast("string").alias("line")).write.mode(
            "overwrite"
        ).text(path)

    def read_files(
        self,
        spark: SparkSession,
        schema: StructType,
        record_name: str,
        path: str | list[str],
    ) -> DataFrame:
        lines_df = spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
            "value", "payload"
        )
        return lines_df.select(
            from_json("payload", schema).alias("record"), "payload"
        ).select("record.*", "payload")


class AvroCodec(Codec):
    """Codec for one headerless Avro binary record per message.

    Incoming records have no unions. In outgoing ones, a nullable field is a union of null and its type.
    """

    FILE_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
    TYPE_NAMES = {
        IntegerType(): "int",
        LongType(): "long",
        FloatType(): "float",
        StringType(): "string",
    }

    # Rules with this writer version have no `type` field and are decoded with the default type.
    UNTYPED_RULE_VERSION = 1
    DEFAULT_RULE_TYPE = "AVG"

    def decode_rules(self, messages_df: DataFrame) -> DataFrame:
        if "writer_version" not in messages_df.columns:
            return self.decode(messages_df, RULE_SCHEMA)
        encoded_default = avro_binary.write_field(
            pa.array([self.DEFAULT_RULE_TYPE]), "string", nullable=False
        )[0].as_py()
        type_prefix = when(
            col("writer_version") == self.UNTYPED_RULE_VERSION, encoded_default
        ).otherwise(b"")
        return self.decode(messages_df, RULE_SCHEMA, concat(type_prefix, "payload"))

    def _parse(
        self, messages_df: DataFrame, schema: StructType, payload: Column
    ) -> DataFrame:
        field_types = {field.name: self.TYPE_NAMES[field.dataType] for field in schema}
        raw_fields_ddl = ", ".join(
            f"{name} {'binary' if avro_type == 'string' else avro_type}"
            for name, avro_type in field_types.items()
        )

        @arrow_udf(f"{raw_fields_ddl}, intact boolean")
        def read_records(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for reader in map(avro_binary.RecordReader, prefetch_batches(batches)):
                columns = [reader.read(avro_type) for avro_type in field_types.values()]
                yield pa.StructArray.from_arrays(
                    [*columns, pa.array(reader.intact)], [*field_types, "intact"]
                )

        field_exprs = (
            (
                f"try_validate_utf8(string(_raw.{name})) AS {name}"
                if avro_type == "string"
                else f"_raw.{name}"
            )
            for name, avro_type in field_types.items()
        )
        parsed_df = _evaluate_once(
            messages_df, {"_raw": read_records(payload)}
        ).selectExpr("*", *field_exprs)
        all_not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in field_types)
        return parsed_df.selectExpr(
            "*",
            f"IF(_raw.intact AND {all_not_null_sql}, NULL, '{MALFORMED}') AS _problem",
        )

    def encode(self, schema: StructType) -> Column:
        field_specs = [
            (self.TYPE_NAMES[field.dataType], field.nullable) for field in schema
        ]

        @arrow_udf("binary")
        def write_records(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            for columns in prefetch_batches(batches):
                encoded_fields = (
                    avro_binary.write_field(values, *spec)
                    for values, spec in zip(columns, field_specs)
                )
                yield avro_binary.concat_binary(*encoded_fields)

        return write_records(*schema.names)

    def schema_text(self, schema: StructType, record_name: str) -> str:
        """Return the Avro schema JSON for the output of `encode` and `write_files`."""

        def to_avro_field(field: StructField) -> dict:
            avro_type = self.TYPE_NAMES[field.dataType]
            return {
                "name": field.name,
                "type": ["null", avro_type] if field.nullable else avro_type,
            }

        namespace = f"fraud.{record_name.lower()}"
        return json.dumps(
            {
                "type": "record",
                "name": record_name,
                "namespace": namespace,
                "fields": [*map(to_avro_field, schema)],
            }
        )

    def write_files(
        self, df: DataFrame, schema: StructType, record_name: str, path: str
    ) -> None:
        writer = (
            df.select(*schema.names).write.format(self.FILE_FORMAT).mode("overwrite")
        )
        writer.option("avroSchema", self.schema_text(schema, record_name)).save(path)

    def read_files(
        self,
        spark: SparkSession,
        schema: StructType,
        record_name: str,
        path: str | list[str],
    ) -> DataFrame:
        reader = (
            spark.read.format(self.FILE_FORMAT)
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        return reader.option("avroSchema", self.schema_text(schema, record_name)).load(
            path
        )


JSON, AVRO = JsonCodec(), AvroCodec()
CODECS = {"json": JSON, "avro": AVRO}
