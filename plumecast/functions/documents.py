"""Parsing of JSON documents that may be truncated or contain type mismatches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from plumecast.functions.arrays import let

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "misfit"}


def _parse(text: Column, schema_ddl: str) -> Column:
    """Parse JSON text into a struct of `document`, `whole` and `misfit`.

    `whole` is true if the document spans the entire text. `misfit` is the corrupt record column, set if the
    parser skipped anything.

    Spark stops parsing after the first value, so the text is wrapped in an array between two sentinels. These
    hold the text's own hash, so it cannot forge them. Both stay in position only if the text is exactly one value.
    """
    text_hash = xxhash64(text)
    sentinel = concat(lit('{"seal":'), text_hash.cast("string"), lit("}"))
    wrapped = concat(
        lit('{"frame":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def unwrap(parsed: Column) -> Column:
        sentinel_hashes = parsed["frame"]["seal"]
        hash_matches = [
            get(sentinel_hashes, index) == text_hash.cast("string") for index in (0, 2)
        ]
        is_complete = (size(sentinel_hashes) == 3) & hash_matches[0] & hash_matches[1]
        fields = {
            "document": get(parsed["frame"], 1).dropFields("seal"),
            "whole": is_complete,
            "misfit": parsed["misfit"],
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    return let(
        from_json(
            wrapped,
            f"frame array<struct<seal string, {schema_ddl}>>, misfit string",
            _OPTIONS,
        ),
        unwrap,
    )


def _document_if_valid(parsed: Column) -> Column:
    return when(parsed["whole"] & parsed["misfit"].isNull(), parsed["document"])


def _parse_as_variants(text: Column, schema: StructType) -> Column:
    """Parse the fields as variants. These accept any value, so the result is null iff the text is not a JSON object."""
    return let(
        _parse(text, ", ".join(f"{name} variant" for name in schema.names)),
        _document_if_valid,
    )


def parse_json_object(text: Column, schema_ddl: str) -> Column:
    """Parse a complete JSON object, returning null for any other text. Fields with a type mismatch become null.

    Spark handles type mismatches and malformed JSON the same way. Only records it flags as corrupt are
    parsed a second time, to distinguish the two cases.
    """
    is_json = _parse_as_variants(text, StructType.fromDDL(schema_ddl)).isNotNull()
    return let(
        _parse(text, schema_ddl),
        lambda parsed: coalesce(
            _document_if_valid(parsed), when(is_json, parsed["document"])
        ),
    )


def parse_json_object_lenient(text: Column, schema_ddl: str) -> Column:
    """Like `parse_json_object`, but a type mismatch in an array nulls only that element, not the whole array.

    Supported field types are strings, doubles and nested arrays of them.
    """
    schema = StructType.fromDDL(schema_ddl)

    def cast_fields(variants: Column) -> Column:
        typed_fields = [
            from_variant(variants[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
        return when(variants.isNotNull(), struct(*typed_fields))

    return coalesce(
        let(_parse(text, schema_ddl), _document_if_valid),
        let(_parse_as_variants(text, schema), cast_fields),
    )


def from_variant(value: Column, data_type: DataType) -> Column:
    """Convert a variant to a string, a double or an array of them. Type mismatches become null."""
    if isinstance(data_type, ArrayType):
        return transform(
            value.try_cast("array<variant>"),
            lambda x: from_variant(x, data_type.elementType),
        )
    if isinstance(data_type, StringType):
        return when(schema_of_variant(value) == "STRING", value.cast("string"))
    # Serializing to JSON keeps the quotes around numeric strings, so the cast rejects them.
    return to_json(value).try_cast("double")
