"""Strictly typed accessors for JSON stored in variant columns.

Spark's casts are lenient: they coerce the number 5 to "5" and the string "5" to a number.
These accessors return null unless the value has the requested JSON type.
"""

import json
import re

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNLIMITED_JSON_OPTIONS = {
    "mode": "FAILFAST",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
# Matches a JSON string literal, including an unterminated one in truncated input.
_STRING = re.compile(r'"(?:[^"\\]|\\.)*+"?')


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse `input_col` into variant `output_col`; null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect this, the input is
    wrapped in an array with its hash as a sentinel, which must parse as the second element.

    Spark also rejects valid JSON with duplicate keys or very long strings. Only rejected inputs go
    through a fallback parser, which keeps the last value of each duplicate key. Valid JSON that is
    too large or deeply nested for the fallback fails the job instead of being treated as malformed.
    """
    sentinel = F.xxhash64(input_col)
    wrapped = F.concat(
        F.lit("["), F.col(input_col), F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    fallback = F.get(
        parse_trusted_json(
            _deduplicate_json_keys(F.when(F.isnull(output_col), F.col(input_col)))
        ),
        0,
    )
    return (
        df.withColumn(output_col, F.try_parse_json(wrapped))
        .withColumn(
            output_col,
            F.when(is_single_value, F.try_variant_get(output_col, "$[0]", "variant")),
        )
        .withColumn(output_col, F.coalesce(output_col, fallback))
    )


def parse_trusted_json(values: Column) -> Column:
    """Parse comma-separated JSON written by this library into variants, with no length limit."""
    return F.from_json(
        F.concat(F.lit("["), values, F.lit("]")),
        "array<variant>",
        _UNLIMITED_JSON_OPTIONS,
    )


def _deduplicate_json_keys(json_strings: Column) -> Column:
    """Reserialize JSON strings without duplicate keys, returning null for invalid JSON."""

    def reject_constant(constant: str) -> None:
        raise json.JSONDecodeError("JSON has no such number", constant, 0)

    def normalize_json(text: str | None) -> str | None:
        try:
            return (
                json.dumps(json.loads(text, parse_constant=reject_constant))
                if text
                else None
            )
        except json.JSONDecodeError:
            return None
        except (RecursionError, ValueError):
            # Hit the nesting or number length limit; unbalanced brackets still prove it malformed.
            without_strings = _STRING.sub("", text)
            if without_strings.count("[") == without_strings.count(
                "]"
            ) and without_strings.count("{") == without_strings.count("}"):
                raise
            return None

    @F.arrow_udf("string")
    def normalize_json_batch(batch: pyarrow.Array) -> pyarrow.Array:
        return pyarrow.array(map(normalize_json, batch.to_pylist()), pyarrow.string())

    return normalize_json_batch(json_strings)


def json_field(value: Column, path: str) -> Column:
    """Return the variant at `path`, including JSON null; SQL null only if the path is missing."""
    return F.try_variant_get(value, path, "variant")


def _type_at(value: Column, path: str) -> Column:
    return F.schema_of_variant(json_field(value, path))


def json_string(value: Column, path: str) -> Column:
    return F.when(
        _type_at(value, path) == "STRING", F.try_variant_get(value, path, "string")
    )


def json_integer(value: Column, path: str) -> Column:
    return F.when(
        _type_at(value, path) == "BIGINT", F.try_variant_get(value, path, "bigint")
    )


def json_number(value: Column, path: str) -> Column:
    castable_non_number = _type_at(value, path).isin("STRING", "BOOLEAN")
    return F.when(~castable_non_number, F.try_variant_get(value, path, "double"))


def json_array(value: Column, path: str) -> Column:
    """Return the array at `path` as variants, or an empty array if there is none."""
    return F.coalesce(F.try_variant_get(value, path, "array<variant>"), F.array())


def is_json_object(value: Column, path: str = "$") -> Column:
    """Check for a JSON object at `path`. Only objects cast to a struct, regardless of fields."""
    return F.try_variant_get(value, path, "struct<any_field: variant>").isNotNull()
