"""Strict parsing of raw input text: CSV fields, numbers and JSON objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    from_json,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

# Tokens that represent null in input files. Matching is case-sensitive: "none" is a valid category.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

_CSV_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'
_DIGITS_PATTERN = r"\A[0-9]++\z"
_NON_DECIMAL_CHAR_PATTERN = r"[^0-9eE.+-]"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_document"


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so that each is evaluated once per row.

    With a plain projection, the optimizer would inline their expressions into every filter and
    field access that references them.
    """
    struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", inline(array(struct)))


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, removing outer quotes and unescaping inner ones.

    ``from_csv`` is not used because it reuses one parser per task, so a stray control character
    in one line leaks into the fields of the next.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def null_if_marked(text: Column) -> Column:
    """Replace values that exactly match one of :data:`NULL_TOKENS` with null."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_key(text: Column) -> Column:
    """Parse ASCII digits as a bigint, returning null for any other input or on overflow."""
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))


def parse_numbers(raw_values: Column) -> Column:
    """Leniently cast a string array to doubles. Validate with :func:`all_finite_decimals`."""
    return transform(raw_values, lambda text: text.try_cast("double"))


def all_finite_decimals(raw_values: Column, parsed_values: Column) -> Column:
    """Check that every non-null string is a finite decimal, with optional sign and exponent.

    Any other string that a cast accepts, such as 'inf', '1d' or ' 1', contains a non-decimal
    character. Searching for those once per row is several times cheaper than a regex per value.
    """
    finite_values = F.filter(parsed_values, lambda x: F.abs(x) < float("inf"))
    all_parsed = size(finite_values) == size(array_compact(raw_values))
    return all_parsed & ~array_join(raw_values, "").rlike(_NON_DECIMAL_CHAR_PATTERN)


def parse_json_object(json_text: Column, schema: StructType) -> Column:
    """Parse JSON with the given schema, returning null unless it is exactly one valid object.

    ``from_json`` alone ignores text after the first value and tolerates errors inside arrays. The
    input is therefore parsed as the first element of an array whose trailing sentinel must be
    reached, and its syntax is validated separately.
    """
    schema_with_sentinel = StructType(
        [*schema.fields, StructField(_SENTINEL_FIELD, BooleanType())]
    )
    wrapped = concat(lit("["), json_text, lit(f',{{"{_SENTINEL_FIELD}":true}}]'))
    values = from_json(wrapped, ArrayType(schema_with_sentinel), _STRICT_JSON_OPTIONS)

    def extract_single_object(parsed: Column) -> Column:
        is_complete = (size(parsed) == 2) & get(parsed, 1)[_SENTINEL_FIELD]
        return when(is_complete, get(parsed, 0))

    # Binding the parsed array to a lambda variable evaluates it once, however often it is used.
    document = transform(array(values), extract_single_object)[0]
    return when(try_parse_json(json_text).isNotNull(), document)
