"""Strict parsing of JSON Lines records, shared by uploaded files and streaming messages.

Spark's JSON reader is more permissive than the feeds allow: it reads an array as multiple records
and ignores any content after the first value.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    expr,
    from_json,
    json_object_keys,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)

from tillworks.functions.columns import ColumnOrName, column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Matches an array, object, boolean or number that was parsed into a string field.
_NON_STRING_PATTERN = (
    r'\n(?:[\[{"]|(?:true|false|-?\d++(?:\.\d++)?(?:[Ee][-+]?\d++)?)\n)'
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Tokenizes valid JSON into strings, single brackets or commas, and the text between them.
_TOKEN_PATTERN = _STRING_PATTERN + r'|[\[\]{},]|[^"\[\]{},]++'

# Maps each Spark type a variant can hold to its JSON type name.
_JSON_TYPE_NAMES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "long",
    "DECIMAL": "double",
    "DOUBLE": "double",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "struct",
}


def struct_ddl(fields: Mapping[str, str]) -> str:
    """Return the DDL string for a struct with the given field types."""
    return "struct<" + ", ".join(f"`{name}`: {t}" for name, t in fields.items()) + ">"


def with_parsed_json_object(
    df: DataFrame,
    output_col: str,
    json_col: str,
    schema: str,
    only_if: Column | None = None,
) -> DataFrame:
    """Parse a string column into a struct or map; null unless it is exactly one JSON object.

    Missing fields and type mismatches become null, and a string field accepts any value as its
    JSON text. A ``variant`` field keeps its JSON type and is null only if it is missing. Rows that
    fail ``only_if`` are not parsed.

    The input is wrapped in an envelope, so trailing content either invalidates the envelope or
    adds elements to its array. Exploding that array also stops Catalyst from inlining the parse
    into downstream filters and field accesses.
    """
    envelope = from_json(
        concat(lit('{"items":['), json_col, lit('],"closed":true}')),
        f"items array<{schema}>, closed boolean, flawed string",
        _STRICT_JSON_OPTIONS,
    )
    should_parse = (
        ~_closes_envelope(json_col)
        if only_if is None
        else only_if & ~_closes_envelope(json_col)
    )
    # A type mismatch also populates the corrupt record column, but the JSON is still valid.
    is_valid = f"{output_col}.flawed IS NULL OR json_object_keys({output_col}.flawed) IS NOT NULL"
    is_complete = expr(
        f"{output_col}.closed AND size({output_col}.items) = 1 AND ({is_valid})"
    )
    parsed = explode_outer(when(is_complete, col(f"{output_col}.items")))
    return df.withColumn(output_col, when(should_parse, envelope)).withColumn(
        output_col, parsed
    )


def may_contain_non_string(values: Iterable[ColumnOrName]) -> Column:
    """Check whether any parsed string field could have come from a non-string JSON value."""
    return concat_ws("\n", lit(""), *values, lit("")).rlike(_NON_STRING_PATTERN)


def extract_raw_fields(json_col: ColumnOrName) -> Column:
    """Return the ``key`` and raw ``value`` of each top-level field in a valid JSON object."""
    json_col = column(json_col)

    def scan_token(state: Column, token: Column) -> Column:
        end = state["end"] + length(token)
        depth = (
            state["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        is_delimiter = ((depth == 1) & token.isin("{", ",")) | (
            (depth == 0) & (token == "}")
        )
        offsets = when(is_delimiter, array_append(state["borders"], end))
        return build_state(end, depth, offsets.otherwise(state["borders"]))

    def build_state(end: Column, depth: Column, offsets: Column) -> Column:
        return struct(end.alias("end"), depth.alias("depth"), offsets.alias("borders"))

    def parse_field(member: Column) -> Column:
        pattern = rf"(?s)\A\s*({_STRING_PATTERN})\s*:\s*(.*\S)"
        name, value = (regexp_extract(member, pattern, group) for group in (1, 2))
        return struct(
            try_parse_json(name).cast("string").alias("key"), value.alias("value")
        )

    def split_fields(offsets: Column) -> Column:
        return transform(
            F.slice(offsets, 2, size(offsets)),
            lambda end, i: let(
                substring(json_col, offsets[i] + 1, end - offsets[i] - 1), parse_field
            ),
        )

    initial_state = build_state(lit(0), lit(0), array().cast("array<int>"))
    tokens = regexp_extract_all(json_col, lit(_TOKEN_PATTERN), 0)
    fields = aggregate(
        tokens, initial_state, scan_token, lambda state: split_fields(state["borders"])
    )
    return F.filter(fields, lambda field: field["key"].isNotNull())


def to_json_type_name(spark_type: Column) -> Column:
    """Map a ``schema_of_variant`` result, such as ``DECIMAL(3,2)``, to its JSON type name."""
    cases = [
        when(spark_type.startswith(prefix), name)
        for prefix, name in _JSON_TYPE_NAMES.items()
    ]
    return coalesce(*cases)


def is_text(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def extract_string_elements(value: Column) -> Column:
    """Return the string elements of a variant array, or null if the variant is not an array."""
    return F.filter(value.try_cast("array<variant>"), is_text).cast("array<string>")


def to_json_message(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as single-line JSON, including null fields."""
    record = struct(*[value.alias(name) for name, value in fields.items()])
    return to_json(record, {"ignoreNullFields": "false"})


def _closes_envelope(json_col: str) -> Column:
    """Check whether an unmatched bracket would close the envelope's array and hide trailing text."""
    may_close = col(json_col).contains("]") & col(json_col).rlike(r"\}\s*\]")
    return (
        may_close
        & json_object_keys(concat(lit('{"item":'), json_col, lit("}"))).isNull()
    )
