"""DuckDB SQL expressions for the money and time rules, used by each package's ``sql`` module."""

_FIXED_POINT_SCALE = 10**10


def decimal(amount: str) -> str:
    """Cast a double to a decimal via its string representation."""
    return f"TRY_CAST(CAST({amount} AS VARCHAR) AS DECIMAL(28, 10))"


def double(value: str) -> str:
    """Cast a decimal to the nearest double."""
    return f"CAST(CAST({value} AS VARCHAR) AS DOUBLE)"


def round_to_cents(value: str) -> str:
    return double(f"round({value}, 2)")


def sum_money(amount: str) -> str:
    """Sum a column of doubles exactly and round to two decimal places."""
    return round_to_cents(f"sum({decimal(amount)})")


def divide_and_round(
    dividend: str, divisor: str, places: int = 2, factor: int = 1
) -> str:
    """Compute ``factor * dividend / divisor`` in integer arithmetic, rounding half away from zero."""
    num = f"CAST(abs({dividend}) * {_FIXED_POINT_SCALE}::HUGEINT AS HUGEINT) * {factor * 10**places}"
    denom = f"nullif(CAST(({divisor}) * {_FIXED_POINT_SCALE}::HUGEINT AS HUGEINT), 0)"
    return f"(sign({dividend}) * ((2 * {num} + {denom}) // (2 * {denom})))::DOUBLE / {10**places}"


def time(text: str) -> str:
    """Parse an ISO-8601 string as a timestamp; null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return f"CASE WHEN {is_valid} THEN TRY_CAST({text} AS TIMESTAMP) END"


def json_object(text: str) -> str:
    """Return the text if it is a single JSON object, otherwise null."""
    return f"CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\\s*\\{{') THEN {text} END"


def json_field(document: str, name: str, sql_type: str) -> str:
    """Extract a top-level field; null if its JSON type does not match ``sql_type``."""
    json_type = f"json_type({document}, '$.{name}')"
    text = f"({document} ->> '$.{name}')"
    allowed_types, value = {
        "string": ("'VARCHAR'", text),
        "timestamp_ntz": ("'VARCHAR'", time(text)),
        "boolean": ("'BOOLEAN'", f"TRY_CAST({text} AS BOOLEAN)"),
        "int": ("'BIGINT', 'UBIGINT'", f"TRY_CAST({text} AS INTEGER)"),
        "bigint": ("'BIGINT', 'UBIGINT'", f"TRY_CAST({text} AS BIGINT)"),
        "double": ("'BIGINT', 'UBIGINT', 'DOUBLE'", f"TRY_CAST({text} AS DOUBLE)"),
        "array<string>": ("'ARRAY'", f"json_extract_string({document}, '$.{name}[*]')"),
    }[sql_type]
    return f"CASE WHEN {json_type} IN ({allowed_types}) THEN {value} END"
