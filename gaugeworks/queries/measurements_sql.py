"""SQL expressions for derived measurement columns, shared by the other SQL modules."""

WHITE_SPACE = r"[\t-\r\x{85}\pZ]"

ENTITY = r"string_split(file_name, '\')[-1]"
MACHINE = r"string_split(file_name, '\')[3]"
FEATURE = " || '.' || ".join(
    f"coalesce(header_{level}, 'None')" for level in range(1, 6)
)
IS_COMPOUND = "coalesce(regexp_matches(value, 'x|,'), false)"

_DECIMAL = rf"""TRY_CAST(regexp_extract(
    value, '^{WHITE_SPACE}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){WHITE_SPACE}*$', 1) AS DOUBLE)"""
NUMBER = f"CASE WHEN isfinite({_DECIMAL}) THEN {_DECIMAL} END"


def strict_timestamp_sql(expr: str, pattern: str) -> str:
    """Build SQL that parses ``expr`` as a timestamp, yielding null unless it round-trips exactly."""
    parsed = f"try_strptime({expr}, '{pattern}')"
    is_valid = f"strftime({parsed}, '{pattern}') = {expr} AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


WRITTEN_AT = strict_timestamp_sql("last_write_time", "%Y-%m-%d %H:%M:%S")

READINGS_CTES = f"""
numbers AS (SELECT *, {FEATURE} AS feature, {NUMBER} AS number FROM measurements),
readings AS (SELECT * FROM numbers WHERE number IS NOT NULL)"""
