"""Typed parsers for the marketplace's string-only exports. Malformed values become null.

Spark's casts are too permissive for this data (`1e3`, `yes`, `2025-3`, timestamps without a time zone), so each
parser validates the format first. Leading and trailing whitespace is ignored.
"""

_NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DOTTED_DATE_PATTERN = r"\d\d\.\d\d\.(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _when_matches(text: str, pattern: str, value: str) -> str:
    return rf"IF({text} RLIKE r'^\s*(?:{pattern})\s*\z', {value}, NULL)"


def _parse_number(field: str, sql_type: str, json: bool) -> str:
    """Parse a number as `sql_type`. Scientific notation is accepted only for unquoted JSON numbers."""
    text = f"string({field})" if json else field
    validated_cast = _when_matches(
        text, _NUMBER_PATTERN, f"try_cast({text} AS {sql_type})"
    )
    return (
        _cast_from_json_text(
            field, "_printed >= '-' AND _printed < ':'", sql_type, validated_cast
        )
        if json
        else validated_cast
    )


def _cast_from_json_text(
    field: str, condition: str, sql_type: str, otherwise: str
) -> str:
    """Cast a variant via its JSON string, `_printed`, when `condition` holds. A direct cast is much slower."""
    value = f"IF({condition}, try_cast(_printed AS {sql_type}), {otherwise})"
    return f"transform(array(to_json({field})), _printed -> {value})[0]"


def _looks_like_integer(text: str) -> str:
    return f"{text} >= '0' AND {text} < ':' AND NOT contains({text}, '.')"


def read_decimal(
    text: str, precision: int = 18, scale: int = 2, *, json: bool = False
) -> str:
    """Parse a decimal, rounding half away from zero to `scale`. Set `json` for a variant field of parsed JSON."""
    return _parse_number(text, f"DECIMAL({precision}, {scale})", json)


def read_count(text: str, *, json: bool = False) -> str:
    """Parse an integer. `4.0` becomes 4, and fractions round half away from zero."""
    rounded = read_decimal(text, 19, 0, json=json)
    digits = "_digits" if json else text
    # Fast path: nearly all counts are plain digits. The integer cast is already strict and several times cheaper.
    count = f"IF({_looks_like_integer(digits)}, try_cast({digits} AS BIGINT), try_cast({rounded} AS BIGINT))"
    if not json:
        return count
    unquoted = f"transform(array(string({text})), {digits} -> {count})[0]"
    return _cast_from_json_text(
        text, _looks_like_integer("_printed"), "BIGINT", unquoted
    )


def parse_double(field: str) -> str:
    """Parse a JSON variant field as a double."""
    return _parse_number(field, "DOUBLE", json=True)


def parse_boolean(text: str) -> str:
    """Parse `true` or `false`, ignoring case."""
    return _when_matches(text, "(?i)true|false", f"({text} RLIKE '[tT]')")


def parse_date(text: str) -> str:
    """Parse a valid date in YYYY-MM-DD format."""
    return _when_matches(text, _DATE_PATTERN, f"try_cast({text} AS DATE)")


def parse_dotted_date(text: str) -> str:
    """Parse a valid date in DD.MM.YYYY format."""
    iso_date = rf"regexp_replace({text}, r'(\d+)\.(\d+)\.(\d+)', '$3-$2-$1')"
    return _when_matches(text, _DOTTED_DATE_PATTERN, f"try_cast({iso_date} AS DATE)")


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 timestamp with an offset or `Z` and optional fractional seconds."""
    return _when_matches(
        text,
        rf"{_DATE_PATTERN}T{_TIME_PATTERN}(?:\.\d+)?{_OFFSET_PATTERN}",
        f"try_cast({text} AS TIMESTAMP_LTZ)",
    )


def parse_timestamp_ntz(text: str) -> str:
    """Parse YYYY-MM-DD HH:MM:SS as a timestamp without a time zone."""
    return _when_matches(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}", f"try_cast({text} AS TIMESTAMP_NTZ)"
    )


def parse_json(text: str, schema: str) -> str:
    """Parse a JSON string once using `schema`, returning null if it is malformed.

    A field that does not match the schema becomes null without affecting the others. Declare text as `string`
    and numbers as `variant` to preserve precision, then convert them with the parsers above. Spark ignores
    trailing content after a complete value, so the input is wrapped in an array with its hash as a sentinel.
    The sentinel is the second element only if the input is exactly one complete value.
    """
    sentinel = f"xxhash64({text})"
    parsed_array = f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))"
    value = f"try_variant_get(sealed, '$[0]', '{' '.join(schema.split())}')"
    is_single_value = f"try_variant_get(sealed, '$[1]', 'long') = {sentinel}"
    result = f"CASE WHEN {is_single_value} THEN {value} WHEN sealed IS NULL THEN {_parse_json_with_duplicate_keys(text, schema, sentinel)} END"
    return f"transform(array({parsed_array}), sealed -> {result})[0]"


def _parse_json_with_duplicate_keys(text: str, schema: str, sentinel: str) -> str:
    """Parse JSON with duplicate keys, which the variant parser rejects, keeping the last value for each key."""
    wrapped = f"""concat('{{"values":[', {text}, '],"seal":', {sentinel}, '}}')"""
    parsed = f"from_json({wrapped}, 'values array<{schema}>, seal long', {_STRICT_JSON_OPTIONS})"
    return f"transform(array({parsed}), p -> IF(p.seal = {sentinel} AND size(p.values) = 1, p.values[0], NULL))[0]"


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8, stripping the byte order mark and replacing invalid bytes with U+FFFD."""
    return f"make_valid_utf8(string(IF(startswith({content}, X'EFBBBF'), substr({content}, 4), {content})))"
