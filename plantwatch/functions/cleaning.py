"""Column expressions that clean and type raw text.

Every function maps ``Column -> Column`` and uses only built-in Spark
expressions, so the whole parse stays inside whole-stage code generation and
runs where the data lives.  Bad values become NULL (``try_*`` forms and regex
guards) instead of failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantwatch.schemas import FAILURE_LEVEL, GOLD_READING

# Patterns of the sensor log line format.
SENSOR_CODE_PATTERN = r"sensor\[(\d+)\]:"
BRACKET_PATTERN = r"\[(.*?)\]"
# Date-only text, two-digit month, one- or two-digit day: midnight of that day.
SLASH_DATE_PATTERN = r"^\d{4}/\d{2}/\d{1,2}$"
# Date and time, two-digit month, other parts one or two digits.
DASH_TIME_PATTERN = r"^\d{4}-\d{2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?\d+\z"
# The reading text that means "no value".
ERR_SENTINEL = "err"
# Only what the JSON standard allows.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str, n: int) -> list[Column]:
    """The first ``n`` fields of ``line`` split at the literal ``sep``.

    Absent fields and empty fields are NULL; fields past ``n`` are ignored.
    Quotes are ordinary characters.
    """
    parts = F.split(_col(line), sep, -1)
    return [F.nullif(F.get(parts, i), F.lit("")) for i in range(n)]


def sensor_code(field: Column | str) -> Column:
    """Digits of the first ``sensor[N]:`` as text (leading zeros kept); ``''`` when absent."""
    return F.regexp_extract(_col(field), SENSOR_CODE_PATTERN, 1)


def bracketed_text(field: Column | str) -> Column:
    """Text inside the first ``[...]``; ``''`` when there is none."""
    return F.regexp_extract(_col(field), BRACKET_PATTERN, 1)


def temperature_text(merged: Column | str) -> Column:
    """The temperature value: the merged field up to its first comma."""
    return F.substring_index(_col(merged), ",", 1)


def vibration_text(field: Column | str) -> Column:
    """The vibration value with every closing parenthesis removed."""
    return F.translate(_col(field), ")", "")


def reading_to_double(text: Column | str) -> Column:
    """A reading as a double: NULL for the ``err`` sentinel or anything not a number.

    Spaces around the value are trimmed before it is read.
    """
    t = _col(text)
    trimmed = F.trim(t)
    return (
        F.when((t != F.lit(ERR_SENTINEL)) & trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def is_slash_date(text: Column | str) -> Column:
    return _col(text).rlike(SLASH_DATE_PATTERN)


def is_dash_time(text: Column | str) -> Column:
    return _col(text).rlike(DASH_TIME_PATTERN)


def parse_log_datetime(text: Column | str) -> Column:
    """Bracket text to a zone-less timestamp.

    ``yyyy/MM/d`` is midnight of that day and ``yyyy-MM-d H:m:s`` that time;
    any other text, or an impossible date or time, is NULL.  The regex guards
    are stricter than a bare cast, which would accept ``2024`` or a one-digit
    month.
    """
    t = _col(text)
    return (
        F.when(is_dash_time(t), t.try_cast("timestamp_ntz"))
        .when(is_slash_date(t), F.translate(t, "/", "-").try_cast("timestamp_ntz"))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def text_to_bigint(text: Column | str) -> Column:
    """An optionally signed run of digits as a 64-bit integer, else NULL (also on overflow)."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long")).otherwise(F.lit(None).cast("long"))


def to_gold_reading(value: Column | str) -> Column:
    """Double reading to ``DECIMAL(10,3)``.

    The cast takes the double's shortest decimal form and rounds half away
    from zero; values needing more than seven integer digits, NaN and
    infinities become NULL.
    """
    return _col(value).try_cast(GOLD_READING)


def is_failure(log_type: Column | str) -> Column:
    """True when the level is exactly ``ERROR``; NULL levels are not failures."""
    return F.coalesce(_col(log_type) == F.lit(FAILURE_LEVEL), F.lit(False))


def normalized_level(log_type: Column | str) -> Column:
    """The level trimmed of spaces and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(log_type)))


def json_long(record: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON integer that fits in 64 bits, else NULL."""
    v = record[key]
    return F.when(F.schema_of_variant(v) == F.lit("BIGINT"), F.try_variant_get(v, "$", "long"))


def json_string(record: Column, key: str) -> Column:
    """Value of ``key`` when it is a JSON string (unescaped, kept as written), else NULL."""
    v = record[key]
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def _one_json_value(text: Column, kind: str) -> Column:
    """A text read as one JSON value of type ``kind``, or NULL if it is none or anything follows the value.

    Reading alone ignores what comes after a value.  Put into an array and into an
    object, such a text is invalid in at least one of them or gives more than one element.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", _STRICT_JSON)
    named = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), f"a {kind}", _STRICT_JSON)["a"]
    return F.when((F.size(listed) == 1) & named.isNotNull(), F.get(listed, F.lit(0)))


def json_object(text: Column | str, *keys: str) -> Column:
    """The values of ``keys`` in a text that is one valid JSON object, else NULL; of a repeated key the last value counts."""
    return _one_json_value(_col(text), "struct<" + ",".join(f"{k}:variant" for k in keys) + ">")


def json_elements(text: Column | str) -> Column:
    """The elements of a text that is one valid JSON array, each as compact JSON text (strings without quotes), else NULL."""
    return _one_json_value(_col(text), "array<string>")


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from text or a naive ``datetime``.

    Going through text keeps the wall-clock value exact; a ``datetime``
    passed to ``lit`` directly would become a zoned timestamp and shift
    with the session time zone.
    """
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")
