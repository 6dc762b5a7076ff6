"""Column-level cleaning and typing expressions (built-in Spark functions only)."""

from plantwatch.functions.cleaning import (
    bracketed_text,
    is_failure,
    json_long,
    json_string,
    normalized_level,
    parse_log_datetime,
    reading_to_double,
    sensor_code,
    split_fields,
    temperature_text,
    text_to_bigint,
    to_gold_reading,
    vibration_text,
)

__all__ = [
    "bracketed_text",
    "is_failure",
    "json_long",
    "json_string",
    "normalized_level",
    "parse_log_datetime",
    "reading_to_double",
    "sensor_code",
    "split_fields",
    "temperature_text",
    "text_to_bigint",
    "to_gold_reading",
    "vibration_text",
]
