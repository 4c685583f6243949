"""Column expressions shared by the transforms; all run inside Spark's code generation."""

from loginlens.functions.text import clean_text, parse_asn, strip_version
from loginlens.functions.time import (
    day_of_year, hour_from_time_text, micros_of, minute_from_time_text, time_of_day_text,
)
from loginlens.functions.flags import label_of

__all__ = [
    "clean_text", "parse_asn", "strip_version", "day_of_year", "hour_from_time_text",
    "micros_of", "minute_from_time_text", "time_of_day_text", "label_of",
]
