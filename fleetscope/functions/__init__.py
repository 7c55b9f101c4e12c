"""Column expressions shared by the jobs: trimming, strict parsing, JSON admission."""

from fleetscope.functions.text import trim_ws, uuid_like_id
from fleetscope.functions.parse import (
    parse_rfc3339,
    parse_strict_float,
    is_rfc3339,
    is_strict_float,
    conversion_reason,
    format_rfc3339,
    format_ingest_second,
    shortest_double_text,
)

__all__ = [
    "trim_ws",
    "uuid_like_id",
    "parse_rfc3339",
    "parse_strict_float",
    "is_rfc3339",
    "is_strict_float",
    "conversion_reason",
    "format_rfc3339",
    "format_ingest_second",
    "shortest_double_text",
]
