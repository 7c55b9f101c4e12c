"""Cleaning of scanned CSV records: trimming, host repair, restamping, validation, ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import format_ingest_second
from fleetscope.functions.text import trim_ws, uuid_like_id
from fleetscope.schema import CSV_REQUIRED, MESSAGE_FIELDS, REQUIRED_FIELDS, UNKNOWN_HOST

# CSV header name -> message field name.
CSV_TO_MESSAGE = dict(zip(CSV_REQUIRED, MESSAGE_FIELDS))


def normalize_rows(records: DataFrame) -> DataFrame:
    """Trim every field of Unicode white space and rename to the message field names.

    Keeps any other columns of ``records`` (such as file_name, record_no).
    """
    others = [c for c in records.columns if c not in CSV_REQUIRED]
    trimmed = [
        F.coalesce(trim_ws(F.col(src)), F.lit("")).alias(dst) for src, dst in CSV_TO_MESSAGE.items()
    ]
    return records.select(*others, *trimmed)


def resolved_hostname(hostname: Column, fallback: Column) -> Column:
    """Trimmed host, else the trimmed fallback host, else ``unknown-host``. Case is kept."""
    return F.coalesce(
        F.nullif(trim_ws(hostname), F.lit("")),
        F.nullif(trim_ws(fallback), F.lit("")),
        F.lit(UNKNOWN_HOST),
    )


def resolve_hostname(records: DataFrame, host_col: str = "hostname",
                     fallback_col: str = "producer_host") -> DataFrame:
    """Repair blank host names from the producer's host (``fallback_col``)."""
    return records.withColumn(host_col, resolved_hostname(F.col(host_col), F.col(fallback_col)))


def stamp_ingest_time(records: DataFrame, ingest_time, col: str = "timestamp") -> DataFrame:
    """Replace the timestamp text with ``ingest_time`` as ``YYYY-MM-DDTHH:MM:SSZ`` (UTC).

    ``ingest_time`` is a Column or anything ``F.lit`` takes (a datetime, or
    ISO text). Readings of one series stamped within one second then share a
    key, and only the first of them is stored.
    """
    t = ingest_time if isinstance(ingest_time, Column) else F.lit(ingest_time)
    return records.withColumn(col, format_ingest_second(t.cast("timestamp")))


def required_field_reason(fields: dict[str, Column] | None = None) -> Column:
    """The first required field that is empty after trimming, or null."""
    fields = fields or {}
    out = None
    for name in REQUIRED_FIELDS:
        col = fields.get(name, F.col(name))
        empty = F.coalesce(trim_ws(col), F.lit("")) == ""
        out = F.when(empty, F.lit(name)) if out is None else out.when(empty, F.lit(name))
    return out


def validate_required(records: DataFrame) -> DataFrame:
    """Add ``reason`` (first empty required field, or null) and ``valid``."""
    reason = required_field_reason()
    return records.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def record_message_id(file_name: Column, record_no: Column) -> Column:
    """Deterministic id of one CSV record: the same record position gives the same id."""
    return uuid_like_id(F.lit("csv"), file_name, record_no)


def assign_message_id(records: DataFrame) -> DataFrame:
    """Give every record a message id derived from its file and position."""
    return records.withColumn("message_id", record_message_id(F.col("file_name"), F.col("record_no")))
