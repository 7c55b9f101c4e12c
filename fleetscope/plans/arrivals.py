"""The three arrival paths, each classified row by row into storable rows and rejects.

Every function returns one row per input record, arrival or delivery, with
``stage`` and ``reason`` null for rows that can be stored, the ten stored
columns for those rows, and the columns that order arrivals. Nothing here
writes; the ingest jobs decide what to do with each class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import parse_rfc3339, parse_strict_float
from fleetscope.functions.text import compute_once, uuid_like_id
from fleetscope.operators.breaker import with_cut
from fleetscope.operators.clean import (
    normalize_rows,
    record_message_id,
    required_field_reason,
    resolved_hostname,
)
from fleetscope.functions.parse import format_ingest_second
from fleetscope.schema import BREAKER_LIMIT, MESSAGE_FIELDS, STORED_COLUMNS
from fleetscope.session import materialize
from fleetscope.sources.csv_export import export_records, file_failures
from fleetscope.sources.deliveries import delivery_unnest
from fleetscope.sources.messages import message_decode

# Stage names of rejects.
STAGE_PARSE = "parse"
STAGE_BREAKER = "breaker"
STAGE_VALIDATE = "validate"
STAGE_CONVERT = "convert"
STAGE_ADMISSION = "admission"
STAGE_CONVERSION = "conversion"
STAGE_FILE = "file"

# Times CSV records get: as exported, or restamped with the ingest second.
TIME_SOURCE = "source"
TIME_INGEST = "ingest"


def _parsed(df: DataFrame) -> DataFrame:
    """Add ``_ts``, ``_num`` (strict parses, once per row) and ``_conv`` (conversion reason)."""
    out = compute_once(df, {"_ts": parse_rfc3339(F.col("timestamp")),
                            "_num": parse_strict_float(F.col("value"))})
    conv = F.when(F.col("_ts").isNull(), F.lit("bad_timestamp")) \
        .when(F.col("_num").isNull(), F.lit("bad_value"))
    return out.withColumn("_conv", conv)


def _typed(df: DataFrame) -> DataFrame:
    ok = F.col("stage").isNull()
    return df.withColumn("ts", F.when(ok, F.col("_ts"))) \
        .withColumn("value_num", F.when(ok, F.col("_num"))).drop("_ts", "_num", "_conv")


def export_rows(exports: DataFrame, limit: int = BREAKER_LIMIT, time_mode: str = TIME_SOURCE,
                ingest_time=None, check_timestamp: bool = True) -> DataFrame:
    """Every record of every readable export file, classified.

    Stage and reason, first that applies: parse/malformed; breaker/after_breaker
    (at or after the file's cut); validate/<first empty required field>;
    convert/bad_timestamp; convert/bad_value. With ``time_mode='ingest'`` the
    timestamp is replaced by ``ingest_time`` before validation, as a producer
    that restamps rows does.
    """
    recs = normalize_rows(export_records(exports))
    recs = recs.withColumn("hostname", resolved_hostname(F.col("hostname"), F.col("producer_host")))
    if time_mode == TIME_INGEST:
        stamp = F.lit(ingest_time).cast("timestamp") if ingest_time is not None else F.current_timestamp()
        recs = recs.withColumn("timestamp", format_ingest_second(stamp))
    elif time_mode != TIME_SOURCE:
        raise ValueError(f"time_mode must be {TIME_SOURCE!r} or {TIME_INGEST!r}")
    fields = {} if check_timestamp else {"timestamp": F.lit("t")}
    recs = recs.withColumn("_invalid", required_field_reason(fields))
    recs = recs.withColumn("bad", F.col("malformed").isNotNull() | F.col("_invalid").isNotNull())
    # The breaker reads the records three times (two windows and a join); split the bodies once.
    recs = _parsed(with_cut(materialize(recs, "export-records"), limit=limit))
    conv = F.col("_conv")
    stage = (
        F.when(F.col("malformed").isNotNull(), F.lit(STAGE_PARSE))
        .when(F.col("after_cut"), F.lit(STAGE_BREAKER))
        .when(F.col("_invalid").isNotNull(), F.lit(STAGE_VALIDATE))
        .when(conv.isNotNull(), F.lit(STAGE_CONVERT))
    )
    reason = (
        F.when(F.col("malformed").isNotNull(), F.lit("malformed"))
        .when(F.col("after_cut"), F.lit("after_breaker"))
        .when(F.col("_invalid").isNotNull(), F.col("_invalid"))
        .otherwise(conv)
    )
    out = recs.withColumn("stage", stage).withColumn("reason", reason) \
        .withColumn("message_id", record_message_id(F.col("file_name"), F.col("record_no")))
    return _typed(out).drop("_invalid")


def without_stored_text(rows: DataFrame) -> DataFrame:
    """Classified rows that keep their raw text only where they are rejected, as nothing reads it otherwise."""
    rejected = F.col("stage").isNotNull()
    return rows.withColumns({c: F.when(rejected, F.col(c)) for c in ("raw", "body") if c in rows.columns})


def stored_shape(df: DataFrame, *keep: str) -> DataFrame:
    """Storable rows as the ten stored columns plus ``keep`` (ordering) columns."""
    good = df.filter(F.col("stage").isNull())
    cols = [F.col("value_num").alias("value") if c == "value" else F.col(c) for c in STORED_COLUMNS]
    return good.select(*cols, *keep)


def export_candidates(exports: DataFrame, **kw) -> DataFrame:
    """Storable CSV rows, ordered by (file_name, record_no)."""
    return stored_shape(export_rows(exports, **kw), "file_name", "record_no")


def export_rejects(exports: DataFrame, **kw) -> DataFrame:
    """Records that cannot be stored, with stage and reason."""
    rows = export_rows(exports, **kw).filter(F.col("stage").isNotNull())
    return rows.select("file_name", "record_no", "raw", "stage", "reason")


def export_file_rejects(exports: DataFrame) -> DataFrame:
    """Whole files that cannot be read: stage 'file', reason 'empty' or 'missing_column'."""
    return file_failures(exports).select(
        "file_name", F.lit(STAGE_FILE).alias("stage"), F.col("status").alias("reason")
    )


def arrival_message_id(arrival_id) -> F.Column:
    """Id given to an admitted publish body: unique per arrival and stable on replay."""
    return uuid_like_id(F.lit("queue"), arrival_id)


def arrival_rows(arrivals: DataFrame) -> DataFrame:
    """Every publish arrival, classified: admission/<reason> or conversion/<reason>."""
    dec = _parsed(message_decode(arrivals, keep_body=True))
    conv = F.col("_conv")
    admitted = F.col("reason").isNull()
    out = dec.withColumn("stage", F.when(~admitted, F.lit(STAGE_ADMISSION))
                         .when(conv.isNotNull(), F.lit(STAGE_CONVERSION))) \
        .withColumn("reason", F.when(~admitted, F.col("reason")).otherwise(conv)) \
        .withColumn("message_id", F.when(admitted, arrival_message_id(F.col("arrival_id"))))
    return _typed(out)


def arrival_candidates(arrivals: DataFrame) -> DataFrame:
    """Storable publish bodies, ordered by arrival_id."""
    return stored_shape(arrival_rows(arrivals), "arrival_id")


def delivery_rows(responses: DataFrame) -> DataFrame:
    """Every delivered message, classified: conversion/<reason> or storable."""
    d = _parsed(delivery_unnest(responses))
    conv = F.col("_conv")
    out = d.withColumn("stage", F.when(conv.isNotNull(), F.lit(STAGE_CONVERSION))) \
        .withColumn("reason", conv)
    return _typed(out)


def delivery_candidates(responses: DataFrame) -> DataFrame:
    """Storable deliveries, ordered by (poll_id, position)."""
    return stored_shape(delivery_rows(responses), "poll_id", "position")


ORDER_TYPE = "struct<at:timestamp,path:int,name:string,pos:bigint,sub:int>"


# Arrival paths, in the order that ties go, with what places a row in its path.
PATHS = {"csv": ("exported_at", "file_name", "record_no", None),
         "queue": ("arrived_at", None, "arrival_id", None),
         "delivery": ("polled_at", None, "poll_id", "position")}


def in_arrival_order(rows: DataFrame, path: str) -> DataFrame:
    """Storable rows of one classified path, with their place in the arrival order of all paths.

    The order is (arrival instant, path, then the path's own position): the
    file's exported_at, the body's arrived_at or the poll's polled_at; ties go
    to CSV, then publish bodies, then deliveries.
    """
    at, name, pos, sub = PATHS[path]
    order = F.struct(F.col(at), F.lit(list(PATHS).index(path)), F.col(name) if name else F.lit(""), F.col(pos), F.col(sub) if sub else F.lit(0))
    return stored_shape(rows, *filter(None, PATHS[path])).select(*STORED_COLUMNS, order.cast(ORDER_TYPE).alias("arrival_order"))


def unify_staged(csv_rows: DataFrame, arrival: DataFrame, delivery: DataFrame) -> DataFrame:
    """Storable rows of the three classified paths, with one arrival order."""
    parts = [in_arrival_order(rows, path) for rows, path in zip((csv_rows, arrival, delivery), PATHS)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unified_candidates(exports: DataFrame, arrivals: DataFrame, responses: DataFrame,
                       limit: int = BREAKER_LIMIT) -> DataFrame:
    """Storable rows of all three paths with one arrival order (see ``unify_staged``)."""
    return unify_staged(export_rows(exports, limit=limit), arrival_rows(arrivals), delivery_rows(responses))


def message_fields() -> list[str]:
    return list(MESSAGE_FIELDS)
