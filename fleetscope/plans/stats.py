"""Accounting over the arrival paths: what was read, sent, rejected, stored, dropped, pending.

These recast the services' in-process counters as aggregates over whole
tables. All are grouped aggregates with map-side combine, so a hot file or
producer is summed inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.text import compute_once
from fleetscope.plans import arrivals as A
from fleetscope.schema import BREAKER_LIMIT, MAX_DELIVERIES
from fleetscope.session import materialize


def bad_row_breaker(exports: DataFrame, limit: int = BREAKER_LIMIT) -> DataFrame:
    """Per readable file: cut (record where reading stops, or null), kept, after."""
    rows = A.export_rows(exports, limit=limit)
    per_file = rows.groupBy("file_name").agg(
        F.first("cut", ignorenulls=True).alias("cut"),
        F.count_if(~F.col("bad") & ~F.col("after_cut")).alias("kept"),
        F.count_if(F.col("after_cut")).alias("after"),
    )
    readable = _readable_files(exports)
    out = readable.join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        F.col("cut").cast("long"),
        F.coalesce(F.col("kept"), F.lit(0)).cast("long").alias("kept"),
        F.coalesce(F.col("after"), F.lit(0)).cast("long").alias("after"),
    )


def _readable_files(exports: DataFrame) -> DataFrame:
    from fleetscope.sources.csv_export import FILE_OK, export_files
    return export_files(exports).filter(F.col("status") == FILE_OK).select("file_name")


def source_stats(exports: DataFrame, limit: int = BREAKER_LIMIT, publish_time=None) -> DataFrame:
    """The producer's counters per readable file.

    With ``publish_time``, records are judged as when they are published under
    that time, so their own timestamps don't matter.

    rows_sent_total counts good records before the cut; errors_total counts
    bad records up to and including the cut. The last-sent and last-read
    times are when this job handled the file (epoch seconds), 0.0 for never.
    """
    times = {} if publish_time is None else {"time_mode": A.TIME_INGEST, "ingest_time": publish_time}
    rows = A.export_rows(exports, limit=limit, **times)
    upto = F.col("cut").isNull() | (F.col("record_no") <= F.col("cut"))
    per_file = rows.groupBy("file_name").agg(
        F.count_if(~F.col("bad") & ~F.col("after_cut")).alias("rows_sent_total"),
        F.count_if(F.col("bad") & upto).alias("errors_total"),
        F.count_if(upto & (F.col("malformed").isNull())).alias("_read"),
    )
    now = F.unix_micros(F.current_timestamp()) / F.lit(1e6)
    out = _readable_files(exports).join(per_file, "file_name", "left")
    sent = F.coalesce(F.col("rows_sent_total"), F.lit(0))
    read = F.coalesce(F.col("_read"), F.lit(0))
    return out.select(
        "file_name",
        sent.cast("long").alias("rows_sent_total"),
        F.coalesce(F.col("errors_total"), F.lit(0)).cast("long").alias("errors_total"),
        F.when(sent > 0, now).otherwise(F.lit(0.0)).alias("last_sent_seconds"),
        F.when(read > 0, now).otherwise(F.lit(0.0)).alias("last_read_seconds"),
    )


def quarantine_rejects(exports: DataFrame, limit: int = BREAKER_LIMIT) -> DataFrame:
    """Every record of a readable file that cannot be stored: file_name, record_no, stage, reason."""
    return A.export_rejects(exports, limit=limit).select("file_name", "record_no", "stage", "reason")


def reject_summary(exports: DataFrame, limit: int = BREAKER_LIMIT) -> DataFrame:
    """Rejected records counted per (file_name, stage, reason); whole-file failures count 1."""
    recs = A.export_rejects(exports, limit=limit).select("file_name", "stage", "reason")
    files = A.export_file_rejects(exports)
    return recs.unionByName(files).groupBy("file_name", "stage", "reason") \
        .agg(F.count(F.lit(1)).alias("records"))


def load_stats(responses: DataFrame) -> DataFrame:
    """The collector's counters: consumed, validation errors, successful and failed writes.

    A poll is one batch; a batch with at least one convertible message is a
    successful write, one with none is neither success nor failure.
    """
    d = A.delivery_rows(responses)
    per_poll = d.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("consumed"),
        F.count_if(F.col("stage").isNotNull()).alias("invalid"),
        F.count_if(F.col("stage").isNull()).alias("good"),
    )
    return per_poll.agg(
        F.coalesce(F.sum("consumed"), F.lit(0)).cast("long").alias("messages_consumed"),
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("long").alias("validation_errors"),
        F.count_if(F.col("good") > 0).cast("long").alias("db_writes_success"),
        F.lit(0).cast("long").alias("db_writes_failed"),
    )


def _per_message(responses: DataFrame) -> DataFrame:
    d = A.delivery_rows(responses)
    return d.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by(F.col("reason"), F.struct("poll_id", "position")).alias("reason"),
        F.min("poll_id").alias("first_poll"),
    )


def delivery_reconcile(responses: DataFrame, max_deliveries: int = MAX_DELIVERIES) -> DataFrame:
    """published, acked, redelivered, dropped and pending totals over all deliveries."""
    m = _per_message(responses)
    return m.agg(
        F.count(F.lit(1)).alias("published"),
        F.count_if(F.col("reason").isNull()).alias("acked"),
        (F.coalesce(F.sum("deliveries"), F.lit(0)) - F.count(F.lit(1))).alias("redelivered"),
        F.count_if(F.col("reason").isNotNull() & (F.col("deliveries") >= max_deliveries)).alias("dropped"),
        F.count_if(F.col("reason").isNotNull() & (F.col("deliveries") < max_deliveries)).alias("pending"),
    ).select(*[F.col(c).cast("long") for c in ["published", "acked", "redelivered", "dropped", "pending"]])


def poison_messages(responses: DataFrame, max_deliveries: int = MAX_DELIVERIES) -> DataFrame:
    """Messages that never convert: reason, deliveries, dropped (>= max deliveries), first poll."""
    m = _per_message(responses).filter(F.col("reason").isNotNull())
    return m.select(
        "message_id", "reason", F.col("deliveries").cast("int"),
        (F.col("deliveries") >= max_deliveries).alias("dropped"), F.col("first_poll").cast("long"),
    )


def redelivery_gaps(responses: DataFrame) -> DataFrame:
    """Per message delivered more than once: deliveries, first and last poll time, largest gap.

    The gap to the previous delivery comes from a window in delivery order;
    the window sorts (and can spill), so even a message delivered very often
    never has to fit in memory as one list.
    """
    d = A.delivery_rows(responses).select("message_id", "poll_id", "position", "polled_at")
    order = Window.partitionBy("message_id").orderBy("poll_id", "position")
    gaps = d.withColumn("_gap", (F.unix_micros("polled_at") - F.lag(F.unix_micros("polled_at")).over(order))
                        / F.lit(1e6))
    per = gaps.groupBy("message_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("polled_at", F.struct("poll_id", "position")).alias("first_polled"),
        F.max_by("polled_at", F.struct("poll_id", "position")).alias("last_polled"),
        F.max("_gap").alias("max_gap_seconds"),
    )
    return per.filter(F.col("deliveries") > 1).select(
        "message_id", F.col("deliveries").cast("int"), "first_polled", "last_polled",
        F.col("max_gap_seconds").cast("double"),
    )


def _admitted_flag(arrivals: DataFrame) -> DataFrame:
    from fleetscope.sources.messages import decode_fields, parse_body
    parsed = compute_once(arrivals, parse_body(F.col("body")), keep=["arrival_id", "arrived_at", "producer", "body"])
    return parsed.select("arrival_id", "arrived_at", "producer",
                         decode_fields(F.col("body"))["reason"].isNull().alias("sent"))


def stall_alerts(arrivals: DataFrame, now) -> DataFrame:
    """Each producer's alert states at ``now``: sending, failing, stalled, blocked on output."""
    t = F.lit(now).cast("timestamp")
    a = _admitted_flag(arrivals).filter(F.col("arrived_at") <= t)
    last_minute = F.col("arrived_at") > t - F.expr("INTERVAL 60 SECONDS")
    per = a.groupBy("producer").agg(
        F.max(F.when(F.col("sent"), F.col("arrived_at"))).alias("last_sent"),
        F.max("arrived_at").alias("last_any"),
        F.count_if(F.col("sent") & last_minute).alias("_sent_1m"),
        F.count_if(~F.col("sent") & last_minute).alias("_err_1m"),
    )
    stalled = F.col("last_sent").isNull() | (F.col("last_sent") < t - F.expr("INTERVAL 60 SECONDS"))
    blocked = stalled & (F.col("last_any") > t - F.expr("INTERVAL 10 SECONDS"))
    return per.select(
        "producer",
        (F.col("_sent_1m") > 0).alias("sending"),
        (F.col("_err_1m") > 0).alias("failing"),
        stalled.alias("stalled"),
        blocked.alias("blocked_on_output"),
    )


def _round_up_minute(col: str) -> F.Column:
    # The boundary m covers arrivals in (m - 60 s, m]: an arrival counts for its minute rounded up.
    t = F.col(col)
    return F.when(F.date_trunc("minute", t) == t, t) \
        .otherwise(F.date_trunc("minute", t) + F.expr("INTERVAL 1 MINUTE"))


def minute_partials(arrivals: DataFrame) -> DataFrame:
    """Per producer and minute boundary: sent and rejected counts, last send, last and first arrival."""
    a = _admitted_flag(arrivals)
    return a.withColumn("minute", _round_up_minute("arrived_at")).groupBy("producer", "minute").agg(
        F.count_if(F.col("sent")).alias("sent"),
        F.count_if(~F.col("sent")).alias("errors"),
        F.max(F.when(F.col("sent"), F.col("arrived_at"))).alias("last_sent"),
        F.max("arrived_at").alias("last_any"),
        F.min("arrived_at").alias("first_any"),
    )


def alerts_from_partials(partials: DataFrame) -> DataFrame:
    """Alert states at every whole minute from each producer's first arrival to the last arrival.

    The minute grid of a producer is generated from its first arrival; a
    running maximum over minutes carries the last send and last arrival
    forward. Partials from several batches are merged first.
    """
    p = partials.groupBy("producer", "minute").agg(
        F.sum("sent").alias("_sent"), F.sum("errors").alias("_err"),
        F.max("last_sent").alias("_last_sent"), F.max("last_any").alias("_last_any"),
        F.min("first_any").alias("_first"),
    )
    last = p.agg(F.max("_last_any").alias("last")).first()["last"]
    firsts = p.groupBy("producer").agg(F.min("_first").alias("first"))
    if last is None:
        return partials.sparkSession.createDataFrame(
            [], "producer string, minute timestamp, sending boolean, failing boolean, "
                "stalled boolean, blocked_on_output boolean")
    first_boundary = F.when(F.date_trunc("minute", F.col("first")) == F.col("first"), F.col("first")) \
        .otherwise(F.date_trunc("minute", F.col("first")) + F.expr("INTERVAL 1 MINUTE"))
    last_boundary = F.date_trunc("minute", F.lit(last).cast("timestamp"))
    # A producer first seen after the last whole minute has no state yet.
    grid = firsts.select("producer", F.explode(F.when(first_boundary <= last_boundary, F.sequence(
        first_boundary, last_boundary, F.expr("INTERVAL 1 MINUTE"),
    ))).alias("minute"))
    g = grid.join(p.drop("_first"), ["producer", "minute"], "left")
    w = Window.partitionBy("producer").orderBy("minute") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumn("last_sent", F.max("_last_sent").over(w)).withColumn("last_any", F.max("_last_any").over(w))
    m = F.col("minute")
    stalled = F.col("last_sent").isNull() | (F.col("last_sent") < m - F.expr("INTERVAL 60 SECONDS"))
    blocked = stalled & (F.col("last_any") > m - F.expr("INTERVAL 10 SECONDS"))
    return g.select(
        "producer", "minute",
        (F.coalesce(F.col("_sent"), F.lit(0)) > 0).alias("sending"),
        (F.coalesce(F.col("_err"), F.lit(0)) > 0).alias("failing"),
        stalled.alias("stalled"),
        blocked.alias("blocked_on_output"),
    )


def stall_alerts_by_minute(arrivals: DataFrame) -> DataFrame:
    """stall_alerts evaluated at every whole UTC minute from each producer's first arrival."""
    return alerts_from_partials(minute_partials(arrivals))


def ingest_health(exports: DataFrame, arrivals: DataFrame, responses: DataFrame,
                  readings: DataFrame) -> DataFrame:
    """One row per arrival path: read, rejected, storable, new_keys, redelivered, dropped, pending.

    new_keys counts the keys a load of that path alone would add to the
    stored readings; redelivered counts repeated arrivals (identical bodies
    for publish bodies, repeated message ids for deliveries). Each figure is
    one distributed aggregate; only the resulting counts reach the driver.
    """
    from fleetscope.operators.dedup import first_wins
    from fleetscope.operators.store import within_time_of
    from fleetscope.schema import KEY

    def _counts(rows: DataFrame, *extra) -> dict:
        return rows.agg(
            F.count(F.lit(1)).alias("read"),
            F.count_if(F.col("stage").isNotNull()).alias("rejected"),
            F.count_if(F.col("stage").isNull()).alias("storable"),
            *extra,
        ).first().asDict()

    def _new_keys(cand: DataFrame, order: list[str]) -> int:
        firsts = first_wins(cand, order).select(*KEY)
        return firsts.join(within_time_of(readings, cand).select(*KEY), KEY, "left_anti").count()

    # Each path's classified rows feed two aggregates; classify once.
    csv_rows = materialize(A.export_rows(exports).drop("bad"), "health-csv")
    csv = _counts(csv_rows)
    csv["new_keys"] = _new_keys(A.stored_shape(csv_rows, "file_name", "record_no"), ["file_name", "record_no"])

    arr_rows = materialize(A.arrival_rows(arrivals), "health-queue")
    queue = _counts(arr_rows, (F.count(F.lit(1)) - F.count_distinct(F.sha2(F.col("body"), 256)))
                    .alias("redelivered"))
    queue["new_keys"] = _new_keys(A.stored_shape(arr_rows, "arrival_id"), ["arrival_id"])

    dlv_rows = materialize(A.delivery_rows(responses), "health-delivery")
    dlv = _counts(dlv_rows)
    dlv["new_keys"] = _new_keys(A.stored_shape(dlv_rows, "poll_id", "position"), ["poll_id", "position"])
    dlv.update(delivery_reconcile(responses).select("redelivered", "dropped", "pending").first().asDict())

    cols = ["read", "rejected", "storable", "new_keys", "redelivered", "dropped", "pending"]
    rows = [(name, *[d.get(c) for c in cols]) for name, d in
            (("csv", csv), ("queue", queue), ("delivery", dlv))]
    schema = "path string, " + ", ".join(f"{c} bigint" for c in cols)
    return exports.sparkSession.createDataFrame(rows, schema)
