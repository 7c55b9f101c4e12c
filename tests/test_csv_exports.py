"""CSV export parsing, cleaning and the breaker, checked against plain Python versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetscope.operators.breaker import breaker_cuts
from fleetscope.plans import arrivals as A
from fleetscope.plans import stats
from fleetscope.sources import csv_export as C

HEADER = "timestamp,metric_name,gpu_id,device,uuid,modelName,Hostname,value,labels_raw"
T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def go_records(body: str):
    """Brute-force record splitter with Go encoding/csv rules: (raw, fields or None)."""
    out = []
    i, n = 0, len(body)
    while i < n:
        start, fields, field, bad = i, [], "", False
        while True:
            if i < n and body[i] == '"':
                i += 1
                closed = False
                while i < n:
                    if body[i] == '"':
                        if i + 1 < n and body[i + 1] == '"':
                            field += '"'
                            i += 2
                            continue
                        i += 1
                        closed = True
                        break
                    field += body[i]
                    i += 1
                if not closed:
                    bad, i = True, n
                    break
                if i < n and body[i] == ",":
                    fields.append(field)
                    field = ""
                    i += 1
                    continue
                if i >= n or body[i] == "\n" or body.startswith("\r\n", i):
                    fields.append(field)
                    break
                bad = True
                break
            j = i
            while j < n and body[j] not in ',\n"':
                j += 1
            if j < n and body[j] == '"':
                bad, i = True, j
                break
            field = body[i:j]
            if field.endswith("\r") and (j >= n or body[j] == "\n"):
                field = field[:-1]
            if j < n and body[j] == ",":
                fields.append(field)
                field = ""
                i = j + 1
                continue
            fields.append(field)
            i = j
            break
        if bad:
            while i < n and body[i] != "\n":
                i += 1
        raw = body[start:i]
        if i < n:
            i += 1
        raw = raw[:-1] if raw.endswith("\r") else raw
        if raw != "":
            out.append((raw, None if bad else fields))
    return out


def row(i, ts="2026-05-04T00:00:01Z", metric="gpu_util", gpu="0", uuid="GPU-1", host="node-a",
        value="1.5", labels=""):
    return f"{ts},{metric},{gpu},nvidia{gpu},{uuid},H100,{host},{value},{labels}"


# Made-up export files: edge cases of quoting, white space, headers and bad runs.
EDGE_BODY = "\r\n".join([
    HEADER,
    row(1),
    '2026-05-04T00:00:02Z,gpu_util,0,nvidia0,GPU-1,H100,node-a,2,"a,b ""q""\nline two"',
    "2026\"-05-04T00:00:03Z,gpu_util,0,nvidia0,GPU-1,H100,node-a,3,x",
    '"2026-05-04T00:00:04Z"x,gpu_util,0,nvidia0,GPU-1,H100,node-a,4,x',
    "only,two_fields",
    " \t2026-05-04T00:00:05Z ,gpu_util,1,nvidia1,GPU-2,H100,　,5,",
    row(7, value="not-a-float"),
    row(8, ts="2026-05-04 00:00:08Z"),
    row(9, uuid=""),
    '2026-05-04T00:00:10Z,gpu_util,0,nvidia0,GPU-1,H100,node-a,10,"never closed\nrest,of,file',
])


def exports_df(spark, bodies):
    return spark.createDataFrame(
        [(f"f{i}.csv", "producer-1", T0, b) for i, b in enumerate(bodies)],
        "file_name string, producer_host string, exported_at timestamp, body string",
    )


def test_records_match_go_rules(spark):
    bodies = [EDGE_BODY, HEADER + "\n" + row(1) + "\n" + row(2) + "\n", HEADER]
    recs = C.export_records(exports_df(spark, bodies)).orderBy("file_name", "record_no").collect()
    expected = []
    for i, b in enumerate(bodies):
        parsed = go_records(b)
        n = len(parsed[0][1])
        for k, (raw, fields) in enumerate(parsed[1:], start=1):
            reason = "quote" if fields is None else ("field_count" if len(fields) != n else None)
            expected.append((f"f{i}.csv", k, raw, reason))
    got = [(r.file_name, r.record_no, r.raw, r.malformed) for r in recs]
    assert got == expected


def test_csv_scan_fields_and_labels(spark):
    scan = {r.record_no: r for r in C.csv_scan(exports_df(spark, [EDGE_BODY])).collect()}
    assert scan[2].labels_raw == 'a,b "q"\nline two'
    assert scan[6].timestamp == " \t2026-05-04T00:00:05Z "
    assert 3 not in scan and 4 not in scan and 5 not in scan and 10 not in scan


def test_file_check_statuses(spark):
    bodies = ["", HEADER, "﻿" + HEADER + "\n" + row(1),
              HEADER.replace("Hostname", "hostname") + "\n" + row(1),
              " timestamp ,metric_name,gpu_id,device,uuid,modelName,Hostname,value,labels_raw,value\n"
              + row(1) + ",9",
              EDGE_BODY]
    got = {r.file_name: r for r in C.export_file_check(exports_df(spark, bodies)).collect()}
    assert (got["f0.csv"].status, got["f0.csv"].records) == ("empty", 0)
    assert (got["f1.csv"].status, got["f1.csv"].records) == ("ok", 0)
    assert (got["f2.csv"].status, got["f2.csv"].missing) == ("missing_column", "timestamp")
    assert (got["f3.csv"].status, got["f3.csv"].missing) == ("missing_column", "Hostname")
    assert (got["f4.csv"].status, got["f4.csv"].records, got["f4.csv"].malformed) == ("ok", 1, 0)
    assert (got["f5.csv"].records, got["f5.csv"].malformed) == (10, 4)
    # A repeated name binds its last position.
    scan = C.csv_scan(exports_df(spark, bodies[4:5])).first()
    assert scan.value == "9"


def test_classification_of_edge_records(spark):
    rows = {r.record_no: r for r in A.export_rows(exports_df(spark, [EDGE_BODY])).collect()}
    assert (rows[1].stage, rows[1].value_num) == (None, 1.5)
    assert rows[3].reason == "malformed" and rows[5].reason == "malformed"
    assert rows[6].stage is None and rows[6].hostname == "producer-1" and rows[6].gpu_id == "1"
    assert (rows[7].stage, rows[7].reason) == ("convert", "bad_value")
    assert (rows[8].stage, rows[8].reason) == ("convert", "bad_timestamp")
    assert (rows[9].stage, rows[9].reason) == ("validate", "uuid")
    assert rows[10].reason == "malformed"


def breaker_loop(bads, limit):
    run = 0
    for k, bad in enumerate(bads, start=1):
        run = run + 1 if bad else 0
        if run >= limit:
            return k
    return None


def test_breaker_equals_plain_loop(spark):
    import random

    rnd = random.Random(7)
    files = {}
    for f in range(40):
        n = rnd.randint(0, 120)
        p = rnd.choice([0.05, 0.3, 0.6, 0.9])
        files[f"f{f}"] = [rnd.random() < p for _ in range(n)]
    # Runs of 3, 9, 10 and 15 bad records, and 9 bad, 1 good, 9 bad.
    files["runs"] = [True] * 3 + [False] + [True] * 9 + [False] + [True] * 10 + [True] * 5
    files["split"] = [True] * 9 + [False] + [True] * 9
    data = [(f, k, b) for f, bads in files.items() for k, b in enumerate(bads, start=1)]
    df = spark.createDataFrame(data, "file_name string, record_no bigint, bad boolean")
    for chunk in (4, 1 << 20):
        got = {r.file_name: r.cut for r in breaker_cuts(df, 10, chunk_rows=chunk).collect()}
        for f, bads in files.items():
            assert got.get(f) == breaker_loop(bads, 10), (f, chunk)


def test_breaker_report_on_file(spark):
    bad = "\n".join(row(i, uuid="") for i in range(12))
    body = HEADER + "\n" + row(0) + "\n" + bad + "\n" + row(99)
    out = stats.bad_row_breaker(exports_df(spark, [body])).first()
    assert (out.cut, out.kept, out.after) == (11, 1, 4)
    rej = {r.record_no: (r.stage, r.reason) for r in stats.quarantine_rejects(exports_df(spark, [body])).collect()}
    assert rej[2] == ("validate", "uuid") and rej[11] == ("breaker", "after_breaker")
    assert rej[14] == ("breaker", "after_breaker") and 1 not in rej


def test_publish_bodies_use_publish_time(spark):
    import json

    body = HEADER + "\n" + row(1, ts="", host=" ") + "\n" + row(2, value="")
    out = ingest_publish(spark, body)
    assert len(out) == 1
    obj = json.loads(out[0].body)
    assert obj["timestamp"] == "2026-06-01T12:00:00Z" and obj["hostname"] == "producer-1"
    assert set(obj) == {"timestamp", "metric_name", "gpu_id", "device", "uuid", "model_name",
                        "hostname", "value", "labels_raw"}


def ingest_publish(spark, body):
    from fleetscope.plans.ingest import csv_publish

    return csv_publish(exports_df(spark, [body]), dt.datetime(2026, 6, 1, 12, 0, 0, 999)).collect()


def test_scan_columns(spark):
    cols = C.csv_scan(exports_df(spark, [EDGE_BODY])).columns
    assert cols == ["file_name", "record_no", *HEADER.split(",")]
    assert C.csv_scan(exports_df(spark, [EDGE_BODY])).filter(F.col("uuid").isNull()).count() == 0


def test_files_are_spread_before_their_headers_are_checked(spark):
    """Each header is read in one place of the plan, after the files are dealt to all tasks."""
    body = f"{HEADER}\n2026-05-04T00:00:00Z,m,0,d,GPU-1,model,host,1,\n"
    exports = spark.createDataFrame([("f.csv", "p", T0, body), ("empty.csv", "p", T0, "")],
                                    "file_name string, producer_host string, exported_at timestamp, body string").coalesce(1)
    records = C.export_records(exports)
    assert [(r.file_name, r.record_no) for r in records.collect()] == [("f.csv", 1)]
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(body") == 1
    assert plan.index("regexp_extract(body") < plan.rindex("RepartitionByExpression")
