"""Exact round trips and brute-force checks for jobs that plain SQL cannot state."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq

from fleetscope import jobs
from tests.test_csv_brute_force import REQUIRED, WS
from tests.test_csv_exports import go_records
from tests.test_messages import parse_float, parse_time


def test_message_encode_round_trips(spark, small_tables, workdir):
    enc = jobs.message_encode(spark, small_tables, out_dir=os.path.join(workdir, "enc")).collect()
    stored = pq.read_table(os.path.join(small_tables, "gpu_metrics.parquet")).to_pylist()
    by_key = {}
    for r in stored:
        by_key[(r["ts"].astimezone(dt.timezone.utc).replace(tzinfo=None), r["hostname"], r["gpu_id"],
                r["metric_name"])] = r
    assert len(enc) == len(stored)
    for e in enc:
        body = json.loads(e.body)
        assert list(body) == ["timestamp", "metric_name", "gpu_id", "device", "uuid", "model_name",
                              "hostname", "value", "labels_raw"]
        assert all(isinstance(v, str) for v in body.values())
        row = by_key[(e.ts, e.hostname, e.gpu_id, e.metric_name)]
        assert parse_time(body["timestamp"]) == e.ts
        value = parse_float(body["value"])
        assert value == row["value"] or (math.isnan(value) and math.isnan(row["value"]))
        assert math.copysign(1, value) == math.copysign(1, row["value"]) or math.isnan(value)
        for f in ["device", "uuid", "model_name", "labels_raw"]:
            assert body[f] == row[f]
    text = os.path.join(workdir, "enc", "text")
    lines = [ln for f in sorted(os.listdir(text)) if f.startswith("part-")
             for ln in open(os.path.join(text, f), encoding="utf-8").read().splitlines()]
    assert len(lines) == len(enc)


def test_message_ids_unique_and_stable(spark, small_tables):
    a = {(r.file_name, r.record_no): r.message_id for r in jobs.assign_message_id(spark, small_tables).collect()}
    b = {(r.file_name, r.record_no): r.message_id for r in jobs.assign_message_id(spark, small_tables).collect()}
    assert a == b and len(set(a.values())) == len(a) and all(a.values())


def python_files(tables):
    out = []
    for e in pq.read_table(os.path.join(tables, "metric_exports.parquet")).to_pylist():
        recs = go_records(e["body"])
        if not recs:
            out.append((e, "empty", None, None, []))
            continue
        names = [n.strip(WS) for n in recs[0][1]] if recs[0][1] is not None else []
        missing = next((r for r in REQUIRED if r not in names), None)
        if missing:
            out.append((e, "missing_column", missing, None, []))
            continue
        idx = {r: len(names) - 1 - names[::-1].index(r) for r in REQUIRED}
        out.append((e, "ok", None, (names, idx), recs[1:]))
    return out


def test_file_level_jobs_match_python(spark, small_tables):
    files = python_files(small_tables)
    check = {r.file_name: (r.status, r.missing, r.records, r.malformed)
             for r in jobs.export_file_check(spark, small_tables).collect()}
    malformed = {(r.file_name, r.record_no): (r.raw, r.reason) for r in jobs.csv_malformed_rows(spark, small_tables).collect()}
    norm = {(r.file_name, r.record_no): r for r in jobs.normalize_rows(spark, small_tables).collect()}
    hosts = {(r.file_name, r.record_no): r.hostname for r in jobs.resolve_hostname(spark, small_tables).collect()}
    valid = {(r.file_name, r.record_no): (r.valid, r.reason) for r in jobs.validate_required(spark, small_tables).collect()}
    want_malformed, want_norm = {}, 0
    for e, status, missing, header, recs in files:
        name = e["file_name"]
        if status != "ok":
            assert check[name] == (status, missing, 0, 0)
            continue
        names, idx = header
        bad = 0
        for no, (raw, fields) in enumerate(recs, start=1):
            if fields is None or len(fields) != len(names):
                bad += 1
                want_malformed[(name, no)] = (raw, "quote" if fields is None else "field_count")
                continue
            want_norm += 1
            vals = {r: fields[idx[r]].strip(WS) for r in REQUIRED}
            got = norm[(name, no)]
            assert (got.model_name, got.hostname, got.value) == (vals["modelName"], vals["Hostname"], vals["value"])
            host = vals["Hostname"] or (e["producer_host"] or "").strip(WS) or "unknown-host"
            assert hosts[(name, no)] == host
            empty = next((f for f in ["timestamp", "metric_name", "uuid", "value"] if vals[f] == ""), None)
            assert valid[(name, no)] == (empty is None, empty)
        assert check[name] == ("ok", None, len(recs), bad)
    assert malformed == want_malformed and len(norm) == want_norm


def test_counters_match_python(spark, small_tables):
    from tests.test_csv_brute_force import python_ingest

    rejects, _, cuts, _ = python_ingest(small_tables)
    summary = {(r.file_name, r.stage, r.reason): r.records for r in jobs.reject_summary(spark, small_tables).collect()}
    want = {}
    for (name, _), (stage, reason) in rejects.items():
        want[(name, stage, reason)] = want.get((name, stage, reason), 0) + 1
    for e, status, _, _, _ in python_files(small_tables):
        if status != "ok":
            want[(e["file_name"], "file", status)] = 1
    assert summary == want
    counters = {r.file_name: r for r in jobs.source_stats(spark, small_tables).collect()}
    assert set(counters) == set(cuts)
    for name, cut in cuts.items():
        upto = [k for k in rejects if k[0] == name and (cut is None or k[1] <= cut)
                and rejects[k][0] in ("parse", "validate", "breaker")]
        assert counters[name].errors_total == len(upto)


def test_csv_publish_matches_python(spark, small_tables, workdir):
    t = dt.datetime(2026, 6, 1, 8, 30, 15, 250000)
    got = {(r.file_name, r.record_no): json.loads(r.body)
           for r in jobs.csv_publish(spark, small_tables, publish_time=t, out_dir=os.path.join(workdir, "p")).collect()}
    want = {}
    for e, status, _, header, recs in python_files(small_tables):
        if status != "ok":
            continue
        names, idx = header
        run, cut = 0, None
        for no, (raw, fields) in enumerate(recs, start=1):
            ok = fields is not None and len(fields) == len(names)
            vals = {r: fields[idx[r]].strip(WS) for r in REQUIRED} if ok else None
            bad = not ok or any(vals[f] == "" for f in ["metric_name", "uuid", "value"])
            run = run + 1 if bad else 0
            if cut is None and run >= 10:
                cut = no
            if bad or cut is not None:
                continue
            host = vals["Hostname"] or (e["producer_host"] or "").strip(WS) or "unknown-host"
            want[(e["file_name"], no)] = {
                "timestamp": "2026-06-01T08:30:15Z", "metric_name": vals["metric_name"], "gpu_id": vals["gpu_id"],
                "device": vals["device"], "uuid": vals["uuid"], "model_name": vals["modelName"], "hostname": host,
                "value": vals["value"], "labels_raw": vals["labels_raw"]}
    assert got == want
