"""CSV ingest on the real export table, against a plain Python version of every rule."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq

from fleetscope import jobs
from tests.test_csv_exports import go_records
from tests.test_messages import parse_float, parse_time, stored_keys

REQUIRED = ["timestamp", "metric_name", "gpu_id", "device", "uuid", "modelName", "Hostname", "value", "labels_raw"]
# Unicode White_Space: the characters Go's unicode.IsSpace accepts.
WS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def python_ingest(tables, limit=10):
    exports = pq.read_table(os.path.join(tables, "metric_exports.parquet")).to_pylist()
    rejects, candidates, cuts = {}, [], {}
    for e in sorted(exports, key=lambda r: r["file_name"]):
        recs = go_records(e["body"])
        if not recs or recs[0][1] is None:
            continue
        names = [n.strip(WS) for n in recs[0][1]]
        if any(r not in names for r in REQUIRED):
            continue
        idx = {r: len(names) - 1 - names[::-1].index(r) for r in REQUIRED}
        run, cut, rows = 0, None, []
        for no, (raw, fields) in enumerate(recs[1:], start=1):
            malformed = fields is None or len(fields) != len(names)
            vals = None if malformed else {r: fields[idx[r]].strip(WS) for r in REQUIRED}
            empty = None if malformed else next(
                (f for f in ["timestamp", "metric_name", "uuid", "value"] if vals[f] == ""), None)
            bad = malformed or empty is not None
            run = run + 1 if bad else 0
            if cut is None and run >= limit:
                cut = no
            rows.append((no, malformed, empty, vals))
        cuts[e["file_name"]] = cut
        for no, malformed, empty, vals in rows:
            key = (e["file_name"], no)
            if malformed:
                rejects[key] = ("parse", "malformed")
            elif cut is not None and no >= cut:
                rejects[key] = ("breaker", "after_breaker")
            elif empty is not None:
                rejects[key] = ("validate", empty)
            else:
                ts = parse_time(vals["timestamp"])
                value = parse_float(vals["value"]) if ts is not None else None
                if ts is None:
                    rejects[key] = ("convert", "bad_timestamp")
                elif value is None:
                    rejects[key] = ("convert", "bad_value")
                else:
                    host = vals["Hostname"] or (e["producer_host"] or "").strip(WS) or "unknown-host"
                    candidates.append(((ts, host, vals["gpu_id"], vals["metric_name"]), value, vals["uuid"],
                                       (e["exported_at"], 0, e["file_name"], no, 0)))
    keys, new = stored_keys(tables), {}
    for key, value, uuid, _ in candidates:
        if key not in keys and key not in new:
            new[key] = (value, uuid)
    return rejects, new, cuts, candidates


def test_csv_jobs_match_python(spark, small_tables, workdir):
    rejects, new, cuts, _ = python_ingest(small_tables)
    got_rejects = {(r.file_name, r.record_no): (r.stage, r.reason)
                   for r in jobs.quarantine_rejects(spark, small_tables, root=os.path.join(workdir, "q")).collect()}
    assert got_rejects == rejects
    got = {(r.ts, r.hostname, r.gpu_id, r.metric_name): (r.value, r.uuid)
           for r in jobs.csv_ingest(spark, small_tables, root=os.path.join(workdir, "i")).collect()}
    assert set(got) == set(new)
    for k, (v, u) in new.items():
        assert got[k][1] == u and (got[k][0] == v or (math.isnan(v) and math.isnan(got[k][0])))
    got_cuts = {r.file_name: r.cut for r in jobs.bad_row_breaker(spark, small_tables).collect()}
    assert got_cuts == cuts


def test_unified_ingest_matches_python(spark, small_tables, workdir):
    import datetime as dt
    import json

    from tests.test_messages import admit

    utc = dt.timezone.utc
    _, _, _, cands = python_ingest(small_tables)
    for a in pq.read_table(os.path.join(small_tables, "queue_messages.parquet")).to_pylist():
        reason, f = admit(a["body"])
        if reason is None:
            ts = parse_time(f["timestamp"])
            v = parse_float(f["value"]) if ts is not None else None
            if ts is not None and v is not None:
                cands.append(((ts, f["hostname"], f["gpu_id"], f["metric_name"]), v, f["uuid"],
                              (a["arrived_at"], 1, "", a["arrival_id"], 0)))
    for p in pq.read_table(os.path.join(small_tables, "consume_responses.parquet")).to_pylist():
        for pos, d in enumerate(json.loads(p["response"]).get("messages") or [], start=1):
            m = {k: (d["message"].get(k) or "") for k in ["timestamp", "metric_name", "gpu_id", "uuid",
                                                         "hostname", "value"]}
            ts = parse_time(m["timestamp"])
            v = parse_float(m["value"]) if ts is not None else None
            if ts is not None and v is not None:
                cands.append(((ts, m["hostname"], m["gpu_id"], m["metric_name"]), v, m["uuid"],
                              (p["polled_at"], 2, "", p["poll_id"], pos)))
    keys, best = stored_keys(small_tables), {}
    for key, v, u, order in cands:
        order = (order[0].astimezone(utc),) + order[1:]
        if key in keys:
            continue
        if key not in best or order < best[key][2]:
            best[key] = (v, u, order)
    got = {(r.ts, r.hostname, r.gpu_id, r.metric_name): (r.value, r.uuid)
           for r in jobs.unified_ingest(spark, small_tables, root=os.path.join(workdir, "u")).collect()}
    assert set(got) == set(best)
    for k, (v, u, _) in best.items():
        assert got[k][1] == u and (got[k][0] == v or (math.isnan(v) and math.isnan(got[k][0])))
