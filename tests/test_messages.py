"""Publish bodies end to end, against a brute-force Python version on the real arrival table."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq

from fleetscope import jobs

FIELDS = ["timestamp", "metric_name", "gpu_id", "device", "uuid", "model_name", "hostname", "value",
          "labels_raw"]
REQUIRED = ["timestamp", "metric_name", "uuid", "value"]
TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})\Z")
DEC = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\Z")
HEX = re.compile(r"[+-]?0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?\d+\Z")


def _reject_constant(name):
    raise ValueError(name)


def admit(body):
    if len(body.encode("utf-8")) > 65536:
        return "too_large", None
    try:
        obj = json.loads(body, object_pairs_hook=lambda pairs: ("object", pairs),
                         parse_constant=_reject_constant)
    except ValueError:
        return "bad_json", None
    if not (isinstance(obj, tuple) and obj[0] == "object"):
        return "bad_json", None
    fields = {}
    for key, value in obj[1]:
        name = key.lower()
        if name in FIELDS:
            if value is not None and not isinstance(value, str):
                return "bad_type", None
            fields[name] = value
    fields = {f: (fields.get(f) or "") for f in FIELDS}
    if any(fields[f] == "" for f in REQUIRED):
        return "missing_field", None
    return None, fields


def parse_time(s):
    m = TIME.match(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, frac, zone = m.groups()
    if int(h) > 23 or int(mi) > 59 or int(sec) > 59:
        return None
    if zone != "Z" and (int(zone[1:3]) > 23 or int(zone[4:6]) > 59):
        return None
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(sec), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def parse_float(s):
    low = s.lower()
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if low in ("-inf", "-infinity"):
        return -math.inf
    if low == "nan":
        return math.nan
    if DEC.match(s):
        v = float(s)
    elif HEX.match(s):
        v = float.fromhex(s)
    else:
        return None
    return v if math.isfinite(v) else None


def stored_keys(tables):
    t = pq.read_table(os.path.join(tables, "gpu_metrics.parquet"), columns=["ts", "hostname", "gpu_id", "metric_name"])
    keys = set()
    for ts, h, g, m in zip(*[t.column(i).to_pylist() for i in range(4)]):
        keys.add((ts.astimezone(dt.timezone.utc).replace(tzinfo=None), h, g, m))
    return keys


def test_message_path_matches_brute_force(spark, small_tables, workdir):
    arrivals = pq.read_table(os.path.join(small_tables, "queue_messages.parquet")).to_pylist()
    expected_decode, converted = {}, []
    for a in sorted(arrivals, key=lambda r: r["arrival_id"]):
        reason, fields = admit(a["body"])
        expected_decode[a["arrival_id"]] = reason
        if fields is None:
            continue
        ts = parse_time(fields["timestamp"])
        value = parse_float(fields["value"]) if ts is not None else None
        if ts is not None and value is not None:
            converted.append((a["arrival_id"], ts, fields, value))
    got_decode = {r.arrival_id: r.reason for r in jobs.message_decode(spark, small_tables).collect()}
    assert got_decode == expected_decode

    keys, new = stored_keys(small_tables), {}
    for arrival_id, ts, f, value in converted:
        key = (ts, f["hostname"], f["gpu_id"], f["metric_name"])
        if key not in keys and key not in new:
            new[key] = (value, f["uuid"], f["labels_raw"])
    got = {(r.ts, r.hostname, r.gpu_id, r.metric_name): (r.value, r.uuid, r.labels_raw)
           for r in jobs.message_ingest(spark, small_tables, root=os.path.join(workdir, "m")).collect()}
    assert set(got) == set(new)
    for k, (v, u, lab) in new.items():
        gv, gu, glab = got[k]
        assert (gu, glab) == (u, lab) and (gv == v or (math.isnan(gv) and math.isnan(v)))

    late = {r.arrival_id: r for r in jobs.late_arrivals(spark, small_tables).collect()}
    arrived = {a["arrival_id"]: a["arrived_at"].astimezone(dt.timezone.utc).replace(tzinfo=None) for a in arrivals}
    seen = set()
    for arrival_id, ts, f, _ in converted:
        key = (ts, f["hostname"], f["gpu_id"], f["metric_name"])
        lag = (arrived[arrival_id] - ts).total_seconds()
        if lag > 3600:
            assert arrival_id in late
            assert late[arrival_id].new_key == (key not in keys and key not in seen)
            assert abs(late[arrival_id].lag_seconds - lag) < 1e-6
        else:
            assert arrival_id not in late
        seen.add(key)


def python_alerts(arrivals, now):
    out = {}
    for a in arrivals:
        at = a["arrived_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        if at > now:
            continue
        sent = admit(a["body"])[0] is None
        p = out.setdefault(a["producer"], {"sent_1m": False, "err_1m": False, "last_sent": None, "last": None})
        recent = now - dt.timedelta(seconds=60) < at
        p["sent_1m"] |= sent and recent
        p["err_1m"] |= (not sent) and recent
        if sent and (p["last_sent"] is None or at > p["last_sent"]):
            p["last_sent"] = at
        if p["last"] is None or at > p["last"]:
            p["last"] = at
    flags = {}
    for prod, p in out.items():
        stalled = p["last_sent"] is None or p["last_sent"] < now - dt.timedelta(seconds=60)
        blocked = stalled and p["last"] > now - dt.timedelta(seconds=10)
        flags[prod] = (p["sent_1m"], p["err_1m"], stalled, blocked)
    return flags


def test_stall_alerts_match_python(spark, small_tables):
    from fleetscope.plans import stats
    from pyspark.sql import functions as F

    arrivals = pq.read_table(os.path.join(small_tables, "queue_messages.parquet")).to_pylist()
    df = spark.read.parquet(os.path.join(small_tables, "queue_messages.parquet"))
    grid = stats.stall_alerts_by_minute(df)
    times = sorted(a["arrived_at"].astimezone(dt.timezone.utc).replace(tzinfo=None) for a in arrivals)
    # Minutes right after arrivals exercise the 10 s and 60 s edges.
    samples = [dt.datetime(2026, 5, 10, 12, 0, 0)]
    for t in times[::max(1, len(times) // 12)]:
        samples.append(t.replace(second=0, microsecond=0) + dt.timedelta(minutes=1))
    for now in samples:
        want = python_alerts(arrivals, now)
        got = {r.producer: tuple(r)[1:] for r in stats.stall_alerts(df, now).collect()}
        assert got == want, now
        at_minute = {r.producer: tuple(r)[2:] for r in grid.filter(F.col("minute") == F.lit(now)).collect()}
        assert at_minute == want, now
