"""Daily reports, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fleetscope.plans import reports

READINGS = "ts timestamp, hostname string, gpu_id string, uuid string, model_name string, metric_name string, value double"


def at(text):
    return dt.datetime.fromisoformat(f"2026-05-{text}+00:00")


def test_energy_holds_readings_for_a_while_and_splits_days(spark):
    power, legacy = "DCGM_FI_DEV_POWER_USAGE", "power_usage"
    rows = [
        (at("01T23:30:00"), "a", "0", "U", "m", power, 3600.0), (at("02T00:10:00"), "a", "0", "U", "m", legacy, 100.0),
        (at("02T00:10:00"), "b", "0", "U", "m", power, 7200.0), (at("02T05:00:00"), "a", "0", "U", "m", power, 0.0),
        (at("02T00:20:00"), "a", "0", "U", "m", power, math.nan), (at("02T00:20:00"), "a", "0", "U", "m", power, -5.0),
        (at("02T00:20:00"), "a", "0", "U", "m", power, math.inf), (at("02T00:20:00"), "a", "0", "", "m", power, 5.0),
        (at("02T00:20:00"), "a", "0", "U", "m", "other", 5.0),
    ]
    table = spark.createDataFrame(rows, READINGS)
    got = {(r.uuid, r.day.day): (r.measured_seconds, r.kwh) for r in reports.energy_use(table).collect()}
    assert got == {("U", 1): (1800.0, pytest.approx(1.8)), ("U", 2): (600.0 + 3600 + 3600, pytest.approx(0.6 + 7.2))}
    # A hold of several days covers the days without readings, too.
    long = {r.day.day: r.measured_seconds for r in reports.energy_use(table, 2.5 * 86400).collect()}
    assert long == {1: 1800.0, 2: 86400.0, 3: 86400.0, 4: 17 * 3600.0}
    assert reports.energy_use(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        reports.energy_use(table, 0)


def test_stragglers_take_lower_medians_and_count_each_peer_once(spark):
    values = {"A": [1.0, 1.0, 9.0, 9.0], "B": [2.0], "C": [3.0, -0.0, 50.0], "D": [40.0] * 30}
    rows = [(at("01T00:00:00") + dt.timedelta(seconds=k), "h", "0", uuid, "m", "t", v) for uuid, found in values.items() for k, v in enumerate(found)]
    rows += [(at("01T01:00:00"), "h", "0", "A", "m", "t", math.nan), (at("01T01:00:00"), "h", "0", "A", "", "t", 7.0), (at("02T01:00:00"), "h", "0", "A", "m", "t", 7.0)]
    got = {(r.day.day, r.uuid): (r.readings, r.level, r.peers, r.peer_level, r.spread, r.score) for r in reports.straggler_gpus(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {(1, "A"): (4, 1.0, 4, 2.0, 1.0, -1.0), (1, "B"): (1, 2.0, 4, 2.0, 1.0, 0.0), (1, "C"): (3, 3.0, 4, 2.0, 1.0, 1.0),
                   (1, "D"): (30, 40.0, 4, 2.0, 1.0, 38.0), (2, "A"): (1, 7.0, 1, 7.0, 0.0, None)}


def test_wide_rows_prefer_current_names_and_keep_odd_values(spark):
    rows = [(at("01T00:00:00"), "h", "0", "A", model, name, v) for model, name, v in [
        ("", "DCGM_FI_DEV_GPU_UTIL", math.nan), ("m", "gpu_util", 5.0), ("", "gpu_temp", 60.0), ("", "fb_free", 1.0), ("", "DCGM_FI_PROF_GR_ENGINE_ACTIVE", 0.0)]]
    row, = reports.readings_wide(spark.createDataFrame(rows, READINGS)).collect()
    assert math.isnan(row.gpu_util) and (row.gpu_temp, row.fb_free, row.gr_engine_active, row.model_name, row.readings) == (60.0, None, 0.0, "m", 5)
