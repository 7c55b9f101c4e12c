"""Expensive parsing stands once in a plan, however many columns and filters use its result."""

from __future__ import annotations

import pytest

from fleetscope.plans import stats
from fleetscope.sources import csv_export, messages
from fleetscope.sources import tables as T


def times_in_plan(df, call: str) -> int:
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        return df._jdf.queryExecution().optimizedPlan().toString().count(f"{call}(")
    finally:
        df.sparkSession.conf.unset("spark.sql.debug.maxToStringFields")


@pytest.mark.parametrize("read", [messages.message_decode, stats.minute_partials])
def test_a_publish_body_is_parsed_once(spark, tiny_tables, read):
    assert times_in_plan(read(T.queue_messages(spark, tiny_tables)), "from_json") == 1


def test_an_export_file_is_split_once(spark, tiny_tables):
    records = csv_export.export_records(T.metric_exports(spark, tiny_tables))
    # One call splits the file into records, the other a record into fields; the third reads the header's names.
    assert times_in_plan(records, "regexp_extract_all") == 3
