"""A bronze event table bucketed by event gives the newest deliveries without a shuffle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.functions.expressions import DEFAULT_AS_OF
from clickmart.operators import dedup
from clickmart.plans import jobs, runs
from clickmart.sources import raw
from clickmart.sources.warehouse import Buckets, Warehouse
from clickmart.streaming import landing


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def wh(spark, odd_dir):
    """A bucketed table that took in two deliveries, one of them twice."""
    wh = Warehouse.fresh(spark, "test-buckets")
    jobs.create_bucketed_events(wh, 4)
    events = raw.raw_events(spark, odd_dir)
    part = landing.arrival_slice(events, 2)
    for number in (0, 1, 0):
        jobs.load_bronze_events(wh, events.where(part == number), DEFAULT_AS_OF, load_id=f"test-{number}")
    return wh


def test_newest_deliveries_need_no_shuffle(spark, odd_dir, wh):
    found = dedup.events_latest(jobs.bronze_events(wh)).select(*schemas.names(schemas.RAW_EVENTS))
    assert "Exchange" not in plan(found)
    assert "Exchange" in plan(runs.run_events_latest(spark, odd_dir))
    assert same(found, runs.run_events_latest(spark, odd_dir))


def test_rewritten_months_stay_bucketed(spark, odd_dir, wh):
    jobs.compact_bronze_events(wh)
    assert wh.buckets(jobs.BRONZE, jobs.EVENTS_TABLE) == Buckets(4, ("event_id",), ("event_type", "event_id"))
    stored = jobs.bronze_events(wh)
    assert same(stored.select(*schemas.names(schemas.RAW_EVENTS)), runs.run_events_latest(spark, odd_dir))
    # Grouping by event reads whole buckets; a row in a wrong one would split its group.
    per_event = stored.groupBy("event_id").agg(F.count("*").alias("n"))
    assert "Exchange" not in plan(per_event)
    assert per_event.count() == stored.select("event_id").distinct().count() == raw_ids(spark, odd_dir)
    assert [t.name for t in spark.catalog.listTables(wh.database(jobs.BRONZE)) if "passing" in t.name] == []


def raw_ids(spark, data_dir) -> int:
    return runs.run_events_latest(spark, data_dir).select(F.col("event_id") + 0).distinct().count()
