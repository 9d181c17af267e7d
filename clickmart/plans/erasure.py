"""Erase customers from every stored table, on their request.

Their events go, with the anonymous events of the same sessions; their orders
stay without a buyer, so counts and revenue do not change. Only months that
hold something of theirs are written again.

The sessions concerned are listed in a table of their own until all is done. So
a run that failed half way can be repeated, although events that named the user
may be gone by then. A second run after a whole one finds nothing to do.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from clickmart.functions import schemas
from clickmart.operators import ingest
from clickmart.plans import increments, jobs
from clickmart.sources.warehouse import Warehouse

PENDING_TABLE = "sessions_to_erase"
PENDING = schemas._schema(("erased_session", LongType()))

#: Name in the report: layer, table, schema, partition column, sort order.
TABLES = {
    "events": (jobs.BRONZE, jobs.EVENTS_TABLE, schemas.STORED_EVENTS, "yyyymm", ingest.event_sort),
    "events_quarantine": (jobs.BRONZE, jobs.EVENTS_QUARANTINE, schemas.STORED_EVENT_QUARANTINE, None, tuple),
    "orders": (jobs.BRONZE, jobs.ORDERS_TABLE, schemas.STORED_ORDERS, "yyyymm", ingest.order_sort),
    "orders_quarantine": (jobs.BRONZE, jobs.ORDERS_QUARANTINE, schemas.STORED_ORDER_QUARANTINE, None, tuple),
    "sessions": (jobs.SILVER, jobs.SESSIONS_TABLE, schemas.SILVER_SESSIONS, "yyyymm", tuple),
    "revenue": (jobs.GOLD, jobs.MART_TABLE, schemas.GOLD_REVENUE, "yyyymm", lambda: jobs.MART_SORT),
}
REPORT = schemas._schema(
    ("table_name", StringType()), *[(c, LongType()) for c in ("rows_before", "rows_after", "rows_anonymised")]
)


def is_one_of(user: str, ids: Sequence[str], schema: StructType) -> Column:
    """Whether the column `user` is one of `ids`; numbers are compared by their decimal text."""
    if isinstance(schema[user].dataType, LongType):
        # Comparing numbers lets the scan skip row groups.
        ids = [int(i) for i in ids if i.removeprefix("-").isdecimal() and str(int(i)) == i and -(2**63) <= int(i) < 2**63]
    return F.coalesce(F.col(user).isin(*ids), F.lit(False)) if ids else F.lit(False)


def rewrite(wh: Warehouse, name: str, touched: DataFrame, build) -> None:
    """Write a table again as `build` makes it from the stored rows, in the months of the `touched` rows only."""
    layer, table, schema, month, sort = TABLES[name]
    if month is None:
        if not touched.isEmpty():
            wh.replace_unpartitioned(build(wh.read(layer, table)), layer, table, schema)
        return
    months = {r[0] for r in touched.select(month).distinct().collect()}
    if months:
        rows = build(wh.read(layer, table).where(F.col(month).isin(*months)))
        wh.replace_partitions(rows, layer, table, schema, sort(), month, months)


def erase_events(wh: Warehouse, ids: Sequence[str]) -> None:
    """Take out the users' events, stored or quarantined, and what these did to sessions, visits and user bitmaps."""
    theirs = is_one_of("user_id", ids, schemas.STORED_EVENTS)
    names = ("events", "events_quarantine")
    found = wh.read(jobs.BRONZE, PENDING_TABLE)
    for name in names:
        rows = wh.read(*TABLES[name][:2]).where(theirs)
        found = found.unionByName(rows.select(F.col("session_id").alias("erased_session")))
    wh.replace_unpartitioned(found.distinct(), jobs.BRONZE, PENDING_TABLE, PENDING)
    pending = wh.read(jobs.BRONZE, PENDING_TABLE)
    if pending.isEmpty():
        return
    same_session = F.col("user_id").isNull() & (F.col("session_id") == F.col("erased_session"))

    def going(rows: DataFrame) -> DataFrame:
        return rows.where(theirs).unionByName(rows.where("user_id is null").join(pending, same_session, "left_semi"))

    def staying(rows: DataFrame) -> DataFrame:
        return rows.where(~theirs).join(pending, same_session, "left_anti")

    events = wh.read(jobs.BRONZE, jobs.EVENTS_TABLE)
    # Sessions come first, while the events that go still tell which ones they touch.
    increments.update_sessions(wh, going(events), staying(events))
    for name in names:
        rewrite(wh, name, going(wh.read(*TABLES[name][:2])), staying)
    left = jobs.bronze_events(wh)
    if wh.exists(jobs.SILVER, jobs.VISITS_TABLE):
        jobs.build_visit_table(wh, left)
    if wh.exists(jobs.SILVER, jobs.USERS_TABLE):
        numbers = wh.read(jobs.SILVER, jobs.USERS_TABLE).where(~theirs)
        wh.replace_unpartitioned(numbers, jobs.SILVER, jobs.USERS_TABLE, schemas.USER_NUMBERS)
        jobs.store_user_days(wh, left)


def forget_buyers(wh: Warehouse, ids: Sequence[str]) -> dict[str, int]:
    """Take the users off orders and revenue, which stay; returns the rows of each table that lost one."""
    ids, lost = [*ids], {}
    theirs = is_one_of("user_id", ids, schemas.STORED_ORDERS)
    bought = F.exists("buyers", lambda b: b.isin(*ids)) if ids else F.lit(False)
    unnamed = F.when(~theirs, F.col("user_id"))
    others = F.filter("buyers", lambda b: ~b.isin(*ids)) if ids else F.col("buyers")
    for name, concerned, column, value in (
        ("orders", theirs, "user_id", unnamed),
        ("orders_quarantine", theirs, "user_id", unnamed),
        ("revenue", bought, "buyers", F.when(bought, others).otherwise(F.col("buyers"))),
    ):
        touched = wh.read(*TABLES[name][:2]).where(concerned)
        lost[name] = touched.count()
        rewrite(wh, name, touched, lambda rows, column=column, value=value: rows.withColumn(column, value))
    return lost


def old_versions(wh: Warehouse, drop: bool = False) -> list[str]:
    """Replaced files of every table; with `drop`, those that `wh` made itself are deleted and the others returned."""
    found = []
    for layer in (jobs.BRONZE, jobs.SILVER, jobs.GOLD):
        tables = wh.spark.catalog.listTables(wh.database(layer))
        for table in tables:
            if not table.isTemporary:
                found += wh.drop_old_versions(layer, table.name) if drop else wh.old_versions(layer, table.name)
    return found


def erase_customers(wh: Warehouse, user_ids: Sequence[str]) -> DataFrame:
    """Erase the customers from every stored table; report each table's rows before and after.

    `user_ids` are compared with the decimal text of the users of events, and
    exactly with those of orders. `rows_anonymised` counts rows of orders and
    revenue that lost a user.

    Files that were replaced still hold the customers. Those that `wh` itself
    wrote are deleted at the end. For files of earlier runs there is a warning:
    `old_versions` lists them, and the owner of the storage has to delete them.
    No other job may use the tables meanwhile.
    """
    ids = sorted(set(user_ids))
    for layer, table, schema, month, _ in TABLES.values():
        wh.create_table(layer, table, schema, month)
    wh.create_table(jobs.BRONZE, PENDING_TABLE, PENDING, None)

    def counts() -> dict[str, int]:
        return {name: wh.read(*place[:2]).count() for name, place in TABLES.items()}

    before = counts()
    erase_events(wh, ids)
    lost = forget_buyers(wh, ids)
    if not wh.read(jobs.BRONZE, PENDING_TABLE).isEmpty():
        wh.replace_unpartitioned(wh.spark.createDataFrame([], PENDING), jobs.BRONZE, PENDING_TABLE, PENDING)
    after = counts()
    if left := old_versions(wh, drop=True):
        warnings.warn(f"{len(left)} replaced files or folders of earlier runs still hold the erased customers", stacklevel=2)
    return wh.spark.createDataFrame([(n, before[n], after[n], lost.get(n, 0)) for n in TABLES], REPORT)
