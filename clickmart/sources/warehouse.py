"""Layered warehouse of external Parquet tables registered in the Spark catalog.

Each layer (bronze, silver, gold) is a catalog database; each table is a
month-partitioned Parquet table under `<root>/<layer>/<table>`. Writes sort
rows within each task by the table key, so files carry tight min/max
statistics for data skipping, without a global shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.functions import schemas

MAX_RECORDS_PER_FILE = 5_000_000
#: Rows are written again with each version of a month, so small files are worth more than the quickest codec.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster: the checkpoint dir; a local session may use its warehouse dir."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def new_run_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/clickmart/{purpose}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Buckets:
    """Rows with equal `columns` lie in the same of `number` buckets, so grouping by these needs no shuffle."""

    number: int
    columns: tuple[str, ...]
    sort: tuple[str, ...]

    def sql(self) -> str:
        by, sort = (", ".join(f"`{c}`" for c in names) for names in (self.columns, self.sort))
        return f" CLUSTERED BY ({by}) SORTED BY ({sort}) INTO {self.number} BUCKETS"


class Warehouse:
    """Catalog databases and tables of one warehouse root.

    `namespace` prefixes the database names so several warehouses can live in
    one catalog; without it the layers are plainly `bronze`, `silver`, `gold`.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.made: set[str] = set()  # folders that exist only since this object made them

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> Warehouse:
        root = new_run_root(spark, purpose)
        wh = cls(spark, root, namespace="cm_" + root.rsplit("-", 1)[-1])
        wh.made.add(wh.root)
        return wh

    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}" if self.namespace else layer

    def table_name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def create_layer(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'"
        )

    def create_table(
        self,
        layer: str,
        table: str,
        schema: StructType,
        partition_col: str | Sequence[str] | None = "yyyymm",
        buckets: Buckets | None = None,
    ) -> str:
        """Create the layer and the table if missing; returns its qualified name.

        A month-partitioned table keeps its `buckets` in all later writes.
        """
        self.create_layer(layer)
        name = self.table_name(layer, table)
        parts = [partition_col] if isinstance(partition_col, str) else list(partition_col or [])
        partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in parts)})" if parts else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schemas.sql_columns(schema)}) USING parquet OPTIONS (compression '{COMPRESSION}')"
            f"{partitioned}{buckets.sql() if buckets else ''} LOCATION '{self.location(layer, table)}'"
        )
        return name

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        schema: StructType,
        sort_cols: Sequence[str | Column] = (),
        mode: str = "append",
        partition_col: str | None = "yyyymm",
    ) -> str:
        """Append to, or rebuild, a table; rows are sorted within tasks by month then key.

        `mode="overwrite"` replaces the whole previous content, including
        partitions the new data no longer has. The new rows are complete in a
        folder of their own before the table points to them, so a failed
        rebuild leaves the old content.
        """
        name = self.create_table(layer, table, schema, partition_col)
        if mode == "overwrite" and partition_col:
            return self.replace_partitions(df, layer, table, schema, sort_cols, partition_col)
        if mode == "overwrite":
            return self.replace_unpartitioned(df, layer, table, schema)
        ordered = df.select(*schemas.names(schema))
        keys = ([partition_col] if partition_col else []) + list(sort_cols)
        if buckets := self.buckets(layer, table):
            ordered = ordered.repartition(buckets.number, *buckets.columns)  # one file for each bucket and month
        elif keys:
            ordered = ordered.sortWithinPartitions(*keys)
        (
            ordered.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .insertInto(name)
        )
        self.spark.catalog.refreshTable(name)  # a micro-batch has a session of its own
        return name

    def append_load(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        schema: StructType,
        load_id: str | None = None,
        sort_cols: Sequence[str | Column] = (),
        partition_col: str | None = "yyyymm",
    ) -> str:
        """Append the rows of one delivery, named `load_id` in the table's column of that name.

        A delivery can be repeated, also after a failure: rows that it left
        before are taken out first. Without a name, the rows are always new.
        """
        if load_id is None:
            load_id = uuid.uuid4().hex
        elif self.exists(layer, table):
            self.remove_load(df, layer, table, schema, load_id, sort_cols, partition_col)
        return self.write(df.withColumn("load_id", F.lit(load_id)), layer, table, schema, sort_cols, "append", partition_col)

    def remove_load(self, df, layer, table, schema, load_id, sort_cols, partition_col) -> None:
        """Take out what an earlier attempt at the delivery `df` left; looks only at the months that `df` has."""
        stored = self.read(layer, table)
        own = F.col("load_id").eqNullSafe(load_id)
        if partition_col is None:
            if not stored.where(own).isEmpty():
                self.replace_unpartitioned(stored.where(~own), layer, table, schema)
            return
        months = self.partitions(layer, table)
        months &= {r[0] for r in df.select(partition_col).distinct().collect()} if months else set()
        left = stored.where(F.col(partition_col).isin(*months) & own).select(partition_col).distinct() if months else None
        months = {r[0] for r in left.collect()} if months else months
        if months:
            rest = stored.where(F.col(partition_col).isin(*months) & ~own)
            self.replace_partitions(rest, layer, table, schema, sort_cols, partition_col, months)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, table))

    def partitions(self, layer: str, table: str) -> set[int]:
        """Month partitions the catalog lists for a table (metadata only)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table_name(layer, table)}").collect()
        return {int(r[0].split("=", 1)[1]) for r in rows}

    def buckets(self, layer: str, table: str) -> Buckets | None:
        """How the catalog says a table is bucketed, if it is."""
        described = {r[0]: r[1] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(layer, table)}").collect()}
        if "Num Buckets" not in described:
            return None
        by, sort = (tuple(re.findall("`(.+?)`", described[c])) for c in ("Bucket Columns", "Sort Columns"))
        return Buckets(int(described["Num Buckets"]), by, sort)

    def write_buckets(self, df: DataFrame, layer: str, buckets: Buckets, partition_col: str, path: str) -> None:
        """Write bucketed files to `path`, by way of a table that exists only meanwhile: Spark buckets no plain files."""
        passing = self.table_name(layer, f"passing_{uuid.uuid4().hex[:12]}")
        rows = df.repartition(buckets.number, *buckets.columns)
        writer = rows.write.format("parquet").option("path", path).option("compression", COMPRESSION)
        writer = writer.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        try:
            writer.partitionBy(partition_col).bucketBy(buckets.number, *buckets.columns).sortBy(*buckets.sort).saveAsTable(passing)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {passing}")  # the files stay, as their path was given

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(layer, table))

    def new_version(self, layer: str, table: str) -> str:
        """A folder of its own for new content of a table."""
        version = f"{self.location(layer, table)}/_v{uuid.uuid4().hex[:12]}"
        self.made.add(version)
        return version

    def replace_unpartitioned(self, df: DataFrame, layer: str, table: str, schema: StructType) -> str:
        """Replace the content of a small unpartitioned table; `df` may read the table itself.

        The rows go to a fresh version folder, then the table is pointed at it
        by one catalog change, so readers see the old or the new content.
        """
        version = self.new_version(layer, table)
        df.select(*schemas.names(schema)).write.parquet(version, compression=COMPRESSION)
        name = self.create_table(layer, table, schema, partition_col=None)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        self.spark.catalog.refreshTable(name)
        return name

    def replace_partitions(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        schema: StructType,
        sort_cols: Sequence[str | Column] = (),
        partition_col: str = "yyyymm",
        scope: set[int] | None = None,
        as_they_lie: bool = False,
    ) -> str:
        """Rewrite partitions of a table from `df`, which may read the table itself.

        The new rows are written to a fresh version folder first; each month
        partition is then switched to its new folder by one catalog change, so
        readers see either the old or the new content of a partition. Months
        in `scope` (default: all) that `df` no longer has are dropped, so no
        stale rows remain. Rows are brought together by month first, large
        months in several parts, so a month has few files. Rows in few
        partitions, or just read from the table, can be written `as_they_lie`.
        """
        name = self.table_name(layer, table)
        version = self.new_version(layer, table)
        rows = df.select(*schemas.names(schema))
        if buckets := self.buckets(layer, table):
            self.write_buckets(rows, layer, buckets, partition_col, version)
        else:
            rows = rows if as_they_lie else rows.hint("rebalance", partition_col)
            ordered = rows.sortWithinPartitions(partition_col, *sort_cols)
            writer = ordered.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(partition_col)
            writer.parquet(version, compression=COMPRESSION)
        # Without rows there are no files to tell the schema.
        written = self.spark.read.schema(StructType([schema[partition_col]])).parquet(version).distinct()
        new_parts = {r[0] for r in written.collect()}
        old_parts = self.partitions(layer, table)
        if scope is not None:
            old_parts &= set(scope)
        for part in sorted(new_parts):
            spec = f"PARTITION (`{partition_col}` = {part})"
            path = f"{version}/{partition_col}={part}"
            if part in old_parts:
                self.spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION '{path}'")
            else:
                self.spark.sql(f"ALTER TABLE {name} ADD {spec} LOCATION '{path}'")
        for part in sorted(old_parts - new_parts):
            self.spark.sql(f"ALTER TABLE {name} DROP PARTITION (`{partition_col}` = {part})")
        self.spark.catalog.refreshTable(name)
        return name

    def live_folders(self, layer: str, table: str) -> list[str]:
        """The folders that the catalog reads a table from: one for each month, or one in all."""
        name = self.table_name(layer, table)
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        if not any(r[0] == "# Partition Information" for r in described):
            return [next(r[1] for r in described if r[0] == "Location")]
        found = []
        for part in self.spark.sql(f"SHOW PARTITIONS {name}").collect():
            column, value = part[0].split("=", 1)
            described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION (`{column}` = {value})").collect()
            found.append(next(r[1] for r in described if r[0] == "Location"))
        return found

    def old_versions(self, layer: str, table: str) -> list[str]:
        """Files and folders in a table's place that the table no longer reads, as full paths."""
        path_of = self.spark._jvm.org.apache.hadoop.fs.Path
        place = path_of(self.location(layer, table))
        files = place.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        live = {files.makeQualified(path_of(p)).toString() for p in self.live_folders(layer, table)}
        old, todo = [], [files.makeQualified(place)] if files.exists(place) else []
        while todo:
            path = todo.pop()
            if path.toString() in live:
                continue
            if path.equals(files.makeQualified(place)) or any(p.startswith(path.toString() + "/") for p in live):
                todo += [status.getPath() for status in files.listStatus(path)]
            else:
                old.append(path.toString())
        return sorted(old)

    def drop_old_versions(self, layer: str, table: str) -> list[str]:
        """Delete old versions of a table that this object made; returns those that other runs left, which stay.

        No other job may read or write the table meanwhile.
        """
        path_of = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path_of(self.root).getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        made = {files.makeQualified(path_of(p)).toString() for p in self.made}
        left = []
        for path in self.old_versions(layer, table):
            if any(path == own or path.startswith(own + "/") for own in made):
                files.delete(path_of(path), True)
            else:
                left.append(path)
        return left
