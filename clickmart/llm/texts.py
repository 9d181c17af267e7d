"""Shared pieces of the text operators: the input tables, shared scratch tables, Arrow columns."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clickmart.sources.raw import table_path

ROWS_AT_ONCE = 500
#: Up to so many short rows are sent to every machine; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of `data_dir`, with the columns that it has."""
    return spark.read.parquet(table_path(data_dir, name))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh path in the folder that the cluster shares, `spark.checkpoint.dir`.

    Where the setting is missing, only a local session may go on, with its
    warehouse folder; on a cluster that folder may exist on one machine alone.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/texts/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder and read them back, which cuts their lineage.

    A lost executor then costs a read of the files, not the work before them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_few(rows: DataFrame) -> DataFrame:
    """`rows`, marked for broadcast if there are few."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def struct_array(texts: pa.Array, schema: StructType, describe: Callable[[bytes], tuple]) -> pa.Array:
    """What `describe` says of each text, as a column of structs; a few rows at a time live as Python objects."""
    kinds = [to_arrow_type(field.dataType) for field in schema]
    found = []
    for at in range(0, max(1, len(texts)), ROWS_AT_ONCE):
        columns = list(zip(*map(describe, as_bytes(texts.slice(at, ROWS_AT_ONCE))))) or [[]] * len(schema)
        found.append(pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], schema.names))
    return pa.concat_arrays(found)


def unused(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
