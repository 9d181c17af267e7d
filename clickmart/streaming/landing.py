"""Landing folders: where raw files arrive for the continuous loads.

`land_slice` appends part of a raw table to a landing folder as new files,
the way an upstream feed drops a delivery. Backfills use it to replay a
stored raw table through the stream path slice by slice, so the stream sees
the same data in several arrivals; each slice is a distributed write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import schemas
from clickmart.sources.warehouse import COMPRESSION


def arrival_slice(df: DataFrame, slices: int) -> Column:
    """Slice number of each row by the UTC day its batch was loaded (unstamped rows first).

    Rows of one load day arrive together, and a redelivery loaded on a later
    day usually arrives in a later slice than the row it repeats.
    """
    day = F.floor(F.coalesce(F.unix_seconds("loaded_at"), F.lit(0)) / F.lit(86_400))
    return F.pmod(day, F.lit(slices)).cast("int")


def land_slice(df: DataFrame, landing_dir: str, schema, slice_no: int | None = None, slices: int = 1) -> None:
    """Append the rows of slice `slice_no` of `slices` (all rows when None) to `landing_dir`."""
    rows = df if slice_no is None else df.where(arrival_slice(df, slices) == F.lit(slice_no))
    rows.select(*schemas.names(schema)).write.mode("append").parquet(landing_dir, compression=COMPRESSION)
