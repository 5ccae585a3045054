"""Run streaming jobs over landed tables, for backfills and rehearsals.

A streaming job reads Kafka in production.  To run the same job over a table
that was landed earlier, the table's own files are streamed.  Where a job must
see its rows in order, they are landed in order-range slices, and the query
runs once per slice from the same checkpoint, so each slice is a micro-batch
of however many files its rows fill.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Table ``name`` as a stream of its files; the pattern matches a single file as well as a folder."""
    path = table_path(data_dir, name)
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def land_slices(df: DataFrame, folder: str, order_col: str, slices: int = 4) -> Iterator[int]:
    """Append ``df`` to ``folder`` in ``slices`` equal ranges of ``order_col``, yielding after each.

    ``order_col`` must be numeric or a timestamp.  Each slice is a plain range
    predicate on the column, so its scan is pruned by Parquet statistics.
    Rows with a null order go to the first slice.
    """
    order = F.col(order_col)
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    lo, hi = bounds.lo, bounds.hi
    cuts = [] if lo is None else [lo + (hi - lo) * i / slices for i in range(1, slices)]
    edges = [None, *cuts, None]
    for i, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        cond = F.lit(True) if low is None else order >= F.lit(low)
        if high is not None:
            cond = cond & (order < F.lit(high))
        if i == 0:
            cond = cond | order.isNull()
        df.filter(cond).write.mode("append").parquet(folder)
        yield i
