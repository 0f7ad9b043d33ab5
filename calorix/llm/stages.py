"""Helpers shared by the corpus operators: stored intermediate tables and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calorix.session import fresh_folder

#: A key is common if it has more than one row in this many.
COMMON_PARTS = 1000


def stored(df: DataFrame, purpose: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage: later steps reread the files when an executor is lost, and values that depend
    on the physical layout (row numbers, partition numbers) stay fixed.
    """
    return stored_at(df, purpose, codec)[0]


def stored_at(df: DataFrame, purpose: str, codec: str = "zstd") -> tuple[DataFrame, str]:
    """Like :func:`stored`, with the new folder's name, so that the caller can :func:`discard` it later."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`stored_at` made in this run, once nothing reads it any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def join_counted(rows: DataFrame, facts: DataFrame, keys: list[str], counted: str) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, where a single key may hold a large part of all ``rows``.

    ``facts`` has each key once and, in ``counted``, how many ``rows`` have it. Keys with over a
    thousandth of all rows are broadcast, and fewer than a thousand can be that common; their rows stay
    in the tasks they are in. All others meet in a shuffle. Both tables are read twice, so give stored ones.
    """
    limit = rows.count() // COMMON_PARTS
    common = F.broadcast(facts.where(F.col(counted) > limit))
    rare = rows.join(F.broadcast(common.select(*keys)), keys, "left_anti")
    return rows.join(common, keys).union(rare.join(facts.where(F.col(counted) <= limit), keys))


def with_part_base(df: DataFrame, part: str, amount: str, base: str) -> DataFrame:
    """Add ``base``: the sum of ``amount`` over all rows of lower ``part`` numbers.

    ``part`` numbers the partitions of an earlier stage, so the broadcast side has one row per
    partition.
    """
    totals = df.groupBy(part).agg(F.sum(amount).alias("_total"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(part, F.coalesce(F.sum("_total").over(before), F.lit(0)).cast("long").alias(base))
    return df.join(F.broadcast(bases), part)


def running_starts(df: DataFrame, order: list[str], amount: str, start: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over all rows that precede a row in the given total order.

    Rows are range-partitioned, so no task holds more than its share even when most rows tie on the
    first order column (give a unique last one).
    """
    placed = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    placed = stored(placed, "running-order")
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(amount).over(within), F.lit(0))
    return (
        with_part_base(placed, "_part", amount, "_base")
        .withColumn(start, (F.col("_base") + inside).cast("long"))
        .drop("_part", "_base")
    )
