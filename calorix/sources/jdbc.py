"""Results database access over JDBC: parallel range reads and idempotent appends.

Connection options (URL, user, password, driver) are always supplied by the
caller; nothing is stored here.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix import schemas


def range_predicates(column: str, lower, upper, partitions: int) -> list[str]:
    """Half-open ranges over ``[lower, upper]`` plus catch-alls, so that every row is read exactly once.

    Values below ``lower``, above ``upper`` and nulls each fall into exactly one
    predicate, so the result never depends on the bounds or the split count.
    """
    if partitions < 1:
        raise ValueError("partitions must be positive")
    is_time = isinstance(lower, dt.datetime)
    lo = lower.timestamp() if is_time else float(lower)
    hi = upper.timestamp() if is_time else float(upper)
    step = (hi - lo) / partitions if hi > lo else 1.0
    cuts = [lo + i * step for i in range(1, partitions)]

    def lit(v: float) -> str:
        if is_time:
            return "TIMESTAMP '" + dt.datetime.fromtimestamp(v, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "'"
        return repr(v)

    bounds = [None, *cuts, None]
    preds = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        parts = []
        if a is not None:
            parts.append(f"{column} >= {lit(a)}")
        if b is not None:
            parts.append(f"{column} < {lit(b)}")
        preds.append(" AND ".join(parts) if parts else "1 = 1")
    preds.append(f"{column} IS NULL")
    return preds


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower,
    upper,
    partitions: int,
    options: dict | None = None,
) -> DataFrame:
    """Read a whole table in ``partitions`` parallel range reads on a numeric or time column."""
    props = dict(options or {})
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lower, upper, partitions), properties=props)


def history_table(spark: SparkSession, url: str, table: str, lower: dt.datetime, upper: dt.datetime,
                  partitions: int, options: dict | None = None) -> DataFrame:
    """The per-second table read over JDBC with the declared column types."""
    df = jdbc_scan(spark, url, table, "start_ts", lower, upper, partitions, options)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.SECOND_MEANS.fields])


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "append", options: dict | None = None) -> None:
    """Write a DataFrame to a database table with a save mode; write errors propagate."""
    df.write.jdbc(url, table, mode=mode, properties=dict(options or {}))


def replace_batch(df: DataFrame, batch_id: int, url: str, table: str, options: dict | None = None) -> None:
    """Append one micro-batch so that a retry of the same batch leaves no duplicates or gaps.

    Rows carry the ``batch_id``; rows that an earlier attempt of this batch wrote
    are deleted first, then the batch is appended in one JDBC write. Used from
    ``foreachBatch``, whose batch ids are stable across restarts: a run that stops
    between the two steps repeats both. ``table`` may name its schema.
    """
    props = dict(options or {})
    tagged = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    # Writing no rows creates a missing table, so the delete below never has to look for it.
    tagged.limit(0).write.jdbc(url, table, mode="append", properties=props)
    connection = df.sparkSession._jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        statement = connection.prepareStatement(f"DELETE FROM {table} WHERE batch_id = ?")
        statement.setLong(1, int(batch_id))
        statement.executeUpdate()
        if not connection.getAutoCommit():
            connection.commit()
    finally:
        connection.close()
    tagged.write.jdbc(url, table, mode="append", properties=props)
