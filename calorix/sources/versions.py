"""Tables that are replaced as a whole: every version has a folder of its own, and readers take the newest complete one.

Spark marks a folder as complete (``_SUCCESS``) when all of its files are there. Until then, and after an
interrupted run, readers see the version before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def versions(spark: SparkSession, folder: str, complete: bool = True) -> list[int]:
    """Numbers of the versions under ``folder`` (sub-folders ``v=<number>``), by default of complete ones only."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("v="):
            continue
        if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version (with a number below ``before``, if given); null if there is none."""
    found = [v for v in versions(spark, folder) if before is None or v < before]
    return spark.read.parquet(f"{folder}/v={found[-1]}") if found else None


def write_version(table: DataFrame, folder: str) -> int:
    """Write ``table`` as the next version and return its number.

    The number has never been used, not even by a run that was interrupted, so no files are overwritten;
    of two runs at the same time, one fails.
    """
    used = versions(table.sparkSession, folder, complete=False)
    number = used[-1] + 1 if used else 1
    table.write.mode("errorifexists").parquet(f"{folder}/v={number}")
    return number
