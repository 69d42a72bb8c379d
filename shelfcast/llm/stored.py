"""Intermediate tables kept in the cluster's shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import new_work_dir


#: Folders of the tables stored by this process, in order.
_FOLDERS: list[str] = []


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this application made deleted when the application ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    Later steps read only the columns they need, see identical rows each time,
    and survive the loss of the executors that made them.  The table is deleted
    when the application ends.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    delete_at_exit(df.sparkSession, path)
    _FOLDERS.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then delete the tables that it stored on the way."""
    before = len(_FOLDERS)
    result = stored(make(), name)
    for path in _FOLDERS[before:-1]:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    del _FOLDERS[before:-1]
    return result
