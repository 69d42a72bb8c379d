"""Session-level helpers: shared work folders and small-table broadcast checks.

Jobs that must write intermediate or final tables (forecast output, stored
weekly tables, streaming checkpoints, reliable checkpoints) put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
every executor, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Largest row count of a side that may be broadcast to every executor.  Sides
# are only broadcast after their row count has been measured or bounded.
BROADCAST_MAX_ROWS = 2_000_000
# Rows of a task that groups nearly as many keys as it has rows; its memory follows them.
TASK_ROWS = 250_000


def work_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: the one named in ``spark.checkpoint.dir``.

    Spark keeps each application's checkpoints in a sub-folder of it; written
    tables go to the folder itself so later applications find them.  A local session
    that names no folder uses one under the SQL warehouse; a cluster must name one,
    since its machines don't share that.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shelfcast_work"
    sc.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared work root (not created)."""
    return f"{work_root(spark)}/shelfcast-{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times and must stay identical between
    reads (for example positions derived from a range partitioning).
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The fixed folder of a job's output for one tables folder; each run replaces it."""
    key = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/shelfcast-{name}-{key}"


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any Hadoop-compatible file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(x.getPath().toString() for x in found or [])


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a text of bounded size to a new file, which appears only when it is complete."""
    whole, part = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.part"))
    store = whole.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = store.create(part, True)
    out.write(bytearray(text.encode()))
    out.close()
    store.rename(part, whole)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely; a stopped write doesn't count."""
    return bool(matching_paths(spark, f"{path}/_SUCCESS"))


def read_written_parts(
    spark: SparkSession, table: str, key: str, schema: StructType | None = None
) -> DataFrame | None:
    """The completely written ``key=...`` folders of a table that gets one folder per write.

    None when there are none.  Folders left behind by a stopped write are ignored.
    A ``schema`` is needed when all folders may be without rows.
    """
    done = [p.removesuffix("/_SUCCESS") for p in matching_paths(spark, f"{table}/{key}=*/_SUCCESS")]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", table).parquet(*done) if done else None


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is measured (one small job), so the broadcast side has a
    proven size; above the bound the side is returned unchanged and Spark
    plans a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, rows: int, keys: list[str]) -> DataFrame:
    """Deal ``df`` by its keys to as many tasks as its ``rows`` need, so that none grows with the input."""
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))
    return df.repartition(tasks, *keys)
