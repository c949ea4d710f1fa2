"""Table storage: namespaces, typed empty tables, replace, append and a run workspace.

Every stored table has an explicit location, so a rebuild overwrites its own
folder and a re-run never finds a stale managed directory. Locations live
under a shared folder that every executor can reach: the folder the session
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from the session's checkpoint setting.

    When only the ``spark.checkpoint.dir`` setting is present, the context is
    pointed at it so that ``DataFrame.checkpoint`` writes there too.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not conf:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(conf)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder; it goes when the application ends."""
    path = f"{shared_root(spark)}/funnelworks/{job}-{uuid.uuid4().hex[:12]}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(folder)
    files.deleteOnExit(folder)
    return path


def list_folder(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """Names in a folder, sorted; none if the folder is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, pattern))
    return sorted(f.getPath().getName() for f in found or [])


class Workspace:
    """Working tables of one run, under the shared folder.

    Tables are Parquet, so a lost executor rereads them and later steps read
    only the columns they need. ``drop`` frees a table as soon as no later step
    reads it; whatever is left goes when the Spark application ends, since a
    returned DataFrame may still read it until then.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_workspace(spark, job)
        self._files = spark._jvm.org.apache.hadoop.fs.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: dict[str, str] = {}

    def store(self, df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write a table of this run once and return it as read back."""
        path = self.folder(name)
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def folder(self, name: str) -> str:
        """A path for a table that the caller writes itself."""
        self._made[name] = f"{self.path}/{name}"
        return self._made[name]

    def drop(self, *names: str) -> None:
        """Remove tables that this run stored."""
        for name in names:
            self._files.delete(self.spark._jvm.org.apache.hadoop.fs.Path(self._made[name]), True)


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a catalog database if missing. The session's current database is left unchanged."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def create_table(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Declare an empty Parquet table with fixed column types at a location."""
    spark.createDataFrame([], schema).write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)


def append_rows(df: DataFrame, name: str) -> None:
    """Append by position to a declared table, casting to its column types."""
    target = df.sparkSession.table(name).schema
    df.select(*[df.columns[i] for i in range(len(target.fields))]).write.insertInto(name)


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store a query result as a table, replacing any earlier table of that name.

    A re-run overwrites the same location, so it never appends. Parquet
    overwrite is not atomic: after a failed write, run the job again.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), dynamic: bool = False) -> None:
    """Overwrite a Parquet folder; with ``dynamic`` only the partitions present in ``df`` are replaced."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def upsert(df: DataFrame, path: str, key: str, space: Workspace, replaced: DataFrame | None = None) -> DataFrame:
    """Store ``df`` in place of the stored rows with the same keys, and keep all others.

    ``replaced`` lists the keys whose stored rows go, where these are more than the keys in ``df``.
    """
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        new = space.store(df, "new")
        old = spark.read.schema(df.schema).parquet(path)
        df = space.store(new.unionByName(old.join((replaced or new).select(key), key, "left_anti")), "merged")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
