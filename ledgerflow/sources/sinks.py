"""Writing tables: declared-schema creation, appends and existence checks.

Paths are Hadoop paths, so the same code works on a local folder or shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None,
                mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, conformed to ``schema`` when given."""
    if schema is not None:
        df = df.to(schema)
    df.write.mode(mode).parquet(path)


def create_table_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with a declared schema unless one already exists at ``path``."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def append_table(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Append ``df``, conformed to ``schema``, to the Parquet table at ``path``."""
    df.to(schema).write.mode("append").parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty DataFrame with ``schema`` when there is none."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
