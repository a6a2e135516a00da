"""A Parquet table that is replaced one whole version at a time.

Parquet has no MERGE. An upsert therefore writes the merged table as a new version
folder ``v000001``, ``v000002``, ... next to the old ones. Spark's job commit writes
``_SUCCESS`` last, so a version without it is an interrupted write and is ignored;
readers always take the highest committed version. Replacing a table is thus one
commit, and a stop at any point leaves the previous version readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the committed versions under ``root``, ascending."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[1:]))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:06d}"


def current_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version, or None if the table has none yet."""
    path = current_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def commit(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version and return its path. ``df`` must not read the
    version it replaces lazily from a path that could change; versions never change
    once committed, so reading the current version is safe."""
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    path = version_path(root, (versions[-1] + 1) if versions else 1)
    df.write.mode("overwrite").parquet(path)
    return path
