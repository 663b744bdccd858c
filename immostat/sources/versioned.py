"""Stored tables published as whole versions.

Each write goes to a new folder of its own (version number plus a unique suffix, never an existing path). Once the
data is complete, a commit file named by the version number and holding the folder's name makes it current. Only one
writer can create that file: one that comes second finds it there, takes the version it now holds as its new starting
point and tries again, so no change is lost. Readers take the highest committed version. A failed or interrupted
write never hides or damages the previous version, a table is never overwritten by a plan that is reading it, and no
stored version is deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _commits(root: str) -> str:
    return f"{root}/_commits"


def _committed(spark: SparkSession, root: str) -> DataFrame:
    """Version number and folder of every commit."""
    return spark.read.text(_commits(root)).select(
        F.col("_metadata.file_name").cast("int").alias("version"), F.concat(F.lit(f"{root}/"), "value").alias("path")
    )


def _latest_commit(spark: SparkSession, root: str):
    try:
        return _committed(spark, root).orderBy(F.desc("version")).first()
    except AnalysisException:
        return None


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number, or None for a table never written."""
    row = _latest_commit(spark, root)
    return None if row is None else row["version"]


def current_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the highest committed version, or None for a table never written."""
    row = _latest_commit(spark, root)
    return None if row is None else row["path"]


def version_path(root: str, version: int) -> str:
    """A fresh folder for writing ``version``; every call names a different folder."""
    return f"{root}/v{version:08d}-{uuid.uuid4().hex}"


def _read(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The committed content of the table (requires at least one committed version)."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {root}")
    return _read(spark, path, schema)


def read_version(spark: SparkSession, root: str, version: int, schema=None) -> DataFrame:
    """The content of one committed version."""
    return _read(spark, _committed(spark, root).where(F.col("version") == version).first()["path"], schema)


def read_versions(spark: SparkSession, root: str) -> DataFrame:
    """The rows of every committed version, with its number as ``version``."""
    commits = _committed(spark, root).collect()
    folders = spark.createDataFrame([(r.path.rsplit("/", 1)[1], r.version) for r in commits], "_folder string, version int")
    folder = F.regexp_extract("_metadata.file_path", r"/(v\d+-[0-9a-f]{32})/", 1)
    rows = spark.read.parquet(*[r.path for r in commits])
    # One row per version.
    named = rows.withColumn("_folder", folder).join(F.broadcast(folders), "_folder")
    return named.select("version", *rows.columns)


def _commit(spark: SparkSession, root: str, version: int, path: str) -> bool:
    """Make ``path`` the table's ``version``; False if another writer has committed that version.

    The file is written under a name of its own, then given its final name in one step that fails if the name is
    taken. On a local file system that is a hard link, elsewhere a rename, as HDFS does it.
    """
    final, own = f"{_commits(root)}/{version:08d}", f"{_commits(root)}/.{uuid.uuid4().hex}"
    hadoop = spark._jvm.org.apache.hadoop.fs
    system = hadoop.Path(root).getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(hadoop.Path(_commits(root)))
    folder = path.rsplit("/", 1)[1]
    if system.getUri().getScheme() == "file":
        own, final = (hadoop.Path(name).toUri().getPath() for name in (own, final))
        with open(own, "x", encoding="utf-8") as file:
            file.write(folder)
        try:
            os.link(own, final)
            return True
        except FileExistsError:
            return False
        finally:
            os.remove(own)
    stream = system.create(hadoop.Path(own), False)
    stream.write(bytearray(folder.encode()))
    stream.close()
    if not system.exists(hadoop.Path(final)) and system.rename(hadoop.Path(own), hadoop.Path(final)):
        return True
    system.delete(hadoop.Path(own), False)
    return False


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next version and commit it; returns the new version number.

    It replaces whatever is stored by then. A change of the stored rows goes through :func:`update`.
    """
    spark = df.sparkSession
    version = (current_version(spark, root) or 0) + 1
    path = version_path(root, version)
    _write(df, path, partition_by)
    while not _commit(spark, root, version, path):
        version += 1
    return version


def update(spark: SparkSession, root: str, change: Callable[[DataFrame], DataFrame], schema=None) -> int:
    """Publish ``change`` of the current rows as the next version; returns its number.

    If another writer commits in the meantime, the change is made again on what that writer has stored.
    """
    while True:
        base = _latest_commit(spark, root)
        if base is None:
            raise FileNotFoundError(f"no committed version of table {root}")
        version = base["version"] + 1
        path = version_path(root, version)
        _write(change(_read(spark, base["path"], schema)), path, None)
        if _commit(spark, root, version, path):
            return version


def append(df: DataFrame, root: str) -> None:
    """Append rows to an append-only table (a log); stored rows are never rewritten."""
    df.write.mode("append").parquet(root)
