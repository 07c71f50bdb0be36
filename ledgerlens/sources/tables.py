"""Named tables in a destination folder, for later jobs to open.

Replacing a table writes a new version beside the earlier ones, and readers
take the latest complete version.  A job that stops while writing therefore
leaves the table as it was, and jobs that still read an earlier version are
not disturbed.  A merge writes only the buckets with changed rows; the others
are read from earlier versions.  Replaced versions stay until the process that
wrote them removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Versions that this process wrote, oldest first for each table.
_WRITTEN: dict[str, list[str]] = {}
# A merged table is split by a hash of its keys, and only these parts are rewritten.
BUCKETS = 64


def _listed(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a pattern, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or ())


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_listed(spark, path))


def _versions(spark: SparkSession, destination: str, name: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    return [path.rsplit("/", 1)[0] for path in _listed(spark, f"{destination}/{name}/version-*/_SUCCESS")]


def _current_parts(spark: SparkSession, destination: str, name: str) -> dict[str, str]:
    """Folders that make up the table now: for each bucket the latest one, or
    the whole latest version where that has no buckets."""
    parts: dict[str, str] = {}
    for version in reversed(_versions(spark, destination, name)):
        if not version.endswith(("-buckets", "-changes")):
            return parts or {"": version}
        for bucket in _listed(spark, f"{version}/_bucket=*"):
            parts.setdefault(bucket.rsplit("=", 1)[1], bucket)
        if version.endswith("-buckets"):
            return parts or {"": version}
    return parts


def _new_version(destination: str, name: str, kind: str = "") -> str:
    path = f"{destination}/{name}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{kind}"
    _WRITTEN.setdefault(f"{destination}/{name}", []).append(path)
    return path


def replace_table(df: DataFrame, destination: str, name: str) -> DataFrame:
    """Make ``df`` the table ``name`` of the destination; returns it as stored."""
    path = _new_version(destination, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_part(df: DataFrame, folder: str, part: str, by: str) -> None:
    """Store ``df`` as a new part of a folder, split by the column ``by``.

    It is written under a name that readers pass over and then renamed, so they see
    all of it or nothing.
    """
    aside = f"{folder}/_{uuid.uuid4().hex}"
    df.write.partitionBy(by).parquet(aside)
    source, target = (df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (aside, f"{folder}/{part}"))
    if not source.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"cannot rename {aside} to {folder}/{part}")


def _bucket(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def stored_beside(rows: DataFrame, destination: str, name: str, keys: list[str]) -> DataFrame | None:
    """The stored rows in the buckets that ``rows`` fall in by their ``keys``, or
    all stored rows where the table has no buckets; None if there are none."""
    parts = _current_parts(rows.sparkSession, destination, name)
    touched = list(parts.values())
    if parts and "" not in parts:
        numbers = {str(row[0]) for row in rows.select(_bucket(keys)).distinct().collect()}  # at most BUCKETS
        touched = [path for number, path in parts.items() if number in numbers]
    return rows.sparkSession.read.parquet(*touched) if touched else None


def rewrite_buckets(rows: DataFrame, destination: str, name: str, keys: list[str]) -> None:
    """Make ``rows`` the whole contents of the buckets that they fall in by their
    ``keys``.  A table without buckets is replaced.  Spark splits large buckets
    into several files."""
    parts = _current_parts(rows.sparkSession, destination, name)
    kind = "-changes" if parts and "" not in parts else "-buckets"
    (rows.withColumn("_bucket", _bucket(keys)).hint("rebalance", F.col("_bucket")).write.partitionBy("_bucket")
     .parquet(_new_version(destination, name, kind)))


def merge_table(changes: DataFrame, destination: str, name: str, keys: list[str]) -> DataFrame:
    """Put ``changes`` in the place of the rows with the same keys (nulls equal),
    and add those with new keys; returns the table as stored.

    Keys must not repeat within ``changes``.  Rows are stored in buckets by a
    hash of their keys, and only buckets with a change are read and written.  A
    table without buckets, or none at all, is written whole the first time.
    """
    spark = changes.sparkSession
    if table_exists(spark, destination, name) and changes.isEmpty():
        return open_table(spark, destination, name)
    merged, stored = changes, stored_beside(changes, destination, name, keys)
    if stored is not None:
        same = [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys]
        kept = stored.alias("old").join(changes.select(keys).alias("new"), same, "left_anti")
        merged = kept.select(changes.columns).unionByName(changes)
    rewrite_buckets(merged, destination, name, keys)
    return open_table(spark, destination, name)


def remove_replaced_versions(spark: SparkSession, destination: str, name: str, keep: int = 1) -> int:
    """Remove versions that this process wrote and has replaced since; returns how many.

    The latest ``keep`` replaced ones stay for jobs that still read them.  Versions
    of other processes, and parts that the table still consists of, are never touched.
    """
    used = {part.split("/_bucket=")[0].rsplit("/", 1)[1] for part in _current_parts(spark, destination, name).values()}
    written = _WRITTEN.get(f"{destination}/{name}", [])
    replaced = [path for path in written if path.rsplit("/", 1)[1] not in used]
    gone = replaced[:max(len(replaced) - keep, 0)]
    for version in gone:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        written.remove(version)
    return len(gone)


def table_exists(spark: SparkSession, destination: str, name: str) -> bool:
    return bool(_versions(spark, destination, name))


def open_table(spark: SparkSession, destination: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """The table as last stored.

    A missing table is an error, and so is a column of ``schema`` that the
    table lacks or holds with another type.
    """
    parts = _current_parts(spark, destination, name)
    if not parts:
        raise FileNotFoundError(f"no table {name} in {destination}")
    table = spark.read.parquet(*parts.values())
    if schema is None:
        return table
    stored = {field.name: field.dataType for field in table.schema}
    for field in schema:
        if field.name not in stored:
            raise ValueError(f"table {name} in {destination} has no column {field.name}")
        if stored[field.name] != field.dataType:
            raise ValueError(f"column {field.name} of table {name} in {destination} is "
                             f"{stored[field.name].simpleString()}, not {field.dataType.simpleString()}")
    return table.select(*schema.fieldNames())


def files_digest(spark: SparkSession, path: str) -> str:
    """Changes whenever a file under ``path`` is added, removed or rewritten.

    Spark lists the files, so this works for every storage that Spark reads;
    their contents are not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    count, digest = files.agg(F.count("*"), F.bit_xor("file")).first()
    return f"{count}-{(digest or 0) & (2**64 - 1):016x}"
