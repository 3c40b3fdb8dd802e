"""Parquet tables kept current with append, merge and replace loads.

A table is a folder of Parquet files, optionally split into storage
partitions by a column derived from each row (for trips, the pickup month).
Loads rewrite only the partitions a batch touches: the new content of those
partitions is staged first, then swapped in with Spark's dynamic partition
overwrite, so untouched partitions keep their files and a failed job leaves
the table as it was. Partitions that a load empties are overwritten with an
empty file set. Loads assume one writer at a time and are not atomic across
partitions.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.dedup import keep_first


@dataclass(frozen=True)
class Partitioning:
    """Storage partition column ``column`` computed from a row by ``derive``.

    ``source`` names the row column the partition is derived from and
    ``bound`` maps a value of it to the partition value it falls in; together
    they turn a range filter on the source into a partition filter, which the
    optimizer cannot infer by itself.
    """

    column: str
    derive: Callable[[], Column]
    source: str | None = None
    bound: Callable[[Column], Column] | None = None

    def tag(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self.derive())

    def prune(self, ts: str, start, end) -> Column:
        """Partition predicate implied by ``start <= ts < end`` (TRUE if unknown)."""
        if self.bound is None or ts != self.source:
            return F.lit(True)
        return (F.col(self.column) >= self.bound(F.lit(start))) & (F.col(self.column) <= self.bound(F.lit(end)))


class BatchKeyError(ValueError):
    """A merge batch holds NULL or repeated keys."""


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds table data: a data file or a partition folder.

    A folder left by writing an empty partitioned frame holds only markers and
    counts as no table, so the next load is a first load.
    """
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    return any(not (st.getPath().getName().startswith("_") or st.getPath().getName().startswith("."))
               for st in fs.listStatus(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a working folder the caller created earlier in the same run.

    Only for folders a job made for itself (staging copies); never for a path
    that came from outside.
    """
    fs, p = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)



def _staging_path(path: str) -> str:
    return f"{path.rstrip('/')}__staging_{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, path: str, partitioning: Partitioning | None = None,
               keep_partition_column: bool = False, schema=None, merge_schema: bool = False) -> DataFrame:
    """Read a table.

    ``merge_schema`` unites the schemas of all files by name, for tables that
    gained columns over time (it opens every file footer, so it is off by
    default). With ``schema`` (which then includes the partition column) no
    footer is inspected, and a table without data files reads as empty.
    """
    if schema is not None:
        reader = spark.read.schema(schema)
    else:
        reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
    df = reader.parquet(path)
    if partitioning is not None and not keep_partition_column:
        df = df.drop(partitioning.column)
    return df


def _stored(path: str, partitioning: Partitioning, values: Sequence, like: DataFrame) -> DataFrame:
    """The partitions ``values`` of a table, with every column any of their files has.

    Only these folders are opened, so a load costs what it touches and not what
    the table holds. Where none of them is there, no rows with the columns of ``like``.
    """
    spark, column = like.sparkSession, partitioning.column
    wanted = {None if value is None else str(value) for value in values}
    there = [value for value in listed_partitions(spark, path, column) if value in wanted]
    if not there:
        return like.limit(0)
    rows = spark.read.option("basePath", path).option("mergeSchema", "true").parquet(
        *[f"{path.rstrip('/')}/{partition_folder(column, value)}" for value in there])
    return rows.withColumn(column, F.col(column).cast(like.schema[column].dataType))


def _writer(df: DataFrame, mode: str) -> DataFrameWriter:
    # Hashed ids, which fill much of a table, take half the space with this codec.
    return df.write.mode(mode).option("compression", "zstd")


def _balanced(df: DataFrame, partitioning: Partitioning, arranged: bool) -> DataFrame:
    """Rows tagged with their storage partition and gathered by it.

    Adaptive execution splits a hot partition over several tasks and packs small
    ones together, so files stay even. Rows that are ``arranged``, each task
    holding few partitions already, are not shuffled again.
    """
    tagged = df if partitioning.column in df.columns else partitioning.tag(df)
    return tagged if arranged else tagged.hint("rebalance", partitioning.column)


def _write(df: DataFrame, path: str, partitioning: Partitioning | None, mode: str, arranged: bool = False) -> None:
    if partitioning is None:
        _writer(df, mode).parquet(path)
        return
    (_writer(_balanced(df, partitioning, arranged), mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(partitioning.column).parquet(path))


def _ensure_readable(df: DataFrame, path: str, partitioning: Partitioning) -> None:
    """Give a table that no row has reached yet an empty file with its schema."""
    if not table_exists(df.sparkSession, path):
        df.drop(partitioning.column).limit(0).write.mode("overwrite").parquet(
            f"{path}/{partition_folder(partitioning.column, None)}")


def overwrite(df: DataFrame, path: str, partitioning: Partitioning | None = None, arranged: bool = False) -> None:
    """Replace the whole table (rows and schema) with ``df``.

    ``arranged`` says that the rows already lie together by storage partition.
    """
    if partitioning is None:
        _writer(df, "overwrite").parquet(path)
        return
    (_writer(_balanced(partitioning.tag(df), partitioning, arranged), "overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partitioning.column).parquet(path))
    _ensure_readable(df, path, partitioning)


def append(df: DataFrame, path: str, partitioning: Partitioning | None = None) -> None:
    """Insert rows, leaving existing ones; appending twice lands them twice."""
    _write(df, path, partitioning, "append")
    if partitioning is not None:
        _ensure_readable(df, path, partitioning)


class SchemaConflict(ValueError):
    """A batch column has another type than the table's column of that name."""


def append_evolving(batch: DataFrame, path: str, partitioning: Partitioning | None = None) -> None:
    """Append, letting the table gain the batch's new columns; none is dropped.

    Old rows read NULL for a new column; a table column the batch lacks is
    NULL in the batch. A column whose type differs is refused. Read such a
    table with ``merge_schema=True``.
    """
    spark = batch.sparkSession
    if table_exists(spark, path):
        current = read_table(spark, path, partitioning, merge_schema=True).schema
        have = {f.name.lower(): f for f in batch.schema.fields}
        for f in current.fields:
            mine = have.get(f.name.lower())
            if mine is not None and mine.dataType != f.dataType:
                raise SchemaConflict(f"{f.name}: table has {f.dataType.simpleString()}, "
                                     f"batch has {mine.dataType.simpleString()}")
        missing = [f for f in current.fields if f.name.lower() not in have]
        batch = batch.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing})
    append(batch, path, partitioning)


@contextmanager
def unsorted_writes(spark: SparkSession, files: int = 1000) -> Iterator[None]:
    """Writes by partition column within this block stream each row to its partition's file.

    Otherwise a task sorts all its rows by partition first, which takes memory
    for all of them. Only for rows of which each task holds few partitions: it
    keeps a file open for each, up to ``files``.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(files))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _stage(df: DataFrame, path: str, partitioning: Partitioning | None, arranged: bool = False) -> DataFrame:
    """Write ``df`` to a staging folder and read it back, cutting its lineage."""
    _write(df, path, partitioning, "overwrite", arranged)
    schema = (partitioning.tag(df) if partitioning is not None and partitioning.column not in df.columns
              else df).schema
    return read_table(df.sparkSession, path, partitioning, keep_partition_column=True, schema=schema)


def listed_partitions(spark: SparkSession, path: str, column: str) -> list:
    """Values of the storage partitions of ``path``, read from the folder names."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    values = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{column}="):
            value = unquote(name.split("=", 1)[1])
            values.append(None if value == "__HIVE_DEFAULT_PARTITION__" else value)
    return values


def _partition_values(df: DataFrame, column: str) -> list:
    # One value per storage partition touched: bounded by the partition count,
    # not by rows.
    return [r[0] for r in df.select(column).distinct().collect()]


# Characters Spark escapes as %XX in partition folder names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(i) for i in range(1, 32)}


def partition_folder(column: str, value) -> str:
    """The folder name Spark gives the partition ``column=value``."""
    if value is None:
        return f"{column}=__HIVE_DEFAULT_PARTITION__"
    text = "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in str(value))
    return f"{column}={text}"


def _swap_partitions(spark: SparkSession, path: str, new_rows: DataFrame, touched: list,
                     partitioning: Partitioning, schema_source: DataFrame) -> None:
    """Make the touched partitions of ``path`` hold exactly ``new_rows``."""
    staging = _staging_path(path)
    try:
        staged = _stage(new_rows, staging, partitioning)
        filled = set(listed_partitions(spark, staging, partitioning.column))
        _writer(staged, "overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(partitioning.column).parquet(path)
        emptied = [v for v in touched if v not in filled]
        if emptied:
            empty = schema_source.drop(partitioning.column).limit(0)
            for value in emptied:
                empty.write.mode("overwrite").parquet(f"{path}/{partition_folder(partitioning.column, value)}")
    finally:
        remove_own_folder(spark, staging)


def check_batch_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`BatchKeyError` if a key is NULL or repeats in ``batch``.

    Short hashes of the keys are compared first; only if two are equal are the
    keys themselves.
    """
    any_null = F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) if len(keys) > 1 \
        else F.col(keys[0]).isNull().cast("int")
    stats = (batch.groupBy(F.xxhash64(*keys)).agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("null_key"))
             .agg(F.max("n").alias("most"), F.max("null_key").alias("nulls")).first())
    if stats["nulls"]:
        raise BatchKeyError(f"batch has NULL values in key {list(keys)}")
    if stats["most"] is not None and stats["most"] > 1 and not batch.groupBy(*keys).count().where("count > 1").isEmpty():
        raise BatchKeyError(f"batch repeats key {list(keys)}")


def merge(batch: DataFrame, path: str, keys: Sequence[str], partitioning: Partitioning,
          key_fixes_partition: bool = True, arranged: bool = False) -> None:
    """Upsert: batch rows replace target rows with equal keys, new keys are added.

    The batch must have unique, non-NULL keys; otherwise it is rejected and the
    table is left unchanged. When ``key_fixes_partition`` is true a key always
    lands in the same storage partition, so only the batch's partitions are
    read and rewritten; otherwise the partitions holding matched keys are
    found with a semi-join first. ``arranged`` says that the batch already lies
    together by storage partition, which saves a shuffle of it.
    """
    _replace_keys(batch, path, keys, partitioning, key_fixes_partition, check_keys=True, arranged=arranged)


def delete_insert(batch: DataFrame, path: str, keys: Sequence[str], partitioning: Partitioning,
                  key_fixes_partition: bool = True) -> None:
    """Delete target rows whose key occurs in ``batch``, then insert all of it.

    Batch keys may repeat; a NULL batch key deletes nothing.
    """
    _replace_keys(batch, path, keys, partitioning, key_fixes_partition, check_keys=False)


def replace_rows(gone: DataFrame, batch: DataFrame, path: str, keys: Sequence[str], partitioning: Partitioning) -> None:
    """Delete the target rows whose key is in ``gone``, then insert ``batch``.

    ``gone`` has the keys and the column that the storage partition derives from.
    A key in ``gone`` alone vanishes from the table, which :func:`delete_insert` cannot do.
    """
    _replace_keys(batch, path, keys, partitioning, True, check_keys=False, gone=gone)


def merge_keep_best(batch: DataFrame, path: str, keys: Sequence[str], prefer: Sequence[Column],
                    prefer_names: Sequence[str], partitioning: Partitioning,
                    tiebreak_columns: Sequence[str] | None = None) -> None:
    """Merge keeping, per key, the best row of table and batch together.

    Rows are ranked by ``prefer`` (e.g. newest version first), remaining ties
    by the other columns ascending, NULL last. Unlike :func:`merge` the result
    does not depend on how rows were split into batches or on their order, so
    replaying a batch changes nothing.
    """
    spark = batch.sparkSession
    batch_staging = _staging_path(path)
    try:
        staged = _stage(batch, batch_staging, partitioning)
        touched = listed_partitions(spark, batch_staging, partitioning.column)
        if not touched:
            _ensure_readable(staged, path, partitioning)
            return
        if not table_exists(spark, path):
            _write(keep_first(staged, keys, prefer, prefer_names, tiebreak_columns), path, partitioning, "append")
            return
        target = _stored(path, partitioning, touched, staged)
        pool = target.unionByName(staged, allowMissingColumns=True)
        best = keep_first(pool, keys, prefer, prefer_names, tiebreak_columns)
        _swap_partitions(spark, path, best, touched, partitioning, target)
    finally:
        remove_own_folder(spark, batch_staging)


def _first_load(spark: SparkSession, staging: str, staged: DataFrame, path: str,
                partitioning: Partitioning) -> None:
    """Make staged files the table: a folder rename where the file system allows it."""
    fs, target = hadoop_path(spark, path)
    if not fs.exists(target):
        fs.mkdirs(target.getParent())
        if fs.rename(hadoop_path(spark, staging)[1], target):
            return
    _write(staged, path, partitioning, "append")


def _replace_keys(batch: DataFrame, path: str, keys: Sequence[str], partitioning: Partitioning,
                  key_fixes_partition: bool, check_keys: bool, gone: DataFrame | None = None,
                  arranged: bool = False) -> None:
    # The batch is computed once, into a staging folder; the key check, the
    # partition list and the rewrite all read that copy.
    spark = batch.sparkSession
    batch_staging = _staging_path(path)
    try:
        staged = _stage(batch, batch_staging, partitioning, arranged)
        if check_keys:
            check_batch_keys(staged, keys)
        touched = listed_partitions(spark, batch_staging, partitioning.column)
        if gone is not None:
            touched = sorted(set(touched) | set(_partition_values(partitioning.tag(gone), partitioning.column)), key=str)
        if not touched:
            _ensure_readable(staged, path, partitioning)
            return
        if not table_exists(spark, path):
            _first_load(spark, batch_staging, staged, path, partitioning)
            _ensure_readable(staged.limit(0), path, partitioning)
            return
        batch_keys = (staged if gone is None else gone).select(*keys).where(
            F.greatest(*[F.col(k).isNotNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNotNull()
        ).distinct()
        if not key_fixes_partition:
            everywhere = read_table(spark, path, partitioning, keep_partition_column=True)
            touched = sorted(set(touched) | set(_partition_values(
                everywhere.join(batch_keys, list(keys), "left_semi"), partitioning.column)), key=str)
        target = _stored(path, partitioning, touched, staged)
        kept = target.join(batch_keys, list(keys), "left_anti")
        new_rows = kept.unionByName(staged, allowMissingColumns=True)
        _swap_partitions(spark, path, new_rows, touched, partitioning, target)
    finally:
        remove_own_folder(spark, batch_staging)


def replace_interval(batch: DataFrame, path: str, ts: str, start, end,
                     partitioning: Partitioning) -> None:
    """Replace the rows with ``start <= ts < end`` by the batch rows in that range.

    Target rows outside the range, or with NULL ``ts``, stay; batch rows
    outside it are dropped; an empty batch empties the range.
    """
    spark = batch.sparkSession
    in_range = (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))
    inside = batch.where(in_range)
    if not table_exists(spark, path):
        append(inside, path, partitioning)
        return
    everywhere = read_table(spark, path, partitioning, keep_partition_column=True)
    touched = _partition_values(everywhere.where(partitioning.prune(ts, start, end) & in_range),
                                partitioning.column)
    batch_staging = _staging_path(path)
    try:
        staged = _stage(inside, batch_staging, partitioning)
        touched = sorted(set(touched) | set(listed_partitions(spark, batch_staging, partitioning.column)), key=str)
        target = _stored(path, partitioning, touched, staged)
        kept = target.where(~in_range | F.col(ts).isNull())
        new_rows = kept.unionByName(staged, allowMissingColumns=True)
        _swap_partitions(spark, path, new_rows, touched, partitioning, target)
    finally:
        remove_own_folder(spark, batch_staging)


def high_water_mark(spark: SparkSession, path: str, ts: str, partitioning: Partitioning | None = None):
    """Largest ``ts`` in the table, or None for a missing or empty table.

    When the storage partition is the month of ``ts``, only the newest
    partition is scanned for the time itself.
    """
    if not table_exists(spark, path):
        return None
    target = read_table(spark, path, partitioning, keep_partition_column=True)
    if partitioning is not None and partitioning.source == ts:
        # Newest partitions first; one emptied by an earlier load holds no
        # rows, so the next older one is tried.
        for value in sorted((v for v in listed_partitions(spark, path, partitioning.column) if v is not None),
                            reverse=True):
            mark = target.where(F.col(partitioning.column) == value).agg(F.max(ts)).first()[0]
            if mark is not None:
                return mark
    return target.agg(F.max(ts)).first()[0]


def load_after_high_water(batch: DataFrame, path: str, ts: str, keys: Sequence[str],
                          partitioning: Partitioning, lookback=None, arranged: bool = False) -> None:
    """Merge only batch rows with ``ts`` strictly after the table's newest ``ts``.

    A missing or empty table counts as a first load: the whole batch loads.
    Rows at or before the mark are skipped even if their key is new, unless a
    ``lookback`` (a ``datetime.timedelta``) moves the mark back to pick up
    late rows; they are merged on their keys, so reloading them is harmless. ``arranged`` is as in :func:`merge`.
    """
    spark = batch.sparkSession
    mark = high_water_mark(spark, path, ts, partitioning)
    if mark is not None and lookback is not None:
        mark = mark - lookback
    # The mark is a zone-less wall-clock time: build the literal from its text
    # so that no process or session time zone shifts it.
    fresh = batch if mark is None else batch.where(F.col(ts) > F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz"))
    merge(fresh, path, keys, partitioning, arranged=arranged)
