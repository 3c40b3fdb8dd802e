"""File sources: monthly trip files as CSV or Parquet.

Monthly files are named ``{service}_tripdata_{YYYY-MM}.{ext}``. Listing
folders happens on the driver and is bounded by the number of files; every
row is read by executors. A gzip file is not splittable and is read by one
task, so monthly files give one task each.
"""

from __future__ import annotations

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
                               StructType, TimestampType)

from taxilake.functions.dates import months_touched
from taxilake.operators.tables import hadoop_path, overwrite, unsorted_writes

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
MONTHLY_NAME = re.compile(r"^(?P<service>[a-z]+)_tripdata_(?P<month>\d{4}-\d{2})\.(?P<ext>.+)$")


class MissingFiles(FileNotFoundError):
    """Expected monthly files are absent."""


def list_files(spark: SparkSession, folder: str, pattern: str = "*", folders: bool = False) -> list[str]:
    """Full paths of the files in ``folder`` matching the glob ``pattern``, sorted.

    With ``folders``, a matching folder counts too: a file that a cluster wrote in parts.
    """
    fs, p = hadoop_path(spark, f"{folder.rstrip('/')}/{pattern}")
    found = fs.globStatus(p) or []
    return sorted(str(st.getPath()) for st in found if folders or st.isFile())


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def monthly_file_name(service: str, month: str, ext: str) -> str:
    """``{service}_tripdata_{YYYY-MM}.{ext}``."""
    return f"{service}_tripdata_{month}.{ext}"


def monthly_file_names(spark: SparkSession, services: Sequence[str], first_month: str, last_month: str,
                       ext: str) -> DataFrame:
    """Expected file names, one row per service and month in ``[first, last]``."""
    months = F.explode(F.sequence(F.to_date(F.lit(f"{first_month}-01")), F.to_date(F.lit(f"{last_month}-01")),
                                  F.expr("interval 1 month")))
    svc = spark.createDataFrame([(s,) for s in services], "service string")
    return svc.select("service", months.alias("m")).select(
        F.format_string(f"%s_tripdata_%s.{ext}", F.col("service"), F.date_format("m", "yyyy-MM")).alias("file_name"))


def scan_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str,
                   time_format: str = TIME_FORMAT) -> DataFrame:
    """CSV with a header, read with declared nullable types.

    Empty fields are NULL. A field that does not parse as its type, a line
    with the wrong number of fields or a header that does not name the
    declared columns fails the job instead of being dropped or nulled, also
    when the query does not select the column at fault.
    """
    df = (spark.read.schema(schema)
          .option("header", True).option("mode", "FAILFAST").option("enforceSchema", False)
          .option("timestampNTZFormat", time_format).option("timestampFormat", time_format)
          .csv(paths if isinstance(paths, str) else list(paths)))
    # Always true, but it names every column, so each field is parsed whatever a query selects.
    return df.where(F.size(F.array(*[F.col(f"`{c}`").isNull() for c in df.columns])) > 0)


def _inferred_groups(spark: SparkSession, paths: Sequence[str], time_format: str = TIME_FORMAT) -> list[DataFrame]:
    """One scan for each distinct header, since a CSV scan matches columns by position.

    A column without any value, whose type the text cannot tell, is left out.
    """
    with ThreadPoolExecutor(max_workers=min(16, max(1, len(paths)))) as pool:
        headers = list(pool.map(lambda p: tuple(spark.read.option("header", True).csv(p).columns), paths))
    groups: dict[tuple, list[str]] = {}
    for path, header in zip(paths, headers):
        groups.setdefault(header, []).append(path)
    frames = []
    for files in groups.values():
        df = (spark.read.option("header", True).option("inferSchema", True)
              .option("timestampFormat", time_format).option("timestampNTZFormat", time_format).csv(files))
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if text:
            filled = df.agg(*[F.count(f"`{c}`").alias(c) for c in text]).first()
            df = df.drop(*[c for c in text if not filled[c]])
        zoned = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
        frames.append(df.withColumns({c: F.col(f"`{c}`").cast("timestamp_ntz") for c in zoned}) if zoned else df)
    return frames


def _united(frames: list[DataFrame]) -> DataFrame:
    """Rows of all frames, columns matched by name and widened to a common type."""
    types: dict[str, list[DataType]] = {}
    for df in frames:
        for f in df.schema.fields:
            types.setdefault(f.name, []).append(f.dataType)
    aligned = [df.select(*[F.col(f"`{c}`").cast(common_type(types[c])).alias(c) for c in df.columns]) for df in frames]
    result = aligned[0]
    for df in aligned[1:]:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def scan_csv_inferred(spark: SparkSession, paths: str | Sequence[str], time_format: str = TIME_FORMAT) -> DataFrame:
    """CSV (plain or gzip) with a header and types inferred from the text.

    Files may have different headers: columns are matched by name, and a column
    a file lacks is NULL. Inference costs an extra pass over the files. Inferred
    times are zoned timestamps; they are turned into zone-less ones, wall clock
    unchanged. A column without any value in all files is left out.
    """
    return _united(_inferred_groups(spark, [paths] if isinstance(paths, str) else list(paths), time_format))


_NUMERIC_RANK = {ShortType(): 1, IntegerType(): 2, LongType(): 3, FloatType(): 4, DoubleType(): 5}


def common_type(types: Iterable[DataType]) -> DataType:
    """The type every one of ``types`` widens to: the wider number, else string."""
    distinct = list(dict.fromkeys(types))
    if len(distinct) == 1:
        return distinct[0]
    if all(t in _NUMERIC_RANK for t in distinct):
        return max(distinct, key=lambda t: _NUMERIC_RANK[t])
    return StringType()


def scan_parquet_by_name(spark: SparkSession, paths: Sequence[str], columns: Sequence[str] | None = None,
                         types: dict[str, str] | None = None) -> DataFrame:
    """Parquet files whose schemas drift, aligned by column name without case.

    Files are grouped by schema and each group is scanned once. A column a
    file lacks is NULL; numbers of different widths widen (bigint and double
    give double), other conflicts become text. ``columns`` gives the output
    names and order; otherwise the most common spelling of each name is used,
    in order of first appearance. A listed column no file has is NULL of its
    type in ``types`` (text when not given).
    """
    # One footer per file, read from the driver: bounded by the file count,
    # and read concurrently since each read waits on storage.
    with ThreadPoolExecutor(max_workers=min(16, max(1, len(paths)))) as pool:
        schemas = list(pool.map(lambda p: spark.read.parquet(p).schema, paths))
    groups: dict[tuple, list[str]] = {}
    for path, schema in zip(paths, schemas):
        groups.setdefault(tuple((f.name, f.dataType) for f in schema.fields), []).append(path)
    spellings: dict[str, Counter] = {}
    seen: dict[str, list] = {}
    order: list[str] = []
    for fields in groups:
        for name, dtype in fields:
            key = name.lower()
            if key not in spellings:
                spellings[key], seen[key] = Counter(), []
                order.append(key)
            spellings[key][name] += 1
            seen[key].append(dtype)
    if columns is not None:
        names = {c.lower(): c for c in columns}
        order = [c.lower() for c in columns] + [k for k in order if k not in names]
    else:
        names = {}
    declared = {k.lower(): v for k, v in (types or {}).items()}
    out_name = {k: names.get(k) or sorted(spellings[k].items(), key=lambda kv: (-kv[1], kv[0] != k, kv[0]))[0][0]
                for k in order}
    out_type = {k: common_type(seen[k]) if k in seen else declared.get(k, "string") for k in order}
    frames = []
    for fields, files in groups.items():
        have = {name.lower(): name for name, _ in fields}
        df = spark.read.parquet(*files)
        frames.append(df.select(*[
            (F.col(f"`{have[k]}`").cast(out_type[k]) if k in have else F.lit(None).cast(out_type[k])).alias(out_name[k])
            for k in order]))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def find_monthly_files(spark: SparkSession, folder: str, services: Sequence[str], start, end, ext: str,
                       on_missing: str = "skip") -> tuple[list[str], list[tuple[str, str]]]:
    """Paths of the monthly files of ``services`` for every month the closed
    range touches, and the missing ``(service, month)`` pairs.

    A missing month is skipped, or raises when ``on_missing`` is ``raise``;
    finding no file at all always raises :class:`MissingFiles`.
    """
    present = {base_name(p): p for p in list_files(spark, folder, f"*_tripdata_*.{ext}", folders=True)}
    found, missing = [], []
    for service in services:
        for month in months_touched(start, end):
            name = monthly_file_name(service, month, ext)
            if name in present:
                found.append(present[name])
            else:
                missing.append((service, month))
    if not found:
        raise MissingFiles(f"no monthly {ext} file of {list(services)} between {start} and {end}")
    if missing and on_missing == "raise":
        raise MissingFiles(f"missing monthly files: {missing}")
    return found, missing


def ingest_months(spark: SparkSession, folder: str, services: Sequence[str], start, end,
                  on_missing: str = "skip", columns: Sequence[str] | None = None,
                  types: dict[str, str] | None = None) -> tuple[DataFrame, list]:
    """Rows of the monthly Parquet files of ``services`` that the closed range
    touches, aligned by name; returns the rows and the missing months."""
    paths, missing = find_monthly_files(spark, folder, services, start, end, "parquet", on_missing)
    return scan_parquet_by_name(spark, paths, columns, types), missing


def tag_provenance(df: DataFrame, taxi_type: str, extracted_at) -> DataFrame:
    """Add the service, the load time and the base name of each row's source file.

    ``df`` must be a file scan, whose hidden ``_metadata`` column names the file.
    """
    return df.withColumns({
        "taxi_type": F.lit(taxi_type),
        "extracted_at": F.lit(str(extracted_at)).cast("timestamp_ntz"),
        "source_file": F.col("_metadata.file_name"),
    })


def file_inventory(spark: SparkSession, folder: str, expected: DataFrame) -> DataFrame:
    """Per expected file name: whether it landed in ``folder``, its data lines
    (after the header) and its uncompressed size in bytes (LF line ends).

    Only expected files that exist are read; sizes come from the decompressed
    text, so gzip files report their uncompressed size.
    """
    wanted = {r[0] for r in expected.select("file_name").distinct().collect()}
    present = [p for p in list_files(spark, folder) if base_name(p) in wanted]
    if present:
        lines = spark.read.text(present).select(F.col("_metadata.file_name").alias("file_name"), "value")
        landed = lines.groupBy("file_name").agg(
            (F.count(F.lit(1)) - 1).cast("bigint").alias("row_count"),
            F.sum(F.octet_length("value") + 1).cast("bigint").alias("size_bytes"))
    else:
        landed = spark.createDataFrame([], "file_name string, row_count bigint, size_bytes bigint")
    # An empty file has no line to count but has landed all the same.
    there = F.col("file_name").isin([base_name(p) for p in present])
    return (expected.join(landed, "file_name", "left").select(
        "file_name", there.alias("landed"), F.when(there, F.coalesce("row_count", F.lit(0))).alias("row_count"),
        F.when(there, F.coalesce("size_bytes", F.lit(0))).alias("size_bytes")))


def convert_csv_to_parquet(spark: SparkSession, source: str, target: str, ext: str = "csv.gz") -> DataFrame:
    """Convert monthly CSV files in ``source`` to Parquet under ``target``,
    partitioned by ``taxi_type`` and ``file_month``.

    Months whose partition already exists are skipped, so a stopped run
    resumes; pending files with one header are written in one job whose dynamic
    partition overwrite commits all its months together, so a month is never
    half written. Input files are kept. Each run keeps the types that its own
    files need, so a later month may bring wider ones: read the result with
    :func:`read_converted`. Returns the row count per partition present afterwards.
    """
    done = {(service, month) for service, month, _ in converted_months(spark, target)}
    pending: dict[str, list[str]] = {}
    for path in list_files(spark, source, f"*_tripdata_*.{ext}"):
        m = MONTHLY_NAME.match(base_name(path))
        if m and (m["service"], m["month"]) not in done:
            pending.setdefault(m["service"], []).append(path)
    for service, paths in sorted(pending.items()):
        month = F.regexp_extract(F.col("_metadata.file_path"), rf"{service}_tripdata_(\d{{4}}-\d{{2}})\.", 1)
        for rows in _inferred_groups(spark, paths):
            # A task reads whole files, each of one month.
            with unsorted_writes(spark):
                (rows.withColumns({"taxi_type": F.lit(service), "file_month": month})
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("taxi_type", "file_month").parquet(target))
    return (spark.read.parquet(target).groupBy("taxi_type", "file_month")
            .agg(F.count(F.lit(1)).alias("row_count")))


def converted_months(spark: SparkSession, target: str) -> list[tuple[str, str, str]]:
    """Service, month and folder of every month that is converted."""
    found = (re.search(r"taxi_type=([^/]+)/file_month=([^/]+)$", p) for p in _partition_dirs(spark, target))
    return [(m.group(1), m.group(2), m.string) for m in found if m]


def read_converted(spark: SparkSession, target: str, service: str, columns: Sequence[str] | None = None,
                   types: dict[str, str] | None = None) -> DataFrame:
    """All converted months of ``service``, columns matched by name without case.

    A column has one type, wide enough for every month and no narrower than
    its entry in ``types``. ``columns`` is as in :func:`scan_parquet_by_name`.
    """
    paths = [path for name, _, path in converted_months(spark, target) if name == service]
    rows = scan_parquet_by_name(spark, paths, columns, types)
    least = {name.lower(): DataType.fromDDL(kind) for name, kind in (types or {}).items()}
    return rows.select(*[F.col(f"`{f.name}`").cast(common_type([f.dataType, least.get(f.name.lower(), f.dataType)])).alias(f.name)
                         for f in rows.schema.fields])


def load_raw_tables(spark: SparkSession, source: str, converted: str, tables: str,
                    columns: dict[str, Sequence[str]] | None = None, types: dict[str, str] | None = None,
                    ext: str = "csv.gz") -> dict[str, str]:
    """Bring the raw table of each service up to date with the monthly CSV files in ``source``.

    Each file is converted once, by its own header; then the table
    ``{tables}/{service}_tripdata`` is created or replaced as a whole, with one
    type for each column. Returns the path of each service's table.
    """
    convert_csv_to_parquet(spark, source, converted, ext)
    paths = {}
    for service in sorted({name for name, _, _ in converted_months(spark, converted)}):
        paths[service] = f"{tables.rstrip('/')}/{service}_tripdata"
        overwrite(read_converted(spark, converted, service, (columns or {}).get(service), types), paths[service])
    return paths


def _partition_dirs(spark: SparkSession, target: str) -> list[str]:
    fs, p = hadoop_path(spark, f"{target.rstrip('/')}/taxi_type=*/file_month=*")
    if not fs.exists(hadoop_path(spark, target)[1]):
        return []
    return [str(st.getPath()).rstrip("/") for st in (fs.globStatus(p) or []) if st.isDirectory()]


def load_seed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A small lookup CSV read with its declared types; literal ``NA`` stays text."""
    return scan_csv_typed(spark, path, schema)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch_size: int = 100_000,
               properties: dict | None = None) -> None:
    """Replace (or append to) a database table, inserting rows in batches.

    Each task opens its own connection and inserts its partition; the
    database must be reachable from every executor.
    """
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})
