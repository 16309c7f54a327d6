"""Table sources and sinks.

All readers return lazy DataFrames so that Catalyst pushes filters and column pruning
into the scan. Writers overwrite, which makes re-running a job idempotent.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None,
                 drop_index: bool = False) -> DataFrame:
    """Read Parquet, optionally with an explicit schema; ``drop_index`` removes a stored
    ``index`` column written by tools that persist a row index."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.parquet(*paths)
    if drop_index and "index" in df.columns:
        df = df.drop("index")
    return df


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None,
             header: bool = True, skip_corrupt: bool = False) -> DataFrame:
    """Read headed CSV files, folders or patterns as one table, matching columns by name.

    ``skip_corrupt`` skips unreadable files instead of failing. Files without a header are
    appended by position.
    """
    reader = spark.read.option("header", header)
    if skip_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    paths = [path] if isinstance(path, str) else list(path)
    if not header:
        return (reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")).csv(paths)
    groups = csv_headers(spark, paths)
    if schema is None:
        return union_files([reader.option("inferSchema", "true").csv(files) for files in groups.values()])
    every = union_files([reader.csv(files) for files in groups.values()])
    return every.select([every[f.name].cast(f.dataType).alias(f.name) for f in schema])


def csv_headers(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """The files of ``paths`` by their header, both in order of file name. Only first lines are read.

    A path may name a file, a folder or a pattern on any file system that Spark reads.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for path in paths:
        pattern = jvm.org.apache.hadoop.fs.Path(path)
        system = pattern.getFileSystem(conf)
        found = list(system.globStatus(pattern) or [])
        found = [f for top in found for f in (system.listStatus(top.getPath()) if top.isDirectory() else [top])]
        files += [(f.getPath(), system) for f in found if f.isFile() and f.getPath().getName()[0] not in "_."]
    if not files:
        raise FileNotFoundError(f"no CSV files in {list(paths)}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, system in sorted(files, key=lambda f: f[0].toString()):
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        stream = system.open(file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        if line:
            groups.setdefault(tuple(next(csv.reader([line.removeprefix("\ufeff")]))), []).append(file.toString())
    return groups


#: Keeps text as it is: any character inside quotes, and a marker of its own for null, so that empty text stays text.
CSV_TEXT = {"header": True, "nullValue": "\\N", "emptyValue": "", "quote": '"', "escape": '"', "multiLine": True,
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def load_csv_feed(spark: SparkSession, pattern: str, schema: StructType, skip: bool = False) -> tuple[DataFrame, list[str]]:
    """All files that match ``pattern`` as one table, and the files that were skipped.

    Columns are matched by name. The first file by name sets which columns there are. A file with others is skipped
    and logged if ``skip`` is set; else it fails the load. ``\\N`` stands for null.
    """
    groups = csv_headers(spark, [pattern])
    first = min(groups, key=lambda header: groups[header][0])
    taken = {header: files for header, files in groups.items() if sorted(header) == sorted(first)}
    skipped = sorted(file for header, files in groups.items() if header not in taken for file in files)
    if skipped and not skip:
        raise ValueError(f"columns differ from {list(first)} in {skipped}")
    for file in skipped:
        log.warning("skipped %s: its columns differ from %s", file, list(first))
    kinds = {f.name: f for f in schema}
    frames = [spark.read.options(**CSV_TEXT).schema(StructType([kinds[name] for name in header])).csv(files) for header, files in taken.items()]
    return union_files(frames).select([f.name for f in schema]), skipped


def union_files(frames: Sequence[DataFrame], strict: bool = True) -> DataFrame:
    """Append tables by column name. ``strict`` requires equal column sets."""
    out = frames[0]
    for f in frames[1:]:
        if strict and set(f.columns) != set(out.columns):
            raise ValueError(f"column sets differ: {sorted(out.columns)} vs {sorted(f.columns)}")
        out = out.unionByName(f, allowMissingColumns=not strict)
    return out


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Overwrite a Parquet dataset; returns the path."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite a headed CSV dataset; returns the path."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Replace spaces in column names by underscores (catalog-friendly names)."""
    return df.toDF(*[c.replace(" ", "_") for c in df.columns])


def publish_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet catalog table ``name`` (replacing an earlier version)
    and return the table read back by name."""
    spark = df.sparkSession
    w = sanitize_columns(df).write.mode("overwrite").format("parquet")
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return spark.table(name)


def read_partition_slice(spark: SparkSession, path: str, fields: Sequence[str],
                         values: Mapping[str, object]) -> DataFrame:
    """Read the slice of a partitioned dataset named by ``values``.

    Every partition field must be given; extra names are ignored with a warning. The
    filter is on partition columns only, so Spark prunes the other folders.
    """
    missing = [f for f in fields if f not in values]
    if missing:
        raise KeyError(f"missing partition values: {missing}")
    extra = [k for k in values if k not in fields]
    if extra:
        log.warning("ignoring unknown partition fields %s", extra)
    df = spark.read.parquet(path)
    cond = F.lit(True)
    for f in fields:
        cond = cond & (F.col(f) == F.lit(values[f]))
    return df.where(cond)
