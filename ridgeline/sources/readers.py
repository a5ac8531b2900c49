"""Readers for raw feeds and drifting layouts.

All readers return DataFrames and leave the work to executors: header
files and per-day headers are a handful of lines and are joined by a
size-checked broadcast; archives are opened inside tasks (each archive
whole, since a gzipped tar cannot be split).
"""

from __future__ import annotations

import io
import re
import tarfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def read_parquet_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet files with drifting schemas: the union of columns, NULL where a file lacks one."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def partition_schema_as_text(spark: SparkSession, root: str, partition_cols: list[str]) -> T.StructType:
    """The table schema with its partition columns typed as text.

    Partition values such as ``month=03`` would otherwise be inferred as
    integers and lose their zero padding.
    """
    inferred = spark.read.parquet(root).schema
    fields = []
    for f in inferred.fields:
        fields.append(T.StructField(f.name, T.StringType(), True) if f.name in partition_cols else f)
    return T.StructType(fields)


def selection_predicate(selection: list[dict[str, str]]) -> Column:
    """An OR of ANDs of partition-column equalities."""
    pred = F.lit(False)
    for clause in selection:
        conj = F.lit(True)
        for col, value in clause.items():
            conj = conj & (F.col(col) == F.lit(value))
        pred = pred | conj
    return pred


def read_partitions(spark: SparkSession, root: str, partition_cols: list[str], selection: list[dict[str, str]]) -> DataFrame:
    """Only the selected partitions of a partitioned Parquet table.

    The predicate is on bare partition columns, so it becomes a partition
    filter and unselected folders are never listed for reading.
    """
    schema = partition_schema_as_text(spark, root, partition_cols)
    return spark.read.schema(schema).parquet(root).filter(selection_predicate(selection))


def literal_split(value: Column, sep: str) -> Column:
    """Split on a literal separator (not a pattern), keeping trailing empty fields."""
    return F.split(value, re.escape(sep), -1)


def read_with_header_file(spark: SparkSession, path: str, header_path: str, sep: str) -> DataFrame:
    """Delimited text named by a separate header file; rows of any other width are dropped."""
    header_line = spark.read.text(header_path).first()
    if header_line is None:
        raise ValueError(f"empty header file: {header_path}")
    names = header_line[0].split(sep)
    fields = literal_split(F.col("value"), sep)
    lines = spark.read.text(path).select(fields.alias("__f"))
    lines = lines.filter(F.size("__f") == len(names))
    return lines.select(*[F.col("__f")[i].alias(n) for i, n in enumerate(names)])


def read_with_daily_headers(
    spark: SparkSession, lines_path: str, headers_path: str, sep: str = "\t", day_pattern: str = r"day=([0-9]{8})"
) -> DataFrame:
    """Lines paired with the header of their own day and width.

    The day of a line or header is taken from its file path. Returns
    ``source_file`` and ``fields``, a map from header name to value text.
    Lines without a header of the same day and width are dropped.
    """
    lines = spark.read.text(lines_path).select(
        F.col("_metadata.file_path").alias("source_file"),
        literal_split(F.col("value"), sep).alias("__values"),
    )
    lines = lines.withColumn("__day", F.regexp_extract("source_file", day_pattern, 1)).withColumn(
        "__width", F.size("__values")
    )
    headers = spark.read.text(headers_path).select(
        F.regexp_extract(F.col("_metadata.file_path"), day_pattern, 1).alias("__hday"),
        literal_split(F.col("value"), sep).alias("__names"),
    )
    headers = headers.withColumn("__hwidth", F.size("__names")).dropDuplicates(["__hday", "__hwidth"])
    paired = lines.join(
        headers,
        (F.col("__day") == F.col("__hday")) & (F.col("__width") == F.col("__hwidth")),
        "inner",
    )
    return paired.select("source_file", F.map_from_arrays("__names", "__values").alias("fields"))


def _positional(df: DataFrame, fields: str, width: int | None) -> list:
    """``col_00``... for each position of an array column; without ``width``, as many as its longest array has."""
    if width is None:
        width = df.agg(F.max(F.size(fields))).first()[0] or 0
    return [F.get(F.col(fields), i).alias(f"col_{i:02d}") for i in range(width)]


def read_lookup_files(spark: SparkSession, path: str, n_fields: int | None = None) -> DataFrame:
    """Headerless tab-separated lookup files as positional text columns plus each row's file path.

    There are as many columns as the widest row has fields, unless
    ``n_fields`` asks for fewer; shorter rows get NULL.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), literal_split(F.col("value"), "\t").alias("__f")
    )
    return lines.select("file_path", *_positional(lines, "__f", n_fields))


# ---------------------------------------------------------------- archives

ARCHIVE_SCHEMA = "archive_path string, member_name string, fields array<string>, error string"


def member_lines(data: str) -> list[str]:
    """Lines end at a line feed, with or without a carriage return before it; other separators are text."""
    lines = data.split("\n")
    if lines[-1] == "":
        lines.pop()
    return [line.removesuffix("\r") for line in lines]


def _extract_member(member: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                        names = [m for m in tar.getmembers() if m.isfile() and m.name.rsplit("/", 1)[-1] == member]
                        for m in names:
                            data = tar.extractfile(m).read().decode("utf-8", errors="replace")
                            rows += [[path, m.name, line.split("\t"), None] for line in member_lines(data)]
                except (tarfile.TarError, OSError, EOFError, ValueError) as exc:
                    rows.append([path, None, None, f"{type(exc).__name__}: {exc}"])
            yield pd.DataFrame(rows, columns=["archive_path", "member_name", "fields", "error"])

    return run


def read_archive_members(spark: SparkSession, glob: str, member: str, n_fields: int | None = None) -> DataFrame:
    """One row per line of ``member`` in every ``.tar.gz`` matching ``glob``.

    Fields are positional (``col_00``...), split on tab, NULL where a line is
    short. There are as many as the widest line has, unless ``n_fields`` is
    given. Archives without the member give no rows. An unreadable archive
    gives one row with ``error`` set instead of failing the job; see
    ``archive_errors``. An archive is never split (a gzip stream cannot be),
    so the job spreads whole archives over tasks and scales with their
    number.
    """
    files = spark.read.format("binaryFile").load(glob).select("path", "content")
    found = files.mapInPandas(_extract_member(member), ARCHIVE_SCHEMA)
    return found.select("archive_path", "member_name", *_positional(found, "fields", n_fields), "error")


def archive_rows(extracted: DataFrame) -> DataFrame:
    return extracted.filter(F.col("error").isNull()).drop("error")


def archive_distinct_rows(extracted: DataFrame) -> DataFrame:
    """The member's rows without archive path and member name, each distinct row once."""
    return archive_rows(extracted).drop("archive_path", "member_name").distinct()


def archive_errors(extracted: DataFrame) -> DataFrame:
    """Archives that could not be read, with the reason."""
    return extracted.filter(F.col("error").isNotNull()).select("archive_path", "error")


# ---------------------------------------------------------------- nested JSON

def _flatten_struct(df: DataFrame, sep: str = "__") -> DataFrame:
    """Flatten nested structs into ``parent__child`` columns (arrays are left as they are)."""
    while True:
        nested = [f for f in df.schema.fields if isinstance(f.dataType, T.StructType)]
        if not nested:
            return df
        cols = []
        for f in df.schema.fields:
            if isinstance(f.dataType, T.StructType):
                for sub in f.dataType.fields:
                    cols.append(F.col(f"`{f.name}`.`{sub.name}`").alias(f"{f.name}{sep}{sub.name}"))
            else:
                cols.append(F.col(f"`{f.name}`"))
        df = df.select(*cols)


def relationalize(doc: DataFrame, root_name: str, id_col: str, sep: str = "__") -> dict[str, DataFrame]:
    """Flatten nested documents into a root table plus one child table per array.

    Struct fields become ``parent__child`` columns. Each array becomes a
    child table named ``<parent table>__<array column>`` with the parent's
    row id (``parent_id``), the element position (``position``, from 0) and
    the element's fields; nested arrays recurse with the child row id
    ``<parent id>.<position>`` as their parent id.
    """
    tables: dict[str, DataFrame] = {}
    pending = [(root_name, _flatten_struct(doc, sep), id_col)]
    while pending:
        name, df, key = pending.pop()
        arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
        tables[name] = df.drop(*arrays)
        for a in arrays:
            child = df.select(
                F.col(key).cast("string").alias("parent_id"),
                F.posexplode(F.col(f"`{a}`")).alias("position", "value"),
            )
            child = child.withColumn("row_id", F.concat_ws(".", "parent_id", F.col("position").cast("string")))
            elem = child.schema["value"].dataType
            if isinstance(elem, T.StructType):
                child = child.select("parent_id", "position", "row_id", "value.*")
            child = _flatten_struct(child, sep)
            pending.append((f"{name}{sep}{a}", child, "row_id"))
    return tables
