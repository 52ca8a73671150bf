"""Delimited text files: typed reads, type inference, mode-aware folder writes and single-file report export."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPE_NAMES = [(T.IntegerType, "int"), (T.LongType, "bigint"), (T.DecimalType, "double"), (T.DoubleType, "double"),
               (T.TimestampType, "timestamp"), (T.TimestampNTZType, "timestamp")]


def read_delimited(spark: SparkSession, paths: str | Sequence[str], schema: str | T.StructType, sep: str = ",",
                   header: bool = True, empty_as_null: bool = True, multiline: bool = False,
                   timestamp_format: str | None = None) -> DataFrame:
    """Read delimited files (a file, a list of files or a folder) with a declared schema.

    Values come back exactly as written: surrounding white space is kept, quotes are '"' with doubled inner
    quotes. With ``empty_as_null`` an empty field, quoted or not, reads as NULL. ``multiline`` allows line
    breaks inside quoted fields, at the price of reading each file in one task.
    """
    r = spark.read.schema(schema).options(
        header=str(header).lower(), sep=sep, quote='"', escape='"', ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false", multiLine=str(multiline).lower(), mode="PERMISSIVE")
    if timestamp_format:
        r = r.options(timestampFormat=timestamp_format, timestampNTZFormat=timestamp_format)
    df = r.csv(list(paths) if not isinstance(paths, str) else paths)
    if empty_as_null:
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        df = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in strings})
    return df


#: Write timestamps with all their microseconds.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def infer_delimited_types(spark: SparkSession, paths: str | Sequence[str], sep: str = ",", header: bool = True,
                          timestamp_format: str | None = None) -> DataFrame:
    """One row per column in file order: the narrowest of int, bigint, double, timestamp, string parsing every
    non-empty value (Spark's inference pass over the data; empty fields do not decide)."""
    r = spark.read.options(header=str(header).lower(), sep=sep, quote='"', escape='"', inferSchema="true",
                           ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", preferDate="false")
    if timestamp_format:
        r = r.options(timestampFormat=timestamp_format, timestampNTZFormat=timestamp_format)
    schema = r.csv(list(paths) if not isinstance(paths, str) else paths).schema

    def name(dt: T.DataType) -> str:
        for cls, n in _TYPE_NAMES:
            if isinstance(dt, cls):
                return n
        return "string"

    texts = [f.name for f in schema.fields if name(f.dataType) == "string"]
    if texts:  # a column without any value fits the narrowest type
        rows = spark.read.schema(schema).options(header=str(header).lower(), sep=sep, quote='"', escape='"').csv(paths)
        filled = rows.agg(*[F.count(F.nullif(F.col(f"`{c}`"), F.lit(""))).alias(c) for c in texts]).first().asDict()
    rows = [(f.name, "int" if f.name in texts and not filled[f.name] else name(f.dataType)) for f in schema.fields]
    return spark.createDataFrame(rows, "column_name string, inferred_type string")


def write_delimited(df: DataFrame, path: str, mode: str = "errorifexists", sep: str = ",", header: bool = True,
                    quote_all: bool = False, timestamp_format: str | None = None) -> None:
    """Write ``df`` as a folder of delimited files; ``mode`` is 'error'/'errorifexists', 'append' or 'overwrite'.

    White space is written as is; NULL is an empty field and the empty string a quoted empty field.
    """
    w = df.write.mode("errorifexists" if mode == "error" else mode).options(
        header=str(header).lower(), sep=sep, quote='"', escape='"', quoteAll=str(quote_all).lower(),
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    times = {x: timestamp_format for x in _TIMES} if timestamp_format else _TIMES
    w.options(**times).csv(path)


def export_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as exactly one CSV file ``folder/file_name`` with a header; returns its path.

    Only the writing itself runs in one task; what leads to the report stays parallel. Spark writes into a staging folder created for this run,
    the one ``part-`` file is moved into place, and the staging folder (markers included) is removed.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging = f"{folder}/_staging-{uuid.uuid4().hex}"
    df.repartition(1).write.options(**_TIMES, header="true", quote='"', escape='"').csv(staging)
    sp = jvm.org.apache.hadoop.fs.Path(staging)
    fs = sp.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(sp) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one data file, found {len(parts)}")
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{file_name}")
    if fs.exists(target):
        raise FileExistsError(f"{folder}/{file_name} exists")
    if not fs.rename(parts[0], target):
        raise RuntimeError("could not move the report file into place")
    fs.delete(sp, True)
    # a local file system keeps a hidden checksum file beside the data; it moved with it and is not data
    crc = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{file_name}.crc")
    if fs.exists(crc):
        fs.delete(crc, False)
    return f"{folder}/{file_name}"
