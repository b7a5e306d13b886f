"""File sources: delimited text, many files with differing headers, and JSON documents.

Text exports mark missing values with empty fields and tokens such as ``NA``; those
become nulls before any value is cast, so a token never turns into text.  A declared
schema is used when given; otherwise types are found from all values.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text tokens read as missing values in delimited exports.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "n/a", "-NaN", "-nan"]
#: What the reader puts for a quoted empty text, to tell it from an empty field.
QUOTED_EMPTY = "\u0001empty\u0001"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
#: The last part of a path, or the one before it for a part of a folder.
FILE_NAME = r"([^/]+?)(?:/part-[^/]*)?$"
#: The path of a row's file, as it was given.
FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


def _nullify(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    texts = {c: F.when(F.col(f"`{c}`") == QUOTED_EMPTY, F.lit("")).otherwise(F.col(f"`{c}`")) for c in df.columns}
    return df.select(*[F.when(~text.isin(*tokens), text).alias(c) for c, text in texts.items()])


def _cast_like(df: DataFrame, schema: T.StructType) -> DataFrame:
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def _typed(df: DataFrame, text_columns: Sequence[str] = ()) -> DataFrame:
    """Cast text columns whose present values are all whole numbers, or all numbers, after one look at every row.

    Other columns, columns without values and ``text_columns`` stay text.
    """
    if not df.columns:
        return df
    checks = []
    for i, c in enumerate(df.columns):
        checks += [F.bool_and(F.col(f"`{c}`").rlike(NUMBER)).alias(f"number_{i}"),
                   F.bool_and(F.col(f"`{c}`").try_cast("bigint").isNotNull() & F.col(f"`{c}`").rlike(WHOLE_NUMBER)
                              | F.col(f"`{c}`").isNull()).alias(f"whole_{i}")]
    found = df.agg(*checks).first()
    types = ["string" if c in text_columns or not found[f"number_{i}"] else "bigint" if found[f"whole_{i}"] else "double"
             for i, c in enumerate(df.columns)]
    return df.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in zip(df.columns, types)])


def _require(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    if missing := [c for c in columns if c not in df.columns]:
        raise ValueError(f"columns {missing} are not in the file; it has {df.columns}")
    return df


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    reader = spark.read.option("header", True).option("escape", '"').option("emptyValue", QUOTED_EMPTY)
    return reader.option("multiLine", multi_line)


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
             missing_tokens: Sequence[str] = MISSING_TOKENS, key_column: str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read delimited text with a header; missing-value tokens become nulls, then values are typed.

    Everything is read as text first, so a token such as ``NA`` in a numeric column is a
    null rather than a parse error.  With ``schema`` the columns are cast to it (absent
    columns are null); otherwise columns of numbers become numeric.  With ``key_column``
    that column is checked to be present, for use as the row key.  ``multi_line`` allows
    line breaks inside quoted values; a file is then read by one task.
    """
    found = _require(_csv_reader(spark, multi_line).csv(path), [key_column] if key_column else [])
    clean = _nullify(found, missing_tokens)
    return _typed(clean) if schema is None else _cast_like(clean, schema)


def file_headers(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    """(path, header): the first line of every file matching ``pattern``, found by one job.

    Each file gets a task, which stops after its first lines.  Empty files have no row.
    """
    def first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.slice(0, 1)
                return

    own_task = {"spark.sql.files.maxPartitionBytes": str(1 << 40), "spark.sql.files.openCostInBytes": str(1 << 40)}
    before = {name: spark.conf.get(name) for name in own_task}
    lines = spark.read.text(pattern).select(F.expr(FILE_PATH).alias("path"), F.col("value").alias("header"), "_metadata.file_block_start")
    found = lines.mapInArrow(first_row, "path string, header string, file_block_start long").where("file_block_start = 0")
    try:
        for name, value in own_task.items():
            spark.conf.set(name, value)
        rows = [(row.path, row.header) for row in found.collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return rows


def read_matching_files(spark: SparkSession, pattern: str, exclude: str | None = "test",
                        schema: T.StructType | None = None, file_column: str = "source_file",
                        missing_tokens: Sequence[str] = MISSING_TOKENS, multi_line: bool = False,
                        required: Sequence[str] = ()) -> DataFrame:
    """Read every file matching ``pattern`` (skipping names containing ``exclude``), stacked by column name.

    One job lists the files with their headers, so they may lie on any storage that Spark
    reads.  A folder of ``part-`` files, as Spark writes them, counts as one file with the
    folder's name.  One multi-file read matches columns by position, so files with the same
    header are read together and these groups are stacked by column name.  ``file_column``
    holds each row's file name.  A file without a ``required`` column is an error.  Types are found as in ``read_csv``, over all files.
    """
    by_header: dict[str, list[str]] = {}
    for path, header in sorted(file_headers(spark, pattern)):
        if exclude is None or exclude not in re.search(FILE_NAME, path).group(1):
            # A header with a line break in a name goes on in the next line: such a file is read by itself.
            by_header.setdefault(path if header.count('"') % 2 else header, []).append(path)
    if not by_header:
        raise FileNotFoundError(pattern)
    name = F.regexp_extract(F.expr(FILE_PATH), FILE_NAME, 1)
    groups = [_require(_csv_reader(spark, multi_line).csv(paths), required).select("*", name.alias(file_column)) for paths in by_header.values()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
    clean = _nullify(stacked, missing_tokens)
    if schema is None:
        return _typed(clean, [file_column])
    return _cast_like(clean, T.StructType([*[f for f in schema.fields if f.name != file_column],
                                           T.StructField(file_column, T.StringType(), True)]))


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines export of documents with a declared (possibly nested) schema."""
    return spark.read.schema(schema).json(path)


def find_documents(docs: DataFrame, equals: dict[str, object] | None = None,
                   fields: Sequence[str] | None = None) -> DataFrame:
    """Keep documents whose (dotted, possibly nested) fields equal the given values; project fields.

    Dotted names reach into nested records (``metadata.site``); projected fields are
    named by their last part.  The filter is pushed to the file scan where the format
    allows.
    """
    out = docs
    for name, value in (equals or {}).items():
        out = out.where(F.col(name) == F.lit(value))
    if fields:
        out = out.select(*[F.col(f).alias(f.split(".")[-1]) for f in fields])
    return out


def distinct_values(df: DataFrame, field: str) -> DataFrame:
    """Distinct values of a plain or nested field (null included), as column ``value``."""
    return df.select(F.col(field).alias("value")).distinct()


def count_by(df: DataFrame, field: str, name: str = "n") -> DataFrame:
    """Rows per value of a plain or nested field, the null value included."""
    return df.groupBy(F.col(field).alias(field.split(".")[-1])).agg(F.count(F.lit(1)).alias(name))
