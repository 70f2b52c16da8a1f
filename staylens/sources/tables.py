"""Reading the raw hospital tables.

Tables are read under their declared schemas, so a file whose columns do not
fit those types fails the read instead of being coerced. Only the columns
the jobs use are kept, which lets the Parquet scan prune the rest.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.schemas import TABLES, USED_COLUMNS, schema_of

# CSV options that make a written folder read back to the same values:
# a header line, bare empty fields for nulls and "" for empty text, RFC 4180
# quoting (quotes are doubled, fields with separators, quotes or line breaks
# are quoted), and white space left as it is.
CSV_WRITE = {
    "header": "true",
    "nullValue": "",
    "escape": '"',
    "emptyValue": '""',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# An empty field without quotes is null and "" is empty text; the parser tells them apart if
# nulls stand for something that no field holds.
CSV_READ = {"header": "true", "nullValue": "\u0001", "escape": '"', "multiLine": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Location of one raw table inside a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Store floating NaN as null, so missing values have one representation."""
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df
    return df.select(
        [F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)).alias(c) if c in floats else F.col(c) for c in df.columns]
    )


def _fits(held: T.DataType | None, declared: T.DataType) -> bool:
    """Whether a file's column has the declared type; times may come with or without a zone, whole numbers in any width."""
    times, whole = (T.TimestampType, T.TimestampNTZType), (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    return any(isinstance(held, kinds) and isinstance(declared, kinds) for kinds in (times, whole, type(declared)))


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV with a header line under a declared schema.

    Every file's header has to name the declared columns in their order. An empty field is null and
    a quoted empty one is empty text; quotes in text are doubled, and text may hold line breaks, so a
    file is read by one task: large tables should come as many files. Values that don't fit fail the read.
    """
    names = spark.read.options(**CSV_READ).csv(path).columns
    if names != schema.names:
        raise ValueError(f"{path}: columns are {', '.join(names)}, not {', '.join(schema.names)}")
    return spark.read.schema(schema).options(**CSV_READ, enforceSchema="false", mode="FAILFAST").csv(path)


def read_typed_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table under a declared schema, failing on columns or values that do not fit it."""
    if fmt == "csv":
        return nan_to_null(read_typed_csv(spark, path, schema))
    held = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema}
    wrong = [f"{f.name} is {held[f.name].simpleString() if f.name in held else 'missing'}, not {f.dataType.simpleString()}" for f in schema if not _fits(held.get(f.name), f.dataType)]
    if wrong:
        raise ValueError(f"{path}: {'; '.join(wrong)}")
    return nan_to_null(spark.read.schema(schema).format(fmt).load(path))


def read_source(spark: SparkSession, source_dir: str, table: str, used_only: bool = True, fmt: str = "parquet") -> DataFrame:
    """One raw table, typed, optionally projected to the columns the jobs use."""
    df = read_typed_table(spark, table_path(source_dir, table, fmt), schema_of(table), fmt)
    if used_only:
        df = df.select(*USED_COLUMNS[table])
    return df


def read_sources(
    spark: SparkSession,
    source_dir: str,
    tables: Iterable[str] = TABLES,
    used_only: bool = True,
    fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """The raw tables as a name -> DataFrame mapping."""
    return {t: read_source(spark, source_dir, t, used_only, fmt) for t in tables}


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder with a header line, inferring column types; empty fields are null."""
    return spark.read.options(header=True, inferSchema=True, escape='"', multiLine=True, nullValue="\u0001").csv(path)
