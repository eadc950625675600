"""Reading the input tables and writing results as Parquet tables or headed CSV."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.config import cut_lineage

CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, schema: T.StructType, table: str) -> None:
    """Fail naming every declared column the input lacks, all at once."""
    present = set(df.columns)
    absent = [f.name for f in schema.fields if f.name not in present]
    if absent:
        raise ValueError(f"{table} lacks required columns: {', '.join(absent)}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read a Parquet table, check it carries the declared columns and cast to their types.

    Only the declared columns are selected, so the scan reads nothing else.
    """
    df = spark.read.parquet(path)
    require_columns(df, schema, table)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class LoadedCsv:
    """``rows`` typed by the declared schema; ``damaged`` has the full text of every other record, as ``record``."""

    rows: DataFrame
    damaged: DataFrame


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> LoadedCsv:
    """Read headed CSV with a declared schema and set damaged records aside.

    A record is damaged if it has more or fewer fields than the header, or a
    field that does not fit its column's type.  ``NA`` and empty fields are
    missing values.  Quoted text may hold commas, quotes and line breaks, so a
    file is read by one task: a large table should come in many files.
    """
    record = "damaged record"
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField(record, T.StringType())])).options(
        header=True, multiLine=True, mode="PERMISSIVE", columnNameOfCorruptRecord=record, columnPruning=False, nullValue="NA", escape='"', timestampFormat=CSV_TIMESTAMP, maxCharsPerColumn=-1
    )
    # Parsed once: what is set aside and what is kept must come from the same reading.
    parsed = cut_lineage(reader.csv(path), "csv")
    text = [f.name for f in schema.fields if f.dataType == T.StringType()]
    rows = parsed.where(F.col(record).isNull()).select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in schema.names])
    return LoadedCsv(rows, parsed.where(F.col(record).isNotNull()).select(F.col(record).alias("record")))


def csv_sink(df: DataFrame, path: str) -> str:
    """Write headed CSV without row labels into a new folder; blanks and microseconds are kept as they are."""
    df.write.mode("errorifexists").options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampFormat=CSV_TIMESTAMP).csv(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a Parquet snapshot that keeps the column types, into a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
