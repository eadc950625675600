"""Loading the delivered panel and deriving the current panel from it.

The delivered panel arrives with exact repeats, revised copies of an
observation and NaN where a value is missing.  The *current panel* is what
every analysis reads: NaN and blank party turned into SQL null, the export's
row label dropped, and for each observation only its latest delivered copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge import schema as S
from panelforge.config import cut_lineage
from panelforge.sources.tables import read_declared, table_path


def nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def load_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel exactly as delivered, with its declared schema enforced."""
    return read_declared(spark, table_path(tables_dir, "adoption_panel"), S.RAW_PANEL_SCHEMA, "adoption_panel")


def normalize(df: DataFrame) -> DataFrame:
    """NaN to null in the measures, empty party to null, row label dropped."""
    cols = []
    for name in S.PANEL_COLUMNS:
        if name in S.MEASURES:
            cols.append(nan_to_null(F.col(name)).alias(name))
        elif name == S.PARTY:
            cols.append(blank_to_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(cols)


def _one_copy(df: DataFrame, key: str, order: Column) -> DataFrame:
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy")


def latest_copies(df: DataFrame, key: str = S.ROW_ID, stamp: str = S.STAMP) -> DataFrame:
    """Keep, per key, the row with the latest stamp.

    Rows equal in key and stamp are identical, so the tie order is free.  The
    ``row_number() == 1`` filter lets Spark insert a partial group limit before
    the shuffle, so repeats are dropped on the map side.
    """
    return _one_copy(df, key, F.col(stamp).desc())


def latest_copies_together(df: DataFrame, by: str, key: str = S.ROW_ID, stamp: str = S.STAMP) -> DataFrame:
    """The rows of ``latest_copies`` with each ``by`` group in one task, so that windows over a group need no further shuffle.

    Whole rows are shuffled once, by group.  Keys that were delivered under
    several groups are looked up beforehand from three columns; for these only
    the group of the latest copy keeps its rows.
    """
    own = F.struct(by)
    found = df.groupBy(F.col(key).alias("_key")).agg(F.min(own).alias("_low"), F.max(own).alias("_high"), F.max(F.struct(stamp, by)).alias("_latest"))
    moved = cut_lineage(found.where("_low < _high").select("_key", F.col(f"_latest.{by}").alias("_at"), F.lit(True).alias("_moved")), "moved")
    stays = F.col("_moved").isNull() | F.col(by).eqNullSafe(F.col("_at"))
    kept = df.join(moved, F.col(key).eqNullSafe(F.col("_key")), "left").where(stays).select(*df.columns).repartition(F.col(by))
    newest = Window.partitionBy(by, key).orderBy(F.col(stamp).desc())
    return kept.withColumn("_copy", F.row_number().over(newest)).filter(F.col("_copy") == 1).drop("_copy")


def first_copies(df: DataFrame, key: str = S.ROW_ID, stamp: str = S.STAMP) -> DataFrame:
    """Keep, per key, the row with the earliest stamp."""
    return _one_copy(df, key, F.col(stamp).asc())


def current_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current panel: normalised, one row per observation id."""
    return latest_copies(normalize(load_delivered(spark, tables_dir)))


def current_panel_by_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current panel with each entity's rows in one task."""
    return latest_copies_together(normalize(load_delivered(spark, tables_dir)), S.ENTITY)


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=cols)


def model_rows(df: DataFrame) -> DataFrame:
    """Current-panel rows usable by the models: target and seven features present."""
    return complete_rows(df, [S.TARGET, *S.FEATURES])


def panel_schema() -> T.StructType:
    return T.StructType([f for f in S.RAW_PANEL_SCHEMA.fields if f.name != "row_label"])
