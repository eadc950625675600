"""How late rows, redeliveries and corrections moved the panel's figures over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge import schema as S
from panelforge.jobs.ingest import load_corrections
from panelforge.sources.panel import load_delivered, normalize


def utc_year(stamp: str) -> Column:
    """The calendar year of a timestamp in UTC, whatever the session's time zone."""
    return F.year(F.to_utc_timestamp(stamp, F.current_timezone()))


def known_shares(delivered: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every observation's state, year and target as known from one vintage until another.

    ``vintage`` is the first calendar year in which the row holds and ``until``
    the one that replaces it, null if none does.  What arrives in one year is
    first reduced to its latest copy and latest correction, so an observation
    brings at most one row for each year, however often it was delivered.
    """
    copy = F.struct(S.STAMP, S.GROUP, S.PERIOD, S.TARGET)
    fix = F.struct("received_at", "correction_id", "value")
    copies = delivered.select(S.ROW_ID, utc_year(S.STAMP).alias("vintage"), copy.alias("copy"), F.lit(None).cast("struct<received_at:timestamp,correction_id:bigint,value:double>").alias("fix"))
    fixes = corrections.where(F.col("measure_key") == S.TARGET).select(S.ROW_ID, utc_year("received_at").alias("vintage"), F.lit(None).cast(copies.schema["copy"].dataType).alias("copy"), fix.alias("fix"))
    news = copies.union(fixes).groupBy(S.ROW_ID, "vintage").agg(F.max("copy").alias("copy"), F.max("fix").alias("fix"))
    by_vintage = Window.partitionBy(S.ROW_ID).orderBy("vintage")
    known = news.select(
        "vintage",
        F.lead("vintage").over(by_vintage).alias("until"),
        F.last("copy", ignorenulls=True).over(by_vintage).alias("copy"),
        F.last("fix", ignorenulls=True).over(by_vintage).alias("fix"),
    )
    share = F.when(F.col("fix.received_at") > F.col(f"copy.{S.STAMP}"), F.col("fix.value")).otherwise(F.col(f"copy.{S.TARGET}"))
    return known.where(F.col("copy").isNotNull()).select("vintage", "until", f"copy.{S.GROUP}", f"copy.{S.PERIOD}", share.alias(S.TARGET))


def revision_triangle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean target per state and year as known at the end of each calendar year in which anything arrived.

    ``previous_mean`` is what the vintage before knew.  All vintages come from
    one pass over the deliveries; nothing that arrives later alters a vintage.
    """
    delivered, corrections = normalize(load_delivered(spark, tables_dir)), load_corrections(spark, tables_dir)
    arrivals = delivered.select(utc_year(S.STAMP).alias("vintage")).union(corrections.select(utc_year("received_at")))
    # One row with all vintages in order, each with its number.
    numbered = F.transform(F.sort_array(F.collect_set("vintage")), lambda v, i: F.struct(i.alias("no"), v.alias("vintage")))
    vintages = arrivals.agg(numbered.alias("vintages"))
    holds = F.filter("vintages", lambda v: (v["vintage"] >= F.col("vintage")) & (F.col("until").isNull() | (v["vintage"] < F.col("until"))))
    rows = known_shares(delivered, corrections).crossJoin(F.broadcast(vintages)).select(S.GROUP, S.PERIOD, S.TARGET, F.inline(holds))
    means = rows.groupBy("no", "vintage", S.GROUP, S.PERIOD).agg(F.count("*").alias("n_rows"), F.count(S.TARGET).alias("n_share"), F.avg(S.TARGET).alias("mean_share"))
    earlier = Window.partitionBy(S.GROUP, S.PERIOD).orderBy("no")
    previous = F.when(F.lag("no").over(earlier) == F.col("no") - 1, F.lag("mean_share").over(earlier))
    return means.select("vintage", S.GROUP, S.PERIOD, "n_rows", "n_share", "mean_share", previous.alias("previous_mean"))
