"""Profiling jobs over the delivered and the current panel.

They answer "what does the panel look like": gaps, distinct values,
distributions, outliers, correlations and trends per year.  Each takes the
folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import schema as S
from panelforge.config import cut_lineage
from panelforge.operators import profile as P
from panelforge.operators.features import constant_by_period, near_zero_variance
from panelforge.operators.modes import group_mode
from panelforge.operators.ranking import add_positions
from panelforge.sources.panel import current_panel, load_delivered

TARGET_AND_FEATURES = [S.TARGET, *S.FEATURES]


def _profiled_columns(df: DataFrame) -> DataFrame:
    return df.select([c for c in df.columns if c != S.STAMP])


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells (null or NaN) per column of the panel as delivered, and in total."""
    return P.null_profile(load_delivered(spark, tables_dir))


def complete_case_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the delivered panel, and how many have no missing cell."""
    return P.complete_case_count(load_delivered(spark, tables_dir))


def party_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-panel rows per exact party value, missing as its own group, ranked."""
    return P.value_counts(current_panel(spark, tables_dir), S.PARTY)


def column_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical, discrete or continuous, per current-panel column."""
    return P.column_kinds(_profiled_columns(current_panel(spark, tables_dir)))


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, gaps, distinct values, zeros, negatives, moments and quartiles per column."""
    panel = cut_lineage(_profiled_columns(current_panel(spark, tables_dir)), "profile")
    return P.profile_report(panel)


def summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample sd, median, min and max of each of the 23 measures."""
    return P.summary_stats(current_panel(spark, tables_dir), S.MEASURES, S.ROW_ID)


def state_year_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean electric share per state and year, ignoring gaps."""
    return current_panel(spark, tables_dir).groupBy(S.GROUP, S.PERIOD).agg(
        F.avg(S.TARGET).alias("mean_ev_share"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(S.TARGET).alias("n_values"),
    )


def zone_party_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent party of each zone; ties to the value first seen by year, then id."""
    panel = current_panel(spark, tables_dir)
    modes = group_mode(panel, [S.ENTITY], S.PARTY, [S.PERIOD, S.ROW_ID])
    zones = panel.select(S.ENTITY).distinct()
    return zones.join(modes, S.ENTITY, "left").select(
        S.ENTITY, F.col("mode").alias("party_mode"), F.coalesce("n_mode", F.lit(0)).cast("long").alias("n_mode")
    )


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty equal-width bins of the electric share."""
    return P.histogram(current_panel(spark, tables_dir), S.TARGET, 30)


def boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of the target and the seven features."""
    return P.boxplot_stats(current_panel(spark, tables_dir), TARGET_AND_FEATURES, S.ROW_ID)


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose electric share lies outside the box-plot fences."""
    return P.outlier_rows(current_panel(spark, tables_dir), S.TARGET, S.ROW_ID, [S.ROW_ID, S.ENTITY, S.PERIOD])


def share_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of the electric share and of log1p of it on a 200-point grid."""
    panel = current_panel(spark, tables_dir).filter(F.col(S.TARGET).isNotNull())
    values = panel.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("form"), F.col(S.TARGET).alias("v")),
        F.struct(F.lit("log1p").alias("form"), F.log1p(S.TARGET).alias("v")),
    )).alias("_f")).select("_f.*").filter(F.col("v").isNotNull())
    return P.kernel_density(values, "form", 200)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of each ordered pair of target and features, pairwise complete."""
    return P.correlation_pairs(current_panel(spark, tables_dir), TARGET_AND_FEATURES)


def trend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, mean and max per year of the target and the seven features."""
    return P.trend_profile(current_panel(spark, tables_dir), S.PERIOD, TARGET_AND_FEATURES)


def normality_transforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness and excess kurtosis of the share raw, logged (positive) and square-rooted."""
    v = F.col(S.TARGET)
    panel = current_panel(spark, tables_dir).filter(v.isNotNull())
    values = panel.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("form"), v.alias("v")),
        F.struct(F.lit("log").alias("form"), F.when(v > 0, F.log(v)).alias("v")),
        F.struct(F.lit("sqrt").alias("form"), F.when(v >= 0, F.sqrt(v)).alias("v")),
    )).alias("_f")).select("_f.*").filter(F.col("v").isNotNull())
    return P.shape_moments(values, "form")


def constant_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and measure: non-null count and whether the measure is constant."""
    return constant_by_period(current_panel(spark, tables_dir), S.PERIOD, S.MEASURES).select(
        S.PERIOD, "measure", "n", "constant"
    )


def near_zero_variance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ratio and distinct-share screen of the 23 measures."""
    return near_zero_variance(current_panel(spark, tables_dir), S.MEASURES, S.ROW_ID)


def station_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which share of a year's charging stations the zones with the most of them hold, rank by rank.

    One year can hold an eighth of all zones, so ranks and running sums come
    from slices of the sorted zones, not from a window over the year.
    """
    zones = current_panel(spark, tables_dir).groupBy(S.PERIOD, S.ENTITY).agg(F.sum("stations").alias("stations")).where("stations is not null")
    ranked = add_positions(zones, [S.PERIOD], [F.desc("stations"), S.ENTITY], name="rank", total="stations")
    totals = ranked.groupBy(S.PERIOD).agg(F.count("*").alias("zones"), F.sum("stations").alias("total"))
    shares = (F.col("rank") / F.col("zones")).alias("zone_share"), F.try_divide("running", "total").alias("station_share")
    return ranked.join(F.broadcast(totals), S.PERIOD).select(S.PERIOD, S.ENTITY, "stations", "rank", *shares)
