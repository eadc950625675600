"""Single-column gap-filling jobs on the current panel.

Each returns one row per observation with zone, year and the filled
column(s); observed values are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge import schema as S
from panelforge.jobs.neighbors import neighbors_of
from panelforge.operators import impute as I
from panelforge.sources.panel import current_panel

SEED = 123


def _out(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(S.ROW_ID, S.ENTITY, S.PERIOD, *cols)


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incentives gaps take the mean of the whole column."""
    return _out(I.impute_mean(current_panel(spark, tables_dir), ["incentives"]), "incentives")


def impute_period_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2019 metro committees from the zone's 2018 and 2020 values, rounded half to even."""
    filled = I.impute_period_mean(current_panel(spark, tables_dir), "metro_committees", [S.ENTITY], S.PERIOD, [2018, 2020], [2019])
    return _out(filled, "metro_committees")


def impute_hot_deck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey gaps take a random observed value of the same zone and column (seed 123)."""
    filled = I.impute_hot_deck(current_panel(spark, tables_dir), S.SURVEY_HOT_DECK, [S.ENTITY], S.ROW_ID, SEED)
    return _out(filled, *S.SURVEY_HOT_DECK)


def impute_period_hot_deck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2016-2017 devharm (donors 2018-2019) and regulate (donors 2018-2020) from the same zone."""
    filled = I.impute_hot_deck(
        current_panel(spark, tables_dir),
        ["devharm", "regulate"],
        [S.ENTITY],
        S.ROW_ID,
        SEED,
        period=S.PERIOD,
        donor_periods={"devharm": [2018, 2019], "regulate": [2018, 2019, 2020]},
        recipient_periods={"devharm": [2016, 2017], "regulate": [2016, 2017]},
    )
    return _out(filled, "devharm", "regulate")


def impute_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gasoline price gaps from each zone's least-squares line on year."""
    return _out(I.impute_trend(current_panel(spark, tables_dir), "gasoline_price_per_gallon", S.PERIOD, [S.ENTITY]), "gasoline_price_per_gallon")


def impute_trend_fit_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuel economy gaps in every year from one line fitted on 2018-2020."""
    return _out(I.impute_trend_fit_periods(current_panel(spark, tables_dir), "fuel_economy", S.PERIOD, [2018, 2019, 2020]), "fuel_economy")


def impute_trend_or_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks gaps from the zone's line, or its median when its values span one year."""
    return _out(I.impute_trend_or_median(current_panel(spark, tables_dir), "trucks", S.PERIOD, [S.ENTITY]), "trucks")


def impute_neighbor_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trucks of zones that never report it: their five 2023 neighbours' mean in each year."""
    panel = current_panel(spark, tables_dir)
    neighbors = neighbors_of(panel, "trucks")
    return _out(I.impute_neighbor_mean(panel, "trucks", S.ENTITY, S.PERIOD, neighbors), "trucks")


def impute_neighbor_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party of zones that never report it: their neighbours' most frequent party per year."""
    panel = current_panel(spark, tables_dir)
    neighbors = neighbors_of(panel, S.PARTY)
    return _out(I.impute_neighbor_mode(panel, S.PARTY, S.ENTITY, S.PERIOD, neighbors), S.PARTY)


def impute_group_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party gaps take the zone's own most frequent party."""
    filled = I.impute_group_mode(current_panel(spark, tables_dir), S.PARTY, [S.ENTITY], [S.PERIOD, S.ROW_ID])
    return _out(filled, S.PARTY)
