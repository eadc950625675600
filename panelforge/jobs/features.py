"""Feature preparation jobs: encodings, scaling, change tables and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import schema as S
from panelforge.config import run_folder
from panelforge.operators.features import decode_levels, encode_levels, one_hot_long, period_change, standardize_apply, standardize_fit
from panelforge.operators.split import random_split as split_random
from panelforge.operators.split import stratified_split as split_stratified
from panelforge.sources.panel import current_panel
from panelforge.sources.tables import csv_sink

# Party labels and their codes.
PARTY_CODES = {"Republican": 0, "Democratic": 1}


def one_hot_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 indicators of each party level but the first, in long form."""
    return one_hot_long(current_panel(spark, tables_dir), S.ROW_ID, S.PARTY)


def encode_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party as 0 (Republican) or 1 (Democratic), and the label decoded back."""
    panel = current_panel(spark, tables_dir)
    code = encode_levels(F.col(S.PARTY), PARTY_CODES)
    return panel.select(S.ROW_ID, S.PARTY, code.alias("party_code")).withColumn(
        "party_label", decode_levels(F.col("party_code"), PARTY_CODES)
    )


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scores of the seven features, centre and scale fitted on years up to 2021."""
    panel = current_panel(spark, tables_dir)
    fit = standardize_fit(panel.filter(F.col(S.PERIOD) <= 2021), S.FEATURES, ddof=1)
    return panel.select(S.ROW_ID, S.PERIOD, *standardize_apply(fit))


CHANGE_MEASURES = [S.TARGET, *S.FEATURES]


def change_table(panel: DataFrame) -> DataFrame:
    return period_change(panel, S.ENTITY, S.PERIOD, CHANGE_MEASURES)


def yoy_change_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-on-year relative changes of target and features per zone, written as headed CSV."""
    table = change_table(current_panel(spark, tables_dir))
    folder = csv_sink(table, run_folder(spark, "yoy_change_table"))
    return spark.read.option("header", True).schema(table.schema).csv(folder)


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly floor(0.8 n) observations train, chosen by a keyed hash of seed 123 and id."""
    return split_random(current_panel(spark, tables_dir), S.ROW_ID, 0.8, 123)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone exactly floor(0.7 m) observations train (seed 123)."""
    return split_stratified(current_panel(spark, tables_dir), S.ENTITY, S.ROW_ID, 0.7, 123)
