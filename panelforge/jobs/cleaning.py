"""Fill the gaps of the panel by a fixed per-column recipe.

A ``Recipe`` lists, column by column, which imputer fills it and from which
years.  Three presets cover the three ways the panel is cleaned: the whole
table, the training side of a split and the test side.  The steps run
in a fixed order because later ones read earlier fills (the neighbour search
uses the filled gasoline price).

All fills that a zone's own rows give are made after one shuffle by zone and
written once to the session's checkpoint folder.  What remains reads
that stage: values of the whole table are small and broadcast, and only rows that
still lack trucks or party are joined with what neighbouring zones give.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge import schema as S
from panelforge.config import cut_lineage, run_folder
from panelforge.jobs.neighbors import neighbors_of
from panelforge.operators import impute as I
from panelforge.operators import profile as P
from panelforge.operators.split import with_split
from panelforge.sources.panel import current_panel_by_entity, load_delivered
from panelforge.sources.tables import csv_sink, write_table

YEARS_2018_2023 = (2018, 2019, 2020, 2021, 2022, 2023)


@dataclass(frozen=True)
class Recipe:
    """Where each column's fill values come from."""

    fuel_fit_periods: tuple[int, ...] = (2018, 2019, 2020)
    committee_donors: tuple[int, ...] = (2018, 2020)
    committee_recipients: tuple[int, ...] = (2019,)
    survey_recipients: tuple[int, ...] = (2016, 2017)
    devharm_donors: tuple[int, ...] = (2018, 2019)
    regulate_donors: tuple[int, ...] = (2018, 2019, 2020)
    gasoline: str = "trend"  # "trend" or "trend_or_median"
    trucks: str = "trend"
    neighbor_year: int = 2023
    neighbors: int = 5
    party_neighbors_first: bool = True
    seed: int = 123


# The whole table, as one cleaning run.
WHOLE_TABLE = Recipe()
# The training side of a split: more donor years, and a median fallback for trucks.
TRAINING_SIDE = Recipe(
    committee_donors=(2018, 2020, 2021),
    devharm_donors=YEARS_2018_2023,
    regulate_donors=YEARS_2018_2023,
    trucks="trend_or_median",
)
# The test side: every other year donates to 2019, neighbours are found in
# 2020, and party takes the zone's own mode before the neighbours' mode.
TEST_SIDE = Recipe(
    committee_donors=(2016, 2017, 2018, 2020, 2021, 2022, 2023),
    devharm_donors=YEARS_2018_2023,
    regulate_donors=YEARS_2018_2023,
    gasoline="trend_or_median",
    trucks="trend_or_median",
    neighbor_year=2020,
    party_neighbors_first=False,
)


def _trend(df: DataFrame, col: str, how: str) -> DataFrame:
    if how == "trend_or_median":
        return I.impute_trend_or_median(df, col, S.PERIOD, [S.ENTITY])
    return I.impute_trend(df, col, S.PERIOD, [S.ENTITY])


def _cut(df: DataFrame) -> DataFrame:
    """Write the stage to the session's checkpoint folder, ending the lineage here."""
    return cut_lineage(df, "clean")


def _most_rows(spark: SparkSession, tables_dir: str) -> int:
    """Rows that a zone of the current panel has at most: those delivered for it."""
    return I.largest_group(load_delivered(spark, tables_dir), [S.ENTITY])


def _filled_within_zones(panel: DataFrame, recipe: Recipe, most_rows: int | None = None) -> DataFrame:
    """The fills that need no rows but the zone's own."""
    # One hot-deck pass fills the seven survey columns (any year) and devharm
    # and regulate (their recipient years, from their donor years).
    df = I.impute_hot_deck(
        panel.drop("total", "trucks_share"),
        [*S.SURVEY_HOT_DECK, "devharm", "regulate"],
        [S.ENTITY],
        S.ROW_ID,
        recipe.seed,
        period=S.PERIOD,
        donor_periods={"devharm": list(recipe.devharm_donors), "regulate": list(recipe.regulate_donors)},
        recipient_periods={"devharm": list(recipe.survey_recipients), "regulate": list(recipe.survey_recipients)},
        largest=most_rows,
    )
    df = I.impute_period_mean(
        df, "metro_committees", [S.ENTITY], S.PERIOD, list(recipe.committee_donors), list(recipe.committee_recipients)
    )
    df = _trend(df, "gasoline_price_per_gallon", recipe.gasoline)
    return _trend(df, "trucks", recipe.trucks)


def _sides_filled_within_zones(labelled: DataFrame, recipes: dict[str, Recipe], most_rows: int | None = None) -> DataFrame:
    """Each ``split`` filled by its own recipe; the sides share the shuffle by zone that splits them.

    New names for the columns are needed for that: a union keeps its first side's
    columns as they are down to the scan, which makes that side's plan differ.
    """
    own = [_filled_within_zones(labelled.filter(F.col("split") == side), recipe, most_rows) for side, recipe in recipes.items()]
    named = [side.select(*[F.col(c).alias(c) for c in side.columns]) for side in own]
    return reduce(DataFrame.unionByName, named)


def _filled_from_others(df: DataFrame, recipe: Recipe) -> DataFrame:
    """The fills that look beyond the zone; ``df`` is read several times."""
    truck_neighbors, party_neighbors = (neighbors_of(df, col, recipe.neighbor_year, recipe.neighbors) for col in ("trucks", S.PARTY))
    df = I.impute_trend_fit_periods(df, "fuel_economy", S.PERIOD, list(recipe.fuel_fit_periods))
    df = I.impute_mean(df, ["incentives"])
    lacks = F.col("trucks").isNull() | F.col(S.PARTY).isNull()
    whole, gaps = df.filter(~lacks), df.filter(lacks)
    gaps = I.impute_neighbor_mean(gaps, "trucks", S.ENTITY, S.PERIOD, truck_neighbors, donors=df)
    for from_neighbors in (recipe.party_neighbors_first, not recipe.party_neighbors_first):
        donors = whole.unionByName(gaps)
        if from_neighbors:
            gaps = I.impute_neighbor_mode(gaps, S.PARTY, S.ENTITY, S.PERIOD, party_neighbors, donors=donors)
        else:
            gaps = I.impute_group_mode(gaps, S.PARTY, [S.ENTITY], [S.PERIOD, S.ROW_ID], donors=donors)
    return whole.unionByName(gaps).select(*S.CLEAN_COLUMNS)


def clean(panel: DataFrame, recipe: Recipe = WHOLE_TABLE, most_rows: int | None = None) -> DataFrame:
    """The cleaned panel: one row per input row, observed values unchanged, truck totals dropped.

    ``most_rows`` saves counting the rows of every zone, if it is known how many they are at most.
    """
    return _filled_from_others(_cut(_filled_within_zones(panel, recipe, most_rows)), recipe)


def cleaned_current_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current panel after the whole-table recipe."""
    return clean(current_panel_by_entity(spark, tables_dir), WHOLE_TABLE, _most_rows(spark, tables_dir))


def clean_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole current panel; write it as a Parquet table and as headed CSV."""
    cleaned = cleaned_current_panel(spark, tables_dir)
    folder = run_folder(spark, "clean_panel")
    table = write_table(cleaned, os.path.join(folder, "table"), partition_by=[S.PERIOD])
    csv_sink(spark.read.parquet(table).select(*S.CLEAN_COLUMNS), os.path.join(folder, "csv"))
    return spark.read.parquet(table).select(*S.CLEAN_COLUMNS)


def clean_splits(spark: SparkSession, tables_dir: str, proportion: float = 0.7, seed: int = 123) -> DataFrame:
    """Split each zone's rows 70/30 first, then clean each side from its own rows only.

    The training side uses ``TRAINING_SIDE`` and the test side ``TEST_SIDE``;
    neither sees the other's values.  Both sides are written as tables and as
    headed CSV; the result is both sides with their ``split`` label.
    """
    labelled = with_split(current_panel_by_entity(spark, tables_dir), S.ENTITY, S.ROW_ID, proportion, seed)
    recipes = {"train": TRAINING_SIDE, "test": TEST_SIDE}
    filled = _cut(_sides_filled_within_zones(labelled, recipes, _most_rows(spark, tables_dir)))
    folder = run_folder(spark, "clean_splits")
    sides = []
    for side, recipe in recipes.items():
        rows = filled.filter(F.col("split") == side).drop("split")
        cleaned = _filled_from_others(rows, recipe).withColumn("split", F.lit(side))
        table = write_table(cleaned, os.path.join(folder, side, "table"), partition_by=[S.PERIOD])
        written = spark.read.parquet(table).select("split", *S.CLEAN_COLUMNS)
        csv_sink(written, os.path.join(folder, side, "csv"))
        sides.append(written)
    return sides[0].unionByName(sides[1])


def cleaned_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per column after the whole-table recipe: which gaps it closes and which stay."""
    return P.null_profile(cleaned_current_panel(spark, tables_dir))


def filled_trend_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, mean and max per year of the target and seven features after cleaning."""
    cleaned = cleaned_current_panel(spark, tables_dir)
    return P.trend_profile(cleaned, S.PERIOD, [S.TARGET, *S.FEATURES])
