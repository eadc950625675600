"""Declared schema of the zone-by-year adoption panel and its column groups.

The panel holds one observation per (zone, year).  Every job refers to the
columns through the names below, so a renamed upstream column only has to be
fixed here.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = "zone"
PERIOD = "year"
ROW_ID = "index_id"
STAMP = "delivered_at"
GROUP = "state_code"
TARGET = "ev_share_pct"
PARTY = "party"

# The 23 double measures of the panel, in file order.
MEASURES = [
    "ev_share_pct",
    "stations",
    "incentives",
    "per_cap_income",
    "gasoline_price_per_gallon",
    "unemployment_rate",
    "labour_force_participation_rate",
    "bachelor_attainment",
    "population_20_64",
    "fuel_economy",
    "metro_committees",
    "affectweather",
    "devharm",
    "discuss",
    "exp",
    "localofficials",
    "personal",
    "reducetax",
    "regulate",
    "worried",
    "trucks",
    "total",
    "trucks_share",
]

# The seven explanatory features of the regression, PCA and backtest models.
FEATURES = [
    "stations",
    "incentives",
    "per_cap_income",
    "gasoline_price_per_gallon",
    "unemployment_rate",
    "labour_force_participation_rate",
    "bachelor_attainment",
]

# Features that define which zones are alike, for neighbour searches.
NEIGHBOR_FEATURES = [
    "ev_share_pct",
    "per_cap_income",
    "bachelor_attainment",
    "population_20_64",
    "gasoline_price_per_gallon",
]

# Survey measures filled by a hot-deck draw from the same zone.
SURVEY_HOT_DECK = [
    "affectweather",
    "discuss",
    "exp",
    "localofficials",
    "personal",
    "reducetax",
    "worried",
]

KEY_COLUMNS = [ROW_ID, ENTITY, GROUP, PERIOD, STAMP]

RAW_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("row_label", T.LongType()),
        T.StructField(ROW_ID, T.LongType()),
        T.StructField(ENTITY, T.StringType()),
        T.StructField(GROUP, T.StringType()),
        T.StructField(PERIOD, T.IntegerType()),
        T.StructField(STAMP, T.TimestampType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField(PARTY, T.StringType())]
)

# Columns of the current panel: the raw schema without the export's row label.
PANEL_COLUMNS = [f.name for f in RAW_PANEL_SCHEMA.fields if f.name != "row_label"]

# Columns of the cleaned panel: the redundant truck totals are dropped.
CLEAN_COLUMNS = [c for c in PANEL_COLUMNS if c not in ("total", "trucks_share")]

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField(ROW_ID, T.LongType()),
        T.StructField(ENTITY, T.StringType()),
        T.StructField(PERIOD, T.IntegerType()),
        T.StructField("measure", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField(ENTITY, T.StringType()),
        T.StructField(GROUP, T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("zone_kind", T.StringType()),
        T.StructField("area_sq_km", T.DoubleType()),
    ]
)
