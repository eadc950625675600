"""How well the cleaning recipe's fills recover values that are known.

Every observed cell is hidden in turn and refilled from the others.  No cell
is refitted one by one: the error of a mean, a line or a drawn value without
one cell follows from the error with it, so counts, means and squared
deviations per measure, zone and year hold all that is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge import schema as S
from panelforge.jobs.cleaning import WHOLE_TABLE
from panelforge.sources.panel import current_panel

ONE_LINE, MEAN = "fuel_economy", "incentives"
ZONE_LINES = ("gasoline_price_per_gallon", "trucks")
FILLED = (ONE_LINE, MEAN, *ZONE_LINES, *S.SURVEY_HOT_DECK)


def _cells(panel: DataFrame) -> DataFrame:
    """Count, mean and squared deviations of each measure's values per year of a zone, or of all zones where the fill knows none."""
    found = []
    # Rows are dealt out by zone before they are unfolded into one row per measure, so the longer table is never shuffled.
    for measures, scope, rows in (((ONE_LINE, MEAN), F.lit(None).cast("string"), panel), ((*ZONE_LINES, *S.SURVEY_HOT_DECK), F.col(S.ENTITY), panel.repartition(S.ENTITY))):
        values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in measures])
        cells = rows.select(scope.alias("scope"), F.col(S.PERIOD).alias("year"), F.inline(values)).where("value is not null")
        found.append(cells.groupBy("measure", "scope", "year").agg(F.count("*").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("*")).alias("spread")))
    return found[0].unionByName(found[1])


def _line_errors(cells: DataFrame, fit_periods: tuple[int, ...]) -> tuple[Column, Column, DataFrame]:
    """Whether a cell can be refilled from its scope's line, the sum of squared errors, and the cells with what both need."""
    scope = Window.partitionBy("measure", "scope")
    fits = (F.col("measure") != ONE_LINE) | F.col("year").isin(*fit_periods)
    cells = cells.withColumn("w", F.when(fits, F.col("n")).otherwise(0))
    cells = cells.withColumns({"total": F.sum("w").over(scope), "years": F.count_if(F.col("w") > 0).over(scope)})
    cells = cells.withColumns({"x": F.col("year") - F.try_divide(F.sum(F.col("w") * F.col("year")).over(scope), F.col("total")), "y": F.col("mean") - F.try_divide(F.sum(F.col("w") * F.col("mean")).over(scope), F.col("total"))})
    cells = cells.withColumns({"xx": F.sum(F.col("w") * F.col("x") * F.col("x")).over(scope), "xy": F.sum(F.col("w") * F.col("x") * F.col("y")).over(scope)})
    off = F.col("y") - F.col("x") * F.try_divide("xy", "xx")
    # A cell's pull on its own fitted value; cells outside the fitted years have none.
    pull = F.when(F.col("w") > 0, F.try_divide(F.lit(1.0), F.col("total")) + F.try_divide(F.col("x") * F.col("x"), F.col("xx"))).otherwise(0.0)
    can = F.col("years") - F.when(F.col("w") == 1, 1).otherwise(0) >= 2
    return can, F.try_divide(F.col("n") * off * off + F.col("spread"), (1 - pull) * (1 - pull)), cells


def _other_value_errors(cells: DataFrame) -> tuple[Column, Column, DataFrame]:
    """As _line_errors, for a fill by any other value of the scope: mean squared difference from all of them."""
    scope = Window.partitionBy("measure", "scope")
    cells = cells.withColumn("scope_n", F.sum("n").over(scope))
    cells = cells.withColumn("gap", F.col("mean") - F.sum(F.col("n") * F.col("mean")).over(scope) / F.col("scope_n"))
    own = F.col("n") * F.col("gap") * F.col("gap") + F.col("spread")
    cells = cells.withColumn("own", own).withColumn("scope_spread", F.sum("own").over(scope))
    return F.col("scope_n") > 1, F.try_divide(F.col("scope_n") * F.col("own") + F.col("n") * F.col("scope_spread"), F.col("scope_n") - 1), cells


def fill_errors(panel: DataFrame, fit_periods: tuple[int, ...] = WHOLE_TABLE.fuel_fit_periods) -> DataFrame:
    """One row per filled measure: cells observed and refilled, and the error of the fill and of the column's mean.

    A measure without values, or whose values cannot be refilled, has null errors.
    """
    cells = _cells(panel)
    # At most one row for each measure: every column's own mean is what a fill has to beat.
    columns = cells.groupBy("measure").agg(F.sum("n").alias("column_n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("column_mean"))
    cells = cells.join(F.broadcast(columns), "measure")
    away = F.col("mean") - F.col("column_mean")
    without = F.try_divide("column_n", F.col("column_n") - 1)
    cells = cells.withColumn("baseline", (F.col("n") * away * away + F.col("spread")) * without * without)
    is_line, is_mean = F.col("measure").isin(ONE_LINE, *ZONE_LINES), F.col("measure") == MEAN
    parts = [cells.where(is_mean).select("measure", "n", (F.col("column_n") > 1).alias("can"), F.col("baseline").alias("error"), "baseline")]
    for can, error, of_rule in (_line_errors(cells.where(is_line), fit_periods), _other_value_errors(cells.where(~is_line & ~is_mean))):
        parts.append(of_rule.select("measure", "n", can.alias("can"), error.alias("error"), "baseline"))
    filled = F.sum(F.when(F.col("can"), F.col("n")).otherwise(0))

    def root_mean(squares: str) -> Column:
        return F.sqrt(F.try_divide(F.sum(F.when(F.col("can"), F.col(squares))), filled))

    found = parts[0].union(parts[1]).union(parts[2]).groupBy("measure").agg(F.sum("n").alias("n_observed"), filled.alias("n_filled"), root_mean("error").alias("rmse"), root_mean("baseline").alias("baseline_rmse"))
    measures = panel.sparkSession.createDataFrame([(c,) for c in FILLED], "measure string")
    return measures.join(found, "measure", "left").select("measure", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_observed", "n_filled")], "rmse", "baseline_rmse")


def fill_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the whole-table recipe's fills on the current panel's known cells."""
    return fill_errors(current_panel(spark, tables_dir))
