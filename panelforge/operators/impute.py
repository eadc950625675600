"""Gap filling that keeps the row count and never changes an observed value.

What a group teaches its own gaps is computed by windows over the group, so
several imputers in a row share one shuffle of the table.  What comes from other
groups is learned by an aggregation and joined; ``donors`` then names the rows
to learn from when ``df`` holds only those with gaps, so that only these
are shuffled.  A gap with nothing to learn from stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelforge.functions.columns import keyed_draw
from panelforge.operators.modes import group_mode
from panelforge.operators.ranking import add_positions

# Rows of the largest group whose donors are still gathered beside each of its rows.
ROWS_TOGETHER = 1000


def _known(by: list[str]) -> Column:
    """Rows without a group teach and learn nothing."""
    return F.forall(F.array(*[F.col(c).isNotNull() for c in by]), lambda known: known)


def largest_group(df: DataFrame, by: list[str]) -> int:
    """Rows of the largest group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill each column with the mean of its observed values (one-row aggregate, broadcast)."""
    means = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(means))
    return out.select(*[F.coalesce(F.col(c), F.col(f"_mean_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns])


def impute_period_mean(
    df: DataFrame,
    col: str,
    by: list[str],
    period: str,
    donors: list[int],
    recipients: list[int],
    digits: int | None = 0,
    fallback: float | None = None,
) -> DataFrame:
    """Fill gaps in recipient periods with the group's mean over donor periods.

    The mean is rounded half to even to ``digits`` (None keeps it whole).
    Without donor values the gap stays, or takes ``fallback`` when given.
    """
    mean = F.avg(F.when(F.col(period).isin(donors), F.col(col))).over(Window.partitionBy(*by))
    fill = F.when(_known(by), mean if digits is None else F.bround(mean, digits))
    if fallback is not None:
        fill = F.coalesce(fill, F.lit(float(fallback)))
    return df.withColumn("_fill", fill).select(
        *[F.when(F.col(c).isNull() & F.col(period).isin(recipients), F.col("_fill")).otherwise(F.col(c)).alias(c) if c == col else F.col(c) for c in df.columns]
    )


def impute_hot_deck(
    df: DataFrame,
    cols: list[str],
    by: list[str],
    key: str,
    seed: int = 123,
    period: str | None = None,
    donor_periods: dict[str, list[int]] | None = None,
    recipient_periods: dict[str, list[int]] | None = None,
    largest: int | None = None,
) -> DataFrame:
    """Fill each gap with a random observed value of the same group and column.

    Donors of a (group, column) are numbered 0..n-1 in key order, and a
    recipient takes number ``keyed_draw(seed, column, key) % n``; the draw depends
    only on seed, column and key.  ``donor_periods`` / ``recipient_periods``
    restrict, per column, which periods give and which receive.

    A group's donors are gathered beside its rows by one window.  That takes
    the square of the group's size, so tables with a group of over
    ROWS_TOGETHER rows find their donors by joins instead.  Groups are counted
    for that, unless ``largest`` says how many rows they have at most.
    """
    donor_periods = donor_periods or {}
    recipient_periods = recipient_periods or {}
    gives, needs = {}, {}
    for c in cols:
        gives[c], needs[c] = F.col(c).isNotNull(), F.col(c).isNull()
        if c in donor_periods:
            gives[c] = gives[c] & F.col(period).isin(donor_periods[c])
        if c in recipient_periods:
            needs[c] = needs[c] & F.col(period).isin(recipient_periods[c])
    if largest is None:
        largest = largest_group(df, by)
    if largest > ROWS_TOGETHER:
        return _hot_deck_by_joins(df, cols, by, key, seed, gives, needs)
    group = Window.partitionBy(*by).orderBy(key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gathered = df.select("*", *[F.collect_list(F.when(gives[c], F.col(c).cast("double"))).over(group).alias(f"_donors_{c}") for c in cols])

    def drawn(c: str) -> Column:
        found = F.size(f"_donors_{c}")
        can = needs[c] & (found > 0) & F.col(key).isNotNull() & _known(by)
        return F.when(can, F.get(F.col(f"_donors_{c}"), F.pmod(keyed_draw(seed, F.lit(c), F.col(key)), found).cast("int"))).otherwise(F.col(c))

    return gathered.select(*[drawn(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def _hot_deck_by_joins(df: DataFrame, cols: list[str], by: list[str], key: str, seed: int, gives: dict[str, Column], needs: dict[str, Column]) -> DataFrame:
    """Donors and recipients as (key, group, column) rows that meet in an equi-join on the donor's number, however large the groups."""
    entries = [F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v"), gives[c].alias("_donor"), needs[c].alias("_need")) for c in cols]
    stacked = (
        df.select(key, *by, F.explode(F.array(*entries)).alias("_e"))
        .select(key, *by, "_e._col", "_e._v", "_e._donor", "_e._need")
        .filter(F.col("_donor") | F.col("_need"))
    )
    grp = [*by, "_col"]
    donors = stacked.filter("_donor").select(key, *grp, "_v")
    recipients = stacked.filter("_need").select(key, *grp)
    numbered = add_positions(donors, grp, [key], name="_no", few_groups=False)
    counts = numbered.groupBy(*grp).agg(F.max("_no").alias("_n"))
    picks = recipients.join(counts, grp).withColumn("_no", F.pmod(keyed_draw(seed, F.col("_col"), F.col(key)), F.col("_n")) + 1)
    drawn = picks.join(numbered.select(*grp, "_no", F.col("_v").alias("_fill")), [*grp, "_no"]).select(
        F.col(key).alias("_key"), "_col", "_fill"
    )
    wide = drawn.groupBy("_key").agg(*[F.max(F.when(F.col("_col") == c, F.col("_fill"))).alias(f"_fill_{c}") for c in cols])
    out = df.join(wide, df[key] == wide["_key"], "left")
    return out.select(*[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in cols else df[c] for c in df.columns])


def _with_line(df: DataFrame, col: str, period: str, by: list[str], *more: Column) -> DataFrame:
    """Add ``_line``, the group's least-squares line at each row's period, and ``_spans``, whether its values lie in two periods or more."""
    group, year, seen = Window.partitionBy(*by), F.col(period).cast("double"), F.when(F.col(col).isNotNull(), F.col(period))
    fits = df.select(
        "*",
        F.regr_slope(F.col(col), year).over(group).alias("_b"),
        F.regr_intercept(F.col(col), year).over(group).alias("_a"),
        (F.min(seen).over(group) < F.max(seen).over(group)).alias("_spans"),
        *more,
    )
    return fits.withColumn("_line", F.when(F.col("_spans") & _known(by), F.col("_a") + F.col("_b") * F.col(period)))


def impute_trend(df: DataFrame, col: str, period: str, by: list[str]) -> DataFrame:
    """Fill from each group's least-squares line on period, extrapolating freely; needs two periods."""
    out = _with_line(df, col, period, by)
    return out.select(*[F.coalesce(F.col(c), F.col("_line")).alias(c) if c == col else F.col(c) for c in df.columns])


def impute_trend_fit_periods(df: DataFrame, col: str, period: str, fit_periods: list[int]) -> DataFrame:
    """One line fitted on ``fit_periods`` only fills gaps in every period."""
    obs = df.filter(F.col(period).isin(fit_periods) & F.col(col).isNotNull())
    fit = obs.agg(
        F.regr_slope(F.col(col), F.col(period).cast("double")).alias("_b"),
        F.regr_intercept(F.col(col), F.col(period).cast("double")).alias("_a"),
        F.count_distinct(period).alias("_k"),
    )
    trend = F.when(F.col("_k") >= 2, F.col("_a") + F.col("_b") * F.col(period))
    out = df.crossJoin(F.broadcast(fit))
    return out.select(*[F.coalesce(F.col(c), trend).alias(c) if c == col else F.col(c) for c in df.columns])


def impute_trend_or_median(df: DataFrame, col: str, period: str, by: list[str]) -> DataFrame:
    """Group line when values span two or more periods; the group median when they span one."""
    out = _with_line(df, col, period, by, F.median(col).over(Window.partitionBy(*by)).alias("_median"))
    fill = F.coalesce("_line", F.when(~F.col("_spans") & _known(by), F.col("_median")))
    return out.select(*[F.coalesce(F.col(c), fill).alias(c) if c == col else F.col(c) for c in df.columns])


def impute_neighbor_mean(df: DataFrame, col: str, entity: str, period: str, neighbors: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Fill target entities' gaps with the mean of their neighbours' values in the same period.

    ``neighbors`` holds (target, neighbor) pairs.  Neighbours without a value
    are skipped; with none the gap stays.
    """
    vals = (donors or df).filter(F.col(col).isNotNull()).select(F.col(entity).alias("neighbor"), F.col(period).alias("_p"), F.col(col).alias("_v"))
    means = (
        neighbors.select("target", "neighbor")
        .join(vals, "neighbor")
        .groupBy(F.col("target").alias(entity), F.col("_p").alias(period))
        .agg(F.avg("_v").alias("_fill"))
    )
    out = df.join(means, [entity, period], "left")
    return out.select(*[F.coalesce(F.col(c), F.col("_fill")).alias(c) if c == col else F.col(c) for c in df.columns])


def impute_neighbor_mode(df: DataFrame, col: str, entity: str, period: str, neighbors: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Fill target entities' gaps with their neighbours' most frequent value in the same period.

    ``neighbors`` holds (target, neighbor, rank); a tie goes to the value held
    by the nearest neighbour among the tied values.
    """
    vals = (donors or df).filter(F.col(col).isNotNull()).select(F.col(entity).alias("neighbor"), F.col(period).alias("_p"), F.col(col).alias("_v"))
    counted = (
        neighbors.select("target", "neighbor", "rank")
        .join(vals, "neighbor")
        .groupBy(F.col("target").alias(entity), F.col("_p").alias(period), "_v")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("rank").alias("_near"))
    )
    best = counted.groupBy(entity, period).agg(
        F.min_by("_v", F.struct((-F.col("_n")).alias("n"), F.col("_near").alias("near"))).alias("_fill")
    )
    out = df.join(best, [entity, period], "left")
    return out.select(*[F.coalesce(F.col(c), F.col("_fill")).alias(c) if c == col else F.col(c) for c in df.columns])


def impute_group_mode(df: DataFrame, col: str, by: list[str], first_order: list[str], donors: DataFrame | None = None) -> DataFrame:
    """Fill with the group's own most frequent value (ties to the first seen)."""
    modes = group_mode(donors or df, by, col, first_order).select(*by, F.col("mode").alias("_fill"))
    out = df.join(modes, by, "left")
    return out.select(*[F.coalesce(F.col(c), F.col("_fill")).alias(c) if c == col else F.col(c) for c in df.columns])
