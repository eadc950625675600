"""Column expressions shared by the operators; all stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelforge.functions.distributions import AS241_A, AS241_B, AS241_C, AS241_D, AS241_E, AS241_F


def _poly(coefs: list[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def inverse_normal(p: Column) -> Column:
    """Standard normal quantile of a probability column (Wichura's AS 241)."""
    q = p - F.lit(0.5)
    r_central = F.lit(0.180625) - q * q
    central = q * _poly(AS241_A, r_central) / _poly(AS241_B, r_central)
    tail_p = F.when(q < 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    near = _poly(AS241_C, r - F.lit(1.6)) / _poly(AS241_D, r - F.lit(1.6))
    far = _poly(AS241_E, r - F.lit(5.0)) / _poly(AS241_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, near).otherwise(far)
    signed_tail = F.when(q < 0, -tail).otherwise(tail)
    return F.when(F.abs(q) <= 0.425, central).otherwise(signed_tail)


def with_inverse_normal(df, p: Column, name: str):
    """Add column ``name``: the standard normal quantile of ``p``, in staged projections.

    The probability, its offset from one half and the tail variable are
    projected first, so each polynomial refers to plain columns and the
    generated code stays small however often the result is used.
    """
    staged = df.withColumn("_inv_p", p).withColumn("_inv_q", F.col("_inv_p") - F.lit(0.5))
    staged = staged.withColumn("_inv_rc", F.lit(0.180625) - F.col("_inv_q") * F.col("_inv_q")).withColumn(
        "_inv_rt", F.sqrt(-F.log(F.least(F.col("_inv_p"), F.lit(1.0) - F.col("_inv_p"))))
    )
    q, rc, rt = F.col("_inv_q"), F.col("_inv_rc"), F.col("_inv_rt")
    central = q * _poly(AS241_A, rc) / _poly(AS241_B, rc)
    near = _poly(AS241_C, rt - F.lit(1.6)) / _poly(AS241_D, rt - F.lit(1.6))
    far = _poly(AS241_E, rt - F.lit(5.0)) / _poly(AS241_F, rt - F.lit(5.0))
    tail = F.when(rt <= 5.0, near).otherwise(far)
    value = F.when(F.abs(q) <= 0.425, central).otherwise(F.when(q < 0, -tail).otherwise(tail))
    return staged.withColumn(name, value).drop("_inv_p", "_inv_q", "_inv_rc", "_inv_rt")


def keyed_draw(seed: int, *parts: Column) -> Column:
    """A repeatable pseudo-random non-negative long from a seed and key columns.

    The first 15 hex digits of an MD5 digest over the seed and the keys; the
    value depends only on those inputs, never on partitioning or run.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def round_half_even(c: Column, digits: int = 0) -> Column:
    return F.bround(c, digits)


def safe_div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)
