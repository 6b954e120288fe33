"""Statistical column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Decision threshold of every hypothesis test.
ALPHA = 0.05
# Sums at or below this are treated as zero (Gini of an all-zero vector is 0).
NEAR_ZERO = 1e-8


def chi2_upper_tail(chi2: Column, dof: Column) -> Column:
    """P(X >= chi2) for X ~ chi-square(dof): the regularised upper gamma Q(dof/2, chi2/2).

    Evaluated by Apache Commons Math, which ships with Spark, so no Python runs.
    Null when either input is null or dof is not positive.
    """
    q = F.try_reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof.cast("double") / F.lit(2.0)),
        (chi2.cast("double") / F.lit(2.0)),
    )
    return F.when((dof > 0) & chi2.isNotNull(), q.cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def every_dimension(figures: DataFrame, dimensions: Sequence[str] | None, absent: dict[str, object]) -> DataFrame:
    """``figures`` (one row per dimension) with a row for each of ``dimensions``; one without data gets the values of ``absent``, else nulls."""
    if dimensions is None:
        return figures
    names = figures.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, dimensions))).alias("dimension"))
    marked = names.join(figures.withColumn("_present", F.lit(True)), "dimension", "left")
    filled = [F.when(F.col("_present"), F.col(c)).otherwise(F.lit(absent.get(c)).cast(t)).alias(c) for c, t in figures.dtypes if c != "dimension"]
    return marked.select("dimension", *filled)
