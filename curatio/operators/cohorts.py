"""Comparison of the two cohorts (user-curated vs algorithmic playlists).

Inputs are cohort exposure tables ``(playlist_type, dimension, spotify_playlist_id,
playlist_name, category, track_count)``.  The cohort axis has two values, so it is
pivoted into columns with conditional sums instead of being partitioned by.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.functions.stats import every_dimension, safe_ratio
from curatio.functions.vocab import AFRICAN, ALGORITHMIC, USER
from curatio.operators.contingency import (
    DIM,
    INSUFFICIENT,
    OK,
    Margins,
    chi2_statistics,
    decision,
    per_dimension,
    prune_columns,
)
from curatio.operators.model import Model
from curatio.operators.views import classify_playlists, flag_region

INDEPENDENCE_MIN_TOTALS = {"nationality": 5, "genre": 5, "artist": 10}
CONTRIBUTION_MIN_TOTALS = {"artist": 10}


def cohort_cells(cohort_long: DataFrame) -> DataFrame:
    """(dimension, playlist_type, category, n) summed over playlists, non-null categories."""
    return (
        cohort_long.filter(F.col("category").isNotNull())
        .groupBy(DIM, "playlist_type", "category")
        .agg(F.sum("track_count").alias("n"))
        .filter(F.col("n") > 0)
    )


def chi2_independence(cohort_long: DataFrame, min_totals: Mapping[str, int] = INDEPENDENCE_MIN_TOTALS, dimensions: Sequence[str] | None = None) -> DataFrame:
    """Cohort x category chi-square test of independence with Cramer's V, per dimension."""
    cells = prune_columns(cohort_cells(cohort_long), "category", min_totals)
    st = chi2_statistics(cells, "playlist_type")
    v = F.sqrt(F.col("chi2") / (F.col("grand_total") * (F.least(F.col("n_rows"), F.col("n_cols")) - 1)))
    out = st.select(
        DIM, "chi2", "dof", "p_value",
        F.col("n_cols").cast("long").alias("n_categories"),
        F.when(F.col("_ok"), v).alias("cramers_v"),
        decision(F.col("p_value"), "Reject independence").alias("decision"),
        "status",
    )
    return every_dimension(out, dimensions, {"n_categories": 0, "status": INSUFFICIENT})


def chi2_contributions(cohort_long: DataFrame, min_totals: Mapping[str, int] = CONTRIBUTION_MIN_TOTALS, top_n: int = 20) -> DataFrame:
    """Categories with the largest uncorrected chi-square contribution sum_r (O-E)^2/E, zero cells included.

    Only dimensions named in ``min_totals`` are used (artists by default).
    """
    cells = cohort_cells(cohort_long).filter(F.col(DIM).isin(list(min_totals)))
    m = Margins(prune_columns(cells, "category", min_totals), "playlist_type", "category")
    ok = F.broadcast(m.sizes.filter((F.col("n_rows") >= 2) & (F.col("n_cols") >= 2)).select(DIM))
    contrib = (
        m.expected_cells().join(ok, DIM, "left_semi")
        .groupBy(DIM, "category")
        .agg((F.sum(F.pow("n", 2) / F.col("expected_n")) - F.first("col_total")).alias("contribution"))
    )
    w = Window.partitionBy(DIM).orderBy(F.desc(F.round("contribution", 9)), F.asc("category"))
    return contrib.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n).select(
        DIM, "rank", "category", "contribution"
    )


def js_divergence(
    cohort_long: DataFrame,
    min_totals: Mapping[str, int] = INDEPENDENCE_MIN_TOTALS,
    first: str = USER,
    second: str = ALGORITHMIC,
    dimensions: Sequence[str] | None = None,
) -> DataFrame:
    """Jensen-Shannon divergence (base 2, not its square root) between the two cohorts, per dimension."""
    cells = cohort_cells(cohort_long)
    per_cat = cells.groupBy(DIM, "category").agg(
        F.sum(F.when(F.col("playlist_type") == first, F.col("n")).otherwise(F.lit(0))).cast("double").alias("_u"),
        F.sum(F.when(F.col("playlist_type") == second, F.col("n")).otherwise(F.lit(0))).cast("double").alias("_a"),
    )
    kept = per_cat.filter((F.col("_u") + F.col("_a")) >= per_dimension(min_totals))
    totals = kept.groupBy(DIM).agg(F.sum("_u").alias("_user_total"), F.sum("_a").alias("_algo_total"), F.count(F.lit(1)).alias("n_categories"))
    # one row per dimension: a bounded broadcast
    p = kept.join(F.broadcast(totals), DIM).select(
        DIM,
        F.coalesce(F.try_divide("_u", "_user_total"), F.lit(0.0)).alias("_p"),
        F.coalesce(F.try_divide("_a", "_algo_total"), F.lit(0.0)).alias("_q"),
    )
    mid = (F.col("_p") + F.col("_q")) / 2
    terms = F.when(F.col("_p") > 0, F.col("_p") * F.log2(F.col("_p") / mid)).otherwise(F.lit(0.0)) + F.when(
        F.col("_q") > 0, F.col("_q") * F.log2(F.col("_q") / mid)
    ).otherwise(F.lit(0.0))
    js = p.groupBy(DIM).agg((F.lit(0.5) * F.sum(terms)).alias("_js"))
    ok = (F.col("_user_total") > 0) & (F.col("_algo_total") > 0)
    out = totals.join(js, DIM, "left").select(
        DIM,
        F.when(ok, F.least(F.greatest(F.col("_js"), F.lit(0.0)), F.lit(1.0))).alias("js"),
        F.col("n_categories").cast("long").alias("n_categories"),
        F.when(ok, F.lit(OK)).otherwise(F.lit(INSUFFICIENT)).alias("status"),
    )
    return every_dimension(out, dimensions, {"n_categories": 0, "status": INSUFFICIENT})


def cohort_shares(cohort_long: DataFrame, top_n: int = 20) -> DataFrame:
    """Share of each top-n category in its cohort's total (computed before the selection)."""
    cells = cohort_cells(cohort_long)
    cohort_totals = cells.groupBy(DIM, "playlist_type").agg(F.sum("n").alias("_t"))
    combined = cells.groupBy(DIM, "category").agg(F.sum("n").alias("_both"))
    w = Window.partitionBy(DIM).orderBy(F.desc("_both"), F.asc("category"))
    top = combined.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top_n).select(DIM, "category")
    # one row per dimension and cohort: a bounded broadcast
    return (
        cells.join(top, [DIM, "category"], "left_semi")
        .join(F.broadcast(cohort_totals), [DIM, "playlist_type"])
        .select(DIM, "playlist_type", "category", F.col("n").cast("long").alias("n"), (F.col("n") / F.col("_t")).cast("double").alias("share"))
    )


def cohort_share_range(shares: DataFrame) -> DataFrame:
    return shares.groupBy(DIM, "category").agg(F.min("share").alias("min_share"), F.max("share").alias("max_share"))


def nationality_odds(model: Model) -> DataFrame:
    """How much more often user playlists than algorithmic ones pick tracks of each African nationality, as odds ratios.

    ``odds_ratio`` compares within release years and pools the years by Mantel and Haenszel, so a taste for newer music
    does not count; ``crude_odds_ratio`` ignores the years.  Years without a track of the nationality add nothing to
    either sum, so only the others are looked at.
    """
    cohort = classify_playlists(model.playlists).select("playlist_id", "playlist_type")
    entries = (
        model.playlist_tracks.select("playlist_id", "track_id").join(cohort, "playlist_id").groupBy("track_id")
        .agg(F.count_if(F.col("playlist_type") == USER).alias("u"), F.count_if(F.col("playlist_type") == ALGORITHMIC).alias("v"))
        .join(model.tracks.select("track_id", F.year("release_date").alias("year")), "track_id")
    )
    african = flag_region(model.nationalities).filter(F.col("is_african_nationality") == AFRICAN).select("nationality_id", "nationality")
    of_track = (
        model.artist_tracks.select("track_id", "artist_id")
        .join(model.artist_nationalities.select("artist_id", "nationality_id"), "artist_id")
        .join(african, "nationality_id").select("track_id", "nationality").distinct()
    )
    with_it = entries.join(of_track, "track_id").groupBy("nationality", "year").agg(F.sum("u").alias("a"), F.sum("v").alias("c"))
    years = entries.groupBy(F.col("year").alias("of_year")).agg(F.sum("u").alias("users"), F.sum("v").alias("platform"))
    tables = with_it.join(years, F.col("year").eqNullSafe(F.col("of_year")))
    a, c = F.col("a").cast("double"), F.col("c").cast("double")
    b, d, n = F.col("users") - a, F.col("platform") - c, F.col("users") + F.col("platform")
    pooled = tables.groupBy("nationality").agg(
        F.sum("a").alias("user_tracks"), F.sum("c").alias("algorithmic_tracks"), F.sum(a * d / n).alias("for_users"), F.sum(b * c / n).alias("against")
    )
    # one row: a bounded broadcast
    whole = F.broadcast(years.agg(F.sum("users").alias("users"), F.sum("platform").alias("platform")))
    favoured = F.col("user_tracks").cast("double") * (F.col("platform") - F.col("algorithmic_tracks"))
    other = F.col("algorithmic_tracks").cast("double") * (F.col("users") - F.col("user_tracks"))
    return pooled.join(whole).select(
        "nationality", "user_tracks", "algorithmic_tracks",
        safe_ratio(favoured, other).alias("crude_odds_ratio"), safe_ratio(F.col("for_users"), F.col("against")).alias("odds_ratio"),
    )
