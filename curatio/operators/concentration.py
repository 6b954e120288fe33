"""Concentration and diversity of exposure: ranks, top-k shares, CRk, Gini and Shannon.

Inputs are long exposure tables ``(dimension, spotify_playlist_id, playlist_name,
category, track_count)``; every statistic is computed for all dimensions in one
plan, grouped by ``dimension``.  Top-k selections use ``row_number`` rank filters,
which Spark evaluates with a per-partition group limit before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.functions.stats import NEAR_ZERO, every_dimension, safe_ratio
from curatio.operators.model import assign_surrogate_keys

DIM = "dimension"
PL = "spotify_playlist_id"


def _category_totals(long: DataFrame) -> DataFrame:
    return (
        long.filter(F.col("category").isNotNull())
        .groupBy(DIM, "category")
        .agg(F.sum("track_count").alias("track_count"))
    )


def _by_count_desc(*partition: str) -> Window:
    return Window.partitionBy(*partition).orderBy(F.desc("track_count"), F.asc_nulls_last("category"))


def rank_within_playlist(long: DataFrame) -> DataFrame:
    """Categories of each (dimension, playlist) ranked 1.. by track_count desc, category asc, null last.

    Rows are numbered over the whole table by range partitions, and ranks count from the
    playlist's smallest number, so no task sorts a whole playlist.
    """
    # the count is negated and nulls are marked, so that plain ascending order is the rank's order
    keyed = long.select(DIM, PL, "category", "track_count", (-F.col("track_count")).alias("_less"), F.col("category").isNull().alias("_null"))
    numbered = assign_surrogate_keys(keyed, [DIM, PL, "_less", "_null", "category"], "_place")
    firsts = numbered.groupBy(F.col(DIM).alias("_dim"), F.col(PL).alias("_pl")).agg(F.min("_place").alias("_first"))
    same = F.col(DIM).eqNullSafe(F.col("_dim")) & F.col(PL).eqNullSafe(F.col("_pl"))
    rank = (F.col("_place") - F.col("_first") + 1).cast("int").alias("rank")
    return numbered.join(firsts, same).select(DIM, PL, "category", "track_count", rank)


def top_k_share(long: DataFrame, k: int = 10, playlist_name: str | None = None) -> DataFrame:
    """The k most exposed non-null categories per dimension, each as a share of those k."""
    rows = long if playlist_name is None else long.filter(F.col("playlist_name") == playlist_name)
    ranked = _category_totals(rows).withColumn("rank", F.row_number().over(_by_count_desc(DIM))).filter(F.col("rank") <= k)
    share = F.col("track_count") / F.sum("track_count").over(Window.partitionBy(DIM))
    return ranked.select(DIM, "rank", "category", "track_count", share.cast("double").alias("share"))


def top_k_share_by_playlist(long: DataFrame, k: int = 10) -> DataFrame:
    """For every user playlist name at once: its k most exposed non-null categories, each as a share of those k.

    The per-name selection of the bias page evaluated for all names in one plan;
    playlists sharing a name are pooled, as when one name is selected.
    """
    rows = long.filter(F.col("category").isNotNull() & F.col("playlist_name").isNotNull())
    totals = rows.groupBy(DIM, "playlist_name", "category").agg(F.sum("track_count").alias("track_count"))
    ranked = totals.withColumn("rank", F.row_number().over(_by_count_desc(DIM, "playlist_name"))).filter(F.col("rank") <= k)
    share = F.col("track_count") / F.sum("track_count").over(Window.partitionBy(DIM, "playlist_name"))
    return ranked.select(DIM, "playlist_name", "rank", "category", F.col("track_count").cast("long").alias("track_count"), share.cast("double").alias("share"))


def _top_k_total(df: DataFrame, k: int, *group: str) -> DataFrame:
    """Per group, the sum of its k largest track_count values.

    The ``row_number <= k`` filter lets Spark keep only k rows per group in every
    task before the shuffle, so no task ever sorts a whole group.
    """
    ranked = df.withColumn("_rank", F.row_number().over(_by_count_desc(*group))).filter(F.col("_rank") <= k)
    return ranked.groupBy(*group).agg(F.sum("track_count").cast("long").alias("top_total"))


def concentration_ratio(long: DataFrame, k: int = 10, dimensions: Sequence[str] | None = None) -> DataFrame:
    """Expected CRk per dimension: the k largest category totals over the grand total (0 if that is 0)."""
    totals = _category_totals(long)
    agg = totals.groupBy(DIM).agg(F.sum("track_count").cast("long").alias("total")).join(_top_k_total(totals, k, DIM), DIM, "left")
    out = agg.select(
        DIM, F.lit(k).cast("int").alias("k"), F.coalesce("top_total", F.lit(0)).cast("long").alias("top_total"), "total",
        F.coalesce(safe_ratio(F.col("top_total"), F.col("total")), F.lit(0.0)).alias("cr"),
    )
    return every_dimension(out, dimensions, {"k": k, "top_total": 0, "total": 0, "cr": 0.0})


def concentration_by_playlist(long: DataFrame, k: int = 10, expected: DataFrame | None = None) -> DataFrame:
    """Per (dimension, playlist): observed CRk over all its rows (null category included) vs the expected CRk."""
    expected = expected if expected is not None else concentration_ratio(long, k)
    per = long.groupBy(DIM, PL).agg(
        F.first("playlist_name").alias("playlist_name"),
        F.sum("track_count").cast("long").alias("total"),
    ).join(_top_k_total(long, k, DIM, PL), [DIM, PL], "left")
    # one row per dimension: a bounded broadcast
    exp = F.broadcast(expected.select(DIM, F.col("cr").alias("expected")))
    observed = safe_ratio(F.col("top_total"), F.col("total"))
    # a dimension whose categories are all null has no expected value; its share is 0
    return per.join(exp, DIM, "left").withColumn("expected", F.coalesce("expected", F.lit(0.0))).select(
        DIM, PL, "playlist_name", "total", "top_total",
        observed.alias("observed"), "expected",
        (observed - F.col("expected")).alias("delta"),
        safe_ratio(observed, F.col("expected")).alias("ratio"),
    )


def concentration_summary(by_playlist: DataFrame) -> DataFrame:
    """Unweighted means of observed, delta and ratio over playlists, per dimension, with the expected value."""
    return by_playlist.groupBy(DIM).agg(
        F.count(F.lit(1)).alias("playlists"),
        F.first("expected").alias("expected"),
        F.avg("observed").alias("mean_observed"),
        F.avg("delta").alias("mean_delta"),
        F.avg("ratio").alias("mean_ratio"),
    )


def gini(values: DataFrame, group: list[str], value: str = "x") -> DataFrame:
    """Gini coefficient of the values of each group: sum((2i - m - 1) x_i) / (m sum x), x ascending.

    Computed over the histogram of distinct values (value x with frequency f and
    running frequency F contributes x f (2F - f - m)), so the ordered window spans
    distinct values only.  0 for a sum at most 1e-8.  Output: group, values (m), gini.
    """
    hist = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_freq"))
    run = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_freq").over(run))
    agg = hist.groupBy(*group).agg(
        F.sum("_freq").alias("_m"),
        F.sum(F.col(value).cast("double") * F.col("_freq")).alias("_s"),
        F.sum(F.col(value).cast("double") * F.col("_freq") * (2 * F.col("_cum") - F.col("_freq"))).alias("_w"),
    )
    g = F.when(F.col("_s") <= NEAR_ZERO, F.lit(0.0)).otherwise(
        (F.col("_w") - F.col("_m") * F.col("_s")) / (F.col("_m") * F.col("_s"))
    )
    return agg.select(*group, F.col("_m").cast("long").alias("values"), g.alias("gini"))


def gini_overall(long: DataFrame, dimensions: Sequence[str] | None = None) -> DataFrame:
    """Gini of the non-null category totals per dimension: (dimension, categories, gini)."""
    totals = _category_totals(long).filter(F.col("track_count") >= 0).select(DIM, F.col("track_count").alias("x"))
    return every_dimension(gini(totals, [DIM]).withColumnRenamed("values", "categories"), dimensions, {"categories": 0, "gini": 0.0})


def gini_by_playlist(long: DataFrame) -> DataFrame:
    """Gini of the track_count values per (dimension, playlist_name), shared names pooled, null names left out."""
    vals = long.filter(F.col("playlist_name").isNotNull() & (F.col("track_count") >= 0)).select(
        DIM, "playlist_name", F.col("track_count").alias("x")
    )
    return gini(vals, [DIM, "playlist_name"])


def shannon_diversity(long: DataFrame) -> DataFrame:
    """H = -sum p ln p per (dimension, playlist) over rows with track_count > 0 (null category included).

    One aggregate: H = ln S - sum(n ln n) / S with S = sum n.
    """
    pos = long.filter(F.col("track_count") > 0)
    agg = pos.groupBy(DIM, PL).agg(
        F.first("playlist_name").alias("playlist_name"),
        F.count(F.lit(1)).alias("categories"),
        F.sum("track_count").cast("double").alias("_s"),
        F.sum(F.col("track_count") * F.log(F.col("track_count").cast("double"))).alias("_nlogn"),
    )
    h = F.greatest(F.lit(0.0), F.log(F.col("_s")) - F.col("_nlogn") / F.col("_s"))
    return agg.select(DIM, PL, "playlist_name", "categories", F.when(F.col("categories") > 1, h).otherwise(F.lit(0.0)).alias("h"))


def most_diverse_playlist(diversity: DataFrame) -> DataFrame:
    """The playlist with the largest h (rounded to 9 decimals) per dimension; ties by playlist id."""
    w = Window.partitionBy(DIM).orderBy(F.desc(F.round("h", 9)), F.asc(PL))
    return diversity.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(DIM, PL, "playlist_name", "h")


def playlist_names(long: DataFrame) -> DataFrame:
    return long.filter(F.col("playlist_name").isNotNull()).select(DIM, "playlist_name").distinct()


def _pct(c: Column) -> Column:
    return F.bround(c * F.lit(100.0), 2)


def bias_metric_report(by_playlist: DataFrame) -> DataFrame:
    """Per-playlist concentration in percent, rounded half to even to 2 decimals for display."""
    return by_playlist.select(
        DIM, PL, "playlist_name", "total", "top_total",
        _pct(F.col("observed")).alias("observed_pct"),
        _pct(F.col("expected")).alias("expected_pct"),
        _pct(F.col("delta")).alias("delta_pct"),
        F.bround("ratio", 2).alias("ratio"),
    )
