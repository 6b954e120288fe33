"""What single playlists and their audiences do to the exposure figures.

Leaving a playlist out changes only the totals of its own categories, so every playlist's figures follow from
those changes and from tables over all categories; no playlist's rest is ever counted again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.functions.stats import safe_ratio
from curatio.operators.model import assign_surrogate_keys

DIM, PL = "dimension", "spotify_playlist_id"
#: Blocks of values for each doubling, see :func:`running_totals`.
BLOCKS = 64


def _stated(long: DataFrame) -> DataFrame:
    """(dimension, playlist, category, n): exposure with a known category, as it is listed.

    Rows are summed to cells only after a join by a part of their key, which has brought them together already.
    """
    return long.filter(F.col("category").isNotNull()).select(DIM, PL, "category", F.col("track_count").alias("n"))


def _numbered(stated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``stated`` with a number in place of each playlist id, which later steps move many times; and (number, id)."""
    ids = stated.select(F.col(PL).alias("id")).distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    return stated.join(ids, F.col(PL).eqNullSafe(F.col("id"))).select(DIM, F.col("number").alias(PL), "category", "n"), ids


def running_totals(df: DataFrame, group: Sequence[str], by: str, sums: Sequence[str]) -> DataFrame:
    """``df`` with each column of ``sums`` added up over the rows of the group up to this value of ``by`` (unique, not negative).

    Values are cut into blocks, each summed by itself and moved up by the total of the blocks before, so no task gets a whole group.
    """
    blocked = df.withColumn("_block", F.floor(F.log2(F.col(by) + 1) * BLOCKS))
    before = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy(*group, "_block").agg(*(F.sum(s).alias(f"_{s}") for s in sums))
    blocks = blocks.select(*group, "_block", *(F.coalesce(F.sum(f"_{s}").over(before), F.lit(0)).alias(f"_{s}") for s in sums))
    inside = Window.partitionBy(*group, "_block").orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = [c for c in df.columns if c not in sums]
    return blocked.join(blocks, [*group, "_block"]).select(*kept, *((F.sum(s).over(inside) + F.col(f"_{s}")).alias(s) for s in sums))


def _top_without(changed: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """(dimension, playlist, top): the k largest category totals without the playlist.

    They are among its own categories' new totals and the k largest totals of categories it lacks.  With categories
    ranked from 0 by total, the j-th rank that the playlist lacks is j plus the number of its categories that have at
    most j lacking ranks before them.
    """
    order = [DIM, "_down", "category"]
    placed = assign_surrogate_keys(totals.withColumn("_down", -F.col("total")), order, "place")
    # one row per dimension: a bounded broadcast
    starts = F.broadcast(placed.groupBy(DIM).agg(F.min("place").alias("start")))
    ranked = placed.join(starts, DIM).select(DIM, "category", "total", (F.col("place") - F.col("start")).alias("rank"))
    own = changed.select(DIM, PL, "category").join(ranked, [DIM, "category"]).select(DIM, PL, "rank", F.lit(1).alias("index"))
    lacking = F.col("rank") - F.col("index") + 1
    skipped = running_totals(own, [DIM, PL], "rank", ["index"]).groupBy(DIM, PL).agg(
        F.array(*(F.count_if(lacking <= j) + j for j in range(k))).alias("ranks")
    )
    others = skipped.select(DIM, PL, F.explode("ranks").alias("rank")).join(ranked, [DIM, "rank"]).select(DIM, PL, F.col("total").alias("x"))
    largest = Window.partitionBy(DIM, PL).orderBy(F.desc("x"))
    best = others.unionByName(changed.select(DIM, PL, F.col("rest").alias("x"))).withColumn("r", F.row_number().over(largest))
    return best.filter(F.col("r") <= k).groupBy(DIM, PL).agg(F.sum("x").alias("top"))


def _differences_without(changed: DataFrame, totals: DataFrame) -> DataFrame:
    """(dimension, playlist, gone, differences): categories that vanish, and the change of the sum of |x - y| over all pairs of totals.

    A playlist's removal takes its categories' old totals out of the distribution and puts the new ones in.
    The sum changes by the distance of those values to all totals, and by their distances to each other.
    """
    sizes = F.broadcast(totals.groupBy(DIM).agg(F.count("*").alias("m"), F.sum("total").alias("s")))
    moves = changed.select(
        DIM, PL, F.explode(F.array(F.struct(F.col("total").alias("x"), F.lit(-1).alias("w")), F.struct(F.col("rest").alias("x"), F.lit(1).alias("w")))).alias("e")
    ).select(DIM, PL, "e.x", "e.w")
    moves = moves.filter("x > 0").groupBy(DIM, PL, "x").agg(F.sum("w").alias("w"))

    held = totals.groupBy(DIM, F.col("total").alias("x")).agg(F.count("*").alias("up_to"))
    points = moves.select(DIM, "x").distinct().join(held, [DIM, "x"], "full_outer").fillna(0, ["up_to"])
    points = running_totals(points.withColumn("sum_to", F.col("x") * F.col("up_to")), [DIM], "x", ["up_to", "sum_to"])
    x, w = F.col("x").cast("double"), F.col("w")
    distance = x * (2 * F.col("up_to") - F.col("m")) + F.col("s") - 2 * F.col("sum_to")
    to_all = points.join(sizes, DIM).select(DIM, "x", distance.alias("to_all"))

    among = moves.select("*", w.alias("w_to"), (F.col("x") * w).alias("wx_to"))
    among = running_totals(among, [DIM, PL], "x", ["w_to", "wx_to"])
    return among.join(to_all, [DIM, "x"]).groupBy(DIM, PL).agg(
        (-F.sum("w")).alias("gone"), F.sum(w * (F.col("to_all") + x * F.col("w_to") - F.col("wx_to"))).alias("differences")
    )


def playlist_influence(long: DataFrame, k: int = 10) -> DataFrame:
    """Concentration ratio and Gini coefficient of all exposure with each playlist left out in turn; 0 when nothing else is left."""
    stated, ids = _numbered(_stated(long))
    totals = _stated(long).groupBy(DIM, "category").agg(F.sum("n").alias("total")).checkpoint()
    cells = stated.join(totals, [DIM, "category"]).groupBy(DIM, "category", PL).agg(F.first("total").alias("total"), F.sum("n").alias("n"))
    changed = cells.select(DIM, PL, "category", "total", "n", (F.col("total") - F.col("n")).alias("rest")).checkpoint()
    up = running_totals(
        totals.groupBy(DIM, F.col("total").alias("x")).agg(F.count("*").alias("f")).select("*", F.col("f").alias("f_to"), (F.col("x") * F.col("f")).alias("fx_to")),
        [DIM], "x", ["f_to", "fx_to"],
    )
    whole = up.groupBy(DIM).agg(
        F.sum("f").alias("m"), F.sum(F.col("x") * F.col("f")).alias("s"),
        F.sum(F.col("f") * (F.col("x").cast("double") * F.col("f_to") - F.col("fx_to"))).alias("d"),
    )
    left = changed.groupBy(DIM, PL).agg(F.sum("n").alias("n")).join(F.broadcast(whole), DIM)
    rest = F.col("s") - F.col("n")
    gini = safe_ratio(F.col("d") + F.col("differences"), (F.col("m") - F.col("gone")) * rest.cast("double"))
    return (
        left.join(_top_without(changed, totals, k), [DIM, PL])
        .join(_differences_without(changed, totals), [DIM, PL], "left")
        .join(ids, F.col(PL) == F.col("number"))
        .select(DIM, F.col("id").alias(PL), F.coalesce(safe_ratio(F.col("top"), rest), F.lit(0.0)).alias("cr_without"), F.coalesce(gini, F.lit(0.0)).alias("gini_without"))
    )


def audience_exposure(long: DataFrame, playlists: DataFrame) -> DataFrame:
    """Each category's share of exposure, and of the followers reached: a playlist's followers are split over its categories by exposure."""
    stated = _stated(long)
    followers = playlists.select(PL, F.coalesce("number_of_followers", F.lit(0)).alias("followers"))
    reach = stated.groupBy(DIM, PL).agg(F.sum("n").alias("size")).join(followers, PL).select(DIM, PL, (F.col("followers") / F.col("size")).alias("each"))
    cells = stated.join(reach, [DIM, PL]).groupBy(DIM, PL, "category").agg(F.sum("n").alias("n"), F.first("each").alias("each"))
    shared = cells.groupBy(DIM, "category").agg(
        F.count("*").alias("playlists"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("each")).alias("reached")
    )
    # one row per dimension: a bounded broadcast
    whole = F.broadcast(shared.groupBy(DIM).agg(F.sum("n").alias("all_n"), F.sum("reached").alias("all_reached")))
    return shared.join(whole, DIM).select(
        DIM, "category", "playlists",
        safe_ratio(F.col("n"), F.col("all_n")).alias("exposure_share"), safe_ratio(F.col("reached"), F.col("all_reached")).alias("audience_share"),
    )
