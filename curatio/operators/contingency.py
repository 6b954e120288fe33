"""Chi-square tests on sparse contingency tables.

A table is stored as its non-zero cells ``(dimension, row, col, n)``.  Zero cells
still count in the statistics, so every quantity is written with stored cells
and margins only:

  chi2 = sum_stored O^2/E - N                      (E = R C / N)
  contribution of a column c = sum_stored O^2/E - C
  sum over rows of |residual| in column c
       = sum_stored (|O - E|/sqrt(E) - sqrt(E)) + sqrt(C/N) * sum_all_rows sqrt(R)
  smallest E = min(R) min(C) / N

The continuity correction (dof 1) needs the zero cells of the 2x2 table; only
those four cells are enumerated, never a larger grid.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.functions.stats import chi2_upper_tail, every_dimension

DIM = "dimension"
HETEROGENEITY_MIN_TOTALS = {"nationality": 5, "genre": 5, "artist": 20}
OK = "ok"
INSUFFICIENT = "insufficient_data"


def per_dimension(values: Mapping[str, object]) -> Column:
    """A column holding ``values[dimension]`` (null for other dimensions)."""
    expr = None
    for k, v in values.items():
        expr = (F.when(F.col(DIM) == k, F.lit(v)) if expr is None else expr.when(F.col(DIM) == k, F.lit(v)))
    return expr


def prune_columns(cells: DataFrame, col: str, min_totals: Mapping[str, int] | None, count: str = "n") -> DataFrame:
    """Keep cells of columns whose total of ``count`` (per dimension) is at least the dimension's threshold."""
    if not min_totals:
        return cells
    totals = cells.groupBy(DIM, col).agg(F.sum(count).alias("_c"))
    kept = totals.filter(F.col("_c") >= per_dimension(min_totals)).select(DIM, col)
    return cells.join(kept, [DIM, col], "left_semi")


def cells_of(long: DataFrame, row: str, col: str = "category") -> DataFrame:
    """Summed counts per (dimension, row, col), null rows and columns dropped, zero cells not stored."""
    return (
        long.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
        .groupBy(DIM, row, col)
        .agg(F.sum("track_count").alias("n"))
        .filter(F.col("n") > 0)
    )


class Margins:
    """Row totals R, column totals C and per-dimension sizes of a sparse table.

    With ``squares``, ``rows`` also carries t = sum over the row's stored cells of n^2 / C, so that
    sum_stored O^2/E = N * sum_rows t / R needs no per-cell join to the grand total.  Without, the
    totals need no join of the cells.
    """

    def __init__(self, cells: DataFrame, row: str, col: str, squares: bool = False):
        self.cells, self.row, self.col = cells, row, col
        self.cols = cells.groupBy(DIM, col).agg(F.sum("n").cast("double").alias("col_total"))
        t = [F.sum(F.col("n").cast("double") * F.col("n") / F.col("col_total")).alias("_t")] if squares else []
        counted = cells.join(self.cols, [DIM, col]) if squares else cells
        self.rows = counted.groupBy(DIM, row).agg(F.sum("n").cast("double").alias("row_total"), *t)
        row_stats = self.rows.groupBy(DIM).agg(
            F.sum("row_total").alias("grand_total"), F.count(F.lit(1)).alias("n_rows"), F.min("row_total").alias("_min_r"),
            F.sum(F.sqrt("row_total")).alias("_sum_sqrt_r"), *[F.sum(F.col("_t") / F.col("row_total")).alias("_q_per_n") for _ in t],
        )
        col_stats = self.cols.groupBy(DIM).agg(F.count(F.lit(1)).alias("n_cols"), F.min("col_total").alias("_min_c"))
        self.sizes = row_stats.join(col_stats, DIM)

    def expected_cells(self) -> DataFrame:
        """Stored cells with O, R, C, N and E."""
        return (
            self.cells.join(self.rows.select(DIM, self.row, "row_total"), [DIM, self.row])
            .join(self.cols, [DIM, self.col])
            .join(F.broadcast(self.sizes.select(DIM, "grand_total")), DIM)
            .withColumn("expected_n", F.col("row_total") * F.col("col_total") / F.col("grand_total"))
        )

    def yates_two_by_two(self) -> DataFrame:
        """(dimension, _yates): corrected chi2 over all four cells of each 2x2 dimension."""
        # one row per dimension: a bounded broadcast, so that no cells are shuffled by dimension alone
        small = F.broadcast(self.sizes.filter((F.col("n_rows") == 2) & (F.col("n_cols") == 2)).select(DIM, "grand_total"))
        r = self.rows.select(DIM, self.row, "row_total").join(small, DIM, "left_semi")
        c = self.cols.join(small, DIM, "left_semi")
        # at most 2 x 2 cells per dimension
        grid = r.join(c, DIM).join(small, DIM)
        grid = grid.join(self.cells, [DIM, self.row, self.col], "left").withColumn("O", F.coalesce("n", F.lit(0)))
        e = F.col("row_total") * F.col("col_total") / F.col("grand_total")
        term = F.pow(F.greatest(F.abs(F.col("O") - e) - F.lit(0.5), F.lit(0.0)), 2) / e
        return grid.groupBy(DIM).agg(F.sum(term).alias("_yates"))


def chi2_statistics(cells: DataFrame, row: str, col: str = "category") -> DataFrame:
    """Per dimension: chi2 (corrected when dof is 1), dof, p_value, min_expected, n_rows, n_cols, grand_total, status."""
    m = Margins(cells, row, col, squares=True)
    out = m.sizes.withColumn("_q", F.col("grand_total") * F.col("_q_per_n")).join(m.yates_two_by_two(), DIM, "left")
    ok = (F.col("n_rows") >= 2) & (F.col("n_cols") >= 2)
    dof = ((F.col("n_rows") - 1) * (F.col("n_cols") - 1)).cast("long")
    plain = F.greatest(F.col("_q") - F.col("grand_total"), F.lit(0.0))
    chi2 = F.when(dof == 1, F.col("_yates")).otherwise(plain)
    out = out.select(
        DIM, "n_rows", "n_cols", "grand_total", ok.alias("_ok"),
        F.when(ok, chi2).alias("chi2"),
        F.when(ok, dof).alias("dof"),
        F.when(ok, plain).alias("chi2_uncorrected"),
        F.when(ok, F.col("_min_r") * F.col("_min_c") / F.col("grand_total")).alias("min_expected"),
    )
    return out.withColumns(
        {
            "p_value": chi2_upper_tail(F.col("chi2"), F.col("dof")),
            "status": F.when(F.col("_ok"), F.lit(OK)).otherwise(F.lit(INSUFFICIENT)),
        }
    )


def decision(p: Column, reject: str, alpha: float = 0.05) -> Column:
    return F.when(p.isNotNull(), F.when(p < alpha, F.lit(reject)).otherwise(F.lit("Fail to reject")))


def contingency_table(long: DataFrame, min_totals: Mapping[str, int] = HETEROGENEITY_MIN_TOTALS) -> DataFrame:
    """Sparse playlist x category counts after pruning categories below the dimension's threshold."""
    counted = long.filter(F.col("spotify_playlist_id").isNotNull() & F.col("category").isNotNull())
    # rows that were pruned by category lie together by category, so that summing them to cells moves none again
    kept = prune_columns(counted.select(DIM, "spotify_playlist_id", "category", "track_count"), "category", min_totals, "track_count")
    return cells_of(kept, "spotify_playlist_id").select(DIM, "spotify_playlist_id", "category", "n")


def chi2_homogeneity(long: DataFrame, min_expected: float = 1.0, dimensions: Sequence[str] | None = None) -> DataFrame:
    """Playlist names x categories: do playlists (shared names summed) share one distribution?"""
    st = chi2_statistics(cells_of(long, "playlist_name"), "playlist_name")
    out = st.select(
        DIM, "chi2", "dof", "p_value", "min_expected",
        F.when(F.col("_ok"), F.col("min_expected") < min_expected).alias("warning"), "status",
    )
    return every_dimension(out, dimensions, {"status": INSUFFICIENT})


def chi2_heterogeneity(long: DataFrame, min_totals: Mapping[str, int] = HETEROGENEITY_MIN_TOTALS, dimensions: Sequence[str] | None = None) -> DataFrame:
    """Playlists x kept categories after pruning; rows left empty drop out before dof is computed."""
    st = chi2_statistics(contingency_table(long, min_totals), "spotify_playlist_id")
    out = st.select(
        DIM, "chi2", "dof", "p_value",
        F.col("n_cols").cast("long").alias("n_categories"),
        F.col("n_rows").cast("long").alias("n_playlists"),
        decision(F.col("p_value"), "Reject homogeneity").alias("decision"),
        "status",
    )
    return every_dimension(out, dimensions, {"n_categories": 0, "n_playlists": 0, "status": INSUFFICIENT})


def matrix_totals(cells: DataFrame, row: str, col: str = "category") -> DataFrame:
    """Row totals (margin 'playlist') and column totals (margin 'category') of a sparse table."""
    member = F.explode(F.array(F.struct(F.lit("playlist").alias("margin"), F.col(row).alias("member")), F.struct(F.lit("category").alias("margin"), F.col(col).alias("member"))))
    return cells.select(DIM, member.alias("_m"), "n").groupBy(DIM, "_m.margin", "_m.member").agg(F.sum("n").cast("long").alias("total"))


def stored_cell_residuals(cells: DataFrame, row: str, col: str = "category") -> DataFrame:
    """Pearson residual (O - E)/sqrt(E) of every stored cell.

    An absent cell's residual is -sqrt(R C / N); it is implied by the margins and
    not emitted, so the output stays as sparse as the input.
    """
    m = Margins(cells, row, col)
    sizes = F.broadcast(m.sizes.filter((F.col("n_rows") >= 2) & (F.col("n_cols") >= 2)).select(DIM))
    e = m.expected_cells().join(sizes, DIM, "left_semi")
    return e.select(
        DIM, row, col, F.col("n").cast("long").alias("observed"), F.col("expected_n").alias("expected"),
        ((F.col("n") - F.col("expected_n")) / F.sqrt("expected_n")).alias("residual"),
    )


def pearson_residuals(cells: DataFrame, row: str, col: str = "category", blocks: int = 64) -> DataFrame:
    """Pearson residual (O - E)/sqrt(E) of every row x column cell, zero cells included.

    The output is dense by definition (rows x kept columns per dimension).  It is
    built without a single-group cross join: each column is hashed into one of
    ``blocks`` blocks, every row is copied once per block, and rows meet the columns
    of a block in an equi-join on (dimension, block), so the pairs are produced by
    ``blocks`` tasks per dimension instead of one.  Stored counts are then attached
    with an equi-join on the cell key; absent cells get O = 0.
    """
    m = Margins(cells, row, col)
    ok = m.sizes.filter((F.col("n_rows") >= 2) & (F.col("n_cols") >= 2)).select(DIM, "grand_total")
    cols = m.cols.join(ok, DIM).withColumn("_blk", F.pmod(F.xxhash64(col), F.lit(blocks)))
    rows = (
        m.rows.select(DIM, row, "row_total").join(ok.select(DIM), DIM, "left_semi")
        .withColumn("_blk", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    )
    grid = rows.join(cols, [DIM, "_blk"]).drop("_blk")
    grid = grid.join(cells.select(DIM, row, col, "n"), [DIM, row, col], "left")
    e = F.col("row_total") * F.col("col_total") / F.col("grand_total")
    o = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return grid.select(
        DIM, row, col, o.alias("observed"), e.alias("expected"), ((o - e) / F.sqrt(e)).alias("residual"),
    )


def residual_drivers(long: DataFrame, min_totals: Mapping[str, int] = HETEROGENEITY_MIN_TOTALS, top_n: int = 15) -> DataFrame:
    """Categories with the largest sum of |Pearson residual| over all playlists, zero cells included."""
    row, col = "spotify_playlist_id", "category"
    m = Margins(contingency_table(long, min_totals), row, col)
    ok = F.broadcast(m.sizes.filter((F.col("n_rows") >= 2) & (F.col("n_cols") >= 2)).select(DIM, "grand_total", "_sum_sqrt_r"))
    stored = m.expected_cells().join(ok.select(DIM), DIM, "left_semi").groupBy(DIM, col).agg(
        F.sum(F.abs(F.col("n") - F.col("expected_n")) / F.sqrt("expected_n") - F.sqrt("expected_n")).alias("_stored")
    )
    total = (
        stored.join(m.cols, [DIM, col]).join(ok, DIM)
        .select(DIM, col, (F.col("_stored") + F.sqrt(F.col("col_total") / F.col("grand_total")) * F.col("_sum_sqrt_r")).alias("abs_residual_sum"))
    )
    w = Window.partitionBy(DIM).orderBy(F.desc(F.round("abs_residual_sum", 9)), F.asc(col))
    return (
        total.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top_n)
        .select(DIM, "rank", col, "abs_residual_sum")
    )
