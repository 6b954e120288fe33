"""Statistics against values computed by hand from the textbook (dense) formulas."""

import math

import pytest
from pyspark.sql import functions as F

from curatio.operators import cohorts as K
from curatio.operators import concentration as S
from curatio.operators import contingency as X

# playlist, cohort, counts of categories a, b, c, d (zeros not stored)
GOLDEN = [
    ("p1", "Algorithmic", {"a": 10, "b": 5, "c": 1}),
    ("p2", "User", {"a": 4, "b": 4, "c": 4, "d": 4}),
    ("p3", "User", {"b": 2, "d": 6}),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("genre", p, p, t, c, n) for p, t, cats in GOLDEN for c, n in cats.items()]
    return spark.createDataFrame(
        rows, "dimension string, spotify_playlist_id string, playlist_name string, playlist_type string, category string, track_count long"
    )


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_concentration_k2(golden):
    exp = one(S.concentration_ratio(golden, k=2))
    assert exp.cr == pytest.approx(0.625)
    by = {r.spotify_playlist_id: r for r in S.concentration_by_playlist(golden, k=2).collect()}
    assert by["p1"].observed == pytest.approx(0.9375)
    assert by["p2"].observed == pytest.approx(0.5)
    assert by["p3"].observed == pytest.approx(1.0)
    assert [by[p].ratio for p in ("p1", "p2", "p3")] == pytest.approx([1.5, 0.8, 1.6])


def test_fewer_categories_than_k_gives_observed_one(golden):
    by = {r.spotify_playlist_id: r for r in S.concentration_by_playlist(golden, k=10).collect()}
    assert by["p3"].observed == 1.0 and by["p3"].top_total == 8


def test_gini(golden):
    assert one(S.gini_overall(golden)).gini == pytest.approx(0.175)
    per = {r.playlist_name: r.gini for r in S.gini_by_playlist(golden).collect()}
    assert per == pytest.approx({"p1": 0.375, "p2": 0.0, "p3": 0.25})


def test_gini_degenerate_inputs(spark):
    schema = "dimension string, playlist_name string, category string, track_count long"
    zeros = spark.createDataFrame([("g", "p", "a", 0), ("g", "p", "b", 0)], schema)
    single = spark.createDataFrame([("g", "p", "a", 7)], schema)
    empty = spark.createDataFrame([], schema)
    assert one(S.gini_overall(zeros)).gini == 0.0
    assert one(S.gini_overall(single)).gini == 0.0
    nothing = one(S.gini_overall(empty, ["g"]))
    assert (nothing.categories, nothing.gini) == (0, 0.0)


def test_dimensions_without_usable_categories_keep_their_rows(spark):
    schema = "dimension string, spotify_playlist_id string, playlist_name string, category string, track_count long"
    nulls = spark.createDataFrame([("g", "p", "P", None, 3), ("g", "q", "Q", None, 1)], schema)
    ratio = one(S.concentration_ratio(nulls, dimensions=["g"]))
    assert (ratio.top_total, ratio.total, ratio.cr) == (0, 0, 0.0)
    per = {r.spotify_playlist_id: (r.total, r.observed, r.expected, r.ratio) for r in S.concentration_by_playlist(nulls).collect()}
    assert per == {"p": (3, 1.0, 0.0, None), "q": (1, 1.0, 0.0, None)}
    for test in (X.chi2_homogeneity(nulls, dimensions=["g"]), X.chi2_heterogeneity(nulls, {"g": 5}, dimensions=["g"])):
        r = one(test)
        assert (r.status, r.chi2, r.p_value) == ("insufficient_data", None, None)
    cohorts = nulls.selectExpr("'User' playlist_type", "*")
    for test in (K.chi2_independence(cohorts, {"g": 5}, dimensions=["g"]), K.js_divergence(cohorts, {"g": 5}, dimensions=["g"])):
        r = one(test)
        assert (r.status, r.n_categories) == ("insufficient_data", 0)


def test_matrix_totals(spark):
    cells = spark.createDataFrame([("g", "p", "a", 2), ("g", "p", "b", 3), ("g", "q", "a", 4)], "dimension string, spotify_playlist_id string, category string, n long")
    got = {(r.margin, r.member): r.total for r in X.matrix_totals(cells, "spotify_playlist_id").collect()}
    assert got == {("playlist", "p"): 5, ("playlist", "q"): 4, ("category", "a"): 6, ("category", "b"): 3}


def test_shannon(golden):
    h = {r.spotify_playlist_id: r.h for r in S.shannon_diversity(golden).collect()}
    assert h == pytest.approx({"p1": 0.830524, "p2": 1.386294, "p3": 0.562335}, abs=1e-6)
    best = one(S.most_diverse_playlist(S.shannon_diversity(golden)))
    assert best.spotify_playlist_id == "p2"


def test_chi2_heterogeneity(golden):
    r = one(X.chi2_heterogeneity(golden, {"genre": 5}))
    assert r.chi2 == pytest.approx(22.350649, abs=1e-6)
    assert r.dof == 6 and r.n_categories == 4 and r.n_playlists == 3
    assert r.p_value == pytest.approx(0.001046, abs=1e-6)
    assert r.decision == "Reject homogeneity" and r.status == "ok"


def test_chi2_homogeneity_min_expected_exactly_one(golden):
    r = one(X.chi2_homogeneity(golden))
    assert r.chi2 == pytest.approx(22.350649, abs=1e-6)
    assert r.min_expected == pytest.approx(1.0) and r.warning is False


def test_pruning_drops_category_below_threshold(golden):
    cats = {r.category for r in X.contingency_table(golden, {"genre": 6}).collect()}
    assert cats == {"a", "b", "d"}


def test_pruned_empty_row_is_dropped(spark):
    schema = "dimension string, spotify_playlist_id string, playlist_name string, category string, track_count long"
    rows = [("g", "p1", "p1", "a", 9), ("g", "p1", "p1", "b", 9), ("g", "p2", "p2", "a", 3), ("g", "p2", "p2", "b", 6), ("g", "p3", "p3", "z", 1)]
    r = one(X.chi2_heterogeneity(spark.createDataFrame(rows, schema), {"g": 5}))
    assert r.n_playlists == 2 and r.dof == 1


def test_residual_drivers_closed_form(golden):
    got = {r.category: r.abs_residual_sum for r in X.residual_drivers(golden, {"genre": 5}).collect()}
    assert got == pytest.approx({"d": 4.828427, "a": 4.208783, "c": 3.121320, "b": 0.611571}, abs=1e-6)


def test_residual_drivers_match_dense_residuals(golden):
    cells = X.contingency_table(golden, {"genre": 5})
    stored = {(r.spotify_playlist_id, r.category): r.residual for r in X.stored_cell_residuals(cells, "spotify_playlist_id").collect()}
    counts = {(p, c): n for p, _, cats in GOLDEN for c, n in cats.items()}
    rows = {p: sum(cats.values()) for p, _, cats in GOLDEN}
    cols = {c: sum(counts.get((p, c), 0) for p in rows) for c in "abcd"}
    n = sum(rows.values())
    for p in rows:
        for c in "abcd":
            e = rows[p] * cols[c] / n
            dense = (counts.get((p, c), 0) - e) / math.sqrt(e)
            if (p, c) in counts:
                assert stored[(p, c)] == pytest.approx(dense)
            else:
                assert (p, c) not in stored


def test_chi2_independence_and_cramers_v(golden):
    r = one(K.chi2_independence(golden, {"genre": 5}))
    assert r.chi2 == pytest.approx(13.398268, abs=1e-6)
    assert r.dof == 3 and r.p_value == pytest.approx(0.003850, abs=1e-6)
    assert r.cramers_v == pytest.approx(0.578754, abs=1e-6)
    assert r.decision == "Reject independence"


def test_chi2_contributions(golden):
    got = {r.category: r.contribution for r in K.chi2_contributions(golden, {"genre": 5}).collect()}
    assert got == pytest.approx({"d": 6.666667, "a": 5.761905, "c": 0.833333, "b": 0.136364}, abs=1e-6)


def test_js_divergence(golden):
    r = one(K.js_divergence(golden, {"genre": 5}))
    assert r.js == pytest.approx(0.330495, abs=1e-6) and r.n_categories == 4 and r.status == "ok"


def _cohort(spark, user, algo):
    rows = [("g", "u", "u", "User", c, n) for c, n in user.items()] + [("g", "x", "x", "Algorithmic", c, n) for c, n in algo.items()]
    return spark.createDataFrame(
        rows, "dimension string, spotify_playlist_id string, playlist_name string, playlist_type string, category string, track_count long"
    )


def test_js_extremes(spark):
    prop = one(K.js_divergence(_cohort(spark, {"a": 10, "b": 20}, {"a": 30, "b": 60}), {"g": 0}))
    assert prop.js == pytest.approx(0.0, abs=1e-12)
    disjoint = one(K.js_divergence(_cohort(spark, {"a": 10}, {"b": 7}), {"g": 0}))
    assert disjoint.js == pytest.approx(1.0)
    one_cohort = one(K.js_divergence(_cohort(spark, {"a": 10, "b": 3}, {}), {"g": 0}))
    assert one_cohort.js is None and one_cohort.status == "insufficient_data"


@pytest.mark.parametrize(
    "table,corrected,p",
    [([[10, 5], [3, 12]], 4.886878, 0.027062), ([[5, 5], [5, 6]], 0.0, 1.0), ([[6, 0], [2, 7]], 5.904018, 0.015106)],
)
def test_yates_correction_two_by_two(spark, table, corrected, p):
    cells = [("g", f"r{i}", f"c{j}", n) for i, row in enumerate(table) for j, n in enumerate(row) if n > 0]
    df = spark.createDataFrame(cells, "dimension string, r string, category string, n long")
    r = one(X.chi2_statistics(df, "r"))
    assert r.dof == 1
    assert r.chi2 == pytest.approx(corrected, abs=1e-6)
    assert r.p_value == pytest.approx(p, abs=1e-6)


def test_insufficient_table(spark):
    df = spark.createDataFrame([("g", "only", "a", 3), ("g", "only", "b", 4)], "dimension string, r string, category string, n long")
    r = one(X.chi2_statistics(df, "r"))
    assert r.status == "insufficient_data" and r.chi2 is None and r.p_value is None and r.dof is None


def test_top_k_share_sums_to_one(golden):
    rows = S.top_k_share(golden, k=3).collect()
    assert [r.category for r in rows] == ["a", "b", "d"]
    assert sum(r.share for r in rows) == pytest.approx(1.0)


def test_rank_ties_by_category_then_null_last(spark):
    df = spark.createDataFrame(
        [("g", "p", "p", "b", 5), ("g", "p", "p", "a", 5), ("g", "p", "p", None, 5), ("g", "p", "p", "c", 9)],
        "dimension string, spotify_playlist_id string, playlist_name string, category string, track_count long",
    )
    got = [(r.category, r.rank) for r in S.rank_within_playlist(df).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3), (None, 4)]


def test_cohort_shares_computed_before_selection(golden):
    shares = K.cohort_shares(golden, top_n=2).collect()
    assert {r.category for r in shares} == {"a", "b"}
    algo_a = [r.share for r in shares if r.playlist_type == "Algorithmic" and r.category == "a"][0]
    assert algo_a == pytest.approx(10 / 16)
    rng = {r.category: (r.min_share, r.max_share) for r in K.cohort_share_range(K.cohort_shares(golden, top_n=2)).collect()}
    assert rng["a"] == pytest.approx((4 / 24, 10 / 16))


def test_plans_have_no_python_udfs(golden):
    plan = X.chi2_heterogeneity(golden)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pearson_residuals_dense_grid_matches_brute_force(golden):
    cells = X.cells_of(golden, "spotify_playlist_id")
    got = {(r.spotify_playlist_id, r.category): r for r in X.pearson_residuals(cells, "spotify_playlist_id", blocks=3).collect()}
    dense = {p: cats for p, _, cats in GOLDEN}
    cats = sorted({c for _, _, cs in GOLDEN for c in cs})
    n = sum(sum(cs.values()) for cs in dense.values())
    assert len(got) == len(dense) * len(cats)
    for p, cs in dense.items():
        r_tot = sum(cs.values())
        for c in cats:
            c_tot = sum(d.get(c, 0) for d in dense.values())
            e = r_tot * c_tot / n
            o = cs.get(c, 0)
            row = got[(p, c)]
            assert row.observed == o
            assert row.expected == pytest.approx(e)
            assert row.residual == pytest.approx((o - e) / math.sqrt(e))
    # the residuals' squares add up to the uncorrected chi-square
    assert sum(r.residual ** 2 for r in got.values()) == pytest.approx(22.350649, abs=1e-6)


def test_pearson_residuals_need_two_by_two(spark):
    schema = "dimension string, spotify_playlist_id string, category string, n long"
    one_row = spark.createDataFrame([("genre", "p", "a", 3), ("genre", "p", "b", 1)], schema)
    assert X.pearson_residuals(one_row, "spotify_playlist_id").count() == 0


def test_pearson_residuals_do_not_depend_on_blocks(golden):
    cells = X.cells_of(golden, "spotify_playlist_id")
    one = sorted(tuple(r) for r in X.pearson_residuals(cells, "spotify_playlist_id", blocks=1).collect())
    many = sorted(tuple(r) for r in X.pearson_residuals(cells, "spotify_playlist_id", blocks=7).collect())
    assert one == many
