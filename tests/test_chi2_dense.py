"""Chi-square tests on real exposure tables against a dense computation in Python.

The Spark jobs work on sparse cells and margins; here every matrix is built
dense (zero cells included) and the textbook formulas are applied directly.
"""

import math
from collections import defaultdict

import pytest

from curatio.plans import jobs
from curatio.plans import warehouse as W


def gamma_q(a, x):
    """Regularised upper incomplete gamma Q(a, x): series below a + 1, continued fraction above."""
    if x <= 0:
        return 1.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1:
        term = total = 1.0 / a
        n = a
        while abs(term) > abs(total) * 1e-15:
            n += 1
            term *= x / n
            total += term
        return 1.0 - total * math.exp(log_front)
    b, c, d = x + 1 - a, 1e300, 1 / (x + 1 - a)
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        h *= d * c
        if abs(d * c - 1) < 1e-15:
            break
    return math.exp(log_front) * h


def dense_chi2(cells):
    """cells: {(row, col): n}. Returns chi2 (0.5 correction when dof is 1), dof, N, rows, cols, min E."""
    rows, cols = defaultdict(float), defaultdict(float)
    for (r, c), n in cells.items():
        rows[r] += n
        cols[c] += n
    rows = {r: v for r, v in rows.items() if v > 0}
    cols = {c: v for c, v in cols.items() if v > 0}
    total = sum(rows.values())
    dof = (len(rows) - 1) * (len(cols) - 1)
    chi2, min_e = 0.0, math.inf
    for r, rt in rows.items():
        for c, ct in cols.items():
            e = rt * ct / total
            o = cells.get((r, c), 0)
            min_e = min(min_e, e)
            chi2 += (max(abs(o - e) - 0.5, 0.0) ** 2 if dof == 1 else (o - e) ** 2) / e
    return chi2, dof, total, len(rows), len(cols), min_e


def pruned(long_rows, row_key, thresholds):
    sums = defaultdict(float)
    for r in long_rows:
        if r["category"] is not None:
            sums[(r["dimension"], r["category"])] += r["track_count"]
    out = defaultdict(lambda: defaultdict(float))
    for r in long_rows:
        d, c, key = r["dimension"], r["category"], r[row_key]
        if c is None or key is None or sums[(d, c)] < thresholds.get(d, 0):
            continue
        out[d][(key, c)] += r["track_count"]
    return out


@pytest.fixture(scope="module")
def long_rows(spark, sf001):
    return [r.asDict() for r in jobs.exposure_long(spark, sf001).collect()]


def check(row, chi2, dof, n_rows, n_cols):
    if n_rows >= 2 and n_cols >= 2:
        assert row.status == "ok"
        assert row.chi2 == pytest.approx(chi2, rel=1e-9, abs=1e-9)
        assert row.dof == dof
        assert row.p_value == pytest.approx(gamma_q(dof / 2, chi2 / 2), rel=1e-6, abs=1e-12)
    else:
        assert row.status == "insufficient_data" and row.chi2 is None


def test_heterogeneity_matches_dense(spark, sf001, long_rows):
    got = {r.dimension: r for r in jobs.chi2_heterogeneity(spark, sf001).collect()}
    for dim, cells in pruned(long_rows, "spotify_playlist_id", {"nationality": 5, "genre": 5, "artist": 20}).items():
        chi2, dof, _, n_rows, n_cols, _ = dense_chi2(cells)
        check(got[dim], chi2, dof, n_rows, n_cols)
        assert (got[dim].n_playlists, got[dim].n_categories) == (n_rows, n_cols)
        if got[dim].status == "ok":
            assert got[dim].decision == ("Reject homogeneity" if got[dim].p_value < 0.05 else "Fail to reject")


def test_homogeneity_matches_dense(spark, sf001, long_rows):
    got = {r.dimension: r for r in jobs.chi2_homogeneity(spark, sf001).collect()}
    for dim, cells in pruned(long_rows, "playlist_name", {}).items():
        chi2, dof, _, n_rows, n_cols, min_e = dense_chi2(cells)
        check(got[dim], chi2, dof, n_rows, n_cols)
        assert got[dim].min_expected == pytest.approx(min_e)
        assert got[dim].warning == (min_e < 1)


def test_independence_matches_dense(spark, sf001):
    cohort_rows = [r.asDict() for r in W.analysis_table(spark, sf001, "cohort_exposure").collect()]
    got = {r.dimension: r for r in jobs.chi2_independence(spark, sf001).collect()}
    for dim, cells in pruned(cohort_rows, "playlist_type", {"nationality": 5, "genre": 5, "artist": 10}).items():
        chi2, dof, total, n_rows, n_cols, _ = dense_chi2(cells)
        check(got[dim], chi2, dof, n_rows, n_cols)
        assert got[dim].n_categories == n_cols
        if got[dim].status == "ok":
            assert got[dim].cramers_v == pytest.approx(math.sqrt(chi2 / (total * (min(n_rows, n_cols) - 1))))
