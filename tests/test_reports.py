"""The long-form reports carry exactly the figures of the queries they summarise."""

import pytest

from curatio.plans import jobs


def _long(df):
    return {(r.dimension, r.metric): r.value for r in df.collect()}


def _same(got, want):
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v), k


def test_within_user_report(spark, sf001):
    got = _long(jobs.within_user_bias_tests(spark, sf001))
    want = {}
    for r in jobs.concentration_summary(spark, sf001).collect():
        want.update({(r.dimension, "expected_cr"): r.expected, (r.dimension, "mean_observed_cr"): r.mean_observed,
                     (r.dimension, "mean_delta"): r.mean_delta, (r.dimension, "mean_ratio"): r.mean_ratio})
    for r in jobs.gini_overall(spark, sf001).collect():
        want[(r.dimension, "gini")] = r.gini
    for r in jobs.chi2_heterogeneity(spark, sf001).collect():
        reject = {"Reject homogeneity": 1.0, "Fail to reject": 0.0}.get(r.decision)
        want.update({(r.dimension, "chi2"): r.chi2, (r.dimension, "dof"): None if r.dof is None else float(r.dof),
                     (r.dimension, "p_value"): r.p_value, (r.dimension, "reject"): reject})
    _same(got, want)


def test_cohort_report(spark, sf001):
    got = _long(jobs.cohort_comparison(spark, sf001))
    want = {}
    for r in jobs.chi2_independence(spark, sf001).collect():
        reject = {"Reject independence": 1.0, "Fail to reject": 0.0}.get(r.decision)
        want.update({(r.dimension, "chi2"): r.chi2, (r.dimension, "dof"): None if r.dof is None else float(r.dof),
                     (r.dimension, "p_value"): r.p_value, (r.dimension, "cramers_v"): r.cramers_v,
                     (r.dimension, "reject"): reject})
    for r in jobs.js_divergence(spark, sf001).collect():
        want.update({(r.dimension, "js_divergence"): r.js, (r.dimension, "js_categories"): float(r.n_categories)})
    _same(got, want)
