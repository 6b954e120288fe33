"""Spark jobs against their reference SQL, run with DuckDB over the same source tables."""

import pytest

from curatio.plans import jobs
from curatio.plans.oracles import crawl_query, oracle_queries
from curatio.plans.warehouse import CRAWL_SOURCES, ModelStore, model_root
from tests.oracle import diff, duck, rows_of_df, rows_of_sql

SQL = oracle_queries()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, source, name):
    cols, expected = rows_of_sql(duck(source), SQL[name])
    got = rows_of_df(getattr(jobs, name)(spark, source), cols)
    assert got == expected, diff(expected, got)


TABLE_JOBS = sorted(n for n in SQL if n.startswith(("build_", "bridge_")))


@pytest.fixture(scope="module")
def crawled_model(spark, source):
    return ModelStore(spark, model_root(spark, source, "crawl-model", CRAWL_SOURCES)), jobs.load_warehouse_from_crawl(spark, source).count()


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_model_of_the_crawl_matches_reference_sql(crawled_model, source, name):
    cols, expected = rows_of_sql(duck(source), crawl_query(name))
    got = rows_of_df(crawled_model[0].read(name.split("_", 1)[1]), cols)
    assert got == expected, diff(expected, got)
