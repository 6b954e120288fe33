"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``curatio/plans/sql/<query>.sql`` file computes the result of the query of
the same name directly from the source tables, registered as views under their
table names, with the dense textbook formulas; ``sql/shared/definitions.sql``
holds the intermediate tables that many of them use.  Tests compare the Spark jobs
with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().rstrip().rstrip(";")


def crawl_query(name: str) -> str:
    """The reference SQL of query ``name`` with the stored crawl in place of the raw playlists and tracks."""
    _, shared = _text("shared/definitions").split("WITH ", 1)
    return f"{_text('shared/crawl_sources')}\n{shared}\nSELECT * FROM (\n{_text(name)}\n)"


def oracle_queries() -> dict[str, str]:
    """query name -> SQL text, for every reference SQL file and for the model of the crawl."""
    shared = _text("shared/definitions")
    direct = {p.stem: f"{shared}\nSELECT * FROM (\n{_text(p.stem)}\n)" for p in sorted(SQL_DIR.glob("*.sql"))}
    return {**direct, "load_warehouse_from_crawl": crawl_query("load_warehouse")}
