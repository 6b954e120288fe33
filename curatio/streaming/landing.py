"""Tables that grow by micro-batches of a stream.

Each micro-batch writes its rows into a partition of its own, named after the streaming query and
the number of the micro-batch; a replayed one overwrites its partition.  Readers take all partitions
and pick, per key, the rows that win (``first``: smallest version, ``latest``: largest version), so
the order of arrival doesn't matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ("query", "batch")


def _version(cols: Sequence[str]):
    return F.struct(*[F.col(c) for c in cols])


def first_row_per_key(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Per key (nulls grouped together), the one row with the smallest version.

    ``min_by`` aggregates map-side, so a key with very many rows is combined in
    every task before the shuffle.
    """
    rest = [c for c in rows.columns if c not in key]
    best = F.min_by(F.struct(*[F.col(c) for c in rest]), _version(version))
    return rows.groupBy(*key).agg(best.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in rest])


def latest_group_per_key(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Per key, all rows that carry the key's largest version (e.g. every item of a page's latest fetch)."""
    best = rows.groupBy(*key).agg(F.max(_version(version)).alias("_v"))
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(best[k]) for k in key]) & (_version(version) == best["_v"])
    return rows.join(best, cond, "left_semi")


RULES = {"first": first_row_per_key, "latest": latest_group_per_key}


@dataclass(frozen=True)
class Keyed:
    """Which rows of a key a table shows: those that ``rule`` picks by ``version``."""

    key: tuple[str, ...]
    version: tuple[str, ...]
    rule: str

    def pick(self, rows: DataFrame) -> DataFrame:
        return RULES[self.rule](rows, self.key, self.version)


def query_id(spark: SparkSession) -> str:
    """The id of the streaming query whose micro-batch is being handled; it stays the same over restarts from one checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def land(batch_rows: DataFrame, table: str, keyed: Keyed, batch_id: int, query: str | None = None) -> None:
    """Write the rows of a micro-batch that may win into its partition of ``table``."""
    query = query or query_id(batch_rows.sparkSession)
    keyed.pick(batch_rows).write.mode("overwrite").parquet(f"{table}/query={query}/batch={batch_id}")


def read_landed(spark: SparkSession, table: str, keyed: Keyed) -> DataFrame:
    """The current rows of a table."""
    return keyed.pick(spark.read.parquet(table).drop(*PARTITIONS))


def compact(spark: SparkSession, table: str, keyed: Keyed, target: str) -> None:
    """Write the current rows of ``table`` to the new table ``target`` in few partitions.

    Run it between two runs of the stream, and go on with ``target`` and the same checkpoint.  The newest micro-batch of
    each query keeps its partition, as it may be replayed.
    """
    rows = spark.read.parquet(table)
    newest = F.broadcast(rows.groupBy("query").agg(F.max("batch").alias("newest")))  # one row for each streaming query
    kept = keyed.pick(rows).join(newest, "query")
    last = F.col("batch") == F.col("newest")
    merged = kept.withColumns({"query": F.when(last, F.col("query")).otherwise("compacted"), "batch": F.when(last, F.col("batch")).otherwise(0)})
    merged.drop("newest").write.partitionBy(*PARTITIONS).parquet(target)
