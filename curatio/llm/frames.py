"""Shared DataFrame helpers of the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curatio.llm.words import slices
from curatio.sources.store import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def name(column: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + column.replace("`", "``") + "`")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no earlier stage, and later uses compute nothing again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/curatio-llm/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` stored with a number of its own for each row (``_row``), which tells rows with null or repeated ids apart."""
    return stored(df.select("*", F.monotonically_increasing_id().alias("_row")))


def row_key(doc_id: str, text: str) -> Column:
    """What tells a row apart for joins with itself: its id (``doc``) and a hash of its text.

    Different texts under one id or without an id stay apart; rows that share both may share results.
    """
    return F.struct(name(doc_id).alias("doc"), F.xxhash64(name(text).cast("string")).alias("hash"))


def without(df: DataFrame, *taken: str) -> list[str]:
    """The columns of ``df`` whose names do not clash with ``taken``, whatever their case."""
    lower = {t.lower() for t in taken}
    return [c for c in df.columns if c.lower() not in lower]


def set_aside(df: DataFrame, *taken: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``df`` with other names for the columns that clash with ``taken``, and a function that gives a result the columns of ``df`` back."""
    clear = set(without(df, *taken))
    prefix = "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))
    renamed = [c if c in clear else prefix + c for c in df.columns]

    def back(out: DataFrame) -> DataFrame:
        return out.select(*(name(r).alias(c) for r, c in zip(renamed, df.columns, strict=True)))

    return df.toDF(*renamed), back


def map_texts(
    docs: DataFrame,
    fields: str,
    compute: Callable[[pa.RecordBatch], Sequence],
    text: str = "text",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns computed from the text by ``compute``, batch by batch and whole texts at a time.

    ``fields`` declares the new columns, which replace carried columns of the same name;
    ``carry`` names the input columns to return (all by default).
    """
    made = StructType.fromDDL(fields)
    kept = [c for c in without(docs, *made.names) if carry is None or c in carry]
    source = docs.select(*(name(c).alias(f"c{i}") for i, c in enumerate(kept)), name(text).cast("string").alias("body"))
    schema = StructType([*(source.schema[f"c{i}"] for i in range(len(kept))), *made.fields])
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "body"):
            new = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch.column("body"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(kept))), *new], names=names)

    out = source.mapInArrow(run, schema)
    return out.toDF(*kept, *made.names)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.RecordBatch]:
    """Batches of about ``rows`` rows from ones sorted by ``key``, each with all rows of its keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, held)) >= rows:
            last = held[-1].column(key)[-1].as_py()
            end = int(np.searchsorted(batch.column(key).to_numpy(), last, "right"))
            if end < len(batch):
                yield from pa.Table.from_batches([*held, batch.slice(0, end)]).combine_chunks().to_batches()
                held, batch = [], batch.slice(end)
        if len(batch):
            held.append(batch)
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the given fold, by the CRC-32 of its id's text."""
    return F.coalesce(F.crc32(name(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))
