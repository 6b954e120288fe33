"""Exact duplicates, found in an extendible-hash index of the texts that lies in shared files.

The directory addresses buckets by the leading bits of a text's hash: while a bucket holds too
many hashes, the directory doubles there and the bucket splits.  Each text goes to the bucket
that the directory names, where texts under one hash are compared byte by byte and the
different ones chained.  Documents find their entry through directory, bucket and chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.llm.frames import name, numbered, set_aside, stored

BUCKET_ENTRIES = 1 << 14
#: Hash bits that address the directory.  They bound it to 16,384 slots, whatever the corpus holds.
SLOT_BITS = 14


def _slot(key: Column | str = "key") -> Column:
    return F.shiftrightunsigned(key, 64 - SLOT_BITS)


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """Local depth of each directory slot in use (``slot``, ``depth``), and the number of hash bits in a slot.

    A bucket splits while more than ``bucket_entries`` different hashes (``key``) share its leading
    bits, so a slot's depth is the first at which they fit; buckets of the last depth hold what is left.
    """
    filled = entries.groupBy(_slot().alias("slot")).agg(F.countDistinct("key").alias("n"))
    levels = filled.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(SLOT_BITS)))).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(slot, {SLOT_BITS} - depth)")
    )
    held = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
    fitting = held.filter((F.col("held") <= bucket_entries) | (F.col("depth") == SLOT_BITS)).select("depth", "prefix")
    return levels.join(fitting, ["depth", "prefix"]).groupBy("slot").agg(F.min("depth").alias("depth")), SLOT_BITS


def place(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """``rows`` with the ``bucket`` that the directory names for their ``key``: its leading bits after a one."""
    bucket = F.expr(f"shiftleft(1L, depth) + shiftrightunsigned(slot, {SLOT_BITS} - depth)")
    # the directory has at most 2 ** SLOT_BITS rows: a bounded broadcast
    return rows.withColumn("slot", _slot()).join(F.broadcast(slots), "slot").withColumn("bucket", bucket).drop("slot", "depth")


def build_index(texts: DataFrame, slots: DataFrame) -> DataFrame:
    """The index of ``texts`` (``id``, ``body``, ``key``): for each distinct text its ``bucket``, hash ``key``, place in the
    ``chain`` of that hash, SHA-256, largest id and number of rows.

    Copies are combined before they travel to their bucket, so a text that fills a third of the rows fills no task.
    """
    compared = place(texts, slots).groupBy("bucket", "key", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = stored(compared.select("bucket", "key", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
    chain = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("text_sha256"))
    return stored(entries.repartitionByRange("bucket", "key").withColumn("chain", chain))


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_entries: int = BUCKET_ENTRIES, carry: Sequence[str] = ()) -> DataFrame:
    """For each row its id, ``keep_id`` (the largest id with an equal text), ``group_size``, ``kept``, ``text_sha256`` and the columns ``carry``.

    A null text equals an empty one.  Rows that repeat both id and text share one decision.
    """
    body = F.coalesce(name(text).cast("string"), F.lit(""))
    texts = docs.select(name(doc_id).alias("id"), body.alias("body"), F.xxhash64(body).alias("key"))
    slots = stored(directory(texts, bucket_entries)[0])
    index = build_index(texts, slots)
    looked_up = docs.select(name(doc_id).alias(doc_id), F.xxhash64(body).alias("key"), F.sha2(body.cast("binary"), 256).alias("text_sha256"), *map(name, carry))
    kept = name(doc_id).eqNullSafe(F.col("keep_id")).alias("kept")
    return place(looked_up, slots).join(index, ["bucket", "key", "text_sha256"]).select(
        name(doc_id), "keep_id", "group_size", kept, "text_sha256", *map(name, carry)
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each distinct text, that of the largest id; ids may be null or repeated."""
    rows, back = set_aside(docs, "_row")
    rows = numbered(rows)
    stay = find_copies(rows, doc_id, text, carry=["_row"]).filter("kept").groupBy("text_sha256").agg(F.min("_row").alias("_row"))
    return back(rows.join(stay.select("_row"), "_row", "left_semi"))
