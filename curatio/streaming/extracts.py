"""Streaming maintenance of the two crawl extracts.

Pages arrive as a file stream in any order and in any grouping.  Each
micro-batch is flattened with the same operators as the batch extracts and
landed in a table of its own partitions (:mod:`curatio.streaming.landing`):

* search hits: per url, the hit first in (batch_no, page_no, position) order, so
  a page that arrives late replaces a url's hit when it comes earlier;
* playlist items: per page (playlist_id, page_no), the items of the fetch with
  the largest fetched_at, so a page re-fetched after a crawler restart replaces
  the earlier fetch whichever arrives first.

Progress lives in the query's checkpoint folder; a restarted query resumes at
the first micro-batch that was not committed, and replays are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curatio.operators import crawl as R
from curatio.sources.schemas import SOURCE_SCHEMAS
from curatio.streaming.landing import Keyed, land, read_landed

SEARCH_COLUMNS = ["url", "playlist_id", "name", "owner", "tracks_count", "saves_count", "is_public"]
ITEM_COLUMNS = [
    "playlist_id", "page_no", "position", "track_id", "track_name", "track_uri", "spotify_url",
    "artist_ids", "artist_names", "album_id", "album_name", "release_date", "playlist_name", "genres",
]

#: Per url the hit found first.
HITS = Keyed(("url",), tuple(R.HIT_ORDER), "first")
#: Per page all items of its latest fetch.
ITEMS = Keyed(("playlist_id", "page_no"), ("fetched_at",), "latest")


def read_file_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of the Parquet files in ``folder``, read with the table's declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _start(stream: DataFrame, merge, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def maintain_search_hits(pages: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the deduplicated search extract at ``table`` current from a stream of search pages."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        land(R.flatten_playlist_search(batch), table, HITS, batch_id)

    return _start(pages, merge, checkpoint, trigger, "search_hits")


def search_hits_table(spark: SparkSession, table: str) -> DataFrame:
    return read_landed(spark, table, HITS).select(*SEARCH_COLUMNS)


def maintain_playlist_items(
    pages: DataFrame,
    lookups: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start keeping the flat track extract at ``table`` current from a stream of item pages.

    ``lookups`` (artist genre responses) is a static table; genres of an item
    depend only on it and on the item's artists, so they are resolved per
    micro-batch.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        items = R.track_extract(batch, lookups, with_fetched_at=True)
        # one marker row per kept fetch, so a latest fetch without tracks still replaces an older one
        markers = R.latest_page_fetches(batch).select("playlist_id", "page_no", "fetched_at")
        rows = items.unionByName(markers, allowMissingColumns=True)
        land(rows, table, ITEMS, batch_id)

    return _start(pages, merge, checkpoint, trigger, "playlist_items")


def playlist_items_table(spark: SparkSession, table: str) -> DataFrame:
    return read_landed(spark, table, ITEMS).filter(F.col("position").isNotNull()).select(*ITEM_COLUMNS)
