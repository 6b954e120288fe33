"""Flattening of crawled pages into flat extracts.

Search pages hold up to 50 playlist hits; item pages hold up to 100 playlist
items, each a track with its artists and album; artist lookups hold the genre
lists of up to 50 artists.  Absent and null fields are alike once the pages are
read with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.functions.text import blank_as_null
from curatio.functions.vocab import UNKNOWN_GENRES

HIT_ORDER = ("batch_no", "page_no", "position")


def flatten_playlist_search(pages: DataFrame) -> DataFrame:
    """One row per non-null search hit with a name, keyed by (batch_no, page_no, position)."""
    hits = pages.select("batch_no", "page_no", F.posexplode("playlists.items").alias("position", "hit"))
    hits = hits.filter(F.col("hit").isNotNull() & F.col("hit.name").isNotNull())
    return hits.select(
        "batch_no",
        "page_no",
        "position",
        F.col("hit.id").alias("playlist_id"),
        F.col("hit.name").alias("name"),
        F.col("hit.owner.display_name").alias("owner"),
        F.coalesce(F.col("hit.tracks.total"), F.lit(0)).cast("long").alias("tracks_count"),
        F.col("hit.external_urls.spotify").alias("url"),
        F.coalesce(F.col("hit.followers.total"), F.lit(0)).cast("long").alias("saves_count"),
        F.coalesce(F.col("hit.public"), F.lit(False)).alias("is_public"),
    )


def dedup_playlist_hits(hits: DataFrame) -> DataFrame:
    """The first hit of each url in (batch_no, page_no, position) order; null urls are one group.

    A grouped ``min_by`` combines map-side, so a url found by many keywords and
    pages (or the null url) does not gather its hits into one task.
    """
    rest = [c for c in hits.columns if c != "url"]
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in HIT_ORDER]))
    return hits.groupBy("url").agg(first.alias("h")).select("url", *[F.col(f"h.{c}").alias(c) for c in rest])


def search_extract(hits: DataFrame) -> DataFrame:
    """The playlist search extract: one row per url from its first hit."""
    return dedup_playlist_hits(hits).select(
        "url", "playlist_id", "name", "owner", "tracks_count", "saves_count", "is_public"
    )


def search_extract_short(hits: DataFrame) -> DataFrame:
    return dedup_playlist_hits(hits).select("url", "name", "owner", "tracks_count")


def playlist_history(pages: DataFrame) -> DataFrame:
    """One row per playlist and version of its name, owner, size, followers and visibility, with the time it began and ended.

    A field that a hit leaves out keeps its last known value.  Hits are first reduced to one row per playlist and
    fetch time, so a playlist that many keywords find has no more rows than the crawl has fetch times.
    """
    fields = {
        "name": "hit.name", "owner": "hit.owner.display_name", "tracks_count": "hit.tracks.total",
        "saves_count": "hit.followers.total", "is_public": "hit.public",
    }
    hits = pages.select("fetched_at", "batch_no", "page_no", "keyword", F.posexplode("playlists.items").alias("position", "hit"))
    hits = hits.filter(F.col("hit.id").isNotNull() & F.col("hit.name").isNotNull())
    place = F.struct("batch_no", "page_no", "keyword", "position")
    seen = hits.groupBy(F.col("hit.id").alias("playlist_id"), F.col("fetched_at").alias("valid_from")).agg(
        *(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), place)).alias(n) for n, c in fields.items())
    )
    in_time = Window.partitionBy("playlist_id").orderBy("valid_from")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = seen.select("playlist_id", "valid_from", F.struct(*(F.last(n, ignorenulls=True).over(so_far).alias(n) for n in fields)).alias("state"))
    begun = states.withColumn("before", F.lag("state").over(in_time)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return begun.select("playlist_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "state.*")


def flatten_playlist_items(pages: DataFrame, with_artists: bool = False) -> DataFrame:
    """One row per item with a non-null track, all fetches kept (fetched_at is part of the key).

    ``with_artists`` keeps the list of artists as crawled, whose names may hold commas.
    """
    items = pages.select(
        "playlist_id", "page_no", "fetched_at", "playlist_name", F.posexplode("items").alias("position", "item")
    ).filter(F.col("item.track").isNotNull())
    t = "item.track"
    ids = F.filter(F.transform(F.col(f"{t}.artists"), lambda a: a["id"]), lambda x: x.isNotNull())
    names = F.filter(F.transform(F.col(f"{t}.artists"), lambda a: a["name"]), lambda x: x.isNotNull())
    return items.select(
        "playlist_id",
        "page_no",
        "fetched_at",
        "position",
        F.col(f"{t}.id").alias("track_id"),
        F.col(f"{t}.name").alias("track_name"),
        F.col(f"{t}.uri").alias("track_uri"),
        F.col(f"{t}.external_urls.spotify").alias("spotify_url"),
        F.coalesce(F.array_join(ids, ", "), F.lit("")).alias("artist_ids"),
        F.coalesce(F.array_join(names, ", "), F.lit("")).alias("artist_names"),
        F.coalesce(ids, F.array().cast("array<string>")).alias("artist_id_list"),
        F.col(f"{t}.album.id").alias("album_id"),
        F.col(f"{t}.album.name").alias("album_name"),
        F.col(f"{t}.album.release_date").alias("release_date"),
        "playlist_name",
        *([F.col(f"{t}.artists").alias("artists")] if with_artists else []),
    )


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """Each (playlist_id, page_no) only in its latest fetch (largest fetched_at).

    ``max_by`` over the whole page combines map-side; a page key has few fetches,
    so no group is large.
    """
    cols = [c for c in pages.columns if c not in ("playlist_id", "page_no")]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("fetched_at"))
    return pages.groupBy("playlist_id", "page_no").agg(latest.alias("p")).select(
        "playlist_id", "page_no", *[F.col(f"p.{c}").alias(c) for c in cols]
    )


def artist_genres(lookups: DataFrame) -> DataFrame:
    """Distinct (artist_id, genre) over all lookup responses; null entries and lists add nothing."""
    entries = lookups.select(F.explode("artists").alias("a")).filter(F.col("a").isNotNull() & F.col("a.id").isNotNull())
    return (
        entries.select(F.col("a.id").alias("artist_id"), F.explode("a.genres").alias("genre"))
        .filter(F.col("genre").isNotNull())
        .distinct()
    )


def _genres_by_artist_set(artist_sets: DataFrame, genres: DataFrame) -> DataFrame:
    """(artist_set, genres): the code-point-sorted union of the set's artists' genres, joined with ', '."""
    members = artist_sets.select("artist_set", F.explode("artist_set").alias("artist_id"))
    return (
        members.join(genres, "artist_id")
        .groupBy("artist_set")
        .agg(F.array_join(F.array_sort(F.collect_set("genre")), ", ").alias("genres"))
    )


def _with_artist_set(items: DataFrame) -> DataFrame:
    return items.withColumn("artist_set", F.array_sort(F.array_distinct("artist_id_list")))


def _with_genres(items: DataFrame, lookups: DataFrame) -> DataFrame:
    """The items with ``genres``, resolved once per distinct set of artist ids.

    The sets are few compared with items, and a star artist's many appearances share one lookup.
    """
    items = _with_artist_set(items)
    genres = _genres_by_artist_set(items.select("artist_set").distinct(), artist_genres(lookups))
    return items.join(genres, "artist_set", "left").withColumn("genres", F.coalesce("genres", F.lit(UNKNOWN_GENRES)))


def track_extract(pages: DataFrame, lookups: DataFrame, with_fetched_at: bool = False) -> DataFrame:
    """The flat track extract: items of the latest page fetches with their artists' genres.

    ``with_fetched_at`` keeps the kept fetch's time (for upserts).
    """
    return _with_genres(flatten_playlist_items(latest_page_fetches(pages)), lookups).select(
        "playlist_id", "page_no", "position", "track_id", "track_name", "track_uri", "spotify_url",
        "artist_ids", "artist_names", "album_id", "album_name", "release_date", "playlist_name", "genres",
        *(["fetched_at"] if with_fetched_at else []),
    )


def enrich_track_genres(items: DataFrame, lookups: DataFrame) -> DataFrame:
    """Each distinct non-null track id with the sorted union of its artists' genres, or 'Unknown'."""
    rows = items.filter(F.col("track_id").isNotNull())
    artists = rows.select("track_id", F.explode("artist_id_list").alias("artist_id")).distinct()
    genres = (
        artists.join(artist_genres(lookups), "artist_id")
        .groupBy("track_id")
        .agg(F.array_join(F.array_sort(F.collect_set("genre")), ", ").alias("genres"))
    )
    return rows.select("track_id").distinct().join(genres, "track_id", "left").select(
        "track_id", F.coalesce("genres", F.lit(UNKNOWN_GENRES)).alias("genres")
    )


# ---------------------------------------------------------------- model inputs

#: The place of a crawled row: what was fetched, listed and credited first comes first.
CRAWL_ORDER = ("fetched_at", "playlist_id_1", "page_no", "position", "artist_no")


def crawled_playlists(search_pages: DataFrame) -> DataFrame:
    """The search extract in the shape of the raw playlist table, keeping the place of each hit (``HIT_ORDER``)."""
    hits = dedup_playlist_hits(flatten_playlist_search(search_pages))
    return hits.filter(blank_as_null(F.col("playlist_id")).isNotNull()).select(
        F.col("playlist_id").alias("spotify_playlist_id"),
        F.col("name").alias("playlist_name"),
        F.col("owner").alias("playlist_owner"),
        F.col("tracks_count").alias("number_of_tracks"),
        F.col("saves_count").alias("number_of_followers"),
        F.col("url").alias("spotify_playlist_url"),
        "is_public",
        *HIT_ORDER,
    )


def crawled_tracks(item_pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """The items of the latest page fetches in the shape of the raw track table: one row per item and listed artist.

    Names are taken from the artist list, so one with a comma stays whole; an item without artists gives one row
    with a null artist.  ``CRAWL_ORDER`` tells the rows apart and which of them is first.
    """
    items = _with_genres(flatten_playlist_items(latest_page_fetches(item_pages), with_artists=True), lookups)
    credited = items.select("*", F.posexplode_outer("artists").alias("place", "artist"))
    return credited.select(
        F.col("track_id").alias("spotify_track_id"),
        "track_name",
        F.col("artist.name").alias("artist_name"),
        "album_name",
        F.col("album_id").alias("spotify_album_id"),
        "release_date",
        F.col("genres").alias("genre_name"),
        "playlist_name",
        F.col("playlist_id").alias("playlist_id_1"),
        "fetched_at", "page_no", "position",
        F.coalesce("place", F.lit(0)).alias("artist_no"),
    )


# ---------------------------------------------------------------- what is left to fetch


def crawl_worklist(search_pages: DataFrame, item_pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """(kind, id, next_page): playlists with a page still to fetch, and artists whose genres were never looked up.

    The lowest missing page is 0 or follows a fetched one, so only those are looked at, however long the range.
    Of a page fetched again only the latest fetch counts.
    """
    track_artists = F.transform("items", lambda i: F.coalesce(F.transform(i.track.artists, lambda a: a.id), F.array().cast("array<string>")))
    fetched = item_pages.select("playlist_id", "page_no", "fetched_at", F.col("next").isNotNull().alias("more"), F.array_distinct(F.flatten(track_artists)).alias("artists"))
    newest = fetched.groupBy("playlist_id", "page_no").agg(F.max("fetched_at").alias("fetched_at"))
    kept = fetched.join(newest, ["playlist_id", "page_no", "fetched_at"], "left_semi")
    pages = kept.groupBy("playlist_id", "page_no").agg(F.max("more").alias("more"))
    wanted = pages.select("playlist_id", (F.col("page_no") + 1).alias("page_no"))
    last = pages.groupBy("playlist_id").agg(F.max("page_no").alias("last"), F.max_by("more", "page_no").alias("more"))
    started = pages.select("playlist_id").distinct().select("playlist_id", F.lit(0).alias("page_no"))
    missing = wanted.unionByName(started).join(pages.select("playlist_id", "page_no"), ["playlist_id", "page_no"], "left_anti")
    lowest = missing.groupBy("playlist_id").agg(F.min("page_no").alias("page"))
    partly = lowest.join(last, "playlist_id").filter("page <= last or more").select(F.col("playlist_id").alias("id"), "page")

    found = flatten_playlist_search(search_pages).filter(F.col("playlist_id").isNotNull()).select(F.col("playlist_id").alias("id")).distinct()
    unseen = found.join(pages.select(F.col("playlist_id").alias("id")), "id", "left_anti").select("id", F.lit(0).alias("page"))
    playlists = partly.unionByName(unseen).select(F.lit("playlist").alias("kind"), "id", F.col("page").cast("long").alias("next_page"))

    artists = kept.select(F.explode("artists").alias("id")).filter("id is not null").distinct()
    looked_up = lookups.select(F.explode("artists").alias("artist")).select(F.col("artist.id").alias("id"))
    unknown = artists.join(looked_up, "id", "left_anti")
    return playlists.unionByName(unknown.select(F.lit("artist").alias("kind"), "id", F.lit(None).cast("long").alias("next_page")))
