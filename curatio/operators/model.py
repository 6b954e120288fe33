"""The normalised exposure model: entity tables, bridge tables and their rules.

Builders here work on natural keys.  "First" always means the lowest value of an
explicit order (``src_pos``, or ``(batch_no, src_pos)`` for batch loads), never
arrival order, and is computed with grouped ``min_by`` so the aggregation is
partial (map-side) and a hot key cannot overload one task.

Entity tables and their natural keys:
  playlists(spotify_playlist_id)  tracks(canonical_track_id)  albums(spotify_album_id)
  artists(name_key)  nationalities(nationality_key)  genres(genre_name)
Bridge tables (distinct pairs of natural keys):
  artist_tracks  playlist_tracks  track_genres  album_playlist  artist_nationalities
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curatio.functions.dates import parse_release_date
from curatio.functions.text import blank_to_null, name_key
from curatio.operators.clean import explode_nationalities, genre_tokens, single_flag

SRC_ORDER: tuple[str, ...] = ("src_pos",)
BATCH_ORDER: tuple[str, ...] = ("batch_no", "src_pos")
MAX_NAME_LENGTH = 255

ENTITY_KEYS: dict[str, list[str]] = {
    "playlists": ["spotify_playlist_id"],
    "tracks": ["canonical_track_id"],
    "albums": ["spotify_album_id"],
    "artists": ["name_key"],
    "nationalities": ["nationality_key"],
    "genres": ["genre_name"],
}

BRIDGE_KEYS: dict[str, list[str]] = {
    "artist_tracks": ["canonical_track_id", "artist_name"],
    "playlist_tracks": ["spotify_playlist_id", "canonical_track_id"],
    "track_genres": ["canonical_track_id", "genre_name"],
    "album_playlist": ["spotify_album_id", "spotify_playlist_id"],
    "artist_nationalities": ["artist_name", "nationality"],
}


def order_key(order: Sequence[str]) -> Column:
    return F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])


def first_by(order: Sequence[str], *cols: str) -> Column:
    """Aggregate: the struct of ``cols`` from the row that is first in ``order``."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]), order_key(order))


# ---------------------------------------------------------------- staging


def clean_tracks(raw_tracks: DataFrame) -> DataFrame:
    """raw_tracks after blank_to_null, with the parsed date (release_day) and is_single added."""
    clean = blank_to_null(raw_tracks)
    return clean.withColumns(
        {
            "release_day": parse_release_date("release_date"),
            "is_single": single_flag(F.col("track_name"), F.col("album_name")),
        }
    )


def track_keys(clean: DataFrame, order: Sequence[str] = SRC_ORDER, *also: str) -> DataFrame:
    """(track_name, artist_name) -> the first non-null spotify_track_id of that exact pair, with ``also`` from the same row."""
    keyed = clean.filter(
        F.col("track_name").isNotNull() & F.col("artist_name").isNotNull() & F.col("spotify_track_id").isNotNull()
    )
    firsts = keyed.groupBy("track_name", "artist_name").agg(first_by(order, "spotify_track_id", *also).alias("f"))
    return firsts.select("track_name", "artist_name", F.col("f.spotify_track_id").alias("canonical_track_id"), *[f"f.{c}" for c in also])


def attach_canonical_ids(clean: DataFrame, keys: DataFrame) -> DataFrame:
    """Every row with the canonical id of its (track_name, artist_name); null for null names."""
    return clean.join(keys, ["track_name", "artist_name"], "left")


def stage_tracks(raw_tracks: DataFrame, order: Sequence[str] = SRC_ORDER) -> DataFrame:
    """Cleaned raw rows with canonical_track_id, the input of every track-side table."""
    clean = clean_tracks(raw_tracks)
    return attach_canonical_ids(clean, track_keys(clean, order))


def link_columns(clean: DataFrame, order: Sequence[str] = SRC_ORDER) -> DataFrame:
    """What canonical ids are attached to in a load: the row's place, names, playlist, genres and date.

    Albums don't depend on canonical ids, so an album name is only kept where it breaks the length rule.
    """
    needed = dict.fromkeys([*order, "track_name", "artist_name", "playlist_id_1", "genre_name", "release_day", "is_single"])
    return clean.select(*needed, F.when(F.length("album_name") > MAX_NAME_LENGTH, F.col("album_name")).alias("album_name"))


def canonical_track_ids(staged: DataFrame) -> DataFrame:
    return staged.select("src_pos", "canonical_track_id")


def track_artist_pairs(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("canonical_track_id").isNotNull()).select("canonical_track_id", "artist_name").distinct()


# ---------------------------------------------------------------- entities


def build_playlists(raw_playlists: DataFrame, order: Sequence[str] = SRC_ORDER) -> DataFrame:
    cols = ["playlist_name", "playlist_owner", "number_of_tracks", "number_of_followers", "spotify_playlist_url", "is_public"]
    clean = blank_to_null(raw_playlists)
    return (
        clean.groupBy("spotify_playlist_id")
        .agg(first_by(order, *cols).alias("f"))
        .select("spotify_playlist_id", *[F.col(f"f.{c}").alias(c) for c in cols])
    )


def build_tracks(staged: DataFrame, order: Sequence[str] = SRC_ORDER, *also: str) -> DataFrame:
    return (
        staged.filter(F.col("canonical_track_id").isNotNull())
        .groupBy("canonical_track_id")
        .agg(first_by(order, "track_name", "release_day", "is_single", *also).alias("f"))
        .select(
            "canonical_track_id",
            F.col("f.track_name").alias("track_name"),
            F.col("f.release_day").alias("release_date"),
            F.col("f.is_single").alias("is_single"),
            *[f"f.{c}" for c in also],
        )
    )


def album_rows(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("album_name").isNotNull() & F.col("spotify_album_id").isNotNull())


def build_albums(staged: DataFrame, order: Sequence[str] = SRC_ORDER, *also: str) -> DataFrame:
    return (
        album_rows(staged)
        .groupBy("spotify_album_id")
        .agg(first_by(order, "album_name", "release_day", *also).alias("f"))
        .select("spotify_album_id", F.col("f.album_name").alias("album_name"), F.col("f.release_day").alias("release_date"), *[f"f.{c}" for c in also])
    )


def build_artists(staged: DataFrame, order: Sequence[str] = SRC_ORDER, *also: str) -> DataFrame:
    return (
        staged.filter(F.col("artist_name").isNotNull())
        .withColumn("name_key", name_key("artist_name"))
        .groupBy("name_key")
        .agg(first_by(order, "artist_name", *also).alias("f"))
        .select("name_key", "f.artist_name", *[f"f.{c}" for c in also])
    )


def build_nationalities(countries: DataFrame) -> DataFrame:
    clean = blank_to_null(countries).filter(F.col("nationality").isNotNull())
    return (
        clean.withColumn("nationality_key", name_key("nationality"))
        .groupBy("nationality_key")
        .agg(first_by(SRC_ORDER, "nationality", "country_name", "country_code").alias("f"))
        .select("nationality_key", "f.nationality", "f.country_name", "f.country_code")
    )


def genres_met(staged: DataFrame, *also: str) -> DataFrame:
    return staged.select(F.explode(genre_tokens(F.col("genre_name"))).alias("genre_name"), *also)


def build_genres(staged: DataFrame) -> DataFrame:
    return genres_met(staged).distinct()


# ---------------------------------------------------------------- bridges


def bridge_artist_tracks(pairs: DataFrame, artists: DataFrame) -> DataFrame:
    """Track-artist pairs whose artist name equals a model artist's kept spelling exactly."""
    return pairs.join(artists.select("artist_name"), "artist_name", "left_semi").select("canonical_track_id", "artist_name")


def in_playlists(linked: DataFrame, playlists: DataFrame) -> DataFrame:
    return linked.join(playlists.select("spotify_playlist_id"), "spotify_playlist_id", "left_semi")


def playlist_track_links(staged: DataFrame, *also: str) -> DataFrame:
    return staged.filter(F.col("canonical_track_id").isNotNull()).select(
        F.col("playlist_id_1").alias("spotify_playlist_id"), "canonical_track_id", *also
    )


def bridge_playlist_tracks(staged: DataFrame, playlists: DataFrame) -> DataFrame:
    return in_playlists(playlist_track_links(staged), playlists).distinct()


def track_genre_links(staged: DataFrame, *also: str) -> DataFrame:
    return genres_met(staged.filter(F.col("canonical_track_id").isNotNull()), "canonical_track_id", *also)


def bridge_track_genres(staged: DataFrame) -> DataFrame:
    return track_genre_links(staged).select("canonical_track_id", "genre_name").distinct()


def album_playlist_links(staged: DataFrame, *also: str) -> DataFrame:
    return album_rows(staged).select("spotify_album_id", F.col("playlist_id_1").alias("spotify_playlist_id"), *also)


def bridge_album_playlist(staged: DataFrame, playlists: DataFrame) -> DataFrame:
    return in_playlists(album_playlist_links(staged), playlists).distinct()


def bridge_artist_nationalities(
    raw_artist_nationalities: DataFrame, artists: DataFrame, nationalities: DataFrame
) -> DataFrame:
    """Exploded nationality tokens matched to artists by name key and to nationalities by key."""
    tokens = explode_nationalities(raw_artist_nationalities).select(
        F.lower("artist_name").alias("name_key"), name_key("nationality").alias("nationality_key")
    )
    return (
        tokens.join(artists.select("name_key", "artist_name"), "name_key")
        .join(nationalities.select("nationality_key", "nationality"), "nationality_key")
        .select("artist_name", "nationality")
        .distinct()
    )


def match_playlists_by_name(staged: DataFrame, playlists: DataFrame) -> DataFrame:
    """(canonical_track_id, spotify_playlist_id) through exact playlist names; shared names fan out."""
    named = (
        staged.filter(F.col("canonical_track_id").isNotNull() & F.col("playlist_name").isNotNull())
        .select("canonical_track_id", "playlist_name")
        .distinct()
    )
    return (
        named.join(playlists.filter(F.col("playlist_name").isNotNull()).select("playlist_name", "spotify_playlist_id"), "playlist_name")
        .select("canonical_track_id", "spotify_playlist_id")
        .distinct()
    )


# ---------------------------------------------------------------- constraints


def constraint_rejects(staged: DataFrame, playlists: DataFrame, artists: DataFrame, order: Sequence[str] = SRC_ORDER) -> DataFrame:
    """The row's place (by default ``src_pos``) and ``reason`` for each broken key, reference or length rule of a raw track row."""
    pl = playlists.select(F.col("spotify_playlist_id").alias("playlist_id_1"), F.lit(True).alias("_known_playlist"))
    ar = artists.select("artist_name", F.lit(True).alias("_known_artist"))
    checked = staged.join(pl, "playlist_id_1", "left").join(ar, "artist_name", "left")
    reasons = F.array(
        F.when(F.col("canonical_track_id").isNull(), F.lit("null_track_key")),
        F.when(F.col("_known_playlist").isNull(), F.lit("unknown_playlist")),
        F.when(F.col("_known_artist").isNull(), F.lit("unknown_artist")),
        F.when(F.length("track_name") > MAX_NAME_LENGTH, F.lit("name_too_long")),
        F.when(F.length("album_name") > MAX_NAME_LENGTH, F.lit("album_name_too_long")),
    )
    return checked.select(*order, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))


# ---------------------------------------------------------------- insertion and keys


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``incoming`` whose key is absent from ``existing``, first row per key in ``order``.

    The result is what an append must add; applying the same incoming rows again adds nothing.
    """
    key = list(key)
    rest = [c for c in incoming.columns if c not in key and c not in order]
    firsts = incoming.groupBy(*key).agg(first_by(order, *rest).alias("f")).select(*key, *[F.col(f"f.{c}").alias(c) for c in rest])
    return firsts.join(existing.select(*key), key, "left_anti")


def assign_surrogate_keys(df: DataFrame, order: Sequence[str], id_col: str, start: int = 0, partitions: int | None = None) -> DataFrame:
    """Dense 64-bit ids ``start+1 .. start+n`` in ``order``, whatever the partitioning.

    Range-partitions by the order, numbers rows within each partition with
    ``monotonically_increasing_id`` after a local sort, checkpoints that (reliable,
    in the session's checkpoint folder) so partition contents are fixed, then adds
    each partition's offset: a running total over one row per partition.  No step
    gathers the rows into one task.  ``order`` must be unique per row.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid")).checkpoint()
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first_mid"))
    offsets = sizes.select(
        "_part",
        "_first_mid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    # one row per partition: a bounded broadcast
    keyed = tagged.join(F.broadcast(offsets), "_part")
    ids = (F.col("_offset") + F.col("_mid") - F.col("_first_mid") + F.lit(start + 1)).cast("long")
    return keyed.select(*df.columns, ids.alias(id_col))


# ---------------------------------------------------------------- the model

ENTITY_TABLES = ("playlists", "tracks", "albums", "artists", "nationalities", "genres")
BRIDGE_TABLES = ("artist_tracks", "playlist_tracks", "track_genres", "album_playlist", "artist_nationalities")
MODEL_TABLES = ENTITY_TABLES + BRIDGE_TABLES


class Model:
    """The eleven model tables as DataFrames, each with its surrogate id column(s).

    Entities: playlists(playlist_id, spotify_playlist_id, ...), tracks(track_id,
    canonical_track_id, ...), albums(album_id, ...), artists(artist_id, name_key,
    artist_name), nationalities(nationality_id, nationality_key, ...), genres(genre_id,
    genre_name).  Bridges hold the ids of both sides and their natural keys.
    Tables are given directly or produced on first use by ``loader(name)``.
    """

    def __init__(self, tables: dict[str, DataFrame] | None = None, loader=None):
        self.tables = dict(tables or {})
        self.loader = loader
        missing = [t for t in MODEL_TABLES if t not in self.tables]
        if missing and loader is None:
            raise ValueError(f"model lacks tables: {missing}")

    def __getattr__(self, name: str) -> DataFrame:
        if name in MODEL_TABLES:
            tables = self.__dict__["tables"]
            if name not in tables:
                tables[name] = self.__dict__["loader"](name)
            return tables[name]
        raise AttributeError(name)
