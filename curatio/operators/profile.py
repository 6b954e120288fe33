"""Data-quality and coverage profile of the model (the overview figures).

One-row results are built from one-row aggregates; their cross joins pair
single rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curatio.functions.stats import safe_ratio
from curatio.functions.vocab import AFRICAN_CODES, TOP_GENRES_ALLOWED
from curatio.operators.clean import clean_artist_name, nationality_tokens
from curatio.operators.model import Model
from curatio.operators.views import user_curated_playlists

MIN_COMPARISON_YEAR = 1960


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(name))


def _one_row(*parts: DataFrame) -> DataFrame:
    """Side by side columns of one-row aggregates (each part has exactly one row)."""
    keyed = [p.withColumn("_one", F.lit(1)) for p in parts]
    out = keyed[0]
    for p in keyed[1:]:
        out = out.join(p, "_one")
    return out.drop("_one")


def entity_counts(model: Model) -> DataFrame:
    albums = model.albums.agg(F.count_distinct("album_name").cast("long").alias("albums"))
    return _one_row(
        _count(model.artists, "artists"), _count(model.tracks, "tracks"), _count(model.playlists, "playlists"),
        albums, _count(model.genres, "genres"), _count(model.nationalities, "nationalities"),
    )


def relationship_averages(model: Model) -> DataFrame:
    c = _one_row(
        _count(model.artist_tracks, "_at"), _count(model.artists, "_a"),
        _count(model.track_genres, "_tg"), _count(model.tracks, "_t"),
        _count(model.playlist_tracks, "_pt"), _count(model.playlists, "_p"),
    )
    return c.select(
        safe_ratio(F.col("_at"), F.col("_a")).alias("tracks_per_artist"),
        safe_ratio(F.col("_tg"), F.col("_t")).alias("genres_per_track"),
        safe_ratio(F.col("_pt"), F.col("_p")).alias("tracks_per_playlist"),
    )


def _missing(df: DataFrame, col: str, name: str) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(F.trim(F.col(col)), F.lit("")) == "").cast("long").alias(name))


def missing_name_counts(model: Model) -> DataFrame:
    return _one_row(
        _missing(model.artists, "artist_name", "missing_artist_names"),
        _missing(model.tracks, "track_name", "missing_track_names"),
        _missing(model.genres, "genre_name", "missing_genre_names"),
    )


def unknown_genre_tracks(model: Model) -> DataFrame:
    unknown = model.track_genres.filter(F.lower(F.trim("genre_name")) == "unknown")
    return unknown.agg(F.count_distinct("canonical_track_id").cast("long").alias("tracks"))


def artists_without_nationality(model: Model) -> DataFrame:
    lonely = model.artists.join(model.artist_nationalities.select("artist_id"), "artist_id", "left_anti")
    return _count(lonely, "artists")


def artists_to_research(model: Model, raw_artist_nationalities: DataFrame) -> DataFrame:
    """Every artist without a nationality: why, and how many tracks and playlists are affected."""
    held = F.max(F.coalesce(F.size(nationality_tokens(F.col("nationality"))), F.lit(0)) > 0)
    entries = raw_artist_nationalities.groupBy(F.lower(clean_artist_name(F.col("artist_name"))).alias("name_key")).agg(held.alias("held"))
    lonely = model.artists.join(model.artist_nationalities, "artist_id", "left_anti").select("artist_id", "artist_name", "name_key")
    credits = model.artist_tracks.join(lonely, "artist_id", "left_semi").select("artist_id", "track_id")
    tracks = credits.groupBy("artist_id").agg(F.count_distinct("track_id").alias("tracks"))
    heard = credits.join(model.playlist_tracks.select("track_id", "playlist_id"), "track_id")
    playlists = heard.groupBy("artist_id").agg(F.count_distinct("playlist_id").alias("playlists"))
    reason = F.when(F.col("held").isNull(), "no_entry").when(F.col("held"), "unknown_nationality").otherwise("no_nationality")
    found = lonely.join(entries, "name_key", "left").join(tracks, "artist_id", "left").join(playlists, "artist_id", "left")
    return found.select("artist_name", reason.alias("reason"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("tracks", "playlists")))


def _linked_codes(model: Model) -> DataFrame:
    return model.artist_nationalities.select("artist_id", "nationality_id").join(
        model.nationalities.select("nationality_id", "country_code"), "nationality_id"
    )


def artist_region_split(model: Model, codes=AFRICAN_CODES) -> DataFrame:
    code = F.col("country_code")
    flags = _linked_codes(model).groupBy("artist_id").agg(
        F.max(code.isin(list(codes))).alias("_af"),
        F.max(code.isNotNull() & ~code.isin(list(codes))).alias("_ot"),
    )
    af, ot = F.coalesce("_af", F.lit(False)), F.coalesce("_ot", F.lit(False))
    return flags.agg(
        F.count_if(af & ~ot).cast("long").alias("only_african"),
        F.count_if(af & ot).cast("long").alias("mixed"),
        F.count_if(~af & ot).cast("long").alias("only_other"),
        F.count_if(af).cast("long").alias("any_african"),
    )


def _regional_artists(model: Model, codes=AFRICAN_CODES) -> DataFrame:
    return _linked_codes(model).filter(F.col("country_code").isin(list(codes))).select("artist_id")


def region_track_ids(model: Model, codes=AFRICAN_CODES) -> DataFrame:
    """(track_id, canonical_track_id) of tracks with at least one artist of a listed country."""
    return (
        model.artist_tracks.join(_regional_artists(model, codes), "artist_id", "left_semi")
        .select("track_id", "canonical_track_id")
        .distinct()
    )


def region_tracks(model: Model, codes=AFRICAN_CODES) -> DataFrame:
    return region_track_ids(model, codes).select("canonical_track_id")


def playlist_region_presence(model: Model, codes=AFRICAN_CODES) -> DataFrame:
    with_region = (
        model.playlist_tracks.join(region_track_ids(model, codes).select("track_id"), "track_id", "left_semi")
        .agg(F.count_distinct("playlist_id").cast("long").alias("with_region"))
    )
    c = _one_row(_count(model.playlists, "total_playlists"), with_region)
    return c.select(
        "total_playlists", "with_region",
        (F.col("total_playlists") - F.col("with_region")).alias("without_region"),
        F.coalesce(F.lit(100.0) * safe_ratio(F.col("with_region"), F.col("total_playlists")), F.lit(0.0)).alias("pct_with_region"),
    )


def cross_nationality_tracks(model: Model) -> DataFrame:
    """Tracks of user playlists labelled by the number of distinct nationalities of their artists."""
    user_tracks = model.playlist_tracks.join(
        user_curated_playlists(model.playlists).select("playlist_id"), "playlist_id", "left_semi"
    ).select("track_id")
    nats = (
        model.artist_tracks.select("track_id", "artist_id")
        .join(model.artist_nationalities.select("artist_id", "nationality_id"), "artist_id")
        .join(user_tracks, "track_id", "left_semi")
    )
    per_track = nats.groupBy("track_id").agg(F.count_distinct("nationality_id").alias("_n"))
    label = F.when(F.col("_n") > 1, F.lit("Cross-national")).otherwise(F.lit("Single-national"))
    return per_track.groupBy(label.alias("label")).agg(F.count(F.lit(1)).cast("long").alias("tracks"))


def _by_year(tracks: DataFrame) -> DataFrame:
    return (
        tracks.filter(F.col("release_date").isNotNull())
        .groupBy(F.year("release_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).cast("long").alias("tracks"))
    )


def nationality_collaborations(model: Model) -> DataFrame:
    """How many tracks of user playlists join two nationalities, and how many of them by two different artists.

    Per track and nationality only the smallest and largest artist id are kept: two nationalities are brought by one
    artist alone just if all four are the same.
    """
    user_tracks = model.playlist_tracks.join(user_curated_playlists(model.playlists), "playlist_id", "left_semi").select("track_id")
    credits = (
        model.artist_tracks.select("track_id", "artist_id")
        .join(user_tracks, "track_id", "left_semi")
        .join(model.artist_nationalities.select("artist_id", "nationality"), "artist_id")
    )
    brought = credits.groupBy("track_id", "nationality").agg(F.min("artist_id").alias("low"), F.max("artist_id").alias("high"))
    per_track = brought.groupBy("track_id").agg(F.array_sort(F.collect_list(F.struct("nationality", "low", "high"))).alias("all")).filter(F.size("all") > 1)
    first = per_track.select("all", F.posexplode("all").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
    one_artist = (F.col("a.low") == F.col("b.high")) & (F.col("a.high") == F.col("b.low"))
    return pairs.groupBy(F.col("a.nationality").alias("nationality_a"), F.col("b.nationality").alias("nationality_b")).agg(
        F.count("*").alias("tracks"), F.count_if(~one_artist).alias("joint_tracks")
    )


def tracks_by_year(model: Model) -> DataFrame:
    return _by_year(model.tracks)


def region_tracks_by_year(model: Model, codes=AFRICAN_CODES) -> DataFrame:
    return _by_year(model.tracks.join(region_track_ids(model, codes).select("track_id"), "track_id", "left_semi"))


def release_year_comparison(overall: DataFrame, regional: DataFrame, min_year: int = MIN_COMPARISON_YEAR) -> DataFrame:
    return (
        overall.select("year", F.col("tracks").alias("all_tracks"))
        .join(regional.select("year", F.col("tracks").alias("african_tracks")), "year", "full_outer")
        .filter(F.col("year") >= min_year)
    )


def release_year_long(comparison: DataFrame) -> DataFrame:
    return comparison.unpivot("year", ["all_tracks", "african_tracks"], "track_type", "tracks")


def genres_per_track_histogram(model: Model) -> DataFrame:
    counts = model.track_genres.groupBy("track_id").agg(F.count(F.lit(1)).alias("_g"))
    per_track = model.tracks.select("track_id").join(counts, "track_id", "left").select(
        F.coalesce("_g", F.lit(0)).cast("long").alias("genre_count")
    )
    return per_track.groupBy("genre_count").agg(F.count(F.lit(1)).cast("long").alias("tracks"))


def modal_genre_count(histogram: DataFrame) -> DataFrame:
    return histogram.orderBy(F.desc("tracks"), F.asc("genre_count")).limit(1)


def unique_genres_by_year(dated: DataFrame) -> DataFrame:
    return (
        dated.filter(F.col("release_date").isNotNull())
        .groupBy(F.year("release_date").cast("int").alias("year"))
        .agg(F.count_distinct("genre_name").cast("long").alias("genres"))
    )


def latest_year_top_genres(dated: DataFrame, k: int = 5) -> DataFrame:
    rows = dated.filter(F.col("release_date").isNotNull()).select(F.year("release_date").cast("int").alias("year"), "genre_name")
    latest = rows.agg(F.max("year").alias("year"))
    counts = rows.join(latest, "year").groupBy("year", "genre_name").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("genre_name")).limit(k).select(
        F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("genre_name"))).cast("int").alias("rank"),
        "year", "genre_name", "rows",
    )


def _ranked(df: DataFrame, k: int, *order) -> DataFrame:
    """The first k rows in ``order``, numbered 1..k (a top-k sort, then a window over k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def top_countries(model: Model, codes=AFRICAN_CODES, k: int = 10) -> DataFrame:
    nat = model.nationalities.filter(F.col("country_code").isin(list(codes)))
    counts = model.artist_nationalities.groupBy("nationality_id").agg(F.count_distinct("artist_id").cast("long").alias("artists"))
    joined = nat.join(counts, "nationality_id").select("country_name", "country_code", "nationality", "artists")
    return _ranked(joined, k, F.desc("artists"), F.asc_nulls_last("country_name"), F.asc_nulls_last("nationality"))


def top_artists_by_presence(model: Model, k: int = 20) -> DataFrame:
    presence = (
        model.artist_tracks.select("artist_id", "track_id")
        .join(model.playlist_tracks.select("track_id", "playlist_id"), "track_id")
        .groupBy("artist_id")
        .agg(F.count_distinct("playlist_id").cast("long").alias("_p"))
    )
    nat = model.artist_nationalities.select("artist_id", "nationality")
    rows = (
        model.artists.select("artist_id", "artist_name")
        .join(nat, "artist_id", "left")
        .join(presence, "artist_id", "left")
        .select("artist_name", "nationality", F.coalesce("_p", F.lit(0)).cast("long").alias("playlists"))
    )
    return _ranked(rows, k, F.desc("playlists"), F.asc_nulls_last("artist_name"), F.asc_nulls_last("nationality"))


def top_genres(model: Model, allowed=TOP_GENRES_ALLOWED, k: int = 20) -> DataFrame:
    counts = (
        model.track_genres.filter(F.col("genre_name").isin(list(allowed)))
        .groupBy("genre_name")
        .agg(F.count(F.lit(1)).cast("long").alias("tracks"))
    )
    return _ranked(counts, k, F.desc("tracks"), F.asc("genre_name"))
