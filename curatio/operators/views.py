"""Analysis views over the model: cohorts, regions, exposure facts and distributions.

The exposure fact has one row per playlist x track x artist x nationality (or
null) x genre (or null), and every distribution counts those rows.  The facts
themselves are built by :func:`user_track_facts` / :func:`cohort_track_facts`; the
distributions compute the same counts without materialising the fan-out: each
track's fan-out multiplicity per category is aggregated first (per track, small),
then joined once to playlist memberships and summed.  By distributivity the counts
equal counting the fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curatio.functions.text import name_key
from curatio.functions.vocab import AFRICAN, AFRICAN_CODES, ALGORITHMIC, ALLOWED_GENRES, NON_AFRICAN, PLATFORM_OWNER, USER
from curatio.operators.model import Model

PLAYLIST_COLS = ["playlist_id", "spotify_playlist_id", "playlist_name"]


def is_platform_owner(owner, platform: str = PLATFORM_OWNER):
    return name_key(owner) == F.lit(platform)


def classify_playlists(playlists: DataFrame, platform: str = PLATFORM_OWNER) -> DataFrame:
    """Every playlist with playlist_type 'Algorithmic' (platform owner) or 'User' (all others, null included)."""
    ptype = F.when(is_platform_owner(F.col("playlist_owner"), platform), F.lit(ALGORITHMIC)).otherwise(F.lit(USER))
    return playlists.withColumn("playlist_type", ptype)


def user_curated_playlists(playlists: DataFrame, platform: str = PLATFORM_OWNER) -> DataFrame:
    """Playlists with a known owner that is not the platform (null owners excluded)."""
    return playlists.filter(F.col("playlist_owner").isNotNull() & ~is_platform_owner(F.col("playlist_owner"), platform))


def region_flag(code_col, codes=AFRICAN_CODES):
    return F.when(code_col.isin(list(codes)), F.lit(AFRICAN)).otherwise(F.lit(NON_AFRICAN))


def flag_region(nationalities: DataFrame, codes=AFRICAN_CODES) -> DataFrame:
    return nationalities.withColumn("is_african_nationality", region_flag(F.col("country_code"), codes))


def allowed_genres(genres: DataFrame, allowed=ALLOWED_GENRES) -> DataFrame:
    return genres.filter(F.col("genre_name").isin(list(allowed)))


# ---------------------------------------------------------------- facts


def _artist_nationality_rows(model: Model, codes=AFRICAN_CODES) -> DataFrame:
    """(artist_id, nationality, country_code, is_african_nationality), one null row for an artist without links."""
    nat = flag_region(model.nationalities, codes).select(
        "nationality_id", "nationality", "country_code", "is_african_nationality"
    )
    links = model.artist_nationalities.select("artist_id", "nationality_id").join(nat, "nationality_id")
    return (
        model.artists.select("artist_id", "artist_name")
        .join(links, "artist_id", "left")
        .select(
            "artist_id",
            "artist_name",
            "nationality",
            "country_code",
            F.coalesce("is_african_nationality", F.lit(NON_AFRICAN)).alias("is_african_nationality"),
        )
    )


def _facts(model: Model, playlists: DataFrame, codes=AFRICAN_CODES) -> DataFrame:
    genres = model.track_genres.select("track_id", "genre_name")
    return (
        playlists.join(model.playlist_tracks.select("playlist_id", "track_id"), "playlist_id")
        .join(model.tracks.select("track_id", "canonical_track_id", "track_name", "release_date"), "track_id")
        .join(model.artist_tracks.select("track_id", "artist_id"), "track_id")
        .join(_artist_nationality_rows(model, codes), "artist_id")
        .join(genres, "track_id", "left")
    )


def user_track_facts(model: Model, platform: str = PLATFORM_OWNER, codes=AFRICAN_CODES) -> DataFrame:
    pl = user_curated_playlists(model.playlists, platform).select(*PLAYLIST_COLS)
    return _facts(model, pl, codes).select(
        "spotify_playlist_id", "playlist_name", "canonical_track_id", "track_name", "artist_name",
        "nationality", "country_code", "release_date", "is_african_nationality", "genre_name",
    )


def cohort_track_facts(model: Model, platform: str = PLATFORM_OWNER, codes=AFRICAN_CODES) -> DataFrame:
    pl = classify_playlists(model.playlists, platform).select(*PLAYLIST_COLS, "playlist_type")
    return _facts(model, pl, codes).select(
        "playlist_type", "spotify_playlist_id", "playlist_name", "canonical_track_id", "track_name",
        "artist_name", "nationality", "country_code", "is_african_nationality", "genre_name",
    )


# ---------------------------------------------------------------- per-track multiplicities


def _genre_multiplicity(model: Model) -> DataFrame:
    """(track_id, g) with g = number of genre links, at least 1 (a track without genres gives one null-genre row)."""
    counts = model.track_genres.groupBy("track_id").agg(F.count(F.lit(1)).alias("_ng"))
    return model.tracks.select("track_id").join(counts, "track_id", "left").select(
        "track_id", F.greatest(F.coalesce("_ng", F.lit(0)), F.lit(1)).cast("long").alias("g")
    )


def _artist_multiplicity(model: Model) -> DataFrame:
    """(artist_id, m) with m = number of nationality links, at least 1."""
    counts = model.artist_nationalities.groupBy("artist_id").agg(F.count(F.lit(1)).alias("_nn"))
    return model.artists.select("artist_id", "artist_name").join(counts, "artist_id", "left").select(
        "artist_id", "artist_name", F.greatest(F.coalesce("_nn", F.lit(0)), F.lit(1)).cast("long").alias("m")
    )


def _nationality_weights(model: Model, african_only: bool, codes=AFRICAN_CODES) -> DataFrame:
    """(track_id, nationality, w): fact rows of one playlist membership of the track, per nationality."""
    rows = model.artist_tracks.select("track_id", "artist_id").join(_artist_nationality_rows(model, codes), "artist_id")
    if african_only:
        rows = rows.filter(F.col("is_african_nationality") == AFRICAN)
    per_track = rows.groupBy("track_id", "nationality").agg(F.count(F.lit(1)).alias("_links"))
    return per_track.join(_genre_multiplicity(model), "track_id").select(
        "track_id", "nationality", (F.col("_links") * F.col("g")).alias("w")
    )


def _artist_weights(model: Model) -> DataFrame:
    """(track_id, artist_name, w): fact rows of one playlist membership of the track, per artist."""
    return (
        model.artist_tracks.select("track_id", "artist_id")
        .join(_artist_multiplicity(model), "artist_id")
        .join(_genre_multiplicity(model), "track_id")
        .select("track_id", "artist_name", (F.col("m") * F.col("g")).alias("w"))
    )


def _track_artist_rows(model: Model) -> DataFrame:
    """(track_id, a): fact rows of the track per genre, i.e. its artist-nationality combinations (tracks with artists only)."""
    return (
        model.artist_tracks.select("track_id", "artist_id")
        .join(_artist_multiplicity(model), "artist_id")
        .groupBy("track_id")
        .agg(F.sum("m").alias("a"))
    )


def _memberships(model: Model, playlists: DataFrame) -> DataFrame:
    """(playlist_id, track_id) of the given playlists; what else is known of a playlist is joined to the counts, which are fewer."""
    return playlists.select("playlist_id").join(model.playlist_tracks.select("playlist_id", "track_id"), "playlist_id")


def _share_of_playlist(df: DataFrame, rows_col: str = "_rows") -> DataFrame:
    """Each group's share of its playlist's rows; totals are summed map-side and joined, so no task holds a whole playlist."""
    totals = df.groupBy("playlist_id").agg(F.sum(rows_col).alias("_total"))
    return df.join(totals, "playlist_id").withColumn("proportion", F.col(rows_col).cast("double") / F.col("_total"))


# ---------------------------------------------------------------- distributions


def _nationality_counts(model: Model, playlists: DataFrame, african_only: bool, codes) -> DataFrame:
    return (
        _memberships(model, playlists)
        .join(_nationality_weights(model, african_only, codes), "track_id")
        .groupBy("playlist_id", "nationality")
        .agg(F.sum("w").alias("track_count"))
    )


def _nationality_distribution(model: Model, playlists: DataFrame, extra: list[str], african_only: bool, codes) -> DataFrame:
    counts = _nationality_counts(model, playlists, african_only, codes)
    return counts.join(playlists, "playlist_id").select(*extra, "spotify_playlist_id", "playlist_name", "nationality", "track_count")


def nationality_distribution(model: Model, platform: str = PLATFORM_OWNER, codes=AFRICAN_CODES) -> DataFrame:
    """Per user playlist and nationality (null kept as a group), the number of exposure fact rows."""
    pl = user_curated_playlists(model.playlists, platform).select(*PLAYLIST_COLS)
    return _nationality_distribution(model, pl, [], False, codes)


def cohort_nationality_distribution(model: Model, platform: str = PLATFORM_OWNER, codes=AFRICAN_CODES) -> DataFrame:
    """Per playlist of either cohort and African nationality, the number of exposure fact rows."""
    pl = classify_playlists(model.playlists, platform).select(*PLAYLIST_COLS, "playlist_type")
    return _nationality_distribution(model, pl, ["playlist_type"], True, codes)


def _genre_counts(model: Model, playlists: DataFrame, allowed, with_date: bool = False) -> DataFrame:
    genres = model.track_genres.filter(F.col("genre_name").isin(list(allowed))).select("track_id", "genre_name")
    rows = _memberships(model, playlists).join(_track_artist_rows(model), "track_id").join(genres, "track_id")
    keys = ["playlist_id", "genre_name"]
    if with_date:
        rows = rows.join(model.tracks.select("track_id", "release_date"), "track_id")
        keys.append("release_date")
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("track_count"), F.sum("a").alias("_rows"))


def _genre_groups(model: Model, playlists: DataFrame, extra: list[str], allowed, with_date: bool) -> DataFrame:
    out = [*extra, "spotify_playlist_id", "playlist_name", "genre_name"] + (["release_date"] if with_date else [])
    shares = _share_of_playlist(_genre_counts(model, playlists, allowed, with_date))
    return shares.join(playlists, "playlist_id").select(*out, "track_count", "proportion")


def genre_distribution(model: Model, allowed=ALLOWED_GENRES, platform: str = PLATFORM_OWNER) -> DataFrame:
    """Per user playlist and allowed genre: distinct tracks, and the share of the playlist's allowed-genre fact rows."""
    pl = user_curated_playlists(model.playlists, platform).select(*PLAYLIST_COLS)
    return _genre_groups(model, pl, [], allowed, with_date=False)


def genre_distribution_by_date(model: Model, allowed=ALLOWED_GENRES, platform: str = PLATFORM_OWNER) -> DataFrame:
    pl = user_curated_playlists(model.playlists, platform).select(*PLAYLIST_COLS)
    return _genre_groups(model, pl, [], allowed, with_date=True)


def cohort_genre_distribution(model: Model, allowed=ALLOWED_GENRES, platform: str = PLATFORM_OWNER) -> DataFrame:
    pl = classify_playlists(model.playlists, platform).select(*PLAYLIST_COLS, "playlist_type")
    return _genre_groups(model, pl, ["playlist_type"], allowed, with_date=False)


def _artist_counts(model: Model, playlists: DataFrame) -> DataFrame:
    return (
        _memberships(model, playlists)
        .join(_artist_weights(model), "track_id")
        .groupBy("playlist_id", "artist_name")
        .agg(F.count(F.lit(1)).alias("track_count"), F.sum("w").alias("_rows"))
    )


def _artist_groups(model: Model, playlists: DataFrame, extra: list[str]) -> DataFrame:
    shares = _share_of_playlist(_artist_counts(model, playlists))
    return shares.join(playlists, "playlist_id").select(*extra, "spotify_playlist_id", "playlist_name", "artist_name", "track_count", "proportion")


def artist_exposure(model: Model, platform: str = PLATFORM_OWNER) -> DataFrame:
    """Per user playlist and artist: distinct tracks, and the share of the playlist's fact rows."""
    pl = user_curated_playlists(model.playlists, platform).select(*PLAYLIST_COLS)
    return _artist_groups(model, pl, [])


def cohort_artist_exposure(model: Model, platform: str = PLATFORM_OWNER) -> DataFrame:
    pl = classify_playlists(model.playlists, platform).select(*PLAYLIST_COLS, "playlist_type")
    return _artist_groups(model, pl, ["playlist_type"])


def _long(model: Model, playlists: DataFrame, extra: list[str], african_only: bool, allowed, codes) -> DataFrame:
    """The counts of the three distributions as one table; the playlists' names are joined to it once."""
    counts = {
        "nationality": _nationality_counts(model, playlists, african_only, codes).withColumnRenamed("nationality", "category"),
        "genre": _genre_counts(model, playlists, allowed).withColumnRenamed("genre_name", "category"),
        "artist": _artist_counts(model, playlists).withColumnRenamed("artist_name", "category"),
    }
    parts = [df.select("playlist_id", F.lit(d).alias("dimension"), "category", "track_count") for d, df in counts.items()]
    return reduce(DataFrame.unionByName, parts).join(playlists, "playlist_id").select(
        *extra, "dimension", "spotify_playlist_id", "playlist_name", "category", "track_count"
    )


def exposure_long(model: Model, allowed=ALLOWED_GENRES, platform: str = PLATFORM_OWNER, codes=AFRICAN_CODES) -> DataFrame:
    """(dimension, spotify_playlist_id, playlist_name, category, track_count) over user playlists."""
    pl = user_curated_playlists(model.playlists, platform).select(*PLAYLIST_COLS)
    return _long(model, pl, [], False, allowed, codes)


def cohort_exposure(model: Model, allowed=ALLOWED_GENRES, platform: str = PLATFORM_OWNER, codes=AFRICAN_CODES) -> DataFrame:
    """The long form over both cohorts, with playlist_type (nationality: African only)."""
    pl = classify_playlists(model.playlists, platform).select(*PLAYLIST_COLS, "playlist_type")
    return _long(model, pl, ["playlist_type"], True, allowed, codes)


VIEW_BUILDERS = {
    "classify_playlists": lambda m: classify_playlists(m.playlists).select("spotify_playlist_id", "playlist_name", "playlist_owner", "playlist_type"),
    "user_curated_playlists": lambda m: user_curated_playlists(m.playlists).select("spotify_playlist_id", "playlist_name", "playlist_owner"),
    "user_track_facts": user_track_facts,
    "cohort_track_facts": cohort_track_facts,
    "nationality_distribution": nationality_distribution,
    "cohort_nationality_distribution": cohort_nationality_distribution,
    "genre_distribution": genre_distribution,
    "artist_exposure": artist_exposure,
    "cohort_genre_distribution": cohort_genre_distribution,
    "cohort_artist_exposure": cohort_artist_exposure,
}


def register_views(model: Model) -> list[str]:
    """Register the ten analysis views as temporary views for SQL users; returns their names."""
    for name, build in VIEW_BUILDERS.items():
        build(model).createOrReplaceTempView(name)
    return list(VIEW_BUILDERS)
