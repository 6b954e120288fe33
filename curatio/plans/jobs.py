"""End-to-end jobs: each takes a SparkSession and the folder of source tables.

Source tables are ``<source_dir>/<name>.parquet``.  Jobs over the exposure model
load it once into the session's workspace (see :mod:`curatio.plans.warehouse`)
and read it back; the cleaning and crawl jobs work on the source tables directly.
Every job returns a lazy DataFrame; jobs named "extract", "load" or "views" also
write their outputs, as noted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curatio.functions.text import blank_to_null as _blank_to_null
from curatio.operators import clean as C
from curatio.operators import cohorts as K
from curatio.operators import concentration as S
from curatio.operators import contingency as X
from curatio.operators import crawl as R
from curatio.operators import influence as I
from curatio.operators import ledger as L
from curatio.operators import model as M
from curatio.operators import permutation as T
from curatio.operators import profile as P
from curatio.operators import songs as N
from curatio.operators import views as V
from curatio.plans import warehouse as W
from curatio.sources import store
from curatio.sources.extracts import write_extract
from curatio.sources.tables import read_source, source_path

INSERT_SPLIT_BATCH = 20
DIMENSIONS = ("nationality", "genre", "artist")


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def _model(spark: SparkSession, source_dir: str) -> M.Model:
    return W.warehouse_model(spark, source_dir)


def _extract(spark: SparkSession, source_dir: str, out: DataFrame, name: str, inputs: list[str]) -> DataFrame:
    """Compute ``out`` once, into a Parquet table; write the CSV files from it and return it."""
    fp = store.fingerprint(spark, [source_path(source_dir, n) for n in inputs])
    folder = f"{store.workspace(spark)}/extracts-{fp}/{uuid.uuid4().hex}"
    out.write.parquet(f"{folder}/{name}.parquet")
    table = spark.read.schema(out.schema).parquet(f"{folder}/{name}.parquet")
    write_extract(table, f"{folder}/{name}")
    return table


# ---------------------------------------------------------------- crawl extracts


def flatten_playlist_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.flatten_playlist_search(_src(spark, source_dir, "playlist_search_pages"))


def dedup_playlist_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.dedup_playlist_hits(flatten_playlist_search(spark, source_dir))


def extract_playlist_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deduplicated search extract; also written as CSV files with a header row."""
    out = R.search_extract(flatten_playlist_search(spark, source_dir))
    return _extract(spark, source_dir, out, "playlist_search", ["playlist_search_pages"])


def extract_playlist_search_short(spark: SparkSession, source_dir: str) -> DataFrame:
    out = R.search_extract_short(flatten_playlist_search(spark, source_dir))
    return _extract(spark, source_dir, out, "playlist_search_short", ["playlist_search_pages"])


def playlist_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versions of every playlist found by searches, stored once for the same pages."""
    fp = store.fingerprint(spark, [source_path(source_dir, "playlist_search_pages")])
    path = f"{store.workspace(spark)}/playlist-history-{fp}"
    history = R.playlist_history(_src(spark, source_dir, "playlist_search_pages"))
    if not store.exists(spark, f"{path}/_SUCCESS"):
        history.write.mode("overwrite").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def flatten_playlist_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.flatten_playlist_items(_src(spark, source_dir, "playlist_item_pages"))


def enrich_track_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return R.enrich_track_genres(flatten_playlist_items(spark, source_dir), _src(spark, source_dir, "artist_lookups"))


def extract_playlist_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flat track extract of the latest page fetches; also written as CSV files with a header row."""
    out = R.track_extract(_src(spark, source_dir, "playlist_item_pages"), _src(spark, source_dir, "artist_lookups"))
    return _extract(spark, source_dir, out, "playlist_items", ["playlist_item_pages", "artist_lookups"])


# ---------------------------------------------------------------- cleaning


def blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return _blank_to_null(_src(spark, source_dir, "raw_tracks"))


def normalize_release_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.normalize_release_date(_src(spark, source_dir, "raw_tracks"))


def flag_singles(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.flag_singles(_src(spark, source_dir, "raw_tracks"))


def valid_album_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.valid_album_rows(_src(spark, source_dir, "raw_tracks"))


def normalize_artist_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.normalize_artist_names(_src(spark, source_dir, "raw_artist_nationalities"))


def explode_nationalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.explode_nationalities(_src(spark, source_dir, "raw_artist_nationalities"))


def explode_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.explode_genres(_src(spark, source_dir, "raw_tracks"))


# ---------------------------------------------------------------- the model


def canonical_track_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.canonical_track_ids(M.stage_tracks(_src(spark, source_dir, "raw_tracks")))


def track_artist_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.track_artist_pairs(M.stage_tracks(_src(spark, source_dir, "raw_tracks")))


def split_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model tracks that are one song with others, so that exposure counts the song repeatedly."""
    store.checkpoint_dir(spark)
    return N.split_songs(M.stage_tracks(_src(spark, source_dir, "raw_tracks")))


def match_playlists_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = M.stage_tracks(_src(spark, source_dir, "raw_tracks"))
    return M.match_playlists_by_name(staged, M.build_playlists(_src(spark, source_dir, "raw_playlists")))


def insert_if_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Albums of batches from 20 on inserted into the album table of the earlier batches."""
    clean = M.clean_tracks(_src(spark, source_dir, "raw_tracks"))
    early = clean.filter(F.col("batch_no") < INSERT_SPLIT_BATCH)
    late = clean.filter(F.col("batch_no") >= INSERT_SPLIT_BATCH)
    existing = M.build_albums(early)
    incoming = M.album_rows(late).select("spotify_album_id", "album_name", F.col("release_day").alias("release_date"), "src_pos")
    added = M.insert_if_absent(existing, incoming, ["spotify_album_id"], M.SRC_ORDER)
    return existing.withColumn("origin", F.lit("existing")).unionByName(added.withColumn("origin", F.lit("incoming")))


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    store.checkpoint_dir(spark)
    genres = M.build_genres(M.clean_tracks(_src(spark, source_dir, "raw_tracks")))
    return M.assign_surrogate_keys(genres, ["genre_name"], "genre_id")


def constraint_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    ms = W.warehouse_store(spark, source_dir)
    return ms.read("rejects").select("src_pos", "reason")


def build_playlists(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).playlists.select(
        "spotify_playlist_id", "playlist_name", "playlist_owner", "number_of_tracks", "number_of_followers",
        "spotify_playlist_url", "is_public",
    )


def build_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).tracks.select("canonical_track_id", "track_name", "release_date", "is_single")


def build_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).albums.select("spotify_album_id", "album_name", "release_date")


def build_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).genres.select("genre_name")


def build_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).artists.select("name_key", "artist_name")


def build_nationalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).nationalities.select("nationality", "country_name", "country_code")


def bridge_artist_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).artist_tracks.select("canonical_track_id", "artist_name")


def bridge_playlist_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).playlist_tracks.select("spotify_playlist_id", "canonical_track_id")


def bridge_track_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).track_genres.select("canonical_track_id", "genre_name")


def bridge_album_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).album_playlist.select("spotify_album_id", "spotify_playlist_id")


def bridge_artist_nationalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return _model(spark, source_dir).artist_nationalities.select("artist_name", "nationality")


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load (or re-load, adding nothing) the model and report (table_name, rows)."""
    ms = W.load_warehouse(spark, source_dir, W.model_root(spark, source_dir))
    return W.table_sizes(ms)


def load_warehouse_from_crawl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load (or re-load, adding nothing) the model from the stored crawl pages and report (table_name, rows)."""
    return W.table_sizes(W.load_warehouse_from_crawl(spark, source_dir, W.model_root(spark, source_dir, "crawl-model", W.CRAWL_SOURCES)))


def crawl_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the crawler still has to fetch: playlists from some page on, and artists to look up."""
    return R.crawl_worklist(*(_src(spark, source_dir, n) for n in ("playlist_search_pages", "playlist_item_pages", "artist_lookups")))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of each input of the model took effect, and why the others did not."""
    ms = W.warehouse_store(spark, source_dir)
    return L.tally(
        {
            "raw_tracks": L.track_outcomes(ms.staged(), ms.read("playlists"), ms.read("artists")),
            "raw_playlists": L.playlist_outcomes(_src(spark, source_dir, "raw_playlists")),
            "countries": L.country_outcomes(_src(spark, source_dir, "countries")),
            "raw_artist_nationalities": L.nationality_entry_outcomes(
                _src(spark, source_dir, "raw_artist_nationalities"), ms.read("artists"), ms.read("nationalities")
            ),
        }
    )


def load_batches_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw_tracks batches not loaded yet, one by one, and report table sizes."""
    ms = W.load_batches_incremental(spark, source_dir, W.batch_model_root(spark, source_dir))
    return W.table_sizes(ms)


# ---------------------------------------------------------------- views


def classify_playlists(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.classify_playlists(_model(spark, source_dir).playlists).select(
        "spotify_playlist_id", "playlist_name", "playlist_owner", "playlist_type"
    )


def user_curated_playlists(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.user_curated_playlists(_model(spark, source_dir).playlists).select(
        "spotify_playlist_id", "playlist_name", "playlist_owner"
    )


def flag_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.flag_region(_model(spark, source_dir).nationalities).select("nationality", "country_code", "is_african_nationality")


def allowed_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.allowed_genres(_model(spark, source_dir).genres).select("genre_name")


def user_track_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.user_track_facts(_model(spark, source_dir))


def cohort_track_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.cohort_track_facts(_model(spark, source_dir))


def nationality_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.nationality_distribution(_model(spark, source_dir))


def cohort_nationality_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.cohort_nationality_distribution(_model(spark, source_dir))


def genre_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.genre_distribution(_model(spark, source_dir))


def genre_distribution_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.genre_distribution_by_date(_model(spark, source_dir))


def artist_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.artist_exposure(_model(spark, source_dir))


def cohort_genre_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.cohort_genre_distribution(_model(spark, source_dir))


def cohort_artist_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    return V.cohort_artist_exposure(_model(spark, source_dir))


def exposure_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return _long(spark, source_dir)


def analysis_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the ten analysis views for SQL and report (view_name, rows)."""
    names = V.register_views(_model(spark, source_dir))
    parts = [spark.table(n).select(F.lit(n).alias("view_name")) for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("view_name").agg(F.count(F.lit(1)).cast("long").alias("rows"))


# ---------------------------------------------------------------- profile


def entity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.entity_counts(_model(spark, source_dir))


def relationship_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.relationship_averages(_model(spark, source_dir))


def missing_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.missing_name_counts(_model(spark, source_dir))


def unknown_genre_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.unknown_genre_tracks(_model(spark, source_dir))


def artists_without_nationality(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.artists_without_nationality(_model(spark, source_dir))


def artists_to_research(spark: SparkSession, source_dir: str) -> DataFrame:
    """The artists without a nationality, with the reason and the exposure at stake."""
    return P.artists_to_research(_model(spark, source_dir), _src(spark, source_dir, "raw_artist_nationalities"))


def nationality_collaborations(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many user-playlist tracks join each pair of nationalities."""
    return P.nationality_collaborations(_model(spark, source_dir))


def artist_region_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.artist_region_split(_model(spark, source_dir))


def region_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.region_tracks(_model(spark, source_dir))


def playlist_region_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.playlist_region_presence(_model(spark, source_dir))


def cross_nationality_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.cross_nationality_tracks(_model(spark, source_dir))


def tracks_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.tracks_by_year(_model(spark, source_dir))


def region_tracks_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.region_tracks_by_year(_model(spark, source_dir))


def release_year_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    m = _model(spark, source_dir)
    return P.release_year_comparison(P.tracks_by_year(m), P.region_tracks_by_year(m))


def release_year_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.release_year_long(release_year_comparison(spark, source_dir))


def genres_per_track_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.genres_per_track_histogram(_model(spark, source_dir))


def modal_genre_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.modal_genre_count(genres_per_track_histogram(spark, source_dir))


def unique_genres_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.unique_genres_by_year(genre_distribution_by_date(spark, source_dir))


def latest_year_top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.latest_year_top_genres(genre_distribution_by_date(spark, source_dir))


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.top_countries(_model(spark, source_dir))


def top_artists_by_presence(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.top_artists_by_presence(_model(spark, source_dir))


def top_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    return P.top_genres(_model(spark, source_dir))


def _metrics(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """A one-row frame as (metric, value double) rows."""
    names = names or df.columns
    return df.select(*[F.col(c).cast("double").alias(c) for c in names]).unpivot([], names, "metric", "value")


def overview_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The overview page's profile in long form: one (metric, value) row per figure."""
    m = _model(spark, source_dir)
    cross = P.cross_nationality_tracks(m).agg(
        F.coalesce(F.sum(F.when(F.col("label") == "Cross-national", F.col("tracks"))), F.lit(0)).alias("cross_national_tracks"),
        F.coalesce(F.sum(F.when(F.col("label") == "Single-national", F.col("tracks"))), F.lit(0)).alias("single_national_tracks"),
    )
    parts = [
        _metrics(P.entity_counts(m)),
        _metrics(P.relationship_averages(m)),
        _metrics(P.missing_name_counts(m)),
        _metrics(P.artist_region_split(m)),
        _metrics(P.playlist_region_presence(m)),
        _metrics(P.unknown_genre_tracks(m).withColumnRenamed("tracks", "unknown_genre_tracks")),
        _metrics(P.artists_without_nationality(m).withColumnRenamed("artists", "artists_without_nationality")),
        _metrics(cross),
        _metrics(P.modal_genre_count(P.genres_per_track_histogram(m)).select(F.col("genre_count").alias("modal_genre_count"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- within-user statistics


def _long(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.analysis_table(spark, source_dir, "exposure_long")


def _cohort_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.analysis_table(spark, source_dir, "cohort_exposure")


def rank_within_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.rank_within_playlist(_long(spark, source_dir))


def top_k_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.top_k_share(_long(spark, source_dir), k=10)


def top_k_share_by_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.top_k_share_by_playlist(_long(spark, source_dir), k=10)


def concentration_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.concentration_ratio(_long(spark, source_dir), k=10, dimensions=DIMENSIONS)


def concentration_by_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.concentration_by_playlist(_long(spark, source_dir), k=10)


def concentration_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.concentration_summary(concentration_by_playlist(spark, source_dir))


def gini_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.gini_overall(_long(spark, source_dir), DIMENSIONS)


def gini_by_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.gini_by_playlist(_long(spark, source_dir))


def shannon_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.shannon_diversity(_long(spark, source_dir))


def most_diverse_playlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.most_diverse_playlist(shannon_diversity(spark, source_dir))


def playlist_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.playlist_names(_long(spark, source_dir))


def bias_metric_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.bias_metric_report(concentration_by_playlist(spark, source_dir))


def contingency_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.contingency_table(_long(spark, source_dir))


def chi2_homogeneity(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.chi2_homogeneity(_long(spark, source_dir), dimensions=DIMENSIONS)


def chi2_heterogeneity(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.chi2_heterogeneity(_long(spark, source_dir), dimensions=DIMENSIONS)


def stored_cell_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson residuals of the stored cells of the pruned playlist x category matrix."""
    cells = X.contingency_table(_long(spark, source_dir))
    return X.stored_cell_residuals(cells, "spotify_playlist_id")


def pearson_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson residuals of every playlist x kept category cell, zero cells included."""
    cells = X.contingency_table(_long(spark, source_dir))
    return X.pearson_residuals(cells, "spotify_playlist_id", blocks=_blocks(spark))


def _blocks(spark: SparkSession) -> int:
    return max(8, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def playlist_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concentration and Gini of all user exposure with each playlist left out in turn."""
    store.checkpoint_dir(spark)
    return I.playlist_influence(_long(spark, source_dir), k=10)


def audience_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of the followers that user playlists reach, beside its share of exposure."""
    return I.audience_exposure(_long(spark, source_dir), _model(spark, source_dir).playlists)


def matrix_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Playlist and category totals of the pruned matrix; with them, stored cells give every expected count."""
    return X.matrix_totals(X.contingency_table(_long(spark, source_dir)), "spotify_playlist_id")


def residual_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.residual_drivers(_long(spark, source_dir))


def within_user_bias_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline within-user statistics per dimension as (dimension, metric, value)."""
    long = _long(spark, source_dir)
    summary = S.concentration_summary(S.concentration_by_playlist(long, k=10)).select(
        "dimension",
        F.col("expected").alias("expected_cr"),
        F.col("mean_observed").alias("mean_observed_cr"),
        "mean_delta",
        "mean_ratio",
    )
    gini = S.gini_overall(long, DIMENSIONS).select("dimension", "gini")
    het = X.chi2_heterogeneity(long, dimensions=DIMENSIONS).select(
        "dimension", "chi2", "dof", "p_value",
        F.when(F.col("decision") == "Reject homogeneity", F.lit(1.0))
        .when(F.col("decision") == "Fail to reject", F.lit(0.0))
        .alias("reject"),
    )
    wide = summary.join(gini, "dimension", "full_outer").join(het, "dimension", "full_outer")
    metrics = ["expected_cr", "mean_observed_cr", "mean_delta", "mean_ratio", "gini", "chi2", "dof", "p_value", "reject"]
    return wide.select("dimension", *[F.col(c).cast("double").alias(c) for c in metrics]).unpivot(
        ["dimension"], metrics, "metric", "value"
    )


# ---------------------------------------------------------------- cohort comparison


def chi2_independence(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.chi2_independence(_cohort_long(spark, source_dir), dimensions=DIMENSIONS)


def chi2_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.chi2_contributions(_cohort_long(spark, source_dir)).select(
        "rank", F.col("category").alias("artist_name"), "contribution"
    )


def js_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.js_divergence(_cohort_long(spark, source_dir), dimensions=DIMENSIONS)


def cohort_permutation_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the cohorts differ more than relabelled playlists do, per dimension."""
    store.checkpoint_dir(spark)
    return T.cohort_permutation_test(_cohort_long(spark, source_dir), dimensions=DIMENSIONS)


def cohort_nationality_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which African nationalities user playlists favour over algorithmic ones, among music of the same year."""
    return K.nationality_odds(_model(spark, source_dir))


def cohort_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.cohort_shares(_cohort_long(spark, source_dir))


def cohort_share_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.cohort_share_range(cohort_shares(spark, source_dir))


def cohort_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """User vs algorithmic playlists per dimension as (dimension, metric, value)."""
    cl = _cohort_long(spark, source_dir)
    ind = K.chi2_independence(cl, dimensions=DIMENSIONS).select(
        "dimension", "chi2", "dof", "p_value", "cramers_v",
        F.when(F.col("decision") == "Reject independence", F.lit(1.0))
        .when(F.col("decision") == "Fail to reject", F.lit(0.0))
        .alias("reject"),
    )
    js = K.js_divergence(cl, dimensions=DIMENSIONS).select("dimension", F.col("js").alias("js_divergence"), F.col("n_categories").alias("js_categories"))
    wide = ind.join(js, "dimension", "full_outer")
    metrics = ["chi2", "dof", "p_value", "cramers_v", "reject", "js_divergence", "js_categories"]
    return wide.select("dimension", *[F.col(c).cast("double").alias(c) for c in metrics]).unpivot(
        ["dimension"], metrics, "metric", "value"
    )
