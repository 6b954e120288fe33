"""Loading the raw extracts into the exposure model, in full or batch by batch.

Storage layout under a model folder ``root``:
  <table>/        the eleven model tables (Parquet), plus ``track_keys`` (the
                  canonical id of each (track_name, artist_name) pair)
  rejects/        raw track rows that break a rule, with the reason
  _staged/b=-1/   cleaned raw rows of a full load with canonical ids, without the
                  columns that only albums need (cuts lineage)
  _inbox/         raw rows by batch, as the batches were when they were loaded
  _unresolved/    rows by batch whose pair had no track id when the batch was loaded
  _pending/       what each pending batch adds to each table
  _batches/<n>    marker file of each committed batch
  _complete       marker file written when a full load has finished

Every insert is "insert if absent": new rows are those whose natural key the
table lacks, the first in the load order wins, and ids continue after the
current maximum.  Running a load again, or re-running a batch that stopped half
way, therefore adds nothing that is already there.  Entities are written before
the bridges that reference them.
"""

from __future__ import annotations

import hashlib
import warnings
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from curatio.operators import crawl as R
from curatio.operators import model as M
from curatio.operators import views as V
from curatio.operators.model import Model
from curatio.sources import store
from curatio.sources.tables import read_source, source_path

MODEL_SOURCES = ("raw_tracks", "raw_playlists", "raw_artist_nationalities", "countries")
CRAWL_SOURCES = ("playlist_search_pages", "playlist_item_pages", "artist_lookups", "raw_artist_nationalities", "countries")
FULL_LOAD = -1

ENTITY_IDS = {
    "playlists": "playlist_id",
    "tracks": "track_id",
    "albums": "album_id",
    "artists": "artist_id",
    "nationalities": "nationality_id",
    "genres": "genre_id",
}

# bridge -> (entity, id column, bridge column, entity column) for both sides
BRIDGE_SIDES = {
    "artist_tracks": (("artists", "artist_id", "artist_name", "artist_name"), ("tracks", "track_id", "canonical_track_id", "canonical_track_id")),
    "playlist_tracks": (("playlists", "playlist_id", "spotify_playlist_id", "spotify_playlist_id"), ("tracks", "track_id", "canonical_track_id", "canonical_track_id")),
    "track_genres": (("tracks", "track_id", "canonical_track_id", "canonical_track_id"), ("genres", "genre_id", "genre_name", "genre_name")),
    "album_playlist": (("albums", "album_id", "spotify_album_id", "spotify_album_id"), ("playlists", "playlist_id", "spotify_playlist_id", "spotify_playlist_id")),
    "artist_nationalities": (("artists", "artist_id", "artist_name", "artist_name"), ("nationalities", "nationality_id", "nationality", "nationality")),
}


class ModelStore:
    """Reads and appends the tables of one model folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def has(self, table: str) -> bool:
        return store.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: str) -> DataFrame:
        """A table as it is now; its schema is looked up in the files only once."""
        if table not in self._schemas:
            self._schemas[table] = self.spark.read.parquet(self.path(table)).schema
        return self.spark.read.schema(self._schemas[table]).parquet(self.path(table))

    def staged(self) -> DataFrame:
        """The cleaned raw rows of a full load with their canonical track ids (columns as in ``link_columns``)."""
        return self.spark.read.parquet(self.path(f"_staged/b={FULL_LOAD}"))

    def max_id(self, table: str, id_col: str) -> int:
        if not self.has(table):
            return 0
        return self.read(table).agg(F.max(id_col)).first()[0] or 0

    def append_new(self, table: str, incoming: DataFrame, key: Sequence[str], id_col: str | None = None) -> None:
        """Append the rows of ``incoming`` (unique by ``key``) whose key the table lacks."""
        new = incoming
        if self.has(table):
            new = incoming.join(self.read(table).select(*key), list(key), "left_anti")
        if id_col is not None:
            base = self.max_id(table, id_col)
            new = new.select(
                (F.monotonically_increasing_id() + F.lit(base + 1)).cast("long").alias(id_col), *incoming.columns
            )
        new.write.mode("append").parquet(self.path(table))

    def model(self) -> Model:
        return Model(loader=self.read)

    def committed_batches(self) -> set[int]:
        return {int(n) for n in store.list_names(self.spark, self.path("_batches")) if n.lstrip("-").isdigit()}

    def commit_batch(self, batch_no: int) -> None:
        """Record a batch whose tables are all written (a marker file, created once its writes are done)."""
        store.write_marker(self.spark, self.path(f"_batches/{batch_no}"), "committed")

    def complete(self) -> bool:
        return store.exists(self.spark, f"{self.root}/_complete")


def bridge_with_ids(ms: ModelStore, bridge: str, natural: DataFrame, *also: str) -> DataFrame:
    (e1, id1, b1, k1), (e2, id2, b2, k2) = BRIDGE_SIDES[bridge]
    left = ms.read(e1).select(F.col(k1).alias(b1), id1)
    right = ms.read(e2).select(F.col(k2).alias(b2), id2)
    return natural.join(left, b1).join(right, b2).select(id1, id2, *M.BRIDGE_KEYS[bridge], *also)


def in_parallel(tasks: Sequence[Callable[[], None]]) -> None:
    """Run independent table writes as concurrent Spark jobs; re-raise the first failure.

    The writes of one load step (the four entity tables, then the five bridges)
    do not read each other, so their jobs can share the cluster instead of
    queueing one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        for f in [pool.submit(t) for t in tasks]:
            f.result()


def load_static(ms: ModelStore, raw_playlists: DataFrame, countries: DataFrame, order: Sequence[str] = M.SRC_ORDER) -> None:
    """Insert the entities that do not come from raw_tracks: playlists and nationalities."""
    in_parallel(
        [
            lambda: ms.append_new("playlists", M.build_playlists(raw_playlists, order), M.ENTITY_KEYS["playlists"], ENTITY_IDS["playlists"]),
            lambda: ms.append_new("nationalities", M.build_nationalities(countries), M.ENTITY_KEYS["nationalities"], ENTITY_IDS["nationalities"]),
        ]
    )


def load_rows(ms: ModelStore, rows: DataFrame, raw_artist_nationalities: DataFrame, order: Sequence[str]) -> None:
    """Insert all raw track rows into the model at once (static entities must be loaded)."""
    spark = ms.spark
    names = ["track_name", "artist_name"]
    clean = M.clean_tracks(rows)
    new_keys = M.track_keys(clean, order)
    if ms.has("track_keys"):
        new_keys = new_keys.join(ms.read("track_keys").select(*names), names, "left_anti")
    new_keys.withColumn("loaded_in", F.lit(FULL_LOAD).cast("long")).write.mode("append").parquet(ms.path("track_keys"))
    resolved = M.attach_canonical_ids(M.link_columns(clean, order), ms.read("track_keys").select(*names, "canonical_track_id"))
    staged_path = ms.path(f"_staged/b={FULL_LOAD}")
    resolved.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema(resolved.schema).parquet(staged_path)

    entities = {
        "tracks": M.build_tracks(staged, order),
        "albums": M.build_albums(clean, order),
        "artists": M.build_artists(clean, order),
        "genres": M.build_genres(clean),
    }
    bridges = {
        "artist_tracks": lambda: M.bridge_artist_tracks(M.track_artist_pairs(staged), ms.read("artists")),
        "playlist_tracks": lambda: M.bridge_playlist_tracks(staged, ms.read("playlists")),
        "track_genres": lambda: M.bridge_track_genres(staged),
        "album_playlist": lambda: M.bridge_album_playlist(clean, ms.read("playlists")),
        "artist_nationalities": lambda: M.bridge_artist_nationalities(raw_artist_nationalities, ms.read("artists"), ms.read("nationalities")),
    }
    # entity tables, then each bridge as soon as the entity tables it references are written
    with ThreadPoolExecutor(max_workers=len(entities) + len(bridges)) as pool:
        written = {t: pool.submit(ms.append_new, t, df, M.ENTITY_KEYS[t], ENTITY_IDS[t]) for t, df in entities.items()}

        def after(deps: Sequence[str], name: str) -> None:
            for d in deps:
                written[d].result()
            append_links(ms, name, bridges[name]())

        started = [pool.submit(after, [side[0] for side in BRIDGE_SIDES[name] if side[0] in written], name) for name in bridges]
        for f in [*written.values(), *started]:
            f.result()


def append_links(ms: ModelStore, bridge: str, natural: DataFrame) -> None:
    """Append the links of ``natural`` that the bridge lacks."""
    bridge_with_ids(ms, bridge, absent(ms, bridge, natural)).write.mode("append").parquet(ms.path(bridge))


def absent(ms: ModelStore, table: str, rows: DataFrame) -> DataFrame:
    """The rows whose natural key the table lacks."""
    key = M.ENTITY_KEYS.get(table) or M.BRIDGE_KEYS[table]
    return rows.join(ms.read(table).select(*key), key, "left_anti") if ms.has(table) else rows


class PendingModel(ModelStore):
    """A model as it will be once its pending batches are loaded.

    What they add is worked out for all of them at once: each new row with the batch (``load``) that brings it.  So the
    stored tables are looked through once a run, not once a batch, and a batch is loaded by appending its own rows.
    """

    def __init__(self, ms: ModelStore):
        super().__init__(ms.spark, ms.root)
        self.stored = ms
        self.added: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        if table not in self.added:
            return self.stored.read(table)
        new = self.added[table].drop("load")
        return self.stored.read(table).unionByName(new) if self.stored.has(table) else new

    def add(self, table: str, rows: DataFrame) -> None:
        path = self.path(f"_pending/{table}")
        rows.write.mode("overwrite").partitionBy("load").parquet(path)
        self.added[table] = self.spark.read.schema(rows.schema).parquet(path)

    def add_entities(self, table: str, rows: DataFrame) -> None:
        new_id = F.monotonically_increasing_id() + F.lit(self.stored.max_id(table, ENTITY_IDS[table]) + 1)
        self.add(table, absent(self.stored, table, rows).select(new_id.cast("long").alias(ENTITY_IDS[table]), *rows.columns))

    def add_links(self, bridge: str, links: DataFrame) -> None:
        """Add links, each with the first batch that brings it; a link may be given many times."""
        key = M.BRIDGE_KEYS[bridge]
        firsts = absent(self.stored, bridge, links.groupBy(*key).agg(F.min("load").alias("load")))
        self.add(bridge, bridge_with_ids(self, bridge, firsts, "load"))

    def append(self, table: str, batch_no: int) -> None:
        """Append what a batch adds to a stored table."""
        self.added[table].filter(F.col("load") == batch_no).drop("load").write.mode("append").parquet(self.path(table))


def sort_out(ms: ModelStore, rows: DataFrame, done: set[int]) -> PendingModel:
    """Work out what each pending batch adds to the model (static entities must be loaded).

    A row takes effect with its own batch, or if its (track_name, artist_name) pair has no track id by then, with the
    later batch that brings the pair's first id.  Rows that still wait for an id when their batch is loaded are kept in
    ``_unresolved``, so a later run reads only those of earlier batches.
    """
    spark, order = ms.spark, M.BATCH_ORDER
    names = ["track_name", "artist_name"]
    pending = PendingModel(ms)
    clean = M.clean_tracks(rows)
    new_keys = M.track_keys(clean, order, "batch_no")
    if ms.has("track_keys"):
        new_keys = new_keys.join(ms.read("track_keys").select(*names), names, "left_anti")
    pending.add("track_keys", new_keys.select(*names, "canonical_track_id", F.col("batch_no").cast("long").alias("loaded_in"), F.col("batch_no").alias("load")))
    # keys of a batch that stopped half way are stored, but come with that batch all the same
    since = F.when(~F.col("loaded_in").isin(sorted(done)), F.col("loaded_in").cast("int"))
    keys = pending.read("track_keys").select(*names, "canonical_track_id", since.alias("since"))
    linked = M.link_columns(clean, order)
    resolved = M.attach_canonical_ids(linked, keys)
    unresolved = ms.path("_unresolved")
    if done and store.exists(spark, unresolved):
        waiting = spark.read.schema(StructType(list(linked.schema)).add("b", IntegerType())).parquet(unresolved).filter(F.col("b").isin(sorted(done)))
        resolved = resolved.unionByName(waiting.drop("b").join(keys.filter("since is not null"), names))
    staged_path = ms.path("_pending/_staged")
    resolved = resolved.select("*", F.greatest("batch_no", "since").alias("load")).drop("since")
    resolved.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.schema(resolved.schema).parquet(staged_path)
    clean = clean.withColumn("load", F.col("batch_no"))

    late = staged.filter("track_name is not null and artist_name is not null and (canonical_track_id is null or load > batch_no)")
    late = late.filter(~F.col("batch_no").isin(sorted(done))).select(F.col("batch_no").alias("b"), *linked.columns)
    in_parallel(
        [
            lambda: late.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("b").parquet(unresolved),
            lambda: pending.add_entities("tracks", M.build_tracks(staged, ("load", *order), "load")),
            lambda: pending.add_entities("albums", M.build_albums(clean, order, "load")),
            lambda: pending.add_entities("artists", M.build_artists(clean, order, "load")),
            lambda: pending.add_entities("genres", M.genres_met(clean, "load").groupBy("genre_name").agg(F.min("load").alias("load"))),
        ]
    )
    credits = staged.filter("canonical_track_id is not null").select("canonical_track_id", "artist_name", "load")
    in_parallel(
        [
            lambda: pending.add_links("artist_tracks", credits.join(pending.read("artists").select("artist_name"), "artist_name", "left_semi")),
            lambda: pending.add_links("playlist_tracks", M.in_playlists(M.playlist_track_links(staged, "load"), ms.read("playlists"))),
            lambda: pending.add_links("track_genres", M.track_genre_links(staged, "load")),
            lambda: pending.add_links("album_playlist", M.in_playlists(M.album_playlist_links(clean, "load"), ms.read("playlists"))),
        ]
    )
    return pending


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, source_dir, name) for name in MODEL_SOURCES}


def load_full(
    ms: ModelStore, src: dict[str, DataFrame], order: Sequence[str] = M.SRC_ORDER, playlist_order: Sequence[str] = M.SRC_ORDER
) -> ModelStore:
    """Load every raw row of ``src`` into the model of ``ms`` ('first' = lowest in ``order``); rejects too."""
    spark = ms.spark
    load_static(ms, src["raw_playlists"], src["countries"], playlist_order)
    load_rows(ms, src["raw_tracks"], src["raw_artist_nationalities"], order)
    rejects = M.constraint_rejects(ms.staged(), ms.read("playlists"), ms.read("artists"), order)
    rejects.write.mode("overwrite").parquet(ms.path("rejects"))
    store.write_marker(spark, f"{ms.root}/_complete", "full load")
    return ms


def load_warehouse(spark: SparkSession, source_dir: str, root: str) -> ModelStore:
    """Load every raw row into the model at ``root`` ('first' = lowest src_pos); rejects too."""
    return load_full(ModelStore(spark, root), _sources(spark, source_dir))


def load_warehouse_from_crawl(spark: SparkSession, source_dir: str, root: str) -> ModelStore:
    """Load the stored crawl into the model at ``root``, without extracts in between.

    Search hits stand for the raw playlists, the items of each page's latest fetch for the raw tracks; "first" is what
    was fetched first (``CRAWL_ORDER``).
    """
    ms = ModelStore(spark, root)
    item_pages, lookups = (read_source(spark, source_dir, n) for n in ("playlist_item_pages", "artist_lookups"))
    # several tables are built from these rows, so they are put together once
    R.crawled_tracks(item_pages, lookups).write.mode("overwrite").parquet(ms.path("_crawled"))
    src = {
        "raw_playlists": R.crawled_playlists(read_source(spark, source_dir, "playlist_search_pages")),
        "raw_tracks": ms.read("_crawled"),
        **{n: read_source(spark, source_dir, n) for n in ("raw_artist_nationalities", "countries")},
    }
    return load_full(ms, src, R.CRAWL_ORDER, R.HIT_ORDER)


def load_batches_incremental(
    spark: SparkSession, source_dir: str, root: str, max_batches: int | None = None
) -> ModelStore:
    """Load raw_tracks batch by batch in ascending batch_no, resuming after the last committed batch.

    'First' is ordered by (batch_no, src_pos).  Each batch is recorded once all its
    tables are written; a stop before that re-runs the batch, which adds only what
    is missing.  ``max_batches`` stops after that many batches (to resume later).
    Every run looks for batches not committed yet, also ones that arrived since the
    last run, keeps their rows by batch_no in ``_inbox`` and works out what each adds
    (see :func:`sort_out`).  Rows added to a committed batch are not loaded;
    a warning names such batches.  The last batch of a run links the nationalities of
    all artists; a run that stops earlier leaves a batch to load, and so a next run to link them.
    """
    ms = ModelStore(spark, root)
    src = _sources(spark, source_dir)
    inbox = ms.path("_inbox")
    # a number and a count per batch
    arrived = {r.batch_no: r["count"] for r in src["raw_tracks"].groupBy("batch_no").count().collect()}
    done = ms.committed_batches()
    todo = sorted(b for b in arrived if b not in done)
    if max_batches is not None:
        todo = todo[:max_batches]
    if done:
        loaded = {r.batch_no: r["count"] for r in spark.read.parquet(inbox).groupBy("batch_no").count().collect()}
        grown = sorted(b for b in done if arrived.get(b, 0) > loaded.get(b, 0))
        if grown:
            warnings.warn(f"rows were added to batches that are loaded already, and are left out: {grown}", stacklevel=2)
    if not todo:
        return ms
    pending = src["raw_tracks"].filter(F.col("batch_no").isin(todo))
    pending.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_no").parquet(inbox)
    raw = spark.read.schema(src["raw_tracks"].schema).parquet(inbox).select(*src["raw_tracks"].columns)
    load_static(ms, src["raw_playlists"], src["countries"])
    batches = sort_out(ms, raw.filter(F.col("batch_no").isin(todo)), done)
    entities = [t for t in batches.added if t not in BRIDGE_SIDES]
    for b in todo:
        # entities before the bridges that reference them
        for tables in (entities, [t for t in batches.added if t in BRIDGE_SIDES]):
            in_parallel([lambda t=t: batches.append(t, b) for t in tables])
        if b == todo[-1]:
            append_links(ms, "artist_nationalities", M.bridge_artist_nationalities(src["raw_artist_nationalities"], ms.read("artists"), ms.read("nationalities")))
        ms.commit_batch(b)
    return ms


def table_sizes(ms: ModelStore) -> DataFrame:
    """(table_name, rows) for the eleven model tables, as one aggregate job."""
    parts = [ms.read(t).select(F.lit(t).alias("table_name")) for t in M.MODEL_TABLES]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def model_root(spark: SparkSession, source_dir: str, kind: str = "model", sources: Sequence[str] = MODEL_SOURCES) -> str:
    """Folder of the model derived from ``source_dir``, keyed by a fingerprint of its inputs."""
    paths = [source_path(source_dir, n) for n in sources]
    return f"{store.workspace(spark)}/{kind}-{store.fingerprint(spark, paths)}"


def batch_model_root(spark: SparkSession, source_dir: str) -> str:
    """Folder of the model that grows batch by batch from ``source_dir``; it stays the same as batches arrive."""
    return f"{store.workspace(spark)}/batches-{hashlib.sha256(source_dir.rstrip('/').encode()).hexdigest()[:16]}"


def warehouse_model(spark: SparkSession, source_dir: str) -> Model:
    """The model of ``source_dir``: loaded once into the workspace, then read back."""
    ms = ModelStore(spark, model_root(spark, source_dir))
    if not ms.complete():
        load_warehouse(spark, source_dir, ms.root)
    return ms.model()


ANALYSIS_TABLES = {
    "exposure_long": V.exposure_long,
    "cohort_exposure": V.cohort_exposure,
}


def analysis_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A derived table of the model used by many statistics, written once beside the model.

    ``exposure_long`` and ``cohort_exposure`` feed every concentration, diversity and
    chi-square statistic; storing them cuts the fan-out joins out of those plans.
    """
    ms = warehouse_store(spark, source_dir)
    table = f"_analysis/{name}"
    if not ms.has(table):
        ANALYSIS_TABLES[name](ms.model()).write.mode("overwrite").parquet(ms.path(table))
    return ms.read(table)


def warehouse_store(spark: SparkSession, source_dir: str) -> ModelStore:
    ms = ModelStore(spark, model_root(spark, source_dir))
    if not ms.complete():
        load_warehouse(spark, source_dir, ms.root)
    return ms
