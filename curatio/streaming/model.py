"""Streaming maintenance of the exposure model while raw track rows arrive.

Raw rows arrive in any order, late ones included.  "First" in the rules of the model means the
lowest ``src_pos``, so a late row can change the canonical id of a (track, artist) pair and with it
rows of the tracks table and of three bridges.  What a model row follows from is therefore kept by
pair, where a late row changes nothing else:

* ``keys``, ``firsts``: the first id and the first row of each pair;
* ``pair_playlists``, ``pair_genres``: what each pair is linked with.

A micro-batch lands its own rows there, then finds the canonical ids it touches: the old and new
ids of its pairs, and those of artists whose kept spelling changed.  Only the model rows of these
ids are worked out again, and only those that differ from the current ones are written: new ones,
and marks for those that are gone.  Albums, artists and genres never need more than the
micro-batch's own rows.

Each table has one partition per micro-batch, overwritten if that is replayed; a micro-batch reads
earlier partitions only, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curatio.functions.text import name_key
from curatio.operators import model as M
from curatio.operators.clean import genre_tokens
from curatio.plans import warehouse as W
from curatio.sources import store
from curatio.streaming.landing import Keyed, query_id

PAIR = ("track_name", "artist_name")
FIRST = ("src_pos",)

#: Tables whose rows stand once landed or give way to an earlier ``src_pos``.
LANDED = {
    "keys": Keyed(PAIR, FIRST, "first"),
    "firsts": Keyed(PAIR, FIRST, "first"),
    "albums": Keyed(("spotify_album_id",), FIRST, "first"),
    "artists": Keyed(("name_key",), FIRST, "first"),
}
DISTINCT = ("pair_playlists", "pair_genres", "genres", "album_playlist")
#: Tables of which a micro-batch writes the rows that changed, by the key whose rows are worked out again.
REVISED = {"tracks": "canonical_track_id", "artist_tracks": "canonical_track_id", "playlist_tracks": "canonical_track_id", "track_genres": "canonical_track_id", "artist_nationalities": "artist_name"}
STATIC = ("playlists", "nationalities")


class StreamedModel(W.ModelStore):
    """The model kept at a folder by a stream, as it is before micro-batch ``before`` (by default now)."""

    def __init__(self, spark: SparkSession, root: str, before: int | None = None):
        super().__init__(spark, root)
        self.before = before

    def landed(self, table: str, through: int | None = None) -> DataFrame | None:
        """All rows of a table with their ``batch``, up to ``through`` or else before this micro-batch; None if there are none yet."""
        if not any(n.startswith("batch=") for n in store.list_names(self.spark, self.path(table))):
            return None
        rows = self.spark.read.parquet(self.path(table))
        last = through if through is not None else None if self.before is None else self.before - 1
        return rows if last is None else rows.filter(F.col("batch") <= last)

    def write(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path(table)}/batch={self.before}")

    def rows(self, table: str, only: DataFrame | None = None) -> DataFrame | None:
        """The current rows by natural keys, of all or ``only`` the given keys."""
        rows = self.landed(table)
        if rows is None:
            return None
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        if table in LANDED:
            return LANDED[table].pick(rows.drop("batch"))
        if table in REVISED:
            key = M.ENTITY_KEYS.get(table) or M.BRIDGE_KEYS[table]
            latest = F.max_by(F.struct(*(c for c in rows.columns if c not in key)), "batch")
            kept = rows.groupBy(*key).agg(latest.alias("_w")).select(*key, "_w.*")
            return kept.filter("present").drop("present", "batch")
        return rows.drop("batch").distinct()

    def read(self, table: str) -> DataFrame:
        """A model table with its surrogate ids."""
        if table in W.ENTITY_IDS:
            ids = self.landed(f"ids/{table}").drop("batch")
            return self.rows(table).drop(*FIRST).join(ids, M.ENTITY_KEYS[table])
        return W.bridge_with_ids(self, table, self.rows(table))


def _union(*parts: DataFrame | None) -> DataFrame:
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None])


def _number_new(ms: StreamedModel, table: str, keys: DataFrame) -> None:
    """Give the keys that have none yet an id above all earlier ones."""
    known = ms.landed(f"ids/{table}")
    base = 0
    if known is not None:
        keys = keys.join(known, M.ENTITY_KEYS[table], "left_anti")
        base = known.agg(F.max(W.ENTITY_IDS[table])).first()[0] or 0
    ms.write(f"ids/{table}", keys.select(*M.ENTITY_KEYS[table], (F.monotonically_increasing_id() + base + 1).alias(W.ENTITY_IDS[table])))


def _revise(ms: StreamedModel, table: str, affected: DataFrame, now: DataFrame) -> None:
    """Write how the rows of the ``affected`` keys differ from the current ones."""
    key = M.ENTITY_KEYS.get(table) or M.BRIDGE_KEYS[table]
    was = ms.rows(table, affected)
    if was is None:
        ms.write(table, now.withColumn("present", F.lit(True)))
        return
    rest = [c for c in now.columns if c not in key]
    row, none = F.struct(F.lit(True).alias("there"), *rest), F.lit(None)
    # both sides meet in one grouping, so each is worked out once
    sides = now.select(*key, row.alias("now"), none.alias("was")).unionByName(was.select(*key, none.alias("now"), row.alias("was")))
    met = sides.groupBy(*key).agg(F.first("now", ignorenulls=True).alias("now"), F.first("was", ignorenulls=True).alias("was"))
    changed = met.filter(~F.col("now").eqNullSafe(F.col("was"))).withColumn("row", F.coalesce("now", "was"))
    ms.write(table, changed.select(*key, *[f"row.{c}" for c in rest], F.col("now").isNotNull().alias("present")))


def apply_batch(ms: StreamedModel, raw_tracks: DataFrame, raw_playlists: DataFrame, raw_artist_nationalities: DataFrame, countries: DataFrame) -> None:
    """Bring the model up to the rows of micro-batch ``ms.before`` (see the module docstring)."""
    spark, batch = ms.spark, ms.before
    if batch == 0:
        for table, rows in (("playlists", M.build_playlists(raw_playlists)), ("nationalities", M.build_nationalities(countries))):
            ms.write(table, rows)
            _number_new(ms, table, spark.read.parquet(f"{ms.path(table)}/batch=0"))
    ms.write("rows", M.clean_tracks(raw_tracks))
    rows = spark.read.parquet(f"{ms.path('rows')}/batch={batch}")
    own = {t: spark.read.parquet(f"{ms.path(t)}") for t in STATIC}
    named = rows.filter("track_name is not null and artist_name is not null")
    albums = M.album_rows(rows)
    spelt = rows.filter("artist_name is not null").select(name_key("artist_name").alias("name_key"), "artist_name", *FIRST)

    brought = {
        "keys": named.filter("spotify_track_id is not null").select(*PAIR, F.col("spotify_track_id").alias("canonical_track_id"), *FIRST),
        "firsts": named.select(*PAIR, F.col("release_day").alias("release_date"), "is_single", *FIRST),
        "albums": albums.select("spotify_album_id", "album_name", F.col("release_day").alias("release_date"), *FIRST),
        "artists": spelt,
        "pair_playlists": named.select(*PAIR, F.col("playlist_id_1").alias("spotify_playlist_id")).join(own["playlists"], "spotify_playlist_id", "left_semi"),
        "pair_genres": named.select(*PAIR, F.explode(genre_tokens(F.col("genre_name"))).alias("genre_name")),
        "genres": M.build_genres(rows),
        "album_playlist": M.bridge_album_playlist(rows, own["playlists"]),
    }
    W.in_parallel([lambda t=t, df=df: ms.write(t, LANDED[t].pick(df) if t in LANDED else df.distinct()) for t, df in brought.items()])
    now = StreamedModel(spark, ms.root, batch + 1)

    # artists of the micro-batch, as spelt before and now
    met = spelt.select("name_key").distinct()
    before, after = ms.rows("artists", met), now.rows("artists", met)
    names = _union(*(df.select("artist_name") for df in (before, after) if df is not None))
    # a name that was kept only before or only now
    respelt = names.groupBy("artist_name").count().filter("count = 1").select("artist_name")

    pairs = named.select(*PAIR).distinct()
    ids = [df.select("canonical_track_id") for df in (ms.rows("keys", pairs), now.rows("keys", pairs), now.landed("keys").join(respelt, "artist_name", "left_semi")) if df is not None]
    ms.write("affected", _union(*ids).distinct())
    affected = spark.read.parquet(f"{ms.path('affected')}/batch={batch}")
    # pairs that have one of these ids now: of those that ever had one, the first id decides
    candidates = now.landed("keys").join(affected, "canonical_track_id", "left_semi").select(*PAIR).distinct()
    ms.write("members", now.rows("keys", candidates).join(affected, "canonical_track_id", "left_semi").select(*PAIR, "canonical_track_id"))
    members = spark.read.parquet(f"{ms.path('members')}/batch={batch}")
    its = members.select(*PAIR)

    tracks = members.join(now.rows("firsts", its), list(PAIR)).groupBy("canonical_track_id").agg(M.first_by(FIRST, "track_name", "release_date", "is_single").alias("f")).select("canonical_track_id", "f.*")
    credits = members.select("canonical_track_id", "artist_name").distinct()
    kept_names = now.rows("artists", credits.select(name_key("artist_name").alias("name_key")).distinct())
    revised = {
        "tracks": (affected, tracks),
        "artist_tracks": (affected, M.bridge_artist_tracks(credits, kept_names)),
        **{
            table: (affected, members.join(now.rows(facts, its), list(PAIR)).select(*M.BRIDGE_KEYS[table]).distinct())
            for table, facts in (("playlist_tracks", "pair_playlists"), ("track_genres", "pair_genres"))
        },
        "artist_nationalities": (names.distinct(), M.bridge_artist_nationalities(raw_artist_nationalities, after, own["nationalities"])),
    }
    W.in_parallel(
        [
            *(lambda t=t, keys=keys, df=df: _revise(ms, t, keys, df) for t, (keys, df) in revised.items()),
            lambda: _number_new(ms, "tracks", affected),
            lambda: _number_new(ms, "albums", albums.select("spotify_album_id").distinct()),
            lambda: _number_new(ms, "artists", met),
            lambda: _number_new(ms, "genres", brought["genres"]),
        ]
    )


def maintain_model(
    raw_tracks: DataFrame,
    raw_playlists: DataFrame,
    raw_artist_nationalities: DataFrame,
    countries: DataFrame,
    root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start keeping the model at ``root`` current from a stream of raw track rows; read it with :class:`StreamedModel`.

    The folder belongs to the checkpoint it was begun with; another one is refused.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        owner, query = f"{root.rstrip('/')}/_query", query_id(spark)
        owners = store.list_names(spark, owner)
        if owners not in ([], [query]):
            raise ValueError(f"the model at {root} was begun with another checkpoint")
        store.write_marker(spark, f"{owner}/{query}")
        apply_batch(StreamedModel(spark, root, batch_id), batch, raw_playlists, raw_artist_nationalities, countries)

    writer = raw_tracks.writeStream.queryName("model").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
