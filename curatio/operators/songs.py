"""Songs that the model holds as several tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (``a``, ``b``): the smallest node that links lead to.

    Every node takes the smallest root among itself and its neighbours, then that root's own root, until none changes.
    Each round is a join and a minimum per node, and is checkpointed.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")).checkpoint()
    while True:
        seen = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = roots.join(seen, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        stepped = closer.join(roots.select(F.col("node").alias("via"), F.col("root").alias("next")), "via")
        moved = stepped.select("node", F.col("next").alias("root"), (F.col("next") != F.col("old")).alias("moved")).checkpoint()
        roots = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return roots


def split_songs(staged: DataFrame) -> DataFrame:
    """Model tracks that are one song with others: (canonical_track_id, song_id, song_tracks).

    Rows are the same song when they share a track id, or track and artist name, through any chain.  All rows of one
    name pair have its canonical id, which is the track id of one of them, so links from track ids to canonical ids say it all.
    """
    known = staged.filter(F.col("canonical_track_id").isNotNull())
    links = known.filter(F.col("spotify_track_id").isNotNull()).select(F.col("spotify_track_id").alias("a"), F.col("canonical_track_id").alias("b")).distinct()
    tracks = connected(links).join(links.select(F.col("b").alias("node")).distinct(), "node", "left_semi")
    songs = tracks.groupBy("root").agg(F.min("node").alias("song_id"), F.count("*").alias("song_tracks")).filter("song_tracks > 1")
    return tracks.join(songs, "root").select(F.col("node").alias("canonical_track_id"), "song_id", "song_tracks")
