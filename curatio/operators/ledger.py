"""What became of every input row of the model load.

Each row gets the first outcome that applies to it, so the outcomes of a table add up to all its
rows.  Rows are counted by the values that decide their outcome before anything is joined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curatio.functions.text import blank_to_null, name_key
from curatio.operators.clean import clean_artist_name, nationality_tokens

LOADED = "loaded"
REPEATED = "repeated"


def _known(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(key, F.lit(True).alias(flag)).distinct()


def track_outcomes(staged: DataFrame, playlists: DataFrame, artists: DataFrame) -> DataFrame:
    """Raw track rows with canonical ids (``staged``), by what keeps them out of the model or changes them there."""
    alike = staged.groupBy("playlist_id_1", "artist_name", F.col("canonical_track_id").isNull().alias("keyless")).agg(F.count("*").alias("n"))
    playlist = _known(playlists.select(F.col("spotify_playlist_id").alias("playlist_id_1")), "playlist_id_1", "in_playlist")
    judged = alike.join(playlist, "playlist_id_1", "left").join(_known(artists, "artist_name", "spelt"), "artist_name", "left")
    outcome = (
        F.when(F.col("keyless"), "no_track_key")
        .when(F.col("in_playlist").isNull(), "unknown_playlist")
        .when(F.col("spelt").isNull(), "other_artist_spelling")
        .otherwise(LOADED)
    )
    return judged.select(outcome.alias("outcome"), "n")


def _first_of_each(rows: DataFrame, key: Column) -> DataFrame:
    """Of the rows that share a key one takes effect, the others repeat it."""
    groups = rows.groupBy(key.alias("key")).agg(F.count("*").alias("n"))
    return groups.select(F.inline(F.array(F.struct(F.lit(LOADED).alias("outcome"), F.lit(1).cast("long").alias("n")), F.struct(F.lit(REPEATED).alias("outcome"), (F.col("n") - 1).alias("n")))))


def playlist_outcomes(raw_playlists: DataFrame) -> DataFrame:
    return _first_of_each(blank_to_null(raw_playlists), F.col("spotify_playlist_id"))


def country_outcomes(countries: DataFrame) -> DataFrame:
    clean = blank_to_null(countries)
    nameless = clean.filter(F.col("nationality").isNull()).groupBy().agg(F.count("*").alias("n"))
    named = _first_of_each(clean.filter(F.col("nationality").isNotNull()), name_key("nationality"))
    return named.unionByName(nameless.select(F.lit("no_nationality").alias("outcome"), "n"))


def nationality_entry_outcomes(raw_artist_nationalities: DataFrame, artists: DataFrame, nationalities: DataFrame) -> DataFrame:
    """Entries of the nationality list; one takes effect if its artist and any of its nationalities are in the model."""
    alike = raw_artist_nationalities.groupBy(F.lower(clean_artist_name(F.col("artist_name"))).alias("name_key"), "nationality").agg(F.count("*").alias("n"))
    tokens = alike.select("nationality").distinct().select("nationality", F.explode(nationality_tokens(F.col("nationality"))).alias("token"))
    known = tokens.select("nationality", name_key("token").alias("nationality_key")).join(nationalities, "nationality_key", "left_semi")
    judged = alike.join(_known(artists, "name_key", "credited"), "name_key", "left").join(_known(known, "nationality", "matched"), "nationality", "left")
    outcome = (
        F.when(F.coalesce(F.size(nationality_tokens(F.col("nationality"))), F.lit(0)) <= 0, "no_nationality")
        .when(F.col("credited").isNull(), "unknown_artist")
        .when(F.col("matched").isNull(), "unknown_nationality")
        .otherwise(LOADED)
    )
    return judged.select(outcome.alias("outcome"), "n")


def tally(outcomes: dict[str, DataFrame]) -> DataFrame:
    """(table_name, outcome, rows) for the outcomes that occur, from the counted outcomes of each table."""
    named = [df.select(F.lit(table).alias("table_name"), "outcome", "n") for table, df in outcomes.items()]
    return reduce(DataFrame.unionByName, named).groupBy("table_name", "outcome").agg(F.sum("n").alias("rows")).filter("rows > 0")
