"""Cleaning and token rules on small rows built here, odd ones included."""

import datetime

import pytest
from pyspark.sql import functions as F

from curatio.functions.dates import parse_release_date
from curatio.functions.text import blank_to_null, strip, title_case
from curatio.operators import clean as C


def col_values(df, col):
    return [r[col] for r in df.collect()]


def test_blank_to_null_unicode_blanks(spark):
    df = spark.createDataFrame([(1, ""), (2, "\t"), (3, " x "), (4, "  "), (5, None)], "k int, s string")
    got = dict((r.k, r.s) for r in blank_to_null(df).collect())
    assert got == {1: None, 2: None, 3: " x ", 4: None, 5: None}


def test_release_dates(spark):
    df = spark.createDataFrame(
        [("2019",), ("2019-07",), ("2019-02-30",), ("0000",), (" 2020-05-23 ",), ("n/a",), ("",), (None,), ("0000-01-01",)], "d string"
    )
    got = col_values(df.select(parse_release_date("d").alias("d")), "d")
    assert got == [
        datetime.date(2019, 1, 1), datetime.date(2019, 7, 1), None, None, datetime.date(2020, 5, 23), None, None, None, None,
    ]


def test_single_flag(spark):
    df = spark.createDataFrame([(0, " Rain", "RAIN"), (1, "Rain", None), (2, "Rain", "Sun")], "src_pos long, track_name string, album_name string")
    assert col_values(C.flag_singles(df).orderBy("src_pos"), "is_single") == [True, False, False]


def test_title_case_and_strip(spark):
    df = spark.createDataFrame([(" o'neil-ade ",), ("2baba",), ("\tBURNA boy",), ("émile ",)], "s string")
    got = col_values(df.select(title_case(strip(F.col("s"))).alias("t")), "t")
    assert got == ["O'Neil-Ade", "2Baba", "Burna Boy", "Émile"]


def test_explode_nationalities(spark):
    df = spark.createDataFrame([(0, "a", "Kenyan / British/"), (1, "b", None), (2, "c", " / "), (3, "d", "Ghanaian/Ghanaian")], "src_pos long, artist_name string, nationality string")
    rows = [(r.src_pos, r.token_no, r.nationality) for r in C.explode_nationalities(df).orderBy("src_pos", "token_no").collect()]
    assert rows == [(0, 0, "Kenyan"), (0, 1, "British"), (3, 0, "Ghanaian"), (3, 1, "Ghanaian")]


def test_explode_genres(spark):
    df = spark.createDataFrame([(0, "Afropop,GQOM, "), (1, "Coupé Décalé , ,afropop,afropop"), (2, None), (3, "Unknown")], "src_pos long, genre_name string")
    rows = [(r.src_pos, r.token_no, r.genre_name) for r in C.explode_genres(df).orderBy("src_pos", "token_no").collect()]
    assert rows == [(0, 0, "afropop"), (0, 1, "gqom"), (1, 0, "coupé décalé"), (1, 1, "afropop"), (1, 2, "afropop"), (3, 0, "unknown")]


def _py_strip(s):
    # the Unicode White_Space characters (Python's str.isspace adds four ASCII separators that are not among them)
    return s.strip("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_artist_names_and_nationality_tokens_match_python_rules(spark, data_dir, folder):
    raw = spark.read.parquet(f"{data_dir}/{folder}/raw_artist_nationalities.parquet")
    inputs = {r.src_pos: (r.artist_name, r.nationality) for r in raw.collect()}
    names = {r.src_pos: r.artist_name for r in C.normalize_artist_names(raw).collect()}
    tokens = sorted(tuple(r) for r in C.explode_nationalities(raw).collect())
    want_tokens = []
    for pos, (name, nat) in inputs.items():
        stripped = _py_strip(name) if name is not None else ""
        want_name = stripped.title() if stripped else None
        assert names[pos] == want_name, (name, names[pos])
        kept = [t for t in (_py_strip(x) for x in (nat or "").split("/")) if t]
        want_tokens += [(pos, i, want_name, t) for i, t in enumerate(kept)]
    assert tokens == sorted(want_tokens)
