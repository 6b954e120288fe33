"""Extracts: CSV files with a header row that keep text exactly, computed once."""

import glob
import os
import tempfile

from curatio.plans import jobs
from curatio.sources.extracts import write_extract
from curatio.sources.tables import read_extract

#: Made-up values that CSV files easily damage.
TEXTS = [None, "", " padded ", 'a "quoted" word', "comma, and\nline", "back\\slash", '"', "NULL", "é😀"]


def test_csv_keeps_text_exactly(spark):
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "n int, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="curatio-extract-"), "t")
    write_extract(df.coalesce(1), path)
    (file,) = glob.glob(f"{path}/*.csv")
    with open(file, encoding="utf-8") as lines:
        assert next(lines) == "n,text\n"
    assert sorted(map(tuple, read_extract(spark, path, df.schema).collect())) == rows


def test_extract_job_returns_the_written_table(spark, sf0001):
    out = jobs.extract_playlist_search(spark, sf0001)
    (table,) = {os.path.dirname(f.removeprefix("file:")) for f in out.inputFiles()}
    assert table.endswith("/playlist_search.parquet")
    written = read_extract(spark, table.removesuffix(".parquet"), out.schema)
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)
