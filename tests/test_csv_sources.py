"""Typed CSV is read as it was written, or not at all. All rows are made up for the tests."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import types as T

from staylens.sources.tables import CSV_WRITE, read_typed_table

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("at", T.TimestampNTZType()), T.StructField("text", T.StringType())])


def written(content):
    folder = Path(tempfile.mkdtemp(prefix="csv-"))
    (folder / "part-0.csv").write_text(content)
    return str(folder)


def test_written_rows_come_back_exactly(spark):
    time = dt.datetime(2131, 1, 2, 3, 4, 5, 6)
    texts = ["", None, "a,b", 'say "no"', '"', "two\nlines", "cr\r\nlf", " spaces ", "007", "\\", 'end\\"', "null", "é", "'"]
    rows = [(f"{i:03}", i if i % 2 else None, time if i % 3 else None, text) for i, text in enumerate(texts)]
    path = tempfile.mkdtemp(prefix="csv-") + "/rows"
    spark.createDataFrame(rows, SCHEMA).write.options(**CSV_WRITE).csv(path)
    assert sorted(map(tuple, read_typed_table(spark, path, SCHEMA, "csv").collect())) == rows


@pytest.mark.parametrize(
    "content",
    [
        "n,id,at,text\n1,001,2131-01-02 00:00:00.000000,x\n",
        "id,n,at\n001,1,2131-01-02 00:00:00.000000\n",
        "id,n,at,text,more\n001,1,2131-01-02 00:00:00.000000,x,y\n",
        "id,n,at,text\n001,one,2131-01-02 00:00:00.000000,x\n",
        "id,n,at,text\n001,1,soon,x\n",
    ],
    ids=["swapped columns", "missing column", "more columns", "no number", "no time"],
)
def test_files_that_do_not_fit_fail(spark, content):
    with pytest.raises(Exception):
        read_typed_table(spark, written(content), SCHEMA, "csv").collect()


def test_every_file_needs_the_declared_header(spark):
    folder = written("id,n,at,text\n001,1,2131-01-02 00:00:00.000000,x\n")
    (Path(folder) / "part-1.csv").write_text("id,text,at,n\n002,2,2131-01-02 00:00:00.000000,3\n")
    with pytest.raises(Exception):
        read_typed_table(spark, folder, SCHEMA, "csv").collect()
