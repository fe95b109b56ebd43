"""Topic ranges, CSV corner cases and JSON round trips, on rows built here or the small tables."""

import pytest
from pyspark.sql import functions as F

from lexiflow.sources import csv


def test_csv_modes(spark, tmp_path):
    # Made-up rows: a quoted comma, doubled quotes, CR and LF inside a field, NA-like tokens, padding.
    rows = [(1, 'say "hi", then\r\nleave', "greet"), (2, "NA", "null"), (3, None, " x "), (4, "", "N/A")]
    df = spark.createDataFrame(rows, "row_id BIGINT, instruction STRING, intent STRING").withColumn("extra", F.lit("e"))
    path = str(tmp_path / "corpus")
    csv.write_csv(df.coalesce(1), path)
    raw = {r.row_id: (r.instruction, r.intent) for r in csv.read_csv_corpus(spark, path).collect()}
    assert raw == {1: ('say "hi", then\r\nleave', "greet"), 2: (None, None), 3: (None, " x "), 4: (None, None)}
    split = {r.row_id: (r.instruction, r.intent) for r in csv.read_split_csv(spark, path).collect()}
    assert split == {1: ('say "hi", then\r\nleave', "greet"), 2: ("NA", "null"), 3: ("", " x "), 4: ("", "N/A")}
    with pytest.raises(ValueError):
        csv.read_csv_corpus(spark, path, ("row_id", "instruction", "label"))


@pytest.mark.parametrize("read", [csv.read_csv_corpus, csv.read_split_csv])
def test_csv_corpora_are_cut_into_files_for_many_tasks(spark, tmp_path, read):
    df = spark.range(25).selectExpr("id AS row_id", "concat('a', char(10), id) AS instruction", "'x' AS intent").coalesce(1)
    path = tmp_path / "corpus"
    csv.write_csv(df, str(path), rows_per_file=10)
    assert len(list(path.glob("part-*.csv"))) == 3
    assert sorted(read(spark, str(path)).collect()) == sorted(df.collect())
