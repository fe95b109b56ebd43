"""Strict gates, reports on stored splits, and streams that are stopped halfway through a batch."""

import uuid

import pytest

from lexiflow.plans import corpus, ingest, splits
from lexiflow.session import GateError, fresh_path
from lexiflow.sources import snapshots


def source(spark, folder, rows):
    spark.createDataFrame(rows, "row_id BIGINT, instruction STRING, intent STRING").write.parquet(f"{folder}/messages.parquet")
    return str(folder)


@pytest.mark.parametrize(("job", "bad"), [
    (corpus.invalid_rows, (2, "  ", "order")),
    (corpus.label_conflicts, (2, "where is {{Order Number}}", "refund")),
    (corpus.placeholder_audit, (2, "my {{No Such Slot}}", "order")),
])
def test_strict_gates_fail_on_a_bad_row_only(spark, tmp_path, job, bad):
    good = [(1, "where is {{Order Number}}", "order")]
    passing, failing = source(spark, tmp_path / "good", good), source(spark, tmp_path / "bad", [*good, bad])
    job(spark, passing, strict=True)
    job(spark, failing)
    with pytest.raises(GateError):
        job(spark, failing, strict=True)


def test_reports_read_stored_splits(spark, tmp_path):
    folder = source(spark, tmp_path, [(i, f"text {i}", "order" if i % 2 else "refund") for i in range(40)])
    path = fresh_path(spark, "stored")
    stored = splits.split_corpus(spark, folder, output=path)
    summary = splits.split_summary(spark, "/no/such/folder", splits=path).collect()
    assert sum(r.rows for r in summary) == stored.count() == 40
    assert splits.split_leakage(spark, "/no/such/folder", splits=path).isEmpty()
    assert [r.intent for r in splits.label_vocabulary(spark, "/no/such/folder", splits=path).collect()] == ["order", "refund"]


def test_new_splits_replace_earlier_ones_only_if_they_pass(spark, tmp_path):
    root = fresh_path(spark, "replaced")
    small = source(spark, tmp_path / "small", [(i, f"text {i}", "order" if i % 2 else "refund") for i in range(40)])
    large = source(spark, tmp_path / "large", [(i, f"text {i}", "order" if i % 2 else "refund") for i in range(60)])
    rare = source(spark, tmp_path / "rare", [*[(i, f"text {i}", "order") for i in range(40)], (99, "one of a kind", "refund")])
    splits.split_corpus(spark, small, output=root)
    with pytest.raises(GateError):
        splits.split_corpus(spark, rare, output=root, strict_coverage=True)
    assert splits.read_splits(spark, root).count() == 40
    splits.split_corpus(spark, large, output=root)
    assert splits.read_splits(spark, root).count() == 60


def test_a_repeated_stream_batch_is_written_once(spark):
    root = fresh_path(spark, "epochs")
    for epoch in (0, 1, 1):
        snapshots.write_epoch(spark.range(3), root, epoch)
    assert snapshots.read_epochs(spark, root).count() == 6


def test_preview_shows_ten_rows_of_the_lake(spark, tiny):
    shown = ingest.preview_lake(spark, tiny)
    assert shown.count() == 10 and shown.exceptAll(spark.read.parquet(f"{tiny}/lake_commands.parquet").select(shown.columns)).isEmpty()
