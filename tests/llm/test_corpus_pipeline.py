"""The whole pipeline on made-up documents, with every stage written and read back."""

import os

import numpy as np
import pytest

import corpus_pipeline
from netpulse.llm import near_duplicates, source_mixing
from netpulse.session import new_table_path, write_table


@pytest.fixture(scope="module")
def base(spark, data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_every_stage_keeps_its_promise(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, base), new_table_path(spark, "stage"))
        rows = docs.collect()
        now = {r.doc_id: r.text for r in rows}
        assert 0 < len(rows) == len(now) and set(now) <= set(before)
        if name != "tokens":
            assert docs.columns == columns
        if name in ("source mixing", "tokens"):
            assert now == before
        before = now
    assert docs.columns == ["doc_id", "position", "ids", "text"] and len({r.position for r in rows}) == len(rows)


def test_mixture_survives_writing(spark, base):
    """Every source stays within one block of its share, in files read back in any order."""
    rows = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "CASE WHEN id % 4 = 0 THEN 'a' ELSE 'b' END AS source").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # or so few rows would end in one file
    try:
        mixed = write_table(source_mixing.in_mixed_order(rows, weights={"a": 1.0, "b": 3.0}, block_rows=10), new_table_path(spark, "mixed_rows"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(mixed.inputFiles()) > 1
    tokens = corpus_pipeline.tokenise(spark, mixed, base).orderBy("position").collect()
    is_a = np.array([r.doc_id % 4 == 0 for r in tokens])
    assert np.abs(np.cumsum(is_a) - np.arange(1, 4001) / 4).max() <= 10


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, "other"), (3, "else"), (3, "else"), (4, None)]  # made up for the test
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, source string, kept int")
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, text), (0, text), (0, "other"), (3, "else"), (4, "")])
    assert sorted(str(r) for r in source_mixing.in_mixed_order(docs).collect()) == sorted(str(r) for r in docs.collect())


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(i, "s", 5, 6) for i in range(9)], "doc_id long, source string, mix_spot int, slot int")
    mixed = source_mixing.mix(docs)
    assert mixed.columns == ["doc_id", "source", "mix_spot", "component", "block", "slot", "release", "deadline", "block_row"] and mixed.count() == 9
