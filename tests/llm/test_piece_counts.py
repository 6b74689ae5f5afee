"""Token counts against the tokenizer library, on made-up texts."""

import numpy as np
import pytest

from netpulse.llm import piece_counts


@pytest.fixture(scope="module")
def counter():
    with open(piece_counts.default_model(), "rb") as file:
        return piece_counts.PieceCounter(file.read())


ODD = [
    "", " ", "   a  b ", " " * 100, " " * 97 + "b", "\t\n\n x\r\n", "<s> </s> <0x41>", "▁▁x▁ y", "\x00\x01", "日本語テキスト", "\U0001f600\U0001f600é", "ﬁ　a",
    "ab" * 3000, "a" * 5000, "x" + " " * 5000,
]


def test_equals_the_library(counter):
    draw, texts = np.random.default_rng(0), [*ODD]
    for letters in ["ab ", " \t\nabcde.,", "theinandero  ", "étion laouxèê \n", "的一是不了人我在有他", "<s>/unk 0x41"]:
        texts += ["".join(draw.choice(list(letters), draw.integers(1, 150))) for _ in range(400)]
    assert counter(texts) == [len(ids) for ids in counter.library.encode(texts, num_threads=1)]


def test_long_rows_merge_place_by_place(counter, monkeypatch):
    texts = ["".join(np.random.default_rng(i).choice(list("abcdeinrst"), 60)) for i in range(50)]
    together = counter.count(texts).tolist()
    monkeypatch.setattr(piece_counts, "LONG", 0)
    assert counter.count(texts).tolist() == together


def test_columns(spark, counter):
    rows = [(i, t, 5) for i, t in enumerate([*ODD, None, None])] + [(0, "again", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
    want = sorted((i, len((t or "").encode()), n := len(counter.library.encode(t or "")), n > 100) for i, t, _ in rows)
    assert sorted(map(tuple, piece_counts.count_tokens(docs, limit=100).collect())) == want
    assert piece_counts.count_tokens(docs.where("false")).count() == 0
