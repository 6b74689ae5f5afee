"""Frequent lines and licence notices against plain versions of the same rules."""

import collections
import re
import time

import numpy as np
import pytest

from netpulse.llm import licenses, line_dedup

SPACES = " \t\n\x0b\x0c\r"


def small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("shard_lines, index_bytes", [(1 << 20, 1 << 20), (7, 1 << 20), (7, 300)])
def test_lines_equal_a_plain_count(spark, monkeypatch, shard_lines, index_bytes):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    draw = np.random.default_rng(3)
    # made-up lines; some differ only in case or in white space at their ends
    lines = [f"{'Menu' if i % 2 else 'menu'} entry É{i // 2}" + " \t\r"[: i % 4] for i in range(200)] + ["", "  "]
    texts = {i: "\n".join(draw.choice(lines, draw.integers(1, 12))) for i in range(150)} | {900: None, 901: "", 902: "\n\n"}
    key = lambda line: small(line.strip(SPACES))
    n_docs = collections.Counter(k for t in texts.values() for k in {key(line) for line in (t or "").split("\n")} if k)
    want = {}
    for i, t in texts.items():
        kept = [line for line in (t or "").split("\n") if n_docs[key(line)] < 6]
        n = len((t or "").split("\n"))
        want[i] = (None if t is None else "\n".join(kept), n, n - len(kept))
    rows = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3)
    got = line_dedup.drop_frequent_lines(rows, 6, index_bytes)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == want
    assert any(dropped for _, _, dropped in want.values()) and line_dedup.drop_frequent_lines(rows.where("false"), 6).count() == 0


def test_notices_equal_a_plain_search(spark):
    draw = np.random.default_rng(4)
    # made-up texts from the words of the notices
    words = "under the MIT license Apache License version 2 cc by nc É 2".split() + ["Under the mit license", "Apache, license: VERSION 2", "cc-by-nc"]
    texts = {i: "".join(w + draw.choice([" ", "\n", ", "]) for w in draw.choice(words, draw.integers(0, 40))) for i in range(200)} | {900: None}
    want = {}
    for i, t in texts.items():
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", small(t or ""))
        places = [(at, label) for phrase, label in licenses.BASE_PHRASES.items() for at in range(len(found)) if found[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want[i] = (len(found), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    got = licenses.scan_licenses(spark.createDataFrame([*texts.items()], "doc_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got.collect()} == want
    assert sum(n for _, n, *_ in want.values()) > 100 and licenses.scan_licenses(got.selectExpr("doc_id", "labels AS text").where("false")).count() == 0


def test_many_notices_take_time_in_proportion():
    text, phrases = "under the MIT license. " * 50_000, licenses.automaton()
    start = time.perf_counter()
    assert licenses.scan(text, phrases)[:4] == (200_000, 50_000, 0, 199_996)
    assert time.perf_counter() - start < 5
