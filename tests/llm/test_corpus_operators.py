"""Corpus operators against brute-force versions, on small made-up texts with odd rows among them."""

import collections
import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from netpulse.llm import (
    byte_bpe, components, id_filter, language_model, licenses, line_dedup, near_duplicates, pairwise_quality, quality_rules, repeated_passages, source_mixing, vector_search,
)

SMALL = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def prose(seed, n):
    """Made-up words of a seeded draw."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdeÉ"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 300)
    words = long.split()
    near = " ".join([*words[:150], "Changed", *words[151:]])
    menu = "\n".join(["Home", long[:200], "  HOME\t"])
    return {0: long, 1: near, 2: long, 3: None, 4: "", 5: " \n\t", 6: "one", 7: "a b a b a b a b", 8: "a" * 700, 9: prose(2, 200) + "\n" + long[:400], 10: menu, 11: menu + "\nx", 12: "home", 13: "x | y\n" * 5}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra column bears a name that the operators add.
    rows = [(i, t, "en", "src", "mine") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_basic_counts(docs, texts):
    for r in quality_rules.measure(docs).collect():
        text = texts[r.doc_id] or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
        want = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        assert want == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)


def test_filter_keeps_columns(docs, empty):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {0, 2} and {r.kept for r in kept.collect()} == {"mine"}
    assert quality_rules.keep_good(empty).count() == 0


def test_filter_rejects_texts_without_function_words(spark):
    draw, common = np.random.default_rng(8), quality_rules.COMMON_WORDS["en"].split()
    def text(share):  # made-up words of small letters, and function words among them
        return " ".join(draw.choice(common) if draw.random() < share else "".join(draw.choice(list("abcdefgh"), 5)) for _ in range(400))
    rows = [(i, text(0.0 if i % 10 == 0 else 0.3), "en") for i in range(40)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in kept.collect()} == {i for i in range(40) if i % 10}


@pytest.mark.parametrize("index_bytes", [1 << 20, 0])
def test_frequent_lines(docs, texts, index_bytes):
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_frequent_lines(docs, 3, index_bytes).collect()}
    assert got[10] == (texts[0][:200], 3, 2) and got[12] == ("", 1, 1) and got[3] == (None, 1, 0) and got[5] == (texts[5], 2, 0)


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).integers(1, 2**63, 5000).astype(np.uint64)
    assert sorted(line_dedup.PerfectHash(keys)(keys)) == list(range(5000))


def test_near_duplicates(docs, empty):
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: {1: 0, 2: 0, 11: 10}.get(i, i) for i in got} and len(got) == 14
    assert near_duplicates.keep_one_of_each(empty).count() == 0


@pytest.mark.parametrize("block_docs", [500, 7])
def test_near_duplicates_in_clusters_of_many_blocks(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)
    draw, rows = np.random.default_rng(11), {}
    for origin in range(2):
        words = prose(20 + origin, 120).split()
        for k in range(45):  # copies of copies, so that the first and the last are far apart
            changed = draw.choice(120, draw.integers(0, 5), replace=False)
            own = [f"new{origin}x{k}x{i}" if i in changed else w for i, w in enumerate(words)]
            words = own if k % 3 == 0 else words
            rows[len(rows) * 7 % 90] = " ".join(own)
    sets = {i: {tuple(t.lower().split()[k : k + 5]) for k in range(116)} for i, t in rows.items()}
    group = {i: i for i in rows}
    for i in sorted(rows):
        for j in sorted(rows):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame([*rows.items()], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == group and 2 < len({*group.values()}) < 60


def test_components(spark):
    links = [(5, 4), (4, 9), (9, 2), (7, 8), (8, 8), (30, 31), (31, 32), (32, 33), (33, 34), (34, 29)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {5: 2, 4: 2, 9: 2, 2: 2, 7: 7, 8: 7} | {i: 29 for i in range(29, 35)}


def without_repeats(texts):
    """What stays of each text and the number of its cuts, by comparing all passages."""
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        want[i] = bytes(b for b, g in zip(data, gone) if not g), len(re.findall(b"\1+", bytes(gone)))
    return want


@pytest.mark.parametrize("crowd", [1 << 16, 1])
def test_repeated_passages(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeated_passages.remove_repeats(docs).collect()} == without_repeats(texts)


@pytest.mark.parametrize("crowd", [1 << 16, 20])
def test_short_footer_in_many_surroundings(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    draw, footer = np.random.default_rng(4), prose(50, 12)
    shared = [prose(60 + i, 40) for i in range(4)]
    texts = {i: prose(300 + i, 30) + footer + (shared[i % 4][draw.integers(0, 60) :] if i % 3 else prose(900 + i, 30)) for i in range(120)}
    batch = pa.RecordBatch.from_pydict({"doc_id": [*texts], "text": [*texts.values()]})
    sent = [repeated_passages._unpack(r["entries"])["gram"] for b in repeated_passages._scan(3)([batch]) for r in b.to_pylist() if r["entries"]]
    assert max(collections.Counter(np.concatenate(sent).tolist()).values()) == 1
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(7)
    found = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == without_repeats(texts) and sum(n for _, n in found.values()) > 50


def test_repeats_in_an_empty_table(empty):
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_every_source_stays_within_a_block_of_its_share(spark, empty):
    rows = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 3 = 0 THEN 'a' WHEN id % 3 = 1 THEN 'b' END AS source")
    got = source_mixing.mix(rows, {"a": 6.0, "": 3.0}, block_rows=10).select("doc_id", "component", "slot", "block_row").collect()
    assert len({r.doc_id for r in got}) == 6000 == len({(r.slot, r.block_row) for r in got})
    share = {"a": 0.5, "": 0.25}
    order = {r.slot: r.component for r in got}
    for name in ("a", ""):
        done = np.cumsum([order.get(t) == name for t in range(300)])
        assert np.abs(done - share[name] * np.arange(1, 301)).max() < 1
    assert source_mixing.in_mixed_order(empty).columns == empty.columns and source_mixing.in_mixed_order(empty).count() == 0


def deviation(rows, shares, slots):
    """By how many blocks a source is off its share, at most, in the first slots."""
    order = {r.slot: r.source for r in rows}
    at = np.arange(1, slots + 1)
    return max(np.abs(np.cumsum([order.get(t) == k for t in range(slots)]) - share * at).max() for k, share in shares.items())


def test_unequal_weights_are_kept_exactly(spark):
    weights = {"large": 0.9} | {f"small{i}": 0.1 / 50 for i in range(50)}
    rows = spark.range(3000).selectExpr("id AS doc_id", "CASE WHEN id < 2700 THEN 'large' ELSE concat('small', id % 50) END AS source")
    # Rows in proportion to the weights, so that no source runs out early.
    got = source_mixing.mix(rows, block_rows=1, flatten=1.0).select("source", "slot", "release", "deadline").collect()
    assert all(r.release <= r.slot < r.deadline for r in got) and len(got) == 3000
    assert deviation(got, weights, 2500) < 1


@pytest.mark.parametrize("weights", [None, {"s7": 1.0}])
def test_every_source_has_its_own_share(spark, weights):
    rows = spark.range(3000).selectExpr("id AS doc_id", "concat('s', id % 300) AS source")
    got = source_mixing.mix(rows, weights, block_rows=1).select("component", "source", "slot", "release", "deadline").collect()
    assert all(r.release <= r.slot < r.deadline and r.component == r.source for r in got) and len(got) == 3000
    shares = {f"s{i}": 1 / 300 if weights is None else 0.5 / 299 for i in range(300)} | ({"s7": 0.5} if weights else {})
    assert deviation(got, {k: v for k, v in shares.items() if k != "s7" or not weights}, 2900) < 1 + 1e-9


def test_tokens_round_trip(docs, texts):
    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    encoded = byte_bpe.encode(docs, with_offsets=True)
    assert byte_bpe.decode(encoded.where("false")).count() == 0
    for r in byte_bpe.decode(encoded).collect():
        text = texts[r.doc_id] or ""
        assert bytes(r.decoded) == text.encode()
        assert all(text[at:].encode().startswith(tokens[i]) for at, i in zip(r.starts, r.ids) if tokens[i].isascii())


def test_tokens_equal_the_reference_library(texts):
    import tiktoken

    tokens = byte_bpe.read_ranks(byte_bpe.default_ranks())
    other = tiktoken.Encoding("own", pat_str=byte_bpe.PIECE, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoder = byte_bpe.Encoder(byte_bpe.piece_tokenizer(tokens))
    draw = np.random.default_rng(3)
    odd = ["".join(draw.choice(list(" \t\n\r\x1c\x1f\x85\xa0\u2003\u200b\u3000'slldvere1²½é語.,!\U0001f600"), 40)) for _ in range(3000)]
    for text in [*filter(None, texts.values()), "it's  12 \x85 <|endoftext|> \U0001f600é\r\n\n x"]:
        assert np.frombuffer(encoder(text), np.int32).tolist() == other.encode_ordinary(text)


def test_licences(spark):
    # made-up notices for the check
    rows = [(1, "Code under the MIT\n License."), (2, "SPDX-License-Identifier: GPL-2.0-only OR Apache-2.0 */"), (3, None), (4, "CC BY-NC, cc by nc")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].labels, got[1].score) == (5, 1, 1, "mit", 1.0)
    assert (got[2].n_base, got[2].base_labels, got[2].labels, got[2].score) == (0, "", "apache-2.0,gpl-2.0-only", 1.0)
    assert (got[3].n_words, got[3].first_word, got[3].score) == (0, None, 0.0) and (got[4].first_word, got[4].last_word) == (0, 3)
    assert licenses.evaluate("(MIT OR GPL-3.0") is None and licenses.evaluate("MIT AND GPL-3.0 OR CC0-1.0")[0] == 1.0


@pytest.mark.parametrize("common_words", [1 << 17, 3])
def test_language_model_counts(docs, texts, monkeypatch, common_words):
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", common_words)
    words = {i: [w.decode() for w in (t or "").encode().translate(SMALL).split()] + [None] for i, t in texts.items()}
    counts = collections.Counter(w for i, found in words.items() if i % 2 for w in found)
    n, distinct = sum(counts.values()), len(counts)
    for r in language_model.score_texts(docs, docs.where("doc_id % 2 = 1")).collect():
        found = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(counts[w] > 0 for w in found), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + distinct + 1)) for w in found)) and r.score < 0


@pytest.mark.parametrize("filter_bytes", [1 << 26, 4000])
def test_language_model_knows_every_pair(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 5000)
    monkeypatch.setattr(language_model, "MAX_FILTER_BYTES", filter_bytes)
    rows = {i: prose(100 + i, 150) for i in range(40)}
    found = {i: [w.decode() for w in t.encode().translate(SMALL).split()] + [None] for i, t in rows.items()}
    trained = {i: w for i, w in found.items() if i % 4}
    words = collections.Counter(w for own in trained.values() for w in own)
    pairs = collections.Counter(p for own in trained.values() for p in zip(["", *own], own))
    rough = lambda n: 1.5 * 2 ** int(np.log2(n)) - 0.5 if n else 0
    docs = spark.createDataFrame([*rows.items()], "doc_id long, text string")
    for r in language_model.score_texts(docs, docs.where("doc_id % 4 > 0")).collect():
        want, own = 0, found[r.doc_id]
        for before, word in zip(["", *own], own):
            n = rough(words[before or None])
            share = 0.3 if n else 0
            want += np.log10(share * min(rough(pairs[before, word]), n) / max(n, 1) + (1 - share) * (rough(words[word]) + 1) / (words.total() + len(words) + 1))
        assert r.score == pytest.approx(want, rel=0.02)


def test_exact_search_with_equal_vectors(spark):
    draw = np.random.default_rng(5)
    rows = {i: draw.normal(size=6).round(1).tolist() for i in range(120)} | {i: [0.5] * 6 for i in range(120, 160)}
    table = spark.createDataFrame([*rows.items(), (900, None), (901, [float("nan")] * 6), (902, [None] * 6)], "vec_id long, embedding array<double>")
    vectors = vector_search.whole_numbers(table)
    got = {tuple(r) for r in vector_search.best_matches(vectors.where("vec_id % 10 = 0"), vectors).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows.items()}
    want = set()
    for q in range(0, 160, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == want


def test_quality_on_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = pairwise_quality.corpus_quality(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9 and all(0 <= r.score <= 1 for r in rows)


def test_id_filter_misses_no_id(spark):
    ids = spark.createDataFrame([(i * 7919 - 10**6,) for i in range(3000)] + [(None,)], "doc_id long")
    others = spark.range(10**9, 10**9 + 20000).selectExpr("id AS doc_id")
    assert ids.where(id_filter.may_hold(ids)).count() == 3000 and others.where(id_filter.may_hold(ids)).count() < 20
    assert ids.where(id_filter.may_hold(ids.where("false"))).count() == 0
