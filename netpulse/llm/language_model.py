"""Score texts with a language model whose counts live in a log-frequency Bloom filter.

The filter stores no n-grams. One that came c times is entered under the levels 1 to 1 + log2(c), so probing
level after level until one is missing gives its rough count. Pairs of words are interpolated with single
words to give each word a probability. The filter takes 12 bits an entry, however many there are. It is cut
into groups of at most ``MAX_FILTER_BYTES``; a worker loads one after the other and adds up the counts found.

The plain score beside it needs exact word counts. The most frequent words, at most ``MAX_COMMON_WORDS``,
are looked up where texts are read; all rarer ones are joined, and none of these is a large key.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from netpulse.llm.text import parts, utf8
from netpulse.llm.text_hashes import chain, mix, word_hashes
from netpulse.session import new_table_path, ship_package, write_table
from netpulse.sources.tables import table

U = np.uint64
LEVEL_STEP = 0x9E3779B97F4A7C15
START, END = U(0x5BD1E9955BD1E995), U(0x1B873593CC9E2D51)
MAX_FILTER_BYTES, BITS_PER_ENTRY, PROBES = 64 << 20, 12, 4
MAX_COMMON_WORDS = 1 << 17
SHARD_BYTES = 16 << 20
# Texts scored at once, and texts whose distinct n-grams go through the filter's groups together.
PIECE_BYTES, PROBED_BYTES = 1 << 20, 12 << 20
PROBED_GRAMS = 1 << 18
PAIR_SHARE = 0.3


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, of each with the token before it, and where each text's tokens start. An end follows each text's words."""
    words, at = word_hashes(data, offsets)
    found = np.insert(words, at[1:], END)
    at = at + np.arange(len(at))
    before = np.concatenate([[START], found[:-1]])
    before[at[:-1]] = START
    return found, chain(before, found), at


def _shard(grams: np.ndarray, n_shards: int) -> np.ndarray:
    return ((mix(grams) >> U(11)) % U(n_shards)).astype(np.int64)


def _count(n_shards: int):
    """Counts of single words and pairs in each batch of texts, by shard."""
    def count(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            found = [tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])[:2] for a, b in parts(offsets, PIECE_BYTES)]
            for kind, grams in enumerate(zip(*found)):
                grams, n = np.unique(np.concatenate(grams), return_counts=True)
                shard = _shard(grams, n_shards)
                order = np.argsort(shard, kind="stable")
                grams, n, edges = grams[order], n[order].astype(np.uint32), np.searchsorted(shard[order], np.arange(n_shards + 1))
                used = [s for s in range(n_shards) if edges[s + 1] > edges[s]]
                cut = lambda values: pa.array([values[edges[s] : edges[s + 1]].tobytes() for s in used], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([kind] * len(used), pa.int32()), cut(grams), cut(n)], ["shard", "kind", "grams", "n"])
    return count


def _sum(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    if not len(rows):
        return np.zeros(0, U), np.zeros(0, np.int64)
    grams, n = np.frombuffer(b"".join(rows["grams"]), U), np.frombuffer(b"".join(rows["n"]), np.uint32)
    order = np.argsort(grams)
    grams, n = grams[order], n[order].astype(np.int64)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[first], np.add.reduceat(n, first)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard's part of the filter, and its words with their exact counts."""
    words, n_words = _sum(rows[rows["kind"] == 0])
    pairs, n_pairs = _sum(rows[rows["kind"] == 1])
    grams, levels = np.concatenate([words, pairs]), 1 + np.log2(np.concatenate([n_words, n_pairs])).astype(np.int64)
    n_bits = int(levels.sum() * BITS_PER_ENTRY) // 8 * 8 + 8
    bits = np.zeros(n_bits, bool)
    for level in range(1, int(levels.max()) + 1):
        key = mix(grams[levels >= level] + U(level * LEVEL_STEP % 2**64))
        for _ in range(PROBES):
            bits[(key % U(n_bits)).astype(np.int64)] = True
            key = mix(key + U(1))
    part = pd.DataFrame({"shard": rows["shard"].iloc[:1].to_numpy(), "bits": [np.packbits(bits, bitorder="little").tobytes()], "word": [None], "n": [None]})
    own = pd.DataFrame({"shard": None, "bits": None, "word": words.view(np.int64), "n": n_words})
    return pd.concat([part.astype({"word": "Int64", "n": "Int64", "shard": "Int64"}), own.astype({"shard": "Int64", "word": "Int64", "n": "Int64"})])


def _packed(group: dict[int, bytes], n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of every shard's part and all parts in one array; parts of other groups are empty."""
    sizes = np.array([len(group.get(s, b"")) for s in range(n_shards)])
    return sizes, np.frombuffer(b"".join(group.get(s, b"") for s in range(n_shards)), np.uint8)


def _groups(built: DataFrame, n_shards: int):
    """The packed parts of the filter, in groups of at most ``MAX_FILTER_BYTES``; a larger part stands alone."""
    group, size = {}, 0
    for r in built.where("bits IS NOT NULL").select("shard", "bits").toLocalIterator():
        if group and size + len(r["bits"]) > MAX_FILTER_BYTES:
            yield _packed(group, n_shards)
            group, size = {}, 0
        group[r["shard"]] = bytes(r["bits"])
        size += len(r["bits"])
    yield _packed(group, n_shards)


class CountFilter:
    """Rough counts of n-grams from some of the filter's parts; n-grams of other parts have none."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.bits, self.n_bits, self.first = bits, (sizes * 8).astype(U), (np.cumsum(sizes) - sizes) * 8

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """0, or the middle of the range of counts that the highest level stands for."""
        return np.concatenate([self._counts(grams[i : i + PROBED_GRAMS]) for i in range(0, max(len(grams), 1), PROBED_GRAMS)])

    def _counts(self, grams: np.ndarray) -> np.ndarray:
        levels, level = np.zeros(len(grams), np.int64), 0
        shard = _shard(grams, len(self.n_bits))
        first, n_bits = self.first[shard], self.n_bits[shard]
        left = np.flatnonzero(n_bits)
        while len(left) and level < 64:
            level += 1
            key = mix(grams[left] + U(level * LEVEL_STEP % 2**64))
            for _ in range(PROBES):  # most n-grams that are missing leave at the first probe
                at = (key % n_bits[left]).astype(np.int64) + first[left]
                hit = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
                left, key = left[hit], mix(key[hit] + U(1))
            levels[left] = level
        return np.where(levels > 0, 1.5 * 2.0 ** (levels - 1) - 0.5, 0.0)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by counts of ``training`` (both: ``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (log10 probability by single words with one added to each count) and ``score`` (log10
    probability by the model). Tokens are words without ASCII white space, with A-Z in lower case, and an
    end; a null or empty text has just the end. ``doc_id`` is unique.
    """
    ship_package()
    spark = docs.sparkSession
    size = training.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = size // SHARD_BYTES + 1
    counted = training.select("text").mapInArrow(_count(n_shards), "shard int, kind int, grams binary, n binary")
    built = counted.groupBy("shard").applyInPandas(_build, "shard long, bits binary, word long, n long")
    built = write_table(built, new_table_path(spark, "word_counts"))
    words = built.where("word IS NOT NULL").select("word", "n")
    # Counts that many words have are few, so this table stays small.
    by_count = words.groupBy("n").agg(F.count("*").alias("n_words")).orderBy(F.desc("n")).collect()
    total, n_distinct = sum(r["n"] * r["n_words"] for r in by_count), sum(r["n_words"] for r in by_count)
    least, n_common = 1 + max((r["n"] for r in by_count), default=0), 0
    for r in by_count:
        if (n_common := n_common + r["n_words"]) > MAX_COMMON_WORDS:
            break
        least = r["n"]
    # Arrow columns: row objects of this many words would take a multiple of the memory.
    common = words.where(F.col("n") >= least).toArrow()
    keys, exact_counts = (common[c].to_numpy().astype(np.int64) for c in ("word", "n"))
    order = np.argsort(keys.view(U))
    sent = spark.sparkContext.broadcast((keys.view(U)[order], exact_counts[order].astype(np.uint32)))
    del common, keys, exact_counts, order
    groups = [spark.sparkContext.broadcast(group) for group in _groups(built, n_shards)]
    all_words, ready = total + n_distinct + 1, {}

    def rough_counts(grams: np.ndarray) -> np.ndarray:
        if len(groups) == 1:
            return (ready.get("counts") or ready.setdefault("counts", CountFilter(*groups[0].value))).counts(grams)
        found = np.zeros(len(grams))
        for group in groups:
            found += CountFilter(*group.value).counts(grams)
            del group._value  # or the worker would end up with the whole filter in memory
        return found

    @F.arrow_udf("n_tokens long, n_known long, known double, score double, rare array<long>, times array<long>")
    def scored(texts: pa.Array) -> pa.Array:
        known_words, known_counts = sent.value
        data, offsets = utf8(texts)
        columns = [[] for _ in range(6)]

        def pieces(first: int, last: int):
            for a, b in parts(offsets[first : last + 1], PIECE_BYTES):
                own = offsets[first + a : first + b + 1]
                yield tokens(data[own[0] : own[-1]], own - own[0])

        for first, last in parts(offsets, PIECE_BYTES if len(groups) == 1 else PROBED_BYTES):
            grams = np.unique(np.concatenate([np.unique(np.concatenate([found, pairs])) for found, pairs, _ in pieces(first, last)]))
            counts = rough_counts(grams)
            for found, pairs, at in pieces(first, last):
                word, place = np.unique(found, return_inverse=True)
                spot = np.minimum(np.searchsorted(known_words, word), max(len(known_words) - 1, 0))
                exact = np.where(known_words[spot] == word, known_counts[spot], 0).astype(np.int64) if len(known_words) else np.zeros(len(word), np.int64)
                rough = counts[np.searchsorted(grams, word)][place]
                # The first word of a text follows the start, which comes as often as the end.
                before = np.concatenate([[0.0], rough[:-1]])
                before[at[:-1]] = rough[at[1:] - 1]
                together = np.minimum(counts[np.searchsorted(grams, pairs)], before)
                share = np.where(before > 0, PAIR_SHARE, 0.0)
                chance = share * together / np.maximum(before, 1) + (1 - share) * (rough + 1) / all_words
                n_exact = exact[place]
                columns[0].append(np.diff(at))
                columns[1].append(np.add.reduceat((n_exact > 0).astype(np.int64), at[:-1]))
                columns[2].append(np.add.reduceat(np.log10(n_exact + 1.0), at[:-1]))
                columns[3].append(np.add.reduceat(np.log10(chance), at[:-1]))
                rare = n_exact == 0
                for i, j in zip(at[:-1], at[1:]):
                    own, times = np.unique(found[i:j][rare[i:j]], return_counts=True)
                    columns[4].append(own.view(np.int64))
                    columns[5].append(times)
        flat = [np.concatenate(c) if c else np.zeros(0) for c in columns[:4]]
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([*[pa.array(c, k) for c, k in zip(flat, kinds)], *[pa.array(c, pa.list_(pa.int64())) for c in columns[4:]]], ["n_tokens", "n_known", "known", "score", "rare", "times"])

    first = write_table(docs.select("doc_id", scored("text").alias("scored")).select("doc_id", "scored.*"), new_table_path(spark, "text_scores"))
    rare = first.select("doc_id", F.inline(F.arrays_zip(F.col("rare").alias("word"), "times"))).toDF("doc_id", "word", "times").join(words.where(F.col("n") < least), "word")
    rare = rare.groupBy("doc_id").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_known"))
    known = F.col("known") + F.coalesce("rare_known", F.lit(0.0))
    return first.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (known - F.col("n_tokens") * math.log10(all_words)).alias("base_score"), "score",
    )


def corpus_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every document of the corpus; a seventh of the ids is held out from training."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
