"""Drop lines that stand in many documents, such as menus, notices and footers.

Each line has a key: the line without white space at its ends and with A-Z in lower case. Spark counts
the documents of each key's 64-bit hash. The frequent hashes go into a sharded index: a minimal perfect
hash function per shard, beside an array of fingerprints and one of counts. Documents then probe these
arrays, about 13 bytes a frequent line, where they are read; no line is joined.

An index larger than ``max_index_bytes`` goes to the workers in groups of shards. Each batch of documents
probes one group after another, so a worker never holds more than one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from netpulse.llm.text import boxed, unboxed
from netpulse.session import new_table_path, ship_package, write_table
from netpulse.sources.tables import table

SHARD_LINES = 1 << 20
STRIPPED = b" \t\n\x0b\x0c\r"


def key_hashes(text: str | None) -> list[int]:
    """The 64-bit hash of each line's key; 0 for lines with an empty key."""
    keys = ((text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"))
    return [xxhash.xxh3_64_intdigest(k) or 1 if (k := line.strip(STRIPPED)) else 0 for line in keys]


def _spread(keys: np.ndarray, level: int) -> np.ndarray:
    """Another 64-bit hash of each key for each level."""
    with np.errstate(over="ignore"):
        x = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """A minimal perfect hash function: maps n known distinct keys to 0 .. n - 1, in about 4 bits a key.

    Keys that meet no other key in a level's bit array are settled there, the rest go to the next
    level. A key's number is the count of settled bits before its own. Unknown keys get any number or
    -1, so what the number leads to must be compared with the key.
    """

    def __init__(self, keys: np.ndarray, levels: list[np.ndarray] | None = None):
        """The function of ``keys``; given the ``levels`` of an earlier one, that function again."""
        self.levels = levels or []
        while levels is None and len(keys):
            size = len(keys) * 2 + 1
            at = (_spread(keys, len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(np.packbits(alone))
            keys = keys[~alone[at]]
        bits = np.concatenate(self.levels) if self.levels else np.zeros(0, np.uint8)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, todo, start, left = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0, len(self.before) and int(self.before[-1])
        for level, bits in enumerate(self.levels):
            size = left * 2 + 1
            at = (_spread(keys[todo], level) % np.uint64(size)).astype(np.int64)
            byte, bit = bits[at >> 3], (at & 7).astype(np.uint8)
            hit = (byte >> (7 - bit)) & 1 == 1
            earlier = np.bitwise_count(byte[hit] >> (8 - bit[hit].astype(np.uint16))).astype(np.int64)
            found[todo[hit]] = self.before[start + (at[hit] >> 3)] + earlier
            left -= int(self.before[start + len(bits)] - self.before[start])
            todo, start = todo[~hit], start + len(bits)
        return found


SHARD = "shard long, levels array<binary>, fingerprints binary, counts binary"


def build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """One shard's index from its rows ``(shard, line, n_docs)``, as the bytes of its arrays."""
    keys = lines["line"].to_numpy(np.int64).view(np.uint64)
    numbers = PerfectHash(keys)
    order = np.argsort(numbers(keys))
    counts = np.minimum(lines["n_docs"].to_numpy()[order], 2**32 - 1).astype(np.uint32)
    return pd.DataFrame({
        "shard": lines["shard"].iloc[:1].to_numpy(), "levels": [[level.tobytes() for level in numbers.levels]],
        "fingerprints": [keys[order].tobytes()], "counts": [counts.tobytes()],
    })


def shard_groups(built: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """The shards in groups of at most ``max_bytes``; a larger shard stands alone."""
    group, size = [], 0
    for r in built.toLocalIterator():
        shard = r["shard"], [bytes(level) for level in r["levels"]], bytes(r["fingerprints"]), bytes(r["counts"])
        own = sum(map(len, shard[1])) + len(shard[2]) + len(shard[3])
        if group and size + own > max_bytes:
            yield group
            group, size = [], 0
        group.append(shard)
        size += own
    yield group


class LineIndex:
    """The arrays of some or all shards; tells in how many documents each of their lines stands."""

    def __init__(self, shards: list[tuple[int, list[bytes], bytes, bytes]], n_shards: int):
        self.n_shards, self.shards = n_shards, {}
        for shard, levels, fingerprints, counts in shards:
            keys = np.frombuffer(fingerprints, np.uint64)
            numbers = PerfectHash(keys, [np.frombuffer(level, np.uint8) for level in levels])
            self.shards[shard] = numbers, keys, np.frombuffer(counts, np.uint32)

    def counts(self, lines: np.ndarray) -> np.ndarray:
        """Documents of each line hash; 0 for lines that aren't in the index."""
        found, shards = np.zeros(len(lines), np.int64), lines % np.uint64(self.n_shards)
        for shard in np.unique(shards).tolist():
            if shard in self.shards:
                at = np.flatnonzero(shards == shard)
                numbers, keys, counts = self.shards[shard]
                number = numbers(lines[at])
                same = (number >= 0) & (keys[number] == lines[at])
                found[at[same]] = counts[number[same]]
        return found


def _without(texts: list[str | None], frequent) -> pa.Array:
    """Texts without the lines that ``frequent`` marks, with their numbers of lines; null texts stay null."""
    hashes = [key_hashes(t) for t in texts]
    sizes = np.array([len(h) for h in hashes], np.int64)
    drop = frequent(np.fromiter((x for h in hashes for x in h), np.uint64, int(sizes.sum())))
    ends = np.cumsum(sizes)
    kept, dropped = list(texts), np.zeros(len(texts), np.int64)
    for i in np.unique(np.searchsorted(ends, np.flatnonzero(drop), "right")).tolist():
        marks = drop[ends[i] - sizes[i] : ends[i]]
        dropped[i] = marks.sum()
        kept[i] = "\n".join(line for line, gone in zip(texts[i].split("\n"), marks.tolist()) if not gone)
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(sizes), pa.array(dropped)], ["text", "n_lines", "n_dropped"])


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, max_index_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` without the lines whose key stands in at least ``min_docs`` rows; adds ``n_lines`` and ``n_dropped``.

    Lines with an empty key stay. A text whose lines all go becomes empty; a null text stays null and
    counts as one empty line. Other columns stay, but for two of the names added, which are replaced.
    """
    ship_package()
    spark = docs.sparkSession

    @F.arrow_udf("array<long>")
    def line_keys(texts: pa.Array) -> pa.Array:
        rows = [[x for x in {*key_hashes(t)} if x] for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
        flat = np.fromiter((x for r in rows for x in r), np.uint64, int(ends[-1]))
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))

    counted = docs.select(F.explode(line_keys("text")).alias("line")).groupBy("line").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    frequent = write_table(counted, new_table_path(spark, "frequent_lines"))
    n_shards = frequent.count() // SHARD_LINES + 1
    # The shard is the remainder of the hash as an unsigned number.
    shard = F.pmod(F.pmod("line", F.lit(n_shards)) + F.when(F.col("line") < 0, F.lit(2**64 % n_shards)).otherwise(0), F.lit(n_shards))
    built = frequent.withColumn("shard", shard).groupBy("shard").applyInPandas(build_shard, SHARD)
    built = write_table(built, new_table_path(spark, "line_index"))
    groups = [spark.sparkContext.broadcast(group) for group in shard_groups(built, max_index_bytes)]
    ready = {}

    def is_frequent(lines: np.ndarray) -> np.ndarray:
        if len(groups) == 1:
            return (ready.get("index") or ready.setdefault("index", LineIndex(groups[0].value, n_shards))).counts(lines) > 0
        found = np.zeros(len(lines), bool)
        for group in groups:
            found |= LineIndex(group.value, n_shards).counts(lines) > 0
            del group._value  # or the worker would end up with the whole index in memory
        return found

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def probe(texts: pa.Array) -> pa.Array:
        return _without(texts.to_pylist(), is_frequent)

    step = boxed(docs, "text").withColumn("deduped", probe("text"))
    return unboxed(step.select("boxed_row", "deduped.*"), ["text", "n_lines", "n_dropped"]).select(
        *dict.fromkeys([*docs.columns, "n_lines", "n_dropped"])
    )


def shorten_texts(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` with its own columns, without frequent lines in ``text`` and with ``n_chars`` counted anew."""
    box = docs.select("text", F.struct(*docs.columns).alias("own"))
    short = drop_frequent_lines(box, min_docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return short.select(*[changed[c].alias(c) if c in changed else F.col("own")[c].alias(c) for c in docs.columns])


def corpus_without_frequent_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines before dropping, lines dropped and a digest of what stays, for every document of the corpus."""
    kept = drop_frequent_lines(table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
