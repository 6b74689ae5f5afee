"""Group documents that are nearly the same, by b-bit MinHash and a check on their full word windows.

A text's set holds its distinct windows of a few words. The smallest values of many hash functions over the
set make its signature: documents that share a band of these minima become candidates. Of each minimum only
the low bits are kept, packed, for comparing signatures by counting equal bits; as a few bits are often
equal by chance, the estimate is corrected for that. What may be similar enough is settled on the full sets.

Documents with equal sets are one node from the start. Candidates form clusters. Each document is first
compared with one hub, the candidate that shares bands with most others; this joins nearly all copies of a
text, however many there are. Where a cluster still has several groups, the documents outside its largest
group are compared with all others. A large cluster is cut into blocks for that, and each pair of blocks is
a task of its own. A task returns only links that join what is not joined yet, so no group is spelt out in pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from netpulse.llm.components import connected_components
from netpulse.llm.id_filter import may_hold
from netpulse.llm.text import boxed, parts, utf8
from netpulse.llm.text_hashes import mix, shingles, word_hashes
from netpulse.session import new_table_path, ship_package, write_table
from netpulse.sources.tables import table

BANDS, ROWS = 30, 6
LOW_BITS = 2
# Estimates err by about 0.04 (one standard deviation), so nothing within this distance is ruled out by them.
MARGIN = 0.18
BLOCK_DOCS = 500
# Texts hashed at a time, which takes about 80 times their size.
HASHED_BYTES = 1 << 18
FACTORS = (np.random.default_rng(7).integers(0, 2**31, (2, BANDS * ROWS)) * 2 + 1).astype(np.uint32)


def word_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``size`` words."""
    data, offsets = utf8(texts)
    found = []
    for first, last in parts(offsets, HASHED_BYTES):
        own = offsets[first : last + 1] - offsets[first]
        words, at = word_hashes(data[offsets[first] : offsets[last]], own)
        found += [shingles(words[at[i] : at[i + 1]], size) for i in range(last - first)]
    return found


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima per set; sets aren't empty."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in FACTORS.T], axis=1)


def pack_low_bits(found: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, four minima a byte."""
    low = (found & (2**LOW_BITS - 1)).astype(np.uint8).reshape(len(found), -1, 4)
    return low[:, :, 0] | low[:, :, 1] << 2 | low[:, :, 2] << 4 | low[:, :, 3] << 6


def estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one packed signature to others, corrected for equal bits by chance."""
    different = others ^ one
    unequal = np.bitwise_count((different | different >> 1) & 0x55).sum(axis=1)
    chance = 1 / 2**LOW_BITS
    return (1 - unequal / (BANDS * ROWS) - chance) / (1 - chance)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (a digest of the set), ``bands`` and ``bits``; the last three are null for texts without words."""
    @F.arrow_udf("n_shingles long, same binary, bands array<long>, bits binary")
    def signed(texts: pa.Array) -> pa.Array:
        sets = word_sets(texts, size)
        full = [i for i, s in enumerate(sets) if len(s)]
        same, bands, bits = ([None] * len(sets) for _ in range(3))
        for k in range(0, len(full), 256):
            part = full[k : k + 256]
            found = minima([sets[i] for i in part])
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS))
            for row in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + found[:, row::ROWS])
            for i, key, low in zip(part, keys.view(np.int64), pack_low_bits(found)):
                same[i], bands[i], bits[i] = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest(), key, low.tobytes()
        columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "same", "bands", "bits"])

    return docs.select("doc_id", signed("text").alias("signed")).select("doc_id", "signed.*")


def _links_in(cluster: pd.DataFrame, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join a cluster's documents as far as their sets are similar enough; between two blocks, only links across."""
    ids, block = cluster["doc_id"].to_numpy(), cluster["block"].to_numpy()
    across = block.min() != block.max()
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    bits = np.frombuffer(b"".join(cluster["bits"]), np.uint8).reshape(len(ids), -1)
    group, links, marked = np.unique(cluster["joined"], return_inverse=True)[1], [], np.zeros(int(numbers.max()) + 1, bool)
    for i in range(len(ids)):
        others = np.flatnonzero((group != group[i]) & ((block != block[i]) | (not across)))
        others = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        others = others[estimates(bits[i], bits[others]) >= percent / 100 - MARGIN] if len(others) else others
        if not len(others):
            continue
        own = numbers[starts[i] : starts[i + 1]]
        marked[own] = True
        for j in others.tolist():
            if group[j] != group[i]:
                common = int(np.count_nonzero(marked[numbers[starts[j] : starts[j + 1]]]))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        marked[own] = False
    return links


def _hubs(nodes: DataFrame) -> DataFrame:
    """``doc_id`` and ``hub`` for every band that a document shares, and ``reach``, the number of band mates of the hub."""
    buckets = nodes.select("doc_id", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = write_table(buckets.join(sizes, "band"), new_table_path(nodes.sparkSession, "shared_bands"))
    reach = shared.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    best = shared.join(reach, "doc_id").groupBy("band").agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("minus_id"))).alias("best"))
    return shared.join(best, "band").select("doc_id", (-F.col("best.minus_id")).alias("hub"), "best.reach").where("doc_id <> hub")


def _links_to_hubs(hubs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) of documents to the hub of widest reach among their candidates, where the two are similar enough."""
    chosen = hubs.groupBy("doc_id").agg(F.max(F.struct("reach", "hub")).alias("best")).select("doc_id", "best.hub")
    chosen = write_table(chosen, new_table_path(docs.sparkSession, "chosen_hubs"))
    n_bins = chosen.count() // BLOCK_DOCS + 1
    # A hub's text goes to every part of its followers.
    parts_of = chosen.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("n_parts"))
    followers = chosen.join(parts_of, "hub").select("doc_id", "hub", "n_parts", F.pmod(F.xxhash64("doc_id"), F.col("n_parts")).cast("int").alias("part"))
    own = parts_of.select(F.col("hub").alias("doc_id"), "hub", "n_parts", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"))
    task = F.when(F.col("n_parts") == 1, F.pmod(F.xxhash64("hub"), F.lit(n_bins))).otherwise(F.xxhash64("hub", "part"))
    texts = followers.union(own).join(docs, "doc_id").select(task.alias("task"), "hub", "part", "doc_id", "text")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets, ids, links = word_sets(pa.array(rows["text"], pa.string()), size), rows["doc_id"].to_numpy(), []
        for (hub, _), at in rows.groupby(["hub", "part"]).indices.items():
            centre = sets[next(i for i in at if ids[i] == hub)]
            for i in at:
                common = np.count_nonzero(centre[np.minimum(np.searchsorted(centre, sets[i]), len(centre) - 1)] == sets[i])
                if ids[i] != hub and 100 * common >= percent * (len(centre) + len(sets[i]) - common):
                    links.append((ids[i], hub))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return texts.groupBy("task").applyInPandas(compare, "a long, b long")


def _links_between_groups(placed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Further links (``a``, ``b``) in clusters that hold several groups (``placed``: ``doc_id``, ``bits``, ``cluster``, ``joined``)."""
    groups = placed.groupBy("cluster", "joined").agg(F.count("*").alias("n"))
    groups = groups.groupBy("cluster").agg(F.sum("n").alias("n_docs"), F.max(F.struct("n", "joined")).alias("largest")).where("n_docs > largest.n")
    whole = F.col("n_docs") <= BLOCK_DOCS
    # Blocks of the largest group follow those of all others and are never compared with each other.
    groups = groups.select(
        "cluster", F.col("largest.joined").alias("main"),
        F.when(whole, 1).otherwise(F.ceil((F.col("n_docs") - F.col("largest.n")) / BLOCK_DOCS)).cast("int").alias("n_rest"),
        F.when(whole, 0).otherwise(F.ceil(F.col("largest.n") / BLOCK_DOCS)).cast("int").alias("n_main"),
    )
    spot, in_main = F.xxhash64("doc_id"), (F.col("joined") == F.col("main")) & (F.col("n_main") > 0)
    placed = placed.join(groups, "cluster").withColumn("block", F.when(in_main, F.col("n_rest") + F.pmod(spot, F.col("n_main"))).otherwise(F.pmod(spot, F.col("n_rest"))).cast("int"))
    placed = write_table(placed, new_table_path(docs.sparkSession, "open_clusters"))
    n_bins = placed.count() // BLOCK_DOCS + 1
    last = F.when(in_main, F.col("n_rest")).otherwise(F.col("n_rest") + F.col("n_main")) - 1
    texts = placed.join(docs, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    # Small clusters share a task; each pair of blocks of a large one has its own.
    texts = texts.withColumn("task", F.when(F.col("n_main") == 0, F.pmod(F.xxhash64("cluster"), F.lit(n_bins))).otherwise(
        F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other"))
    ))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets, links = word_sets(pa.array(rows["text"], pa.string()), size), []
        pair = np.minimum(rows["block"], rows["other"]), np.maximum(rows["block"], rows["other"])
        for at in rows.groupby([rows["cluster"], *pair]).indices.values():
            links += _links_in(rows.iloc[at], [sets[i] for i in at], percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return texts.select("task", "cluster", "joined", "block", "other", "doc_id", "bits", "text").groupBy("task").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if the windows they share are at least ``percent`` percent of all windows of
    the two; ``component_id`` is the smallest ``doc_id`` that links lead to, and that document is
    ``kept``. Words are runs without ASCII white space, with A-Z in lower case. A text of fewer than
    ``size`` words is one window; texts without words, null ones too, are linked with nothing.
    ``doc_id`` is unique. Two similar documents share no band with probability
    (1 - similarity ** ROWS) ** BANDS, below 0.0002 from 0.8 on.
    """
    ship_package()
    spark = docs.sparkSession
    signed = write_table(signatures(docs, size), new_table_path(spark, "signatures"))
    # One node for each distinct set: its first document.
    nodes = signed.where("same IS NOT NULL").groupBy("same").agg(F.min_by(F.struct("doc_id", "bands", "bits"), "doc_id").alias("node")).select("same", "node.*")
    nodes = write_table(nodes, new_table_path(spark, "distinct_sets"))
    hubs = write_table(_hubs(nodes), new_table_path(spark, "hubs"))
    # Only candidates are compared. A filter of their ids picks their texts where they lie; what else passes meets no partner below.
    texts = docs.select("doc_id", "text").where(may_hold(hubs.select("doc_id").union(hubs.select("hub"))))
    near = write_table(_links_to_hubs(hubs, texts, size, percent), new_table_path(spark, "links_to_hubs"))
    clusters = connected_components(hubs.select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    joined = connected_components(near).select(F.col("node").alias("doc_id"), "component")
    placed = clusters.join(joined, "doc_id", "left").join(nodes.select("doc_id", "bits"), "doc_id")
    placed = placed.select("doc_id", "bits", "cluster", F.coalesce("component", "doc_id").alias("joined"))
    groups = connected_components(near.union(_links_between_groups(placed, texts, size, percent)))
    found = nodes.select("same", F.col("doc_id").alias("node")).join(groups, "node", "left").select("same", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "same").join(found, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The first document of every group of near duplicates, with all its columns.

    Rows that share a ``doc_id`` are one document delivered again, of which one row stays. Rows without an id all stay.
    """
    groups = near_duplicate_groups(docs.where("doc_id IS NOT NULL"), size, percent).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    # Most documents stay, so only those that may go are moved to be joined.
    leaving = write_table(groups.where("NOT kept OR n > 1"), new_table_path(docs.sparkSession, "repeated_documents"))
    marked = boxed(docs, "doc_id").withColumn("may_leave", F.coalesce(may_hold(leaving), F.lit(False)))
    moved = marked.where("may_leave").join(leaving.where("NOT kept"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return marked.where("NOT may_leave").select("boxed_row").union(moved.select("boxed_row")).select("boxed_row.*")


def corpus_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the corpus: windows of three words, 85 percent in common."""
    return near_duplicate_groups(table(spark, base, "documents").select("doc_id", "text"), size=3, percent=85)
