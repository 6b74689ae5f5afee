"""Remove every passage that stands earlier in the corpus, to the byte, and keep its first occurrence.

A passage counts from ``LENGTH`` bytes on. In the order of all suffixes of a corpus, equal beginnings stand
side by side, and the previous smaller position in that order tells whether a suffix has an earlier match.
Whole texts are too much to order, so only the parts that need it are, and equal beginnings always meet:

1. Windows of ``LENGTH`` bytes are grouped by the smallest hash among the short grams inside them. A stretch
   of consecutive starts with the same smallest gram is a region. Only the hashes of regions are shuffled.
2. A region whose whole text came earlier is a repeat. What is left are regions that share their gram but
   not all their text: the edges of repeated passages.
3. The texts of edges are dealt out by gram. Each shard puts its suffixes in order, byte by byte, and finds
   those with an earlier match.

A gram shared by more than ``CROWD`` edges, such as that of a short footer in ever new surroundings, would fill
one shard. Suffixes of such edges are dealt out one by one, by their own beginnings, and every batch of texts
sends equal regions and equal beginnings once. So no passage makes a large group. Regions are compared by
64-bit hashes, suffixes by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from netpulse.llm.id_filter import may_hold
from netpulse.llm.text import parts, utf8
from netpulse.llm.text_hashes import Windows, mix
from netpulse.session import new_table_path, ship_package, write_table
from netpulse.sources.tables import table

LENGTH = 100
GRAM = 28
SHARD_BYTES = 16 << 20
SHARD_EDGE_BYTES = 4 << 20
ORDERED_PARTS = 8
# Texts hashed at a time, which takes about 80 times their size.
HASHED_BYTES = 1 << 18
# Texts whose edges are cut out at a time; several copies of these are held.
CUT_BYTES = 4 << 20
CROWD = 1 << 16
# Rows with a shard hold packed entries; the others hold one place each, edges also their gram.
DEALT = "shard int, entries binary, doc_id long, start int, end int, gram long"
SPAN, EDGE = -1, -2
HALF, LOW_HALF = np.uint64(32), np.uint64(2**32 - 1)
ENTRY = {"gram": np.uint32, "region": np.uint64, "doc": np.int64, "start": np.int32, "n": np.uint8}


def regions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Smallest gram, text hash, first start and number of starts of every region, in order."""
    valid = np.zeros(len(data) + 1, bool)
    new = np.zeros(len(data) + 1, bool)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= LENGTH:
            valid[a : b - LENGTH + 1] = new[a] = True
    starts = np.flatnonzero(valid)
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    windows = Windows(data)
    grams = least = windows.of_length(GRAM)
    width, size = 1, LENGTH - GRAM + 1
    while width < size:  # the least of ``size`` grams from each start on
        step = min(width, size - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    change = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
    new[1 : len(least)] |= change
    first = np.flatnonzero(new[starts])
    n = np.diff(np.append(first, len(starts)))
    at = starts[first]
    return least[at], windows.of(at, at + n - 1 + LENGTH), at, n


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    """Overlapping and touching spans of the same document as one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
    apart = np.cumsum(np.append(False, doc[1:] != doc[:-1])[: len(doc)]) << 40
    reach = np.maximum.accumulate(end + apart)
    new = np.flatnonzero(np.append(True, (start + apart)[1:] > reach[:-1])[: len(doc)])
    last = np.append(new[1:], len(doc))[: len(new)] - 1
    return pd.DataFrame({"doc_id": doc[new], "start": start[new].astype(np.int32), "end": (reach - apart)[last].astype(np.int32)})


def _later(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by the last key, then the others backwards, and which rows in it repeat the last key of the row before."""
    order = np.lexsort(keys)
    key = keys[-1][order]
    return order, np.append(False, key[1:] == key[:-1])[: len(key)]


def _pack(columns: dict[str, np.ndarray]) -> bytes:
    # Bytes of like weight stand together, which compresses the numbers that are small or alike.
    return b"".join(np.ascontiguousarray(c.astype(ENTRY[k]).view(np.uint8).reshape(len(c), -1).T).tobytes() for k, c in columns.items())


def _unpack(blob: bytes, names: tuple[str, ...] = tuple(ENTRY)) -> dict[str, np.ndarray]:
    size = sum(np.dtype(ENTRY[k]).itemsize for k in names)
    n, at, columns = len(blob) // size, 0, {}
    for k in names:
        kind, width = ENTRY[k], np.dtype(ENTRY[k]).itemsize
        planes = np.frombuffer(blob, np.uint8, n * width, at).reshape(width, n)
        columns[k], at = np.ascontiguousarray(planes.T).view(kind).ravel(), at + n * width
    return columns


def _dealt(shard: np.ndarray, order: np.ndarray, pack: Callable[[np.ndarray], bytes], **places: pd.DataFrame) -> pa.RecordBatch:
    """What ``pack`` makes of each shard's entries, which ``order`` puts side by side, and a row for each of ``spans`` and ``edges``."""
    found, first = np.unique(shard[order], return_index=True)
    blobs = [pack(order[a:b]) for a, b in zip(first, [*first[1:], len(order)])]
    kinds = [{"spans": SPAN, "edges": EDGE}[k] for k, rows in places.items() for _ in range(len(rows))]
    rows = pd.concat([rows.assign(gram=rows.get("gram", -1)) for rows in places.values()])
    return pa.RecordBatch.from_arrays([
        pa.array([*found.tolist(), *kinds], pa.int32()), pa.array(blobs + [None] * len(kinds), pa.binary()),
        *[pa.array([None] * len(blobs) + rows[c].tolist(), kind) for c, kind in (("doc_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("gram", pa.int64()))],
    ], ["shard", "entries", "doc_id", "start", "end", "gram"])


def _shared(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal a neighbour, and which of them equal the one before."""
    same = sorted_keys[1:] == sorted_keys[:-1]
    before = np.append(False, same)[: len(sorted_keys)]
    return before | np.append(same, False)[: len(sorted_keys)], before


def _places(doc: np.ndarray, start: np.ndarray, n: np.ndarray, gram: np.ndarray) -> pd.DataFrame:
    end = start + n.astype(np.int64) - 1 + LENGTH
    return pd.DataFrame({"doc_id": doc, "start": start.astype(np.int32), "end": end.astype(np.int32), "gram": gram.astype(np.int64)})


def _scan(n_shards: int):
    """Regions of a batch of documents by shard, the spans that repeat an earlier part of the batch, and its edges.

    Different regions of the batch that share a gram are edges already; one entry with no starts stands for them and
    has their number in place of a start. A gram is known by its shard and 32 further bits.
    """
    def scan(batches):
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            ids, found = batch.column("doc_id").to_numpy(zero_copy_only=False), []
            for first, last in parts(offsets, HASHED_BYTES):
                own = offsets[first : last + 1] - offsets[first]
                gram, region, at, n = regions(data[offsets[first] : offsets[last]], own)
                row = np.searchsorted(own, at, "right") - 1
                found.append((gram, region, ids[first + row], (at - own[row]).astype(np.int32), n.astype(np.uint8)))
            if not found:
                continue
            gram, region, doc, start, n = map(np.concatenate, zip(*found))
            found.clear()
            gram = (gram >> HALF) % np.uint64(n_shards) << HALF | gram & LOW_HALF
            order, repeats = _later(start, doc, region)
            again, once = order[repeats], order[~repeats]
            spans = merged(doc[again], start[again], start[again] + n[again].astype(np.int32) - 1 + LENGTH)
            del order, repeats, again
            once = once[np.argsort(gram[once], kind="stable")]
            shared, before = _shared(gram[once])
            edges, heads = once[shared], np.flatnonzero(~before)
            sent, many = once[heads], shared[heads]
            starts = start[sent]
            starts[many] = np.diff(np.append(heads, len(once)))[many]
            starting = np.where(many, np.uint8(0), n[sent])

            def pack(at):
                own = sent[at]
                return _pack({"gram": gram[own] & LOW_HALF, "region": region[own], "doc": doc[own], "start": starts[at], "n": starting[at]})
            shard = (gram[sent] >> HALF).astype(np.int64)
            order = np.lexsort((start[sent], doc[sent], shard))
            yield _dealt(shard, order, pack, spans=spans, edges=_places(doc[edges], start[edges], n[edges], gram[edges]))
    return scan


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard: spans of regions whose text came earlier (``gram`` -1), and regions that only share their gram.

    A row without a place (``end`` 0) names a gram of more than ``CROWD`` such regions.
    """
    blobs = [_unpack(b) for b in rows["entries"]]
    gram, region, doc, start, n = (np.concatenate([b[k] for b in blobs]) for k in ENTRY)
    gram = gram.astype(np.int64) | int(rows["shard"].iloc[0]) << 32
    known = np.flatnonzero(n == 0)
    shared = np.isin(gram, gram[known])
    alone = np.flatnonzero(~shared)
    order, repeats = _later(start[alone], doc[alone], region[alone])
    again, once = alone[order[repeats]], alone[order[~repeats]]
    spans = merged(doc[again], start[again], start[again] + n[again].astype(np.int32) - 1 + LENGTH).assign(gram=-1)
    once = once[np.argsort(gram[once], kind="stable")]
    once = np.concatenate([once[_shared(gram[once])[0]], np.flatnonzero(shared & (n > 0))])
    grams, which = np.unique(np.concatenate([gram[once], gram[known]]), return_inverse=True)
    crowds = grams[np.bincount(which, np.concatenate([np.ones(len(once)), start[known]]), len(grams)) > CROWD]
    return pd.concat([spans, _places(doc[once], start[once], n[once], gram[once]), pd.DataFrame({"doc_id": 0, "start": 0, "end": 0, "gram": crowds})])


def _edge_texts(n_shards: int):
    """The texts of a batch's edges by shard of their gram.

    Edges of a crowd go suffix by suffix, by shard of their beginnings, with the spans that repeat an earlier one of the batch.
    """
    def dealt(key, doc, start, texts, spans):
        key, doc, start = np.array(key, np.int64), np.array(doc, np.int64), np.array(start, np.int64)
        shard = (mix(key.astype(np.uint64)) % np.uint64(n_shards)).astype(np.int64)
        n = np.fromiter(map(len, texts), np.int64, len(texts)) - LENGTH + 1

        def pack(at):  # texts that share a gram stand together, which compresses them well
            blob = _pack({"doc": doc[at], "start": start[at], "n": n[at]}) + b"".join([texts[i] for i in at])
            return np.array([len(at), len(blob)], np.int64).tobytes() + pa.compress(blob, "zstd", asbytes=True)
        return _dealt(shard, np.lexsort((start, doc, key, shard)), pack, spans=spans)

    def smaller(batches):
        for batch in batches:
            for first, last in parts(utf8(batch.column("text"))[1], CUT_BYTES):
                yield batch.slice(first, last - first)

    def find(batches):
        for batch in smaller(batches):
            docs, texts, wanted = (batch.column(c) for c in ("doc_id", "text", "edges"))
            rows, crowded = [], []
            for doc, text, places in zip(docs.to_pylist(), texts, wanted):
                data = text.as_py().encode()
                for e in places.as_py():
                    (crowded if e["crowded"] else rows).append((e["gram"], doc, e["start"], data[e["start"] : e["end"]]))
            if rows:
                yield dealt(*zip(*rows), spans=merged(*np.zeros((3, 0), np.int64)))
            if not crowded:
                continue
            _, doc_ids, starts, pieces = zip(*crowded)
            all_bytes, offsets = utf8_binary(pieces)
            for first, last in parts(offsets, HASHED_BYTES):
                data, own = all_bytes[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                row, within = _starts(np.diff(own) - LENGTH + 1)
                doc, start, at = np.array(doc_ids[first:last])[row], np.array(starts[first:last])[row] + within, own[row] + within
                key = Windows(data).of_length(LENGTH)[at]
                order, repeats = _later(start, doc, key)
                again, once = order[repeats], order[~repeats]
                spans = merged(doc[again], start[again], start[again] + LENGTH)
                yield dealt((key[once] >> np.uint64(1)), doc[once], start[once], [data[i : i + LENGTH].tobytes() for i in at[once]], spans)
    return find


def _starts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and number within the row, for ``counts`` starts in each row."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def earlier_matches(data: np.ndarray, at: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which of the suffixes of ``data`` from ``at`` on share ``LENGTH`` bytes with one of a smaller position (``doc``, ``start``).

    Suffixes are put in the order of their bytes, equal beginnings by position. Then the previous smaller
    position that shares a beginning with a suffix is its neighbour, and no next one is smaller.
    """
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = [np.ascontiguousarray(eight[at + i]).view(">u8").ravel().astype(np.uint64) for i in [*range(0, LENGTH - 8, 8), LENGTH - 8]]
    order = np.lexsort((start, doc, *words[::-1]))
    same = np.ones(max(len(order) - 1, 0), bool)
    for word in words:
        word = word[order]
        same &= word[1:] == word[:-1]
    return order[1:][same]


def _match(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard: spans of the suffixes with an earlier match."""
    columns, texts = [], []
    for blob in rows["entries"]:
        n, size = np.frombuffer(blob, np.int64, 2).tolist()
        blob = pa.decompress(blob[16:], size, "zstd", asbytes=True)
        end = n * sum(np.dtype(ENTRY[k]).itemsize for k in ("doc", "start", "n"))
        columns.append(_unpack(blob[:end], ("doc", "start", "n")))
        texts.append(blob[end:])
    doc, start, n = (np.concatenate([c[k] for c in columns]) for k in ("doc", "start", "n"))
    data = utf8_binary(texts)[0]
    offsets = np.cumsum(np.append(0, n + np.int64(LENGTH - 1)))
    keys = []
    for first, last in parts(offsets, HASHED_BYTES):
        row, within = _starts(n[first:last].astype(np.int64))
        keys.append(Windows(data[offsets[first] : offsets[last]]).of_length(LENGTH)[offsets[first:last][row] - offsets[first] + within])
    key = np.concatenate(keys)
    row, within = _starts(n.astype(np.int64))
    again = []
    for part in range(ORDERED_PARTS):  # equal beginnings are in the same part
        own = np.flatnonzero(key % np.uint64(ORDERED_PARTS) == part)
        found = np.sort(key[own])
        own = own[np.isin(key[own], found[1:][found[1:] == found[:-1]])]  # all others are alone with their beginning
        again.append(own[earlier_matches(data, offsets[row[own]] + within[own], doc[row[own]], start[row[own]] + within[own])])
    again = np.concatenate(again)
    doc, start = doc[row[again]], start[row[again]] + within[again]
    return merged(doc, start, start + LENGTH)


def utf8_binary(values: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of binary values and the offsets of the values."""
    return np.frombuffer(b"".join(values), np.uint8), np.cumsum([0, *map(len, values)])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` for every row of ``docs``.

    A byte goes if some ``LENGTH`` bytes around it also start earlier: in a document with a smaller
    ``doc_id``, or before in the same one. Matches are judged on the texts as given and don't cross
    documents. Null and empty texts have no bytes. A cut may fall inside a character, so ``kept`` is
    binary. ``doc_id`` is unique; other columns are left out.
    """
    ship_package()
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    scanned = docs.mapInArrow(_scan(size // SHARD_BYTES + 1), DEALT)
    scanned = write_table(scanned, new_table_path(spark, "text_regions"))
    settled = scanned.where("shard >= 0").select("shard", "entries").groupBy("shard").applyInPandas(_settle, "doc_id long, start int, end int, gram long")
    settled = write_table(settled, new_table_path(spark, "repeated_regions"))

    place = ["doc_id", "start", "end"]
    edges = scanned.where(F.col("shard") == EDGE).select(*place, "gram").union(settled.where("gram >= 0 AND end > 0"))
    edges = edges.join(settled.where("end = 0").select("gram", F.lit(True).alias("crowded")), "gram", "left")
    n_bytes = F.expr(f"IF(crowded, (end - start - {LENGTH - 1}) * {LENGTH}, end - start)")
    edges = edges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "gram", "crowded")).alias("edges"), F.sum(n_bytes).alias("n_bytes"))
    edges = write_table(edges, new_table_path(spark, "text_edges"))
    n_shards = (edges.agg(F.sum("n_bytes")).first()[0] or 0) // SHARD_EDGE_BYTES + 1
    suffixes = docs.where(may_hold(edges)).join(edges, "doc_id").select("doc_id", "text", "edges").mapInArrow(_edge_texts(n_shards), DEALT)
    suffixes = write_table(suffixes, new_table_path(spark, "edge_texts"))
    matched = suffixes.where("shard >= 0").select("shard", "entries").groupBy("shard").applyInPandas(_match, "doc_id long, start int, end int")
    matched = write_table(matched, new_table_path(spark, "repeated_edges"))

    @F.arrow_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, sizes, numbers = [], [], []
        for text, repeated in zip(texts, spans):
            data, at, left, n = (text.as_py() or "").encode(), 0, [], 0
            sizes.append(len(data))
            for start, end in sorted((s["start"], s["end"]) for s in repeated.as_py() or ()):
                if start > at or not n:
                    left.append(data[at:start])
                    n += 1
                at = max(at, end)
            kept.append(b"".join([*left, data[at:]]))
            numbers.append(n)
        removed = [a - len(b) for a, b in zip(sizes, kept)]
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in (sizes, removed, numbers)]], ["kept", "n_bytes", "n_removed", "n_spans"])

    found = [t.where(F.col("shard") == SPAN).select(place) for t in (scanned, suffixes)]
    spans = found[0].union(found[1]).union(settled.where("gram < 0").select(place)).union(matched)
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = write_table(spans, new_table_path(spark, "repeated_spans"))
    # Only texts with repeats are moved to their spans; all others stay where they lie.
    marked = docs.withColumn("has_spans", F.coalesce(may_hold(spans), F.lit(False)))
    moved = marked.where("has_spans").join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    rest = marked.where("NOT has_spans").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return moved.union(rest).select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def corpus_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and repeated spans of every document of the corpus, and a digest of what stays."""
    return remove_repeats(table(spark, base, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
