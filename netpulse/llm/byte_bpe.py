"""Byte-level BPE: turn whole texts into token ids, and ids back into the same bytes.

The vocabulary is a file of ranks. Each byte has a printable stand-in character, and the tokenizers
library merges these characters. Texts are first split into pieces, which never share a token. Most
pieces of a corpus come again and again, so each worker keeps the ids of pieces it has met and hands only
new ones to the library.

Decoding joins the tokens' stand-in characters and turns each back into its byte. A character split over
several tokens is whole again once their bytes stand together, so only the joined bytes are read as text.
"""

from __future__ import annotations

import base64
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer, models

from netpulse.llm.text import parts, utf8
from netpulse.session import ship_package
from netpulse.sources.tables import table

# The split pattern that belongs to the rank files.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that a worker remembers; longer ones are rare and only kept while their text is encoded.
CACHED_PIECES, CACHED_LENGTH = 300_000, 64
PART_BYTES = 1 << 20


def read_ranks(path: str) -> list[bytes]:
    """The bytes of every token by id, from a local file with one ``base64 rank`` a line."""
    with open(path, "rb") as file:
        rows = [line.split() for line in file if line.strip()]
    return [token for _, token in sorted((int(rank), base64.b64decode(text)) for text, rank in rows)]


def default_ranks() -> str:
    """The rank file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def stand_ins() -> list[str]:
    """A printable character for each byte: itself where it is one, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that a token is merged from: what its bytes come to with lower ranks only."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def piece_tokenizer(tokens: list[bytes]) -> str:
    """A tokenizer for single pieces over this vocabulary, as JSON."""
    shown = stand_ins()
    show = lambda token: "".join(shown[b] for b in token)
    ranks = {token: i for i, token in enumerate(tokens)}
    merges = [tuple(map(show, merge_of(token, ranks))) for token in tokens if len(token) > 1]
    return Tokenizer(models.BPE(vocab={show(t): i for t, i in ranks.items()}, merges=merges)).to_str()


class Encoder:
    """Encodes texts with one worker's store of known pieces."""

    def __init__(self, tokenizer: str):
        self.merge, self.pieces, self.known = Tokenizer.from_str(tokenizer).model.tokenize, regex.compile(PIECE), {}
        self.shown = dict(enumerate(stand_ins()))

    def __call__(self, text: str) -> bytes:
        """The ids as 32-bit numbers."""
        pieces = self.pieces.findall(text)
        try:
            return b"".join([self.known[p] for p in pieces])
        except KeyError:
            if len(self.known) > CACHED_PIECES:
                self.known.clear()
            new = {*pieces}.difference(self.known)
            for piece in new:
                shown = piece.encode().decode("latin-1").translate(self.shown)
                self.known[piece] = array("i", [t.id for t in self.merge(shown)]).tobytes()
            ids = b"".join([self.known[p] for p in pieces])
            for piece in new:
                if len(piece) > CACHED_LENGTH:
                    del self.known[piece]
            return ids


class Decoder:
    """Turns lists of ids into bytes by the reversed byte table."""

    def __init__(self, tokens: list[bytes]):
        shown = np.array([ord(c) for c in stand_ins()], np.uint16)
        self.shown = pa.array([shown[np.frombuffer(t, np.uint8)].tobytes() for t in tokens], pa.binary())
        self.byte_of = np.zeros(int(shown.max()) + 1, np.uint8)
        self.byte_of[shown] = np.arange(256)

    def __call__(self, ids: pa.ListArray) -> pa.Array:
        # The characters of all tokens stand in one buffer, so only the ends of rows are left to find.
        found = self.shown.take(ids.flatten())
        ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(found), 0))) // 2
        rows = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)))
        start, data = found.offset, found.buffers()
        first = int(np.frombuffer(data[1], np.int32)[start]) if len(found) else 0
        characters = np.frombuffer(data[2], np.uint16)[first // 2 : first // 2 + int(ends[-1])] if len(found) else np.zeros(0, np.uint16)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[rows].astype(np.int32)), pa.py_buffer(self.byte_of[characters])])


def offsets(text: str, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The character in which each token starts; tokens within one character share its number."""
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[np.cumsum(lengths[ids]) - lengths[ids]]


def _lists(rows: list[bytes]) -> pa.Array:
    """Rows of packed 32-bit numbers as lists."""
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))]))


def encode(docs: DataFrame, ranks_path: str | None = None, with_offsets: bool = False, with_decoded: bool = False) -> DataFrame:
    """``doc_id`` and the token ids of ``text`` as ``ids``.

    On wish also ``starts``, each token's first character, and ``decoded``, the bytes that the ids stand for,
    worked out beside them. Null and empty texts have no tokens. Strings of special tokens are ordinary text.
    """
    ship_package()
    spark, ready = docs.sparkSession, {}
    tokens = read_ranks(ranks_path or default_ranks())
    sent = spark.sparkContext.broadcast((piece_tokenizer(tokens), tokens))
    kinds = {"ids": "array<int>"} | ({"starts": "array<int>"} if with_offsets else {}) | ({"decoded": "binary"} if with_decoded else {})

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    def encoded(texts: pa.Array) -> pa.Array:
        if not ready:
            ready.update(encoder=Encoder(sent.value[0]), decoder=Decoder(sent.value[1]), lengths=np.array([len(t) for t in sent.value[1]]))
        found = {name: [] for name in kinds}
        for first, last in parts(utf8(texts)[1], PART_BYTES):
            part = [t or "" for t in texts[first:last].to_pylist()]
            ids = [ready["encoder"](t) for t in part]
            found["ids"].append(_lists(ids))
            if with_offsets:
                found["starts"].append(_lists([offsets(t, np.frombuffer(i, np.int32), ready["lengths"]).astype(np.int32).tobytes() for t, i in zip(part, ids)]))
            if with_decoded:
                found["decoded"].append(ready["decoder"](found["ids"][-1]))
        empty = {"ids": _lists([]), "starts": _lists([]), "decoded": pa.array([], pa.binary())}
        return pa.StructArray.from_arrays([pa.concat_arrays(found[name] or [empty[name]]) for name in kinds], list(kinds))

    return docs.select("doc_id", encoded("text").alias("encoded")).select("doc_id", "encoded.*")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; cast to string, they are the text."""
    ship_package()
    ready, sent = {}, encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        return (ready.get("decoder") or ready.setdefault("decoder", Decoder(sent.value)))(ids)

    return encoded.withColumn("decoded", decoded("ids"))


def corpus_tokens(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of every document of the corpus, and digests of its ids and of the decoded bytes."""
    step = encode(table(spark, base, "documents"), ranks_path, with_decoded=True)
    digits = F.array_join(F.col("ids").cast("array<string>"), " ")
    return step.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
