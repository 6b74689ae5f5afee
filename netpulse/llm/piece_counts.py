"""Count the tokens of whole texts under a piece vocabulary with byte fallback, without building the tokens.

Texts are cut into pre-tokens that never share a token. All new pre-tokens of a part stand in one array of
symbols, one ragged row each. In every step each row merges its pair of lowest rank, all rows at once, and
rows without such a pair are done; the symbols that are left are the tokens. Counts of pre-tokens are kept,
as most of them come again and again.

A row merges all places of its pair in one step. Where that could differ from merging the leftmost one
first (a merge makes a pair that ranks as low, or pieces share a rank), the row is merged place by place.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from netpulse.llm.text import parts, utf8
from netpulse.session import ship_package
from netpulse.sources.tables import table

BLANK = "▁"  # stands for a blank in pieces
NONE = np.iinfo(np.int32).max
PART_BYTES = 2 << 20
CACHED, CACHED_LENGTH = 300_000, 64
LONG = 2048  # longer rows would take a step for each of very many pairs


def default_model() -> str:
    """The model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCounter:
    """Token counts by the vocabulary of a model file's bytes."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        if not any(self.library.is_byte(i) for i in ids) or any(self.library.is_unused(i) for i in ids):
            raise ValueError("only vocabularies with byte fallback and without unused pieces are supported")
        own = [i for i in ids if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        scores = {self.library.id_to_piece(i): self.library.get_score(i) for i in own}
        # Symbols: 0 to 3 stand for characters of 1 to 4 bytes that are in no piece, then come characters, then pieces.
        characters = sorted({c for piece in scores for c in piece})
        symbols = {s: i for i, s in enumerate(dict.fromkeys([*characters, *scores]), 4)}
        self.weights = np.array([1, 2, 3, 4, *(1 if s in scores else len(s.encode()) for s in symbols)])
        self.characters = np.zeros(0x110000, np.int32)
        self.characters[0x80:], self.characters[0x800:], self.characters[0x10000:] = 1, 2, 3
        self.characters[[ord(c) for c in characters]] = [symbols[c] for c in characters]
        order = sorted({-s for s in scores.values()})
        ranks = {s: i for i, s in enumerate(order)}
        of_rank = np.bincount([ranks[-s] for piece, s in scores.items() if len(piece) > 1], minlength=len(order))
        self.shared_rank = of_rank > 1
        self.size = len(symbols) + 4
        pairs = {}
        for piece, score in scores.items():
            for cut in range(1, len(piece)):
                if piece[:cut] in symbols and piece[cut:] in symbols:
                    pairs[symbols[piece[:cut]] * self.size + symbols[piece[cut:]]] = ranks[-score], symbols[piece]
        self.pairs = pairs
        keys = sorted(pairs)
        self.keys = np.array([*keys, np.iinfo(np.int64).max])
        self.ranks, self.merged = (np.array([*(pairs[k][i] for k in keys), NONE], np.int32) for i in range(2))
        # A blank starts a pre-token if no piece has one behind another character; so does what no piece contains.
        if any(a != BLANK and b == BLANK for piece in scores for a, b in zip(piece, piece[1:])):
            raise ValueError("pieces with blanks behind other characters are not supported")
        alone = "".join(re.escape(c) for c in "\n\t\r" if c not in symbols)
        self.pre_tokens = re.compile(f"{BLANK}+[^{BLANK}{alone}]*|[^{BLANK}{alone}]+" + (f"|[{alone}]+" if alone else ""))
        self.known: dict[str, int] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; ``NONE`` for pairs that don't merge."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NONE), self.merged[at]

    def _one_by_one(self, symbols: list[int]) -> int:
        """The number of tokens of one row, merging the leftmost pair of lowest rank each time."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        waiting = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (found := self.pairs.get(symbols[i] * self.size + symbols[j])):
                heapq.heappush(waiting, (found[0], i, j, symbols[i], symbols[j], found[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while waiting:
            _, i, j, left, right, merged = heapq.heappop(waiting)
            if symbols[i] == left and symbols[j] == right and after[i] == j:
                symbols[i], symbols[j], after[i] = merged, -1, after[j]
                if after[j] >= 0:
                    before[after[j]] = i
                offer(before[i], i)
                offer(i, after[i])
        return int(sum(self.weights[s] for s in symbols if s >= 0))

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """The number of tokens of each pre-token; none is empty."""
        lengths = np.array([len(p) for p in pre_tokens])
        every = self.characters[np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum(lengths) - lengths
        found, singly = np.zeros(len(lengths), np.int64), lengths > LONG
        row = np.repeat(np.arange(len(lengths)), lengths)
        symbols, row = every[~singly[row]], row[~singly[row]]
        last_rank, several = np.full(len(lengths), -1), np.zeros(len(lengths), bool)
        while len(symbols):
            rank, merged = self._ranks_of(symbols[:-1], symbols[1:])
            rank, merged = np.append(np.where(row[:-1] == row[1:], rank, NONE), NONE), np.append(merged, 0)
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            best = np.minimum.reduceat(rank, first)
            own, best_at = row[first], np.repeat(best, np.diff(np.append(first, len(row))))
            chosen = (rank == best_at) & (rank < NONE)
            # Of pairs that overlap, every other one is merged, from the left.
            at = np.flatnonzero(chosen)
            run = np.flatnonzero(np.append(True, np.diff(at) > 1)[: len(at)])
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            n_places = np.bincount(row[at], minlength=len(lengths))[own]
            unsafe = (best < NONE) & ((several[own] & (best <= last_rank[own])) | self.shared_rank[np.minimum(best, len(self.shared_rank) - 1)] & (n_places > 0))
            # Two places side by side: the first merge must not make a better pair with what the second one needs.
            side = at[:-1][(np.diff(at) == 2) & (row[at[:-1]] == row[at[1:]])]
            between = self._ranks_of(merged[side], symbols[side + 2])[0] <= rank[side]
            singly[own[unsafe]] = singly[row[side[between]]] = True
            last_rank[own], several[own] = best, n_places > 1
            done = (best == NONE) & ~singly[own]
            found[own[done]] = np.add.reduceat(self.weights[symbols], first)[done]
            symbols[at] = merged[at]
            stays = (best_at < NONE) & ~singly[row]
            stays[at + 1] = False
            symbols, row = symbols[stays], row[stays]
        for i in np.flatnonzero(singly).tolist():
            found[i] = self._one_by_one(every[starts[i] : starts[i] + lengths[i]].tolist())
        return found

    def __call__(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        rows = [self.pre_tokens.findall(self.library.normalize(t)) if t else [] for t in texts]
        if len(self.known) > CACHED:
            self.known.clear()
        new = [*set().union(*rows).difference(self.known)]
        if new:
            self.known.update(zip(new, self.count(new).tolist()))
        found = [sum(map(self.known.__getitem__, row)) for row in rows]
        for piece in new:
            if len(piece) > CACHED_LENGTH:
                del self.known[piece]
        return found


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more tokens than ``limit``) for every row of ``docs``.

    Whole texts are counted, without begin and end tokens; strings of special tokens are ordinary text.
    Null and empty texts have no bytes and no tokens. Other columns are left out.
    """
    ship_package()
    with open(model_path or default_model(), "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    ready = {}

    @F.arrow_udf("n_bytes long, n_tokens long")
    def counted(texts: pa.Array) -> pa.Array:
        counter = ready.get("counter") or ready.setdefault("counter", PieceCounter(sent.value))
        ends, n_tokens = utf8(texts)[1], []
        for first, last in parts(ends, PART_BYTES):
            n_tokens += counter(texts[first:last].to_pylist())
        return pa.StructArray.from_arrays([pa.array(np.diff(ends)), pa.array(n_tokens, pa.int64())], ["n_bytes", "n_tokens"])

    step = docs.select("doc_id", counted("text").alias("counted")).select("doc_id", "counted.*")
    return step.withColumn("over_limit", F.col("n_tokens") > limit)


def corpus_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document of the corpus, and which exceed a context of 4,096 tokens."""
    return count_tokens(table(spark, base, "documents"))
