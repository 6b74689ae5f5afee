"""Score documents by quality, learnt from pairs of a better and a worse document.

The Bradley-Terry model says that document a beats document b with probability 1 / (1 + exp(s(b) - s(a))),
where s is a weighted sum of a document's features. The weights come from logistic regression on feature
differences of labelled pairs. A quantile of the training scores, at the share of bad documents, then marks
the border between bad and good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from netpulse.llm.quality_rules import measure
from netpulse.session import new_table_path, write_table
from netpulse.sources.tables import table

# The score at the border between bad and good.
BORDER = 0.3


def features() -> dict[str, Column]:
    """Features of a measured document, each a double that is 0 or near it for an empty text."""
    shares = {f"class_{i}": F.sqrt(F.col("class_shares")[i]) for i in range(7)}
    words = F.greatest(F.col("n_words"), F.lit(1))
    return shares | {
        "length": F.log1p("n_words"),
        "short": 1 / (1 + F.col("n_words") / 20),
        "word_length": F.log1p(F.col("word_chars") / words),
        "common": F.sqrt(F.col("n_common") / words),
        "odd_mix": F.sqrt(F.col("class_shares")[0]) * F.sqrt(F.col("n_common") / words),
    }


@dataclass(frozen=True)
class Model:
    """Weights by feature, the border on the raw scale, and the raw scale's spread."""

    weights: dict[str, float]
    border: float
    spread: float

    def score(self) -> Column:
        """0 to 1, and ``BORDER`` at the border."""
        raw = sum((F.lit(w) * F.col(name) for name, w in self.weights.items()), F.lit(0.0))
        return 1 / (1 + F.exp(-((raw - self.border) / self.spread + float(np.log(BORDER / (1 - BORDER))))))


def fit(good: np.ndarray, bad: np.ndarray, names: list[str], n_pairs: int = 40_000, penalty: float = 1e-4) -> Model:
    """Learn from the feature rows of good and bad documents; without both kinds, every score is ``BORDER``."""
    if not len(good) or not len(bad):
        return Model(dict.fromkeys(names, 0.0), 0.0, 1.0)
    draw = np.random.default_rng(0)
    scale = np.concatenate([good, bad]).std(axis=0) + 1e-9
    x = (good[draw.integers(len(good), size=n_pairs)] - bad[draw.integers(len(bad), size=n_pairs)]) / scale
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        lost = 1 / (1 + np.exp(np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (lost * (1 - lost))[:, None]).T @ x / n_pairs + penalty * np.eye(len(w)), x.T @ lost / n_pairs - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    w /= scale
    raw = np.concatenate([good @ w, bad @ w])
    border = np.quantile(raw, len(bad) / len(raw))
    return Model(dict(zip(names, w.tolist())), float(border), max(1e-6, float(raw.std()) / 4))


def train(measured: DataFrame, labels: DataFrame, max_rows: int = 50_000) -> Model:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their ids."""
    columns = features()
    rows = measured.join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("quality", *[c.alias(n) for n, c in columns.items()]).toPandas()
    x, y = rows[list(columns)].to_numpy(float), rows["quality"].to_numpy()
    return fit(x[y == 1], x[y == 0], list(columns))


def corpus_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document of the corpus; a fifth of the ids is held out from training."""
    texts = measure(table(spark, base, "documents").select("doc_id", "text"))
    measured = write_table(texts.select("doc_id", "n_words", "word_chars", "n_common", "class_shares"), new_table_path(spark, "text_measures"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train(measured.where(~held_out), table(spark, base, "labels"))
    scored = measured.select("doc_id", held_out.alias("held_out"), *[c.alias(n) for n, c in features().items()]).withColumn("score", model.score())
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= BORDER).cast("int").alias("predicted"))
