"""Turn a corpus of documents into a deduplicated, mixed and tokenised training set.

Each stage reads what the one before has written, so a failed run can go on from the last stage written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from netpulse.llm import byte_bpe, line_dedup, near_duplicates, quality_rules, source_mixing
from netpulse.session import new_table_path, write_table
from netpulse.sources.tables import table


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that stand in ten documents or more out of every text; ``n_chars`` follows."""
    return line_dedup.shorten_texts(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word windows are 80 percent the same."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the target mixture."""
    return source_mixing.in_mixed_order(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the token ids, the text decoded from them, and ``position``, by which rows sort into the mixture."""
    placed = docs.select(F.struct("doc_id", source_mixing.written_order().alias("position")).alias("doc_id"), "text")
    tokens = byte_bpe.encode(placed, with_decoded=True)
    return tokens.select("doc_id.*", "ids", tokens["decoded"].cast("string").alias("text"))


STAGES = [
    ("quality rules", reject_poor_texts),
    ("line dedup", drop_frequent_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_table_path(spark, name.replace(" ", "_")))
    return docs
