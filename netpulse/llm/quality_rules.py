"""Rule-based document filter: basic counts, then divergence from how each language is usually written.

Two histograms describe a document: its characters by class, and its words by common function word, with
one bin for all other words, so that a text without function words is far from every language.
A reference per language is the mean histogram of the corpus's documents in that language. A document
whose Jensen-Shannon distance to every reference is large is written unlike any of them (tables, markup,
capitals, symbol noise) and is rejected. Histograms of short texts are noise, so the distance by characters
counts only from a minimum length on, and the one by words may be larger the fewer words there are.

Everything is built from column expressions. The references are a few hundred numbers, whatever the
size of the corpus, and enter the second pass as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from netpulse.llm.text import SPACES, whole, words
from netpulse.session import new_table_path, write_table
from netpulse.sources.tables import table

# The most common function words of each language that has a reference.
COMMON_WORDS = {
    "en": "the of and to in is that for it as was with be by on not this are or from at an",
    "fr": "le la les de des du un une et en est que qui dans pour pas sur au par plus avec ce",
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an",
    "es": "el la de que y en un una ser se no por con su para como los las del al lo más",
}
# Classes of printable ASCII characters; white space, characters beyond ASCII and small letters are classes too.
CHARACTER_CLASSES = {"upper": "[A-Z]", "digit": "[0-9]", "stop": "[.,;:'\"()-]", "mark": "[^A-Z0-9.,;:'\"()-]"}
PRINTABLE_BUT_SMALL_LETTERS = "[!-`{-~]+"
SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rules:
    """Limits of the filter. Distances lie between 0 (alike) and 1 (nothing in common).

    The square of the distance by function words may exceed that of its limit by ``common_noise`` over the
    number of words. References are built from texts with at least ``min_common_words`` function words.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    min_class_chars: int = 200
    max_class_distance: float = 0.22
    min_common_words: int = 60
    max_common_distance: float = 0.22
    common_noise: float = 3.0


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts in ``COUNTS`` and both histograms to ``docs``, which has a column ``text``.

    ``n_repeat_words`` counts the words that lie in a three-word window found at least twice in the
    text, each word once; windows are compared by a 64-bit hash. Null and empty texts have zeros.
    ``class_shares`` lists the shares of upper-case letters, digits, stops, other marks, white space,
    characters beyond ASCII and the rest; ``common_shares`` the share of each function word found among all
    words, and that of all other words under an empty name.
    """
    text = whole("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    known = sorted({w for listed in COMMON_WORDS.values() for w in listed.split()})
    step = docs.withColumns({
        "_words": words("text"),
        "_lines": lines,
        "_printable": F.array_join(F.regexp_extract_all(text, F.lit(PRINTABLE_BUT_SMALL_LETTERS), F.lit(0)), ""),
        "n_chars_all": F.length(text),
        "_beyond": F.octet_length(text) - F.length(text),
    })
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_printable", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # The last two windows are short and so equal no other.
        "_hashes": F.expr("transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2)))"),
        "_found": F.sort_array(F.filter(F.transform("_words", F.lower), lambda w: w.isin(known))),
        "_classes": F.array(*[F.regexp_count("_printable", F.lit(chars)) for chars in CHARACTER_CLASSES.values()]),
    }).drop("_lines", "_words", "_printable")
    # Only texts with a repeated window are sorted; equal hashes then stand side by side.
    step = step.withColumns({
        "_sorted": F.expr(
            "CASE WHEN size(array_distinct(_hashes)) = size(_hashes) THEN array()"
            " ELSE sort_array(transform(_hashes, (h, i) -> struct(h, i))) END"
        ),
        "_first": F.expr("filter(sequence(0, size(_found)), i -> i = size(_found) OR NOT _found[i] <=> get(_found, i - 1))"),
        "_classes": F.concat("_classes", F.array((F.col("n_chars_all") - F.col("word_chars")).cast("int"), "_beyond")),
    }).drop("_hashes", "_beyond")
    step = step.withColumn("_starts", F.expr(
        "sort_array(transform(filter(_sorted, (x, i) -> x.h <=> get(_sorted, i - 1).h OR x.h <=> get(_sorted, i + 1).h), x -> x.i))"
    )).drop("_sorted")
    rest = F.greatest(F.lit(0), F.col("n_chars_all") - F.aggregate("_classes", F.lit(0), lambda a, b: a + b))
    return step.withColumns({
        "n_repeat_words": F.expr("aggregate(transform(_starts, (s, i) -> least(3, coalesce(get(_starts, i + 1) - s, 3))), 0L, (a, b) -> a + b)"),
        "class_shares": F.transform(F.concat("_classes", F.array(rest)), lambda n: n / F.greatest(F.col("n_chars_all"), F.lit(1))),
        "common_shares": F.expr("transform(slice(_first, 1, size(_first) - 1), (s, i) -> struct(_found[s] AS word, (_first[i + 1] - s) / n_words AS share))"
                                " || array(struct('' AS word, (n_words - size(_found)) / greatest(n_words, 1) AS share))"),
        "n_common": F.size("_found"),
    }).drop("_starts", "_classes", "_first", "_found")


def language_references(measured: DataFrame, rules: Rules = Rules()) -> dict[str, tuple[list[float], dict[str, float]]]:
    """Mean histograms of all documents of each language in ``COMMON_WORDS``.

    Every document long enough to be judged weighs the same, whatever its length. The result has one
    entry per language found: class shares, and shares of function words. No such document: empty.
    """
    long_enough = (F.col("n_chars_all") >= rules.min_class_chars) & (F.col("n_common") >= rules.min_common_words)
    bins = F.concat(
        F.transform("class_shares", lambda share, i: F.struct(F.concat(F.lit("class "), i.cast("string")).alias("bin"), share.alias("share"))),
        F.transform("common_shares", lambda x: F.struct(F.concat(F.lit("word "), x["word"]).alias("bin"), x["share"].alias("share"))),
        F.array(F.struct(F.lit("documents").alias("bin"), F.lit(1.0).alias("share"))),
    )
    rows = measured.where(F.col("lang").isin(list(COMMON_WORDS)) & long_enough).select("lang", F.inline(bins)).groupBy("lang", "bin").agg(F.sum("share").alias("total")).collect()
    totals = {(r["lang"], r["bin"]): r["total"] for r in rows}
    references = {}
    for lang in sorted({lang for lang, _ in totals}):
        n = totals[lang, "documents"]
        classes = [totals[lang, f"class {i}"] / n for i in range(len(CHARACTER_CLASSES) + 3)]
        references[lang] = classes, {b[5:]: t / n for (at, b), t in totals.items() if at == lang and b.startswith("word ")}
    return references


def _half(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence in bits, seen from ``p``."""
    return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0.0)


def _distance(parts: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), parts))


def with_distances(docs: DataFrame, references: dict) -> DataFrame:
    """Add ``class_distance`` and ``common_distance``: the distance to the nearest reference (null without one)."""
    def total(array):
        return F.aggregate(array, F.lit(0.0), lambda a, b: a + b)

    by_class, by_word = [F.lit(None).cast("double")] * 2, [F.lit(None).cast("double")] * 2
    for classes, common in references.values():
        shares = F.array(*map(F.lit, classes))
        by_class.append(_distance(total(F.zip_with("class_shares", shares, lambda p, q: _half(p, q) + _half(q, p)))))
        known = F.create_map(*[F.lit(x) for item in sorted(common.items()) for x in item])
        # Words that the text lacks add half their share in the reference.
        pairs = F.transform("common_shares", lambda x: F.struct(x["share"].alias("p"), F.coalesce(F.try_element_at(known, x["word"]), F.lit(0.0)).alias("q")))
        by_word.append(_distance(0.5 + total(F.transform(pairs, lambda x: _half(x["p"], x["q"]) + _half(x["q"], x["p"]) - x["q"] / 2))))
    return docs.withColumns({"class_distance": F.least(*by_class), "common_distance": F.least(*by_word)})


def judge(measured: DataFrame, references: dict, rules: Rules = Rules()) -> DataFrame:
    """Add both distances, ``base_failed`` and ``kept`` to measured documents.

    A text fails the basic rules with fewer than ``min_words`` words or with over
    ``max_repeated_percent`` percent of its words repeated; null and empty texts therefore fail.
    A distance beyond its limit, which depends on the text's length, rejects a text.
    """
    failed = (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words"))
    strange = F.coalesce(
        (F.col("n_chars_all") >= rules.min_class_chars) & (F.col("class_distance") > rules.max_class_distance), F.lit(False)
    ) | F.coalesce(
        F.pow("common_distance", F.lit(2)) > rules.max_common_distance**2 + rules.common_noise / F.greatest("n_words", F.lit(1)), F.lit(False)
    )
    return with_distances(measured, references).withColumns({"base_failed": failed, "kept": ~failed & ~strange})


def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with all their own columns and no others; ``docs`` needs ``text`` and ``lang``.

    The measured documents are written before they are judged: a filter right on the measures would
    have every count worked out again inside its condition.
    """
    measured = write_table(measure(docs.select("text", "lang", F.struct(*docs.columns).alias("own"))).drop("text"), new_table_path(docs.sparkSession, "measured_texts"))
    verdicts = judge(measured, language_references(measured, rules), rules)
    return verdicts.where("kept").select("own.*")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Basic counts, distances and verdict of every document of the corpus; texts are read once."""
    measured = measure(table(spark, base, "documents").select("doc_id", "lang", "text")).drop("text")
    measured = write_table(measured, new_table_path(spark, "text_measures"))
    return judge(measured, language_references(measured)).select("doc_id", *COUNTS, "base_failed", "kept", "class_distance", "common_distance")
