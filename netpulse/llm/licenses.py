"""Find licence notices and identifier tags in texts and judge how freely each text may be used.

An Aho-Corasick automaton finds all notice phrases in one pass over a text's words. Where it meets an
identifier tag, the licence expression behind it is parsed with the shunting-yard method; ``or`` takes
the freer side, ``and`` the stricter one, and ``with`` an exception that loosens a copyleft licence.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from netpulse.session import ship_package
from netpulse.sources.tables import table

# Notices that every scan looks for, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Further notices.
PHRASES = {
    "gnu general public license version 2": "gpl-2", "gnu general public license version 3": "gpl-3", "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl", "mozilla public license": "mpl-2",
    "redistribution and use in source and binary forms": "bsd", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "cc0",
    "released into the public domain": "public-domain", "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
TAG_IN_TEXT = re.compile(r"spdx-license-identifier\s*:\s*([^\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+\-]*")
# How freely a text under each licence may be used; the longest matching start of a label decides.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "zlib": 1.0, "public-domain": 1.0, "cc-by": 0.9, "cc-by-sa": 0.6,
    "mpl": 0.6, "lgpl": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "all-rights-reserved": 0.0,
}
UNKNOWN = 0.1
BINDING = {"or": 1, "and": 2, "with": 3}
# Small letters, digits and bytes beyond ASCII make up words; capitals become small, all else a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def freedom(label: str) -> float:
    """The freedom of one licence, 0 to 1."""
    starts = [k for k in FREEDOM if label == k or label.startswith((k + "-", k + "+"))]
    return FREEDOM[max(starts, key=len)] if starts else UNKNOWN


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Freedom and licences of an expression such as ``MIT or (GPL-2.0 with Classpath-exception)``.

    ``with`` binds tightest, then ``and``, then ``or``. Reading stops where the text stops being an
    expression; null if it doesn't start as one or a parenthesis stays open.
    """
    output, waiting, labels, operand_next = [], [], set(), True

    def apply(operator: str) -> None:
        right, left = output.pop(), output.pop()
        output.append({"or": max, "and": min, "with": lambda a, b: max(a, min(0.6, a + 0.2))}[operator](left, right))

    for token in TOKEN.findall(expression):
        word = token.lower()
        if operand_next and word == "(":
            waiting.append(word)
        elif operand_next and word != ")" and word not in BINDING:
            exception = bool(waiting) and waiting[-1] == "with"
            output.append(0.0 if exception else freedom(word))
            labels |= set() if exception else {word}
            operand_next = False
        elif not operand_next and word in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif not operand_next and word == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                apply(operator)
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return output[0], labels


def automaton() -> ahocorasick.Automaton:
    """The automaton of all phrases, each between blanks."""
    found = ahocorasick.Automaton()
    for phrase, label in {**BASE_PHRASES, **PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


def scan(text: str | None, phrases: ahocorasick.Automaton) -> tuple:
    """One text's row for :func:`scan_licenses`."""
    found = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
    line = f" {b' '.join(found).decode('latin-1')} "
    base, starts, labels, scores, tagged = set(), [], set(), [], False
    spot = word = 0  # the last base notice's place in the line, and its first word's number
    for end, (length, label, is_base) in phrases.iter(line):
        tagged |= not label
        if is_base:
            base.add(label)
            start = end - length + 1
            # Counted on from the notice before, or back where this one begins earlier.
            word += line.count(" ", spot, start) if start >= spot else -line.count(" ", start, spot)
            spot = start
            starts.append(word)
        if label:
            labels.add(label)
            scores.append(freedom(label))
    for match in TAG_IN_TEXT.finditer(text) if tagged else ():
        if parsed := evaluate(match[1]):
            scores.append(parsed[0])
            labels |= parsed[1]
    return (
        len(found), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels | base)), min(scores, default=0.0),
    )


COLUMNS = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(), "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence columns for every row of ``docs`` (``doc_id``, ``text``); other columns are left out.

    ``n_words``: words of the text. ``n_base``, ``first_word``, ``last_word``, ``base_labels``: places of
    the base notices, the first words of the first and last of them (null without any), and their
    labels. ``labels``: those and all others found. ``score``: how freely the text may be used by its
    strictest notice, 0 without any. Null and empty texts have no words and no notices.
    """
    ship_package()
    ready = {}

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def found(texts: pa.Array) -> pa.Array:
        phrases = ready.get("phrases") or ready.setdefault("phrases", automaton())
        rows = [scan(t.as_py(), phrases) for t in texts]
        columns = list(zip(*rows)) if rows else [()] * len(COLUMNS)
        return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, COLUMNS.values())], list(COLUMNS))

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")


def corpus_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices of every document of the corpus."""
    return scan_licenses(table(spark, base, "documents"))
