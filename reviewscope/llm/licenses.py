"""Find licence notices in texts with ordered signature rules.

A text is reduced to its words, joined by single spaces. Every rule is a regular
expression over them with keywords, of which each match contains at least one; a
rule runs only on texts that hold a keyword of each of its sets. Most texts hold
none and are done after a set lookup.

Rules overlap: "licensed under the GNU GPL version 3" also contains "GNU GPL".
A detection is dropped if it lies within another of the same or a higher
priority, so the most specific reading of a notice stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.arrays import slices
from reviewscope.llm.license_signatures import GRANTS, NOTICES, SIGNATURES

# Confidence in each form of a notice, in order of priority.
FORMS = {"tag": 1.0, "notice": 0.95, "grant": 0.9, "name": 0.6}

PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

_WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


class Rule(NamedTuple):
    label: str
    form: str
    keywords: list[frozenset[bytes]]
    pattern: re.Pattern[bytes]


def _compiled(pattern: str) -> re.Pattern[bytes]:
    return re.compile(f"(?<= )(?:{pattern})(?= )".encode())


def _words(keywords: str) -> frozenset[bytes]:
    return frozenset(keywords.encode().split())


@cache
def rules() -> list[Rule]:
    """All rules, the highest priority first: each licence as a machine-readable tag, in a grant and by its name, and typical sentences of notices."""
    found = []
    for label, keywords, short, name in SIGNATURES:
        own = _words(keywords)
        found.append(Rule(label, "tag", [own, _words("spdx")], _compiled(f"spdx license identifier (?:{short})")))
        found.append(Rule(label, "grant", [own, _words("under by with")], _compiled(f"(?:{GRANTS}) (?:{name}|{short})")))
        found.append(Rule(label, "name", [own], _compiled(name)))
    for label, keywords, sentence in NOTICES:
        found.append(Rule(label, "notice", [_words(keywords)], _compiled(sentence)))
    return sorted(found, key=lambda rule: list(FORMS).index(rule.form))


def split_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A to Z lower-cased: runs of ASCII letters, digits and any other characters beyond ASCII."""
    return text.translate(_WORD_BYTES).split()


def outermost(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The detections ``(start, end, rule)`` that lie within none of the same or a higher priority, in order of their start.

    ``rule`` counts from 0, the highest priority; of equal spans the first rule's stays.
    """
    kept = []
    reach: dict[str, int] = {}  # by form, how far a detection has reached
    order = list(FORMS)
    for start, end, rule in sorted(found, key=lambda x: (x[0], -x[1], x[2])):
        form = rules()[rule].form
        if all(reach.get(f, -1) < end for f in order[:order.index(form) + 1]):
            kept.append((start, end, rule))
        reach[form] = max(reach.get(form, -1), end)
    return kept


@cache
def _all_keywords() -> frozenset[bytes]:
    return frozenset().union(*(rule.keywords[0] for rule in rules()))


def detections(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(first word, words, rule)`` of the notices in a text, in order."""
    if _all_keywords().isdisjoint(words):
        return []
    present = frozenset(words)
    text = b" %s " % b" ".join(words)
    found = [(m.start(), m.end(), i) for i, rule in enumerate(rules()) if not any(map(present.isdisjoint, rule.keywords))
             for m in rule.pattern.finditer(text)]
    placed, word, upto = [], 0, 1
    for start, end, rule in outermost(found):
        word, upto = word + text.count(b" ", upto, start), start
        placed.append((word, text.count(b" ", start, end) + 1, rule))
    return placed


def _phrase_starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    starts, at = [], -1
    try:
        while True:
            at = words.index(phrase[0], at + 1)
            if words[at:at + len(phrase)] == phrase:
                starts.append(at)
    except ValueError:
        return starts


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, phrases, notices)`` of every row's whole text.

    ``phrases`` lists every place ``(label, start)`` where the words of one of
    the given phrases stand in a row. ``notices`` lists the detections of the
    rules that no other covers: ``(label, form, start, words, confidence)``.
    Places count words from 0. A null text counts as empty and has no words;
    both lists are then empty. Rows with the same id each give a row, an empty
    table gives none, and other columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    wanted = [(label, phrase.encode().split()) for label, phrase in phrases.items()]
    place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
    notice = pa.list_(pa.struct([("label", pa.string()), ("form", pa.string()), ("start", pa.int64()), ("words", pa.int64()),
                                 ("confidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            counts, places, notices = [], [], []
            for text in part.column(1).cast(pa.binary()).to_pylist():
                words = split_words(text)
                counts.append(len(words))
                places.append([{"label": label, "start": at} for label, phrase in wanted for at in _phrase_starts(words, phrase)])
                notices.append([{"label": rule.label, "form": rule.form, "start": at, "words": n, "confidence": FORMS[rule.form]}
                                for at, n, rule in ((at, n, rules()[i]) for at, n, i in detections(words))])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64()), pa.array(places, place), pa.array(notices, notice)],
                                             [id_col, "n_words", "phrases", "notices"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words long, phrases array<struct<label: string, start: long>>, "
                                "notices array<struct<label: string, form: string, start: long, words: long, confidence: double>>")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that every document names, where, and how surely it is under one of them."""
    found = scan_licenses(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
                        listed(F.col("phrases.label")).alias("base_labels"),
                        listed(F.concat("phrases.label", "notices.label")).alias("labels"),
                        F.coalesce(F.array_max("notices.confidence"), F.lit(0.0)).alias("score"))
