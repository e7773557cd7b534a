"""Lexicon sentiment scoring as Spark column expressions.

A review text is lower-cased and read as tokens: each maximal run of ``a-z``
and apostrophe is a word, each of ``. ! ? , ;`` is a token of its own, and
every other character only separates. A *hit* is a word whose lexicon role is
``score``; it starts from the word's polarity and subjectivity. An
intensifier directly before a hit multiplies both (then polarity is clamped to
[-1, 1] and subjectivity to [0, 1]); a negator directly before the hit, or
directly before that intensifier, multiplies polarity by -0.5. Punctuation
tokens therefore end a modifier's reach. A text's scores are the means over
its hits; a text without hits scores 0.0 and 0.0; null text scores null.

The lexicon (one row per word, ``role`` in score/intensifier/negator) is a
small reference table. It is read once and shipped inside the plan as one
literal, an array of hash buckets. Each token costs one hash-set test; only
hits, with the two tokens before them, are looked up, each in its own bucket,
so the cost of a text does not grow with the lexicon. Every review is scored
in place, in the JVM, with no explode, shuffle or Python worker.
"""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Token pattern: words of a-z and apostrophe, or one of . ! ? , ;
TOKEN_PATTERN = r"[a-z']+|[.!?,;]"
# Polarity factor applied by a negator.
NEGATION_FACTOR = -0.5

_TOKENS_COL = "__tokens"
_HITS_COL = "__hits"
_SCORES_COL = "__scores"


@dataclass(frozen=True)
class Lexicon:
    """Scoring words by role: score words with (polarity, subjectivity), intensifiers with a factor."""
    scores: dict[str, tuple[float, float]]
    intensifiers: dict[str, float]
    negators: frozenset[str]

    @staticmethod
    def from_table(lexicon: DataFrame) -> "Lexicon":
        """Read a (word, polarity, subjectivity, role, multiplier) table."""
        rows = (lexicon.where(F.col("word").isNotNull())
                .select("word", "role", "polarity", "subjectivity", "multiplier")
                .collect())
        scores, intensifiers, negators = {}, {}, set()
        for r in rows:
            if r.role == "score" and r.polarity is not None and r.subjectivity is not None:
                scores[r.word] = (float(r.polarity), float(r.subjectivity))
            elif r.role == "intensifier":
                intensifiers[r.word] = 1.0 if r.multiplier is None else float(r.multiplier)
            elif r.role == "negator":
                negators.add(r.word)
        return Lexicon(scores, intensifiers, frozenset(negators))


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in reading order."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _bucketed(lex: Lexicon) -> tuple[Column, int]:
    """The lexicon as one literal array of maps, and its length: a word's map is the one at its CRC-32 modulo the length."""
    entries = {w: {"role": "negator"} for w in lex.negators}
    entries |= {w: {"role": "intensifier", "factor": f} for w, f in lex.intensifiers.items()}
    entries |= {w: {"role": "score", "p": p, "s": s} for w, (p, s) in lex.scores.items()}
    buckets = [{} for _ in range(max(1, 2 * len(entries)))]
    for word, entry in entries.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = entry
    kind = "array<map<string,struct<role:string,factor:double,p:double,s:double>>>"
    return F.from_json(F.lit(json.dumps(buckets)), kind), len(buckets)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _hit_positions(toks: str, lex: Lexicon) -> Column:
    """Positions of the score words in the token column ``toks``.

    The words are passed as SQL text, since Spark takes seconds to accept thousands of them one by one.
    """
    words = [w.replace("'", r"\'") for w in lex.scores if re.fullmatch(TOKEN_PATTERN, w)]
    if not words:
        return F.array().cast("array<int>")
    listed = ", ".join(f"'{w}'" for w in words)
    return F.array_compact(F.expr(f"transform({toks}, (t, i) -> CASE WHEN t IN ({listed}) THEN i END)"))


def _hits(toks: str, lex: Lexicon) -> Column:
    """Lexicon entries of each hit (``word``) and of the two tokens before it (``before``, ``earlier``)."""
    buckets, size = _bucketed(lex)

    def entry(token: Column) -> Column:
        return F.try_element_at(F.get(buckets, (F.crc32(token.cast("binary")) % size).cast("int")), token)

    def hit(i: Column) -> Column:
        return F.struct(*[entry(F.get(F.col(toks), i - back)).alias(name)
                          for back, name in enumerate(("word", "before", "earlier"))])

    return F.transform(_hit_positions(toks, lex), hit)


def _score_totals(hits: Column) -> Column:
    """struct(p, s, n): summed hit scores and number of hits of one text."""

    def score(h: Column) -> Column:
        word, before = h.getField("word"), h.getField("before")
        role = F.coalesce(before.getField("role"), F.lit(""))
        intensified = role == "intensifier"
        p = F.when(intensified, _clamp(word.getField("p") * before.getField("factor"), -1.0, 1.0)).otherwise(word.getField("p"))
        s = F.when(intensified, _clamp(word.getField("s") * before.getField("factor"), 0.0, 1.0)).otherwise(word.getField("s"))
        negated = (role == "negator") | (
            intensified & F.coalesce(h.getField("earlier").getField("role") == "negator", F.lit(False)))
        return F.struct(F.when(negated, p * F.lit(NEGATION_FACTOR)).otherwise(p).alias("p"), s.alias("s"))

    zero = F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("s"), F.lit(0).alias("n"))
    return F.aggregate(
        F.transform(hits, score), zero,
        lambda acc, h: F.struct((acc.getField("p") + h.getField("p")).alias("p"),
                                (acc.getField("s") + h.getField("s")).alias("s"),
                                (acc.getField("n") + 1).alias("n")))


def with_sentiment(df: DataFrame, lexicon: DataFrame | Lexicon, text_col: str = "reviewText",
                   polarity_col: str = "polarity",
                   subjectivity_col: str = "subjectivity") -> DataFrame:
    """Append lexicon polarity and subjectivity of ``text_col`` to every row, in place.

    Three narrow projections: tokenize, find the hits, add up their scores.
    Each step reads the previous one's column, so nothing is recomputed
    inside a lambda. Filter rows on the input (e.g. ``reviewText`` not null)
    rather than on the score columns: a predicate on a score is pushed down
    through these projections and would re-evaluate the token arrays inside
    it.
    """
    lex = lexicon if isinstance(lexicon, Lexicon) else Lexicon.from_table(lexicon)
    text = F.col(text_col)
    staged = df.withColumn(_TOKENS_COL, tokens(text)).withColumn(_HITS_COL, _hits(_TOKENS_COL, lex))
    scored = staged.withColumn(_SCORES_COL, F.when(text.isNotNull(), _score_totals(F.col(_HITS_COL))))
    totals = F.col(_SCORES_COL)
    hits = totals.getField("n")

    def mean(field: str) -> Column:
        return F.when(totals.isNull(), F.lit(None).cast("double")).when(
            hits == 0, F.lit(0.0)).otherwise(totals.getField(field) / hits)

    return (scored.withColumn(polarity_col, mean("p"))
            .withColumn(subjectivity_col, mean("s"))
            .drop(_TOKENS_COL, _HITS_COL, _SCORES_COL))
