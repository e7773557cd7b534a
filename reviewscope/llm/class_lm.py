"""A class-based bigram language model of the corpus, and every text's probability under it.

Each word belongs to one class. A word's probability is that of its class after
the previous word's class, times that of the word within its class, both
smoothed. Classes are found by the exchange method: words move to the class in
which the classes best foretell each other. Counts are gathered from all
training texts in each round.

Frequent words move first, one after another, on the driver; the others move
there in groups that end in the same letters. Then each word of those groups
moves on its own, in tasks that hold all its neighbours' classes. Only words
that the training texts lack keep the class of their ending. Counts and classes
of frequent words go to every task; the other words of a text are joined with
theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.arrays import slices, text_bytes, words
from reviewscope.llm.storage import stored

CLASSES = 64  # the last one holds only the end of a text
ROUNDS = 2
# Shares of all tokens. At most 1 / share words can have that share, whatever the corpus.
MOVING_SHARE = 2.0**-13  # words at least so frequent move one after another
SHIPPED_SHARE = 2.0**-20  # counts and classes of words at least so frequent go to every task
ENDINGS = 1024
ADDED = 0.1  # added to every word's count
CONTEXT_WEIGHT = 50.0  # how many observations the classes' overall shares count for, after each class
END = 0  # the token at the end of each text; words hash to other numbers
_SLICE = 4 << 20
_MERGED_WORDS = 1 << 20
_GROUP_TOKENS = 1 << 21  # of all tokens, for each group of words that move in one task
_HELD_TOKENS = 1 << 21
_MOVED_AT_ONCE = 1 << 10
_OPEN = 0x80  # marks a token whose class is yet to be looked up


class Tokens(NamedTuple):
    """Every text's words and its end, in order."""

    text: np.ndarray
    word: np.ndarray
    ending: np.ndarray


def tokens(texts: pa.Array) -> Tokens:
    data, offsets = text_bytes(texts)
    found = words(data, offsets)
    code = np.zeros(len(found.start), np.uint32)
    for k in range(1, 4):
        inside = found.end - k >= found.start
        letters = np.where(inside, data[np.maximum(found.end - k, 0)] if len(data) else 0, 0).astype(np.uint32)
        code = code << np.uint32(8) | np.where((letters >= ord("A")) & (letters <= ord("Z")), letters + 32, letters).astype(np.uint32)
    ending = (code * np.uint32(0x9E3779B1) >> np.uint32(22)).astype(np.int64)  # 10 bits: ENDINGS
    last = np.searchsorted(found.row, np.arange(len(texts)), side="right")
    return Tokens(np.insert(found.row, last, np.arange(len(texts))), np.insert(found.hash.view(np.int64), last, END), np.insert(ending, last, 0))


def _summed(word: np.ndarray, ending: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(word)
    word, ending = word[order], ending[order]
    begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    return word[begins], ending[begins], np.add.reduceat(n[order], begins)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, ending, n)``: how often each token occurs in ``docs (text)``; tasks add up their own counts first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def merged() -> pa.RecordBatch:
            columns = _summed(*map(np.concatenate, zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "ending", "n"])

        for part in slices(batches, 0, _SLICE):
            found = tokens(part.column(0))
            held.append(_summed(found.word, found.ending, np.ones(len(found.word), np.int64)))
            if sum(len(x[0]) for x in held) > _MERGED_WORDS:
                batch = merged()
                held = []
                if batch.num_rows > _MERGED_WORDS // 2:
                    yield batch
                else:
                    held = [tuple(c.to_numpy() for c in batch.columns)]
        if held:
            yield merged()

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.any_value("ending").alias("ending"), F.sum("n").alias("n"))


class Lexicon(NamedTuple):
    """Which unit each word first moves with: its own, or that of its ending. The last unit is the end of a text."""

    moving: np.ndarray  # sorted hashes

    @property
    def units(self) -> int:
        return len(self.moving) + ENDINGS + 1

    def unit(self, found: Tokens) -> np.ndarray:
        unit = found.ending + len(self.moving)
        if len(self.moving):
            at = np.minimum(np.searchsorted(self.moving, found.word), len(self.moving) - 1)
            unit = np.where(self.moving[at] == found.word, at, unit)
        return np.where(found.word == END, self.units - 1, unit)


def _context_counts(docs: DataFrame, lexicon: Lexicon, classes: np.ndarray) -> DataFrame:
    """``(unit, class, before, after)``: how often a word of the class stands before and after one of the unit."""
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, classes = shared.value
        size = lexicon.units * CLASSES
        before, after = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for part in slices(batches, 0, _SLICE):
            unit = lexicon.unit(tokens(part.column(0)))
            own = classes[unit]
            previous = np.append(CLASSES - 1, own[:-1])  # each text follows the end of another, or of none
            before += np.bincount(unit * CLASSES + previous, minlength=size)
            after += np.bincount(np.append(lexicon.units - 1, unit[:-1]) * CLASSES + own, minlength=size)
        at = np.flatnonzero(before + after)
        for k in range(0, len(at), 1 << 18):
            some = at[k:k + (1 << 18)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some // CLASSES, some % CLASSES, before[some], after[some])],
                                             ["unit", "class", "before", "after"])

    counted = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "unit long, class long, before long, after long")
    return counted.groupBy("unit", "class").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))


def _contexts(docs: DataFrame, lexicon: Lexicon, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counts of ``_context_counts`` as two tables of units by classes."""
    rows = _context_counts(docs, lexicon, classes).toArrow()
    before, after = np.zeros((lexicon.units, CLASSES)), np.zeros((lexicon.units, CLASSES))
    at = rows["unit"].to_numpy(), rows["class"].to_numpy()
    before[at], after[at] = rows["before"].to_numpy(), rows["after"].to_numpy()
    return before, after


def _information(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1e-12))


def exchange(classes: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Move each unit, the most frequent first, to the class that makes the class bigrams most likely."""
    classes = classes.copy()
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, classes, before)
    total = before.sum(1)
    size = np.bincount(classes, total, CLASSES)
    free = CLASSES - 1
    for unit in np.argsort(-total[:-1], kind="stable"):
        if not total[unit]:
            break
        old, come, go = classes[unit], before[unit], after[unit]
        pairs[:, old] = np.maximum(pairs[:, old] - come, 0)
        pairs[old] = np.maximum(pairs[old] - go, 0)
        size[old] -= total[unit]
        gain = ((_information(pairs[:, :free] + come[:, None]) - _information(pairs[:, :free])).sum(0)
                + (_information(pairs[:free] + go) - _information(pairs[:free])).sum(1)
                - 2 * (_information(size[:free] + total[unit]) - _information(size[:free])))
        new = int(np.argmax(gain))
        classes[unit] = new
        pairs[:, new] += come
        pairs[new] += go
        size[new] += total[unit]
    return classes


def _neighbours(docs: DataFrame, lexicon: Lexicon, classes: np.ndarray, groups: int) -> DataFrame:
    """``(group, words, codes)``: every word without a unit of its own, each time it occurs.

    A code holds the classes of the word, of the one before and of the one after.
    All occurrences of a word are in one group.
    """
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, classes))

    def packed(word: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        group = (word.view(np.uint64) >> np.uint64(20)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        group, word, code = group[order], word[order], code[order]
        begins = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        spans = list(zip(begins, np.append(begins[1:], len(word))))
        return pa.RecordBatch.from_arrays([pa.array(group[begins].astype(np.int64)), pa.array([word[i:j].tobytes() for i, j in spans], pa.binary()),
                                           pa.array([code[i:j].tobytes() for i, j in spans], pa.binary())], ["group", "words", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, classes = shared.value
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for part in slices(batches, 0, _SLICE):
            found = tokens(part.column(0))
            unit = lexicon.unit(found)
            own = classes[unit].astype(np.uint32)
            code = own * CLASSES + np.append(np.uint32(CLASSES - 1), own[:-1])
            code = code * CLASSES + np.append(own[1:], np.uint32(CLASSES - 1))
            grouped = (unit >= len(lexicon.moving)) & (found.word != END)
            if grouped.any():
                held.append((found.word[grouped], code[grouped].astype(np.uint32)))
            if sum(len(x[0]) for x in held) > _HELD_TOKENS:
                yield packed(*map(np.concatenate, zip(*held)))
                held = []
        if held:
            yield packed(*map(np.concatenate, zip(*held)))

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "group long, words binary, codes binary")


def best_classes(word: np.ndarray, code: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word, how often it occurs, and the class that makes the class bigrams most likely if it alone moves."""
    order = np.argsort(word)
    word, code = word[order], code[order].astype(np.int64)
    begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
    ends = np.append(begins[1:], len(word))
    n, old = ends - begins, code[begins] // CLASSES**2
    free = CLASSES - 1
    table = np.concatenate([pairs[:, :free], pairs[:free].T])  # classes before, then classes after, by the word's class
    size = pairs.sum(0)[:free]
    once = _information(table + 1) - _information(table)
    best = np.empty(len(begins), np.int64)
    for k in range(0, len(begins), _MOVED_AT_ONCE):
        some = slice(k, min(k + _MOVED_AT_ONCE, len(begins)))
        seen = slice(begins[k], ends[some.stop - 1])
        rows = some.stop - k
        at = np.repeat(np.arange(rows), n[some]) * 2 * CLASSES
        context = np.bincount(np.concatenate([at + code[seen] // CLASSES % CLASSES, at + CLASSES + code[seen] % CLASSES]),
                              minlength=rows * 2 * CLASSES).reshape(rows, -1)
        gain = (context == 1).astype(float) @ once
        row, near = np.nonzero(context > 1)
        if len(row):
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            gain[row[first]] += np.add.reduceat(_information(table[near] + context[row, near][:, None]) - _information(table[near]), first)
        gain -= 2 * (_information(size + n[some, None]) - _information(size))
        # The word's present class already counts it.
        row, near = np.nonzero(context)
        there, own = table[near, old[some][row]], size[old[some]]
        stays = np.bincount(row, _information(there) - _information(np.maximum(there - context[row, near], 0)), rows)
        gain[np.arange(rows), old[some]] = stays - 2 * (_information(own) - _information(np.maximum(own - n[some], 0)))
        best[some] = np.argmax(gain, 1)
    return word[begins], n, best


def _move_words(docs: DataFrame, lexicon: Lexicon, classes: np.ndarray, n_tokens: int) -> DataFrame:
    """``(word, n, class)`` of every word without a unit of its own, each moved by its own neighbours."""
    before, _ = _contexts(docs, lexicon, classes)
    pairs = np.zeros((CLASSES, CLASSES))
    np.add.at(pairs.T, classes, before)

    def run(group: pa.Table) -> pa.Table:
        word, code = (np.frombuffer(b"".join(group[c].to_pylist()), kind) for c, kind in (("words", np.int64), ("codes", np.uint32)))
        return pa.table(dict(zip(("word", "n", "class"), best_classes(word, code, pairs))))

    groups = n_tokens // _GROUP_TOKENS + 1
    return _neighbours(docs, lexicon, classes, groups).groupBy("group").applyInArrow(run, "word long, n long, class long")


class Vocabulary(NamedTuple):
    """What every task knows of the words."""

    word: np.ndarray  # sorted hashes of frequent words
    n: np.ndarray
    classes: np.ndarray
    endings: np.ndarray  # classes of unseen words, by ending
    ends: int


class Clusters(NamedTuple):
    """Every training word's class."""

    shared: Vocabulary
    rare: DataFrame  # (word, n, class) of all words that aren't in ``shared``
    kinds: np.ndarray  # distinct words by class
    tokens: int
    distinct: int


class Model(NamedTuple):
    clusters: Clusters
    step: np.ndarray  # log10 of a class's chance after another, less that of the class's size


def cluster(docs: DataFrame, counts: DataFrame) -> Clusters:
    """Find the classes of all words of ``docs``; ``counts`` are their stored word counts."""
    n_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    moving = counts.where((F.col("n") >= MOVING_SHARE * n_tokens) & (F.col("word") != END)).select("word", "n").toArrow()
    order = np.argsort(moving["word"].to_numpy())
    lexicon, moving_n = Lexicon(moving["word"].to_numpy()[order]), moving["n"].to_numpy()[order]
    by_ending = (counts.where((F.col("n") < MOVING_SHARE * n_tokens) & (F.col("word") != END)).groupBy("ending")
                 .agg(F.sum("n").alias("n")).toArrow())
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    n = np.zeros(lexicon.units)
    n[:len(lexicon.moving)] = moving_n
    n[by_ending["ending"].to_numpy() + len(lexicon.moving)] = by_ending["n"].to_numpy()
    classes = np.empty(lexicon.units, np.int64)
    classes[np.argsort(-n[:-1], kind="stable")] = np.arange(lexicon.units - 1) % (CLASSES - 1)
    classes[-1] = CLASSES - 1
    for _ in range(ROUNDS):
        classes = exchange(classes, *_contexts(docs, lexicon, classes))

    moved = stored(_move_words(docs, lexicon, classes, n_tokens), "word-classes")
    shipped = moved.where(F.col("n") >= SHIPPED_SHARE * n_tokens).toArrow()
    word, count, own = (np.concatenate([x, shipped[c].to_numpy()]) for x, c in
                        ((lexicon.moving, "word"), (moving_n, "n"), (classes[:len(lexicon.moving)], "class")))
    order = np.argsort(word)
    kinds = np.bincount(classes[:len(lexicon.moving)], minlength=CLASSES)
    kinds[-1] = 1 if ends else 0
    for row in moved.groupBy("class").count().collect():
        kinds[row[0]] += row[1]
    shared = Vocabulary(word[order], count[order], own[order], classes[len(lexicon.moving):-1], ends)
    return Clusters(shared, moved.where(F.col("n") < SHIPPED_SHARE * n_tokens), kinds, n_tokens, distinct)


def _looked_up(texts: pa.Array, known: Vocabulary) -> list[pa.Array]:
    """Per text: its tokens' classes, tokens known so far, the sum of log10 of their counts, words yet to be looked up."""
    found = tokens(texts)
    own = np.where(found.word == END, CLASSES - 1, known.endings[found.ending] | _OPEN)
    count = np.where(found.word == END, known.ends, 0)
    if len(known.word):
        at = np.minimum(np.searchsorted(known.word, found.word), len(known.word) - 1)
        hit = (known.word[at] == found.word) & (found.word != END)
        own, count = np.where(hit, known.classes[at], own), np.where(hit, known.n[at], count)
    rare = own >= _OPEN
    total = lambda x: np.bincount(found.text, x, len(texts))
    offsets = lambda x: pa.array(np.append(0, np.cumsum(x)).astype(np.int32))
    data = pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets(total(None)).buffers()[1], pa.py_buffer(own.astype(np.uint8))])
    return [data, pa.array(total(count > 0).astype(np.int64)), pa.array(total(np.where(rare, 0.0, np.log10(count + ADDED)))),
            pa.ListArray.from_arrays(offsets(np.bincount(found.text[rare], minlength=len(texts))), pa.array(found.word[rare]))]


def _settled(classes: pa.Array, found: pa.Array) -> pa.Array:
    """``classes`` with those looked up put in: each is its number among the text's open tokens, times CLASSES, plus the class."""
    data, offsets = text_bytes(classes)
    opened = np.flatnonzero(data & _OPEN)
    data = data & (_OPEN - 1)
    values = found.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    first = np.repeat(np.searchsorted(opened, offsets[:-1]), lengths)
    data[opened[first + values // CLASSES]] = values % CLASSES
    return pa.Array.from_buffers(pa.binary(), len(classes), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def tagged(docs: DataFrame, clusters: Clusters) -> DataFrame:
    """``(doc_id, classes, n_known, log_counts)``: the class of each token of every row, a byte each, stored."""
    shared = docs.sparkSession.sparkContext.broadcast(clusters.shared)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_field = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), *_looked_up(part.column(1), shared.value)],
                                             ["doc_id", "classes", "n_known", "log_counts", "rare"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.RecordBatch.from_arrays([part["doc_id"], _settled(part["classes"], part["found"]), part["n_known"], part["log_counts"]],
                                             ["doc_id", "classes", "n_known", "log_counts"])

    partly = stored(rows.mapInArrow(look_up, f"{id_field}, classes binary, n_known long, log_counts double, rare array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "partial-classes")
    found = (partly.select("row", F.posexplode("rare").alias("at", "word")).join(clusters.rare, "word").groupBy("row")
             .agg(F.collect_list(F.col("at") * CLASSES + F.col("class")).alias("found"), F.sum(F.log10(F.col("n") + ADDED)).alias("found_log_counts")))
    n_found = F.when(F.col("found").isNull(), 0).otherwise(F.size("found"))
    whole = partly.join(found, "row", "left").select(
        "doc_id", "classes", "found", (F.col("n_known") + n_found).alias("n_known"),
        (F.col("log_counts") + F.coalesce("found_log_counts", F.lit(0.0)) + (F.size("rare") - n_found) * float(np.log10(ADDED))).alias("log_counts"))
    return stored(whole.mapInArrow(settle, f"{id_field}, classes binary, n_known long, log_counts double"), "classes")


def _bigrams(classes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every token of the tagged texts: the text, the class before it (at first that of an end), its own class."""
    data, offsets = text_bytes(classes)
    own = data.astype(np.int64)
    return np.repeat(np.arange(len(classes)), np.diff(offsets)), np.append(CLASSES - 1, own)[:-1], own


def estimate(texts: DataFrame, clusters: Clusters) -> Model:
    """The model of the ``tagged`` training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES**2, np.int64)
        for part in slices(batches, 0):
            _, previous, own = _bigrams(part.column(0))
            pairs += np.bincount(previous * CLASSES + own, minlength=CLASSES**2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES**2)), pa.array(pairs)], ["pair", "n"])

    rows = texts.select("classes").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES**2)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    pairs = pairs.reshape(CLASSES, CLASSES)
    size = pairs.sum(0)
    share = (size + 1) / (size.sum() + CLASSES)
    chance = (pairs + CONTEXT_WEIGHT * share) / (pairs.sum(1, keepdims=True) + CONTEXT_WEIGHT)
    return Model(clusters, np.log10(chance) - np.log10(size + ADDED * (clusters.kinds + 1)))


def train(docs: DataFrame, counts: DataFrame) -> Model:
    """Cluster the words of ``docs`` and estimate the model; ``counts`` are their stored word counts."""
    clusters = cluster(docs, counts)
    return estimate(tagged(docs, clusters), clusters)


def score_tagged(texts: DataFrame, model: Model) -> DataFrame:
    """``score_texts`` for texts that are ``tagged`` with the model's classes."""
    step, clusters = model.step, model.clusters

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            text, previous, own = _bigrams(part["classes"])
            steps = np.bincount(text, step[previous, own], part.num_rows)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(np.bincount(text, minlength=part.num_rows)), part["n_known"], part["log_counts"],
                                              pa.array(steps)], ["doc_id", "n_tokens", "n_known", "log_counts", "steps"])

    fields = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, log_counts double, steps double"
    whole = float(np.log10(clusters.tokens + ADDED * (clusters.distinct + 1)))
    return texts.mapInArrow(run, fields).select(
        "doc_id", "n_tokens", "n_known", F.lit(clusters.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * whole).alias("base_score"), (F.col("log_counts") + F.col("steps")).alias("score"))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` of every row's whole text.

    ``score`` is log10 of the text's probability under the model, ``base_score``
    that under word counts alone. A null text is empty: its one token is the end.
    """
    return score_tagged(tagged(docs, model.clusters), model)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a tenth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(False))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability of every document under a model of those that aren't held out."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    training = docs.where(~held_out(F.col("doc_id")))
    counts = stored(word_counts(training), "word-counts")
    clusters = cluster(training, counts)
    texts = tagged(docs, clusters)
    scored = score_tagged(texts, estimate(texts.where(~held_out(F.col("doc_id"))), clusters))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scored.columns[1:])
