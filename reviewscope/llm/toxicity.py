"""A toxicity classifier on character n-grams, learned from labelled documents.

Each n-gram's presence in a text is scaled by its naive Bayes log-count ratio:
how much more often toxic than other texts contain it. A logistic regression on
these scaled features gives the score. N-grams run over word borders and are
hashed, so no vocabulary is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.arrays import slices, text_bytes

GRAM_BYTES = (3, 4, 5, 6)
SLOTS_LOG2 = 20
TRAINING_DOCS = 10_000  # the model is fitted on at most so many labelled documents, drawn by a hash of their ids
TRAINING_BYTES = 64 << 20  # and on at most so much text
MIN_SIGNIFICANCE = 4.0  # n-grams whose log-count ratio is nearer to 0, in standard errors, may differ by chance
STEPS, STEP_SIZE, SHRINKAGE = 100, 0.1, 1e-4
THRESHOLD = 0.7

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32


class Model(NamedTuple):
    """``weights`` by n-gram slot, mostly 0, and the constant term."""

    weights: np.ndarray
    bias: float


def _present(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """``(text, slot)`` of the distinct n-grams in each text, of those slots only that ``wanted`` marks."""
    folded = _FOLDED[data].astype(np.uint64)
    found = []
    code = folded
    for n in range(2, max(GRAM_BYTES) + 1):
        code = code[:-1] | (folded[n - 1:] << np.uint64(8 * (n - 1)))
        if n not in GRAM_BYTES or not len(code):
            continue
        slot = ((code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS_LOG2)).astype(np.int64)
        at = np.arange(len(slot)) if wanted is None else np.flatnonzero(wanted[slot])
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + n <= offsets[text + 1]
        found.append((text[inside] << SLOTS_LOG2) | slot[at[inside]])
    pairs = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]]
    return pairs >> SLOTS_LOG2, pairs & ((1 << SLOTS_LOG2) - 1)


def fit(labelled: list[pa.RecordBatch]) -> Model:
    """Fit the model to rows of ``(text, toxic)``. With one class only, or none, every score is that class's smoothed share."""
    toxic = np.concatenate([np.zeros(0), *(part.column(1).to_numpy() for part in labelled)])
    bias = float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    weights = np.zeros(1 << SLOTS_LOG2, np.float32)
    if not 0 < toxic.sum() < len(toxic):
        return Model(weights, bias)
    in_toxic, in_all = np.zeros(len(weights)), np.zeros(len(weights))
    for rows, text, slot in _training_grams(labelled):
        in_toxic += np.bincount(slot, toxic[rows][text], len(weights))
        in_all += np.bincount(slot, minlength=len(weights))
    ratio = np.log((in_toxic + 1) / (toxic.sum() + 2)) - np.log((in_all - in_toxic + 1) / (len(toxic) - toxic.sum() + 2))
    error = np.sqrt(1 / (in_toxic + 1) + 1 / (in_all - in_toxic + 1))
    useful = np.abs(ratio) >= MIN_SIGNIFICANCE * error
    number, scale = (np.cumsum(useful) - 1).astype(np.int32), ratio[useful]
    present = [(rows, text.astype(np.int32), number[slot]) for rows, text, slot in _training_grams(labelled, useful)]
    w, b = np.zeros(len(scale)), 0.0
    moment, spread = np.zeros(len(scale) + 1), np.zeros(len(scale) + 1)
    for step in range(1, STEPS + 1):  # Adam on the whole sample, a slice of texts at a time
        slope, off, scaled = SHRINKAGE * w, 0.0, w * scale
        for rows, text, feature in present:
            z = np.bincount(text, scaled[feature], rows.stop - rows.start) + b
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[rows]) / len(toxic)
            slope += np.bincount(feature, error[text], len(scale)) * scale
            off += error.sum()
        slope = np.append(slope, off)
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = STEP_SIZE * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights[useful] = w * scale
    return Model(weights, float(b))


def _training_grams(labelled: list[pa.RecordBatch], wanted: np.ndarray | None = None) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of the rows, each with the ``(text, slot)`` of its n-grams; texts are counted within the slice."""
    at = 0
    for part in slices(iter(labelled), 0):
        yield slice(at, at + part.num_rows), *_present(*text_bytes(part.column(0)), wanted)
        at += part.num_rows


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """The chance, from 0 to 1, that each text is toxic. An empty text has the chance that no n-gram speaks for or against."""
    text, slot = _present(*text_bytes(texts), model.weights != 0)
    z = np.bincount(text, model.weights[slot].astype(np.float64), len(texts)) + model.bias
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS, max_bytes: int = TRAINING_BYTES) -> Model:
    """Fit a model to documents that ``labels (doc_id, toxic)`` covers, at most ``max_docs`` with ``max_bytes`` of text.

    The sample is drawn by a hash of the id; only whole texts are used, at least
    one. Labels without an id or a value are ignored, and so are labels of
    documents that don't exist.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_docs))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    rows = texts.groupBy("text", "toxic").agg(F.min(F.xxhash64("doc_id")).alias("drawn"))  # copies would count as evidence

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labelled, size = [], 0
        for part in slices(batches, 0):
            size += part.column(0).nbytes
            if labelled and size > max_bytes:
                break
            labelled.append(part.select(["text", "toxic"]))
        if labelled:
            model = fit(labelled)
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()], pa.binary()), pa.array([model.bias])], ["weights", "bias"])

    fitted = rows.coalesce(1).sortWithinPartitions("drawn", "toxic").mapInArrow(run, "weights binary, bias double").collect()
    if not fitted:
        return Model(np.zeros(1 << SLOTS_LOG2, np.float32), 0.0)
    return Model(np.frombuffer(fitted[0].weights, np.float32), fitted[0].bias)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` of every row's whole text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score(part.column(1), shared.value))], ["doc_id", "score"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, at):
            yield part.filter(pa.array(score(part.column(at), shared.value) < threshold))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model learned from the labels that aren't held out."""
    read = lambda name: spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    docs = read("documents")
    model = train(docs, read("labels").where(~held_out(F.col("doc_id"))))
    return score_texts(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                           (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
