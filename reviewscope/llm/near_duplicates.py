"""Near-duplicate documents: all pairs whose sets of word shingles have a Jaccard similarity of at least 0.8.

Each text gets several short MinHash signatures, all of one length. Two texts
are compared if they share a whole signature. Long signatures match only the
most alike texts, so the length is the greatest at which a pair at the threshold
is found with the target probability. Every candidate pair is then compared
exactly, by its full shingle sets.

No step lists the pairs of a group. Texts with the same words are compared
once; candidates are linked to the first text of their bucket only; and the
groups so found are compared in cells of bounded size, which return each text's
number of links and one link to its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.arrays import mixed, slices, text_bytes, words
from reviewscope.llm.components import components
from reviewscope.llm.storage import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.99
TREES = 16
LONGEST_PREFIX = 12
TILE_TEXTS = 256  # a cell compares the texts of two tiles
LOT_TEXTS = 1024

_RANDOM = np.random.default_rng(20240229)
_FLIPS = _RANDOM.integers(0, 2**32, (TREES, LONGEST_PREFIX), dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**32, (TREES, LONGEST_PREFIX), dtype=np.uint32) | np.uint32(1)
_PLACES = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_length(threshold: float, target_recall: float, trees: int = TREES, longest: int = LONGEST_PREFIX) -> int:
    """The longest prefix by which a pair at ``threshold`` is found in some tree with probability ``target_recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < target_recall:
        length -= 1
    return length


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of each run of five words, in text order; a shorter text has one shingle, of all its words."""
    found = words(*text_bytes(texts))
    row, value = found.row, found.hash
    last = len(row) - SHINGLE_WORDS + 1
    runs, text = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if last > 0:
        whole = row[:last] == row[SHINGLE_WORDS - 1:]
        total = sum((value[k:last + k] * _PLACES[k] for k in range(SHINGLE_WORDS)), np.zeros(last, np.uint64))
        runs, text = mixed(total[whole]), row[:last][whole]
    count = np.bincount(row, minlength=len(texts))
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        first = np.cumsum(count) - count
        of_short = np.isin(row, short)
        at = np.flatnonzero(of_short)
        terms = value[at] * _PLACES[at - first[row[at]]]
        begins = np.flatnonzero(np.append(True, row[at][1:] != row[at][:-1]))
        runs, text = np.append(runs, mixed(np.add.reduceat(terms, begins) + np.uint64(1))), np.append(text, short)
        order = np.argsort(text, kind="stable")
        runs, text = runs[order], text[order]
    return text, runs


def _signed(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: two hashes of its words in order, and a bucket for its signature's prefix in each tree (0: no words)."""
    text, value = shingles(texts)
    same = np.zeros((len(texts), 2), np.uint64)
    buckets = np.zeros((len(texts), TREES), np.uint64)
    if len(text):
        begins = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        present = text[begins]
        place = (np.arange(len(text)) - np.repeat(begins, np.diff(np.append(begins, len(text))))).astype(np.uint64)
        for k in range(2):
            same[present, k] = np.add.reduceat(mixed(value + place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)), begins)
        short = (value >> np.uint64(32)).astype(np.uint32)
        for tree in range(TREES):
            bucket = np.full(len(present), tree + 1, np.uint64)
            for flip, factor in zip(_FLIPS[tree, :length], _FACTORS[tree, :length]):
                bucket = mixed(bucket ^ np.minimum.reduceat((short ^ flip) * factor, begins))
            buckets[present, tree] = bucket
    return same.view(np.int64), buckets.view(np.int64)


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """``(doc_id, same_a, same_b, buckets)``: hashes that only texts with the same words share, and the forest's buckets."""
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            same, buckets = _signed(part.column(1), length)
            lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, TREES, dtype=np.int32), buckets.ravel())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(same[:, 0].copy()), pa.array(same[:, 1].copy()), lists],
                                             ["doc_id", "same_a", "same_b", "buckets"])

    return rows.mapInArrow(run, "doc_id long, same_a long, same_b long, buckets array<long>")


def _with_shingles(members: DataFrame) -> DataFrame:
    """Replace ``text`` by its distinct shingles, packed as sorted 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 0):
            text, value = shingles(part.column(0))
            ends = np.searchsorted(text, np.arange(part.num_rows + 1))
            packed = []
            for a, b in zip(ends, ends[1:]):
                own = np.sort(value[a:b])
                packed.append(own[np.append(True, own[1:] != own[:-1])[:len(own)]].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), *part.columns[1:]], ["shingles", *part.schema.names[1:]])

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema.fields if f.name != "text")
    return members.select("text", *(c for c in members.columns if c != "text")).mapInArrow(run, f"shingles binary, {kept}")


def _compare(cell: pa.Table, threshold: float) -> pa.Table:
    """Compare the texts of a cell: each one's number of links, and the smallest id it is linked to, directly or not.

    In a cell of two tiles only pairs across them count; those within a tile belong to the tile's own cell.
    """
    ids, first = np.unique(cell["doc_id"].to_numpy(), return_index=True)
    tile = cell["tile"].to_numpy()[first]
    packed = cell["shingles"].to_pylist()
    sets = [np.frombuffer(packed[i], np.uint64) for i in first]
    size = np.array([len(s) for s in sets])
    begins = np.cumsum(size) - size
    values = np.concatenate(sets)
    order = np.argsort(values)
    number = np.empty(len(values), np.int64)
    number[order] = np.cumsum(np.append(False, values[order][1:] != values[order][:-1]))
    across = len(np.unique(tile)) > 1
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    marked = np.zeros(len(values), np.uint8)
    for i in range(len(ids) - 1):
        own = number[begins[i]:begins[i] + size[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[number[begins[i + 1]:]], begins[i + 1:] - begins[i + 1], dtype=np.int64)
        marked[own] = 0
        alike = shared >= threshold * (size[i] + size[i + 1:] - shared) - 1e-9
        if across:
            alike &= tile[i + 1:] != tile[i]
        others = np.flatnonzero(alike) + i + 1
        if len(others):
            links[i] += len(others)
            links[others] += 1
            joined = np.unique(root[np.append(others, i)])
            root[np.isin(root, joined)] = joined[0]
    return pa.table({"doc_id": ids, "links": links, "linked_to": ids[root]})


def _compare_cells(lot: pa.Table, threshold: float) -> pa.Table:
    lot = lot.sort_by("cell")
    cell = lot["cell"].to_numpy()
    edges = [*np.flatnonzero(np.append(True, cell[1:] != cell[:-1])).tolist(), len(cell)]
    return pa.concat_tables(_compare(lot.slice(a, b - a), threshold) for a, b in zip(edges, edges[1:]))


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, target_recall: float = TARGET_RECALL) -> DataFrame:
    """``(doc_id, class_id, links, copies)`` of every document with an id.

    ``links`` counts the other texts at least ``threshold`` alike; ``copies``
    the documents with the same words in the same order, this one included.
    Documents belong to one class if a chain of links or copies joins them;
    ``class_id`` is the smallest id of the class. Words are compared with A to Z
    lower-cased. Null, empty and blank texts are copies of each other. Ids are
    taken to be unique: of rows that repeat one, a comparison uses any.
    """
    signed = stored(signatures(docs, prefix_length(threshold, target_recall)), "signatures")
    same = ["same_a", "same_b"]
    texts = stored(signed.groupBy(*same).agg(F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"),
                                             F.any_value("buckets").alias("buckets")), "distinct-texts")
    entries = texts.where("buckets[0] <> 0").select("text_id", F.explode("buckets").alias("bucket"))
    shared = stored(entries.groupBy("bucket").agg(F.min("text_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                    "shared-buckets")
    groups = stored(components(entries.join(shared, "bucket").select(F.col("text_id").alias("node"), F.col("first_id").alias("other"))),
                    "candidate-groups")
    tiles = stored(groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / TILE_TEXTS).cast("int").alias("tiles")), "group-tiles")
    members = stored(groups.join(tiles, "component").select(F.col("node").alias("doc_id"), "component", "tiles",
                                                            F.pmod(F.xxhash64("node"), "tiles").cast("int").alias("tile")), "candidates")
    sets = _with_shingles(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
                          .join(members, "doc_id"))
    cell = F.xxhash64("component", F.least("tile", "with"), F.greatest("tile", "with"))
    cells = sets.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(cell.alias("cell"), "doc_id", "tile", "shingles")
    # Most cells are tiny: they are compared in lots of about equal size.
    lots = max(docs.sparkSession.sparkContext.defaultParallelism, (members.agg(F.sum("tiles")).first()[0] or 0) // LOT_TEXTS)
    compared = stored(cells.groupBy(F.pmod("cell", F.lit(lots)).alias("lot")).applyInArrow(
        lambda lot: _compare_cells(lot, threshold), "doc_id long, links long, linked_to long"), "compared")
    classes = components(compared.select(F.col("doc_id").alias("node"), F.col("linked_to").alias("other")))
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    known = stored(texts.drop("buckets").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
                   .join(links.withColumnRenamed("doc_id", "text_id"), "text_id", "left")
                   .select(*same, F.coalesce("component", "text_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copies"),
                   "text-classes")
    return signed.join(known, same).select("doc_id", "class_id", "links", "copies")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates, and of each class the one with the smallest id. Rows without an id stay."""
    extra = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(stored(extra, "near-copies"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))
