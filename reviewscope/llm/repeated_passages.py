"""Remove passages that an earlier document already has, down to the byte.

A byte goes if it lies in a string of 50 bytes that also occurs in a document
with a smaller id. Such strings are found with suffix arrays, which need the
texts that share a passage side by side. They are brought together by anchors:
in every 50-byte string the 16 bytes with the smallest hash are one, so equal
strings have equal anchors. Anchors whose surroundings no other document has
are dropped early; of the others a few dozen bytes around each are gathered by
anchor, and split up by the bytes beside it where an anchor has many. Suffix arrays
of these pieces give, for each string, its first document.

Everything is exact: hashes only decide which bytes are brought together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.arrays import byte_values, mixed, powers, slices, text_bytes
from reviewscope.llm.storage import stored
from reviewscope.llm.suffix_array import suffix_array

PASSAGE = 50
ANCHOR = 16
REACH = PASSAGE - ANCHOR  # a string of 50 bytes reaches at most so far past its anchor
HALF = REACH // 2  # and at least so far on one side
_SORTED_BYTES = 1 << 14  # pieces are sorted in batches that fit in the processor's cache
_SORTED_CORE = 42  # pieces that agree in fewer bytes around their anchor are split up further before they are sorted
_ROWS = 1 << 16  # so many rows are compared with their strings' first documents at once
_BASE = 0xD1342543DE82EF95


class _Hashes:
    """Hashes of all substrings of a text by start and length."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_values(False)[data] * powers(_BASE, len(data)), out=self.total[1:])
        self.back = powers(pow(_BASE, -1, 1 << 64), len(data))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.back[start])


def _slide(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of each ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        x, done = pick(x[:-done], x[done:]), done * 2
    return pick(x[:len(x) - (width - done)], x[width - done:]) if width > done else x


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(position, text, key)`` of the anchors of all texts.

    A key holds 32 bits of the anchor's hash and 12 each of the hashes of the
    anchor with the 17 bytes after it and with the 17 before it; these are 0
    where the text doesn't reach so far.
    """
    n = len(data)
    none = np.zeros(0, np.int64)
    if n < PASSAGE:
        return none, none, none
    hashes = _Hashes(data)
    anchor = hashes.of(slice(0, n - ANCHOR + 1), slice(ANCHOR, n + 1))
    rank = (anchor >> np.uint64(33)).astype(np.uint32) | np.uint32(1)
    least = _slide(rank, REACH + 1, np.minimum).copy()
    crosses = np.arange(len(least)) + PASSAGE > np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    least[crosses] = 0
    edge = np.zeros(REACH, np.uint32)
    at = np.flatnonzero(_slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == rank)
    text = np.searchsorted(offsets, at, side="right") - 1
    key = anchor[at] >> np.uint64(32) << np.uint64(24)
    for shift, start, end in ((12, at, at + ANCHOR + HALF), (0, at - HALF, at + ANCHOR)):
        inside = (start >= offsets[text]) & (end <= offsets[text + 1])
        side = np.zeros(len(at), np.uint64)
        side[inside] = np.maximum(hashes.of(start[inside], end[inside]) >> np.uint64(52), np.uint64(1))
        key |= side << np.uint64(shift)
    return at, text, key.view(np.int64)


def _packed(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones and so on: alike bytes lie together, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type[np.generic]) -> np.ndarray:
    """The numbers in all rows of a column of ``_packed`` ones."""
    width = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(packed, np.uint8).reshape(width, -1).T.ravel().view(kind) for packed in column.to_pylist()])


def _in_other_documents(group: np.ndarray, counts: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a row's group has rows of another document; only rows that ``counts`` marks are looked at."""
    out = np.zeros(len(group), bool)
    at = np.flatnonzero(counts)
    if len(at):
        at = at[np.argsort(group[at], kind="stable")]
        new = np.append(True, group[at][1:] != group[at][:-1])
        begins = np.flatnonzero(new)
        mixed_docs = np.minimum.reduceat(doc[at], begins) != np.maximum.reduceat(doc[at], begins)
        out[at] = mixed_docs[np.cumsum(new) - 1]
    return out


def _shared_anchors(rows: pa.Table) -> pa.Table:
    """The anchors with surroundings that another document has: four times the position, plus 2 if it has those before, 1 if those after."""
    key, doc = _unpacked(rows["key"], np.uint64), _unpacked(rows["doc_id"], np.int64)
    after, before = key >> np.uint64(12), (key >> np.uint64(24) << np.uint64(12)) | (key & np.uint64(0xFFF))
    after_shared = _in_other_documents(after, after & np.uint64(0xFFF) > 0, doc)
    before_shared = _in_other_documents(before, before & np.uint64(0xFFF) > 0, doc)
    shared = after_shared | before_shared
    place = _unpacked(rows["at"], np.int32).astype(np.int64) << 2 | before_shared << 1 | after_shared
    return pa.table({"doc_id": doc[shared], "anchor": place[shared]})


def _numbered(values: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The place of each value among the distinct ones, and these."""
    coded = pa.array(values, pa.large_binary()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist()


def _sorted_firsts(pieces: list[bytes], core: np.ndarray, width: int, first: np.ndarray) -> np.ndarray:
    """``_first_documents`` by a suffix array; ``core`` numbers the cores."""
    rest = PASSAGE - width
    found = np.repeat(first[:, None], rest + 1, 1)
    left = np.array([p[0] for p in pieces])
    size = np.array([len(p) for p in pieces])
    at = np.cumsum(size) - size + 1 + left
    symbols = np.frombuffer(b"".join(pieces) + b"\0", np.uint8).astype(np.int32) + 2
    symbols[np.append(at - left - 1, len(symbols) - 1)] = 1  # no match goes over a border
    symbols[at] = core - core.min() + 258  # all strings hold the whole core, so one symbol stands for it
    symbols = np.delete(symbols, (at[:, None] + np.arange(1, width)).ravel())
    size = size - (width - 1)
    begins = np.cumsum(size) - size + 1
    # No string begins after its core, so one symbol stands for all that follows there, in the same order.
    after = (begins + left + 1)[:, None] + np.arange(rest)
    inside = after < (begins + size - 1)[:, None]
    tails = np.zeros((len(pieces), 8), np.uint8)
    tails[:, :rest][inside] = symbols[after[inside]] - 2
    _, tail = np.unique(tails.view(">u8").ravel(), return_inverse=True)
    length = left + 3  # the border, what is before the core, the core, the rest
    ends = np.cumsum(length)
    piece = np.repeat(np.arange(len(pieces)), length)
    start = np.arange(ends[-1]) - (ends - length)[piece] - 1
    short = symbols[begins[piece] + start]
    short[ends - 1] = tail + symbols.max() + 1
    ranked = suffix_array(short)
    piece, start = piece[ranked], start[ranked]
    around = (start >= 0) & (start <= left[piece]) & (start + rest + 1 <= size[piece] - 1)
    piece, start = piece[around], start[around]
    if len(piece):
        strings = np.lib.stride_tricks.sliding_window_view(symbols, rest + 1)[begins[piece] + start]
        new = np.append(True, (strings[1:] != strings[:-1]).any(1))
        earliest = np.minimum.reduceat(first[piece], np.flatnonzero(new))
        found[piece, start] = earliest[np.cumsum(new) - 1]
    return found


def _first_documents(pieces: list[bytes], width: int, first: np.ndarray) -> np.ndarray:
    """For each piece and each 50-byte string around its core, by its start, the first document with that string.

    A piece is the number of bytes before its core, as one byte, and the text;
    the core has ``width`` bytes, at first those of the anchor. ``first`` is the
    first document that has the piece. Of what a string holds besides the core,
    half lies on one side. So pieces are compared once for either side, only
    with those that agree that far, which splits up the pieces around a common
    anchor. What still differs around a core of ``_SORTED_CORE`` bytes is sorted.
    """
    rest = PASSAGE - width
    found = np.repeat(first[:, None], rest + 1, 1)
    core, _ = _numbered([p[1 + p[0]:1 + p[0] + width] for p in pieces])
    several = np.argsort(core, kind="stable")
    several = several[np.bincount(core)[core[several]] > 1]  # a core that always has the same surroundings needs no sorting
    if not len(several):
        return found
    if width >= _SORTED_CORE:
        size = np.array([len(pieces[i]) for i in several])
        new = np.append(True, core[several][1:] != core[several][:-1])
        batch = ((np.cumsum(size) - size)[new] // _SORTED_BYTES)[np.cumsum(new) - 1]  # cores stay whole
        for some in np.split(several, np.flatnonzero(np.diff(batch)) + 1):
            found[some] = _sorted_firsts([pieces[i] for i in some], core[some], width, first[some])
        return found
    more = (rest + 1) // 2
    for after in (True, False):
        if after:
            rows = [i for i in several.tolist() if len(pieces[i]) > pieces[i][0] + width + more]
            shift = [max(0, pieces[i][0] - (rest - more)) for i in rows]
            parts = [bytes((pieces[i][0] - s,)) + pieces[i][1 + s:] for i, s in zip(rows, shift)]
        else:
            rows = [i for i in several.tolist() if pieces[i][0] >= more]
            shift = [0] * len(rows)
            parts = [bytes((pieces[i][0] - more,)) + pieces[i][1:1 + pieces[i][0] + width + rest - more] for i in rows]
        part, parts = _numbered(parts)
        first_of = np.full(len(parts), np.iinfo(np.int64).max)
        np.minimum.at(first_of, part, first[rows])
        earliest = _first_documents(parts, width + more, first_of)
        before = np.array([p[0] for p in parts], np.int64)[part]
        row, start = np.nonzero(np.arange(rest - more + 1) <= before[:, None])
        found[np.array(rows, np.int64)[row], np.array(shift, np.int64)[row] + start] = earliest[part[row], start]
    return found


def _repeated(rows: pa.Table) -> pa.Table:
    """``(doc_id, at, starts)``: the 50-byte strings that an earlier document has, as bits counted from byte ``at``."""
    coded = rows["piece"].combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    piece, pieces = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    doc, at = rows["doc_id"].to_numpy(), rows["at"].to_numpy()
    first = np.full(len(pieces), np.iinfo(np.int64).max)
    np.minimum.at(first, piece, doc)
    earliest = _first_documents(pieces, ANCHOR, first)
    left = np.array([p[0] for p in pieces])
    size = np.array([len(p) for p in pieces]) - 1
    start = np.arange(REACH + 1)
    usual = (start <= left[:, None]) & (start + PASSAGE >= left[:, None] + ANCHOR) & (start + PASSAGE <= size[:, None])
    earliest[~usual] = np.iinfo(np.int64).max
    bits = np.concatenate([(earliest[piece[a:a + _ROWS]] < doc[a:a + _ROWS, None]) @ (np.int64(1) << start) for a in range(0, len(piece), _ROWS)])
    some = bits != 0
    return pa.table({"doc_id": doc[some], "at": (at - left[piece])[some].astype(np.int32), "starts": bits[some]})


def _anchor_table(docs: DataFrame, parts: int) -> DataFrame:
    """The anchors of ``docs (doc_id, text)``, dealt to ``parts`` by their hashes; a row packs those of several texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches, 1):
            data, offsets = text_bytes(texts.column(1))
            at, text, key = anchors(data, offsets)
            part = (key.view(np.uint64) >> np.uint64(24)).astype(np.int64) % parts
            order = np.argsort(part, kind="stable")
            part, at, text, key = part[order], at[order], text[order], key[order]
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            columns = [texts.column(0).to_numpy()[text], (at - offsets[text]).astype(np.int32), key]
            packed = [pa.array([_packed(column[b:e]) for b, e in zip(begins, np.append(begins[1:], len(part)))], pa.binary()) for column in columns]
            yield pa.RecordBatch.from_arrays([pa.array(part[begins].astype(np.int32)), *packed], ["part", "doc_id", "at", "key"])

    return docs.mapInArrow(run, "part int, doc_id binary, at binary, key binary")


def _pieces(docs: DataFrame, parts: int) -> DataFrame:
    """The bytes around the anchors that ``docs (doc_id, text, anchors)`` lists, dealt to ``parts`` by the anchors' hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            ids, places, found, hashed = [], [], [], []
            for doc_id, text, listed in zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist()):
                data = text.as_buffer().to_pybytes() if listed else b""
                for place in listed or ():
                    # Where no other document has the half of the surroundings on one side, no match reaches past it.
                    at = place >> 2
                    begin = max(0, at - (REACH if place & 2 else HALF - 1))
                    ids.append(doc_id)
                    places.append(at)
                    found.append(bytes([at - begin]) + data[begin:at + ANCHOR + (REACH if place & 1 else HALF - 1)])
                    hashed.append(data[at:at + ANCHOR])
            anchor = _Hashes(np.frombuffer(b"".join(hashed), np.uint8))
            begins = np.arange(len(hashed)) * ANCHOR
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int32()),
                                              pa.array((anchor.of(begins, begins + ANCHOR) % np.uint64(parts)).astype(np.int32)), pa.array(found, pa.binary())],
                                             ["doc_id", "at", "part", "piece"])

    return docs.mapInArrow(run, "doc_id long, at int, part int, piece binary")


def _without(texts: pa.Array, repeated: pa.ListArray) -> list[pa.Array]:
    """``[n_bytes, removed, kept]``: the texts without their repeated strings. A negative ``at`` stands for the whole text."""
    data, offsets = text_bytes(texts)
    strings = repeated.flatten()
    row = np.repeat(np.arange(len(texts)), repeated.value_lengths().fill_null(0).to_numpy())
    at, bits = strings.field("at").to_numpy(), strings.field("starts").to_numpy()
    whole = row[at < 0]
    some, start = np.nonzero(bits[:, None] >> np.arange(REACH + 1) & 1)
    begin = offsets[row[some]] + at[some] + start
    n = len(data)
    change = (np.bincount(np.append(begin, offsets[whole]), minlength=n + 1)
              - np.bincount(np.append(begin + PASSAGE, offsets[whole + 1]), minlength=n + 1))
    gone = np.cumsum(change[:-1]) > 0
    border = np.zeros(n + 1, bool)  # spans end with their text
    border[offsets] = True
    begins = np.flatnonzero(gone & (border[:-1] | ~np.append(False, gone[:-1])))
    ends = np.flatnonzero(gone & (border[1:] | ~np.append(gone[1:], False))) + 1
    text = np.searchsorted(offsets, begins, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array((x - offsets[text]).astype(np.int32)) for x in (begins, ends)], ["start", "end"])
    removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)), spans)
    upto = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(upto), pa.py_buffer(data[~gone])])
    return [pa.array(np.diff(offsets)), removed, kept]


def _copies(texts: DataFrame) -> DataFrame:
    """The ids of documents whose whole text an earlier document has: nothing of them remains, so they need no search."""
    digests = stored(texts.where(F.octet_length("text") >= PASSAGE).select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")), "text-digests")
    first = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-texts")
    return stored(digests.join(first, "digest").where("doc_id > first").select("doc_id").distinct(), "text-copies")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` of every row.

    ``removed`` lists the byte spans taken out of the text's UTF-8 form, ``kept``
    is what remains, as bytes, since a span may begin within a character. Null
    texts count as empty. Rows without an id lose nothing, and nothing is
    removed on their account. Ids are taken to be unique. Most of the search
    runs whenever the result is read, so store it to read it more than once.
    """
    spark = docs.sparkSession
    # Every join below takes these columns and rows as they are, so that Spark moves the texts once for all of them.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    copies = _copies(texts.where("doc_id IS NOT NULL"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows without an id are searched as empty texts.
    searched = texts.join(copies, "doc_id", "left_anti").select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                                                                F.when(F.col("doc_id").isNotNull(), F.col("text")).alias("text"))
    shared = (_anchor_table(searched, parts).groupBy("part").applyInArrow(_shared_anchors, "doc_id long, anchor long")
              .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    around = texts.join(shared, "doc_id", "left").select("doc_id", F.when(F.col("anchors").isNotNull(), F.col("text")).alias("text"), "anchors")
    repeated = (_pieces(around, parts).groupBy("part").applyInArrow(_repeated, "doc_id long, at int, starts long")
                .groupBy("doc_id").agg(F.collect_list(F.struct("at", "starts")).alias("repeated")))
    all_of_it = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).cast("long").alias("starts")))
    repeated = repeated.union(copies.select("doc_id", all_of_it))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            yield pa.RecordBatch.from_arrays([part.column(0), *_without(part.column(1), part.column(2))], ["doc_id", "n_bytes", "removed", "kept"])

    return (texts.join(repeated, "doc_id", "left").select("doc_id", "text", "repeated")
            .mapInArrow(run, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary"))


def passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document once passages of earlier documents are taken out."""
    cleaned = remove_repeated(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))
