"""Corpus operators against brute force, exact round trips and the stored vocabulary's own tokenizer.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reviewscope.llm import (bpe, class_lm, exact_dedup, mixing, near_duplicates, preferences, repeated_passages, topk, toxicity,
                             warc)
from reviewscope.llm.storage import stored
from reviewscope.llm.suffix_array import suffix_array
from reviewscope.session import run_scoped_dir


def _words(rng, n):
    return " ".join(rng.choice(["ba", "do", "kimu", "lo", "re", "sita", "tu", "vano"]) + rng.choice("aeiou") for _ in range(n))


def test_encoding_equals_the_tokenizer(docs):
    texts = [None, "", "It's  we'll ΑΣ 123 ½", "<|endoftext|>hi", "日本語 é\x1c!", "a" * 3000, "\x00\x01"]
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_NAME))
    coded = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(docs(*texts))).collect()}
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(coded[i].token_ids, "<u4").tolist() == ids
        assert coded[i].decoded_text == own.decode(ids, skip_special_tokens=False)


def test_copies_within_and_across_batches(spark, docs):
    index = exact_dedup.new_index(spark, buckets=4)
    first = {r.doc_id: r for r in exact_dedup.mark_copies(docs("A b", "a B", None, "", "É", "é"), index).collect()}
    assert [first[i].keep_id for i in range(6)] == [1, 1, 3, 3, 4, 5]
    assert first[0].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    second = {r.doc_id: r.kept for r in exact_dedup.mark_copies(docs((10, "a b"), (11, "new")), index).collect()}
    assert second == {10: False, 11: True}
    assert exact_dedup.distinct_documents(docs((1, "x"), (1, "x"), (2, "X"), (None, "y")), exact_dedup.new_index(spark, 4)).count() == 2


def test_top_k_with_ties_and_zeros(spark):
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-2, 3) for _ in range(4)]) for i in range(60)] + [(None, [1]), (99, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 5).collect()}
    for q in (0, 20, 40):
        best = sorted((-sum(a * b for a, b in zip(rows[q][1], v)), i) for i, v in rows[:60] if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]


def test_suffix_array():
    rng = random.Random(2)
    for _ in range(2000):
        s = [rng.randint(1, 3) for _ in range(rng.randint(0, 14))]
        assert suffix_array(np.array(s, np.int64)).tolist() == sorted(range(len(s)), key=lambda i: s[i:])


def test_repeated_passages(docs):
    rng = random.Random(3)
    shared = [_words(rng, 20) for _ in range(4)]
    texts = ["".join(rng.choice([_words(rng, 8), rng.choice(shared)[rng.randrange(9):]]) for _ in range(5)) for _ in range(40)]
    texts += [texts[3], None, "", "é" * 60, "é" * 80]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated(docs(*texts)).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first.setdefault(data[k:k + 50], i) < i:
                gone[k:k + 50] = True
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
        assert [(span.start, span.end) for span in got[i].removed] == list(zip(edges[::2], edges[1::2]))


def test_passage_search_moves_the_texts_once(spark, docs):
    rng = random.Random(8)
    shared = _words(rng, 20)
    texts = docs(*[_words(rng, 20) + shared for _ in range(6)], shared, shared, (None, shared))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        cleaned = repeated_passages.remove_repeated(texts)
        kept = {r.doc_id: bytes(r.kept).decode() for r in cleaned.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert kept[None] == shared and kept[6] == kept[7] == "" and not any(shared in kept[i] for i in range(1, 6))
    plan = cleaned._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L?, text#\d+\]", plan)) == 2


def test_texts_around_a_common_anchor_are_sorted_in_small_lots(monkeypatch):
    rng = random.Random(7)
    sides = [(_words(rng, 9)[:34].encode(), _words(rng, 9)[:34].encode()) for _ in range(60)]
    anchor, mixed = b"a common passage", []
    for _ in range(1500):
        (left, right), (far_left, far_right), cut = rng.choice(sides), rng.choice(sides), rng.randrange(2, 34)
        mixed.append(far_left[:34 - cut] + left[34 - cut:] + anchor + right[:cut] + far_right[cut:])
    first: dict[bytes, int] = {}
    expected = {(i, k) for i, text in enumerate(mixed) for k in range(35) if first.setdefault(text[k:k + 50], i) < i}

    sorted_at_once = []
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda symbols: sorted_at_once.append(len(symbols)) or suffix_array(symbols))
    n = len(mixed)
    got = repeated_passages._repeated(pa.table({"doc_id": range(n), "at": pa.array([34] * n, pa.int32()), "anchor": [1] * n,
                                                "piece": [bytes([34]) + text for text in mixed]})).to_pylist()
    assert {(r["doc_id"], r["at"] + k) for r in got for k in range(35) if r["starts"] >> k & 1} == expected
    assert 0 < max(sorted_at_once) < 20_000


def test_what_follows_a_core_is_sorted_as_one_symbol(monkeypatch):
    rng = random.Random(5)
    core, texts = b"a core that many passages share, 42 bytes.", set()
    while len(texts) < 300:
        texts.add((bytes(rng.choice(b"\0a\xff") for _ in range(rng.randrange(9))), bytes(rng.choice(b"\0a\xff") for _ in range(rng.randrange(9)))))
    texts = sorted(texts, key=lambda t: rng.random())
    first: dict[bytes, int] = {}
    expected = [[first.setdefault((left + core + right)[k:k + 50], i) if k <= len(left) and k + 50 <= len(left + core + right) else None for k in range(9)]
                for i, (left, right) in enumerate(texts)]

    symbols = []
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda given: symbols.append(len(given)) or suffix_array(given))
    found = repeated_passages._sorted_firsts([bytes([len(left)]) + left + core + right for left, right in texts], np.zeros(300, np.int64), 42, np.arange(300))
    assert all(want is None or got == want for row, wanted in zip(found.tolist(), expected) for got, want in zip(row, wanted))
    assert sum(symbols) == sum(len(left) + 3 for left, _ in texts)


def test_near_duplicates(docs):
    rng = random.Random(4)
    base = _words(rng, 200)
    near = base.replace(base.split()[100], "changed", 1)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs(base, near, base.upper(), _words(rng, 200), None, "", "one two")).collect()}
    assert [got[i].class_id for i in range(7)] == [0, 0, 0, 3, 4, 4, 6]
    assert [got[i].links for i in range(7)] == [1, 1, 1, 0, 0, 0, 0]


def test_language_model_counts(docs):
    table = docs("the cat", "The dog", None)
    counts = class_lm.stored(class_lm.word_counts(table), "counts")
    got = {r.doc_id: r for r in class_lm.score_texts(table, class_lm.train(table, counts)).collect()}
    base = lambda *n: sum(np.log10((c + 0.1) / (7 + 0.1 * 5)) for c in n)
    assert got[0].base_score == pytest.approx(base(2, 1, 3)) and got[2].base_score == pytest.approx(base(3))
    assert got[1].n_known == got[1].n_tokens == 3


def test_language_model_tells_rare_words_of_one_ending_apart(docs, monkeypatch):
    monkeypatch.setattr(class_lm, "SHIPPED_SHARE", 2.0**-14)
    rng = random.Random(6)
    firsts, seconds = ([f"{letter}{i}ing" for i in range(3000)] for letter in "xy")
    table = docs(*(" ".join(f"the big {rng.choice(firsts)} of red {rng.choice(seconds)}" for _ in range(50)) for _ in range(400)))
    model = class_lm.train(table, class_lm.stored(class_lm.word_counts(table), "counts"))
    usual, swapped = (" ".join(f"the big {a} of red {b}" for a, b in pairs) for pairs in (zip(firsts, seconds), zip(seconds, firsts)))
    got = {r.doc_id: r for r in class_lm.score_texts(docs(usual, swapped), model).collect()}
    assert got[0].base_score == pytest.approx(got[1].base_score)
    assert got[0].score > got[1].score + 3000


def test_toxicity_learns_a_word(spark, docs):
    rng = random.Random(5)
    texts = [_words(rng, 30) + (" dreadword " if i % 3 == 0 else " ") + _words(rng, 30) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.train(docs(*texts), labels)
    assert {r.doc_id for r in toxicity.drop_toxic(docs(*texts), model).collect()} == {i for i in range(300) if i % 3}
    assert toxicity.score_texts(docs(None, ""), model).count() == 2


def test_mixing_meets_the_weights(docs):
    table = docs(*["x" * 10] * 4000).withColumn("source", F.when(F.col("doc_id") % 4 == 0, "a").otherwise("b"))
    n = {r.source: r["count"] for r in mixing.mix_sources(table, {"a": 1, "b": 1}).groupBy("source").count().collect()}
    assert abs(n["a"] - 2000) < 200 and abs(n["b"] - 2000) < 200


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 40
    rows = [(3, "http://a/ b%20", long), (1, None, long), (2, "http://c", None), (5, "x", "short"), (4, "y", "short")]
    folder = run_scoped_dir(spark, "archives")
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_records(index, folder).collect()}
    assert got[3].refers_to == 1 and got[3].record_type == "revisit" and got[3].url == "http://a/ b%20"
    assert bytes(got[1].payload).decode() == long and got[2].payload_bytes == 0 and got[4].record_type == "response"


def test_preferences_share_their_prompt(spark):
    rows = [(1, p, t, r, x) for p in (True, False) for t, r, x in ((0, "user", "hi"), (1, "assistant", "yes" if p else "no"))]
    got = preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, preferred boolean, turn long, role string, text string")).first()
    assert got.shared_turns == 1 and got.prompt == "<|im_start|>user\nhi<|im_end|>\n"
    start, end = got.chosen_learned[0]
    assert got.chosen[start:end] == "yes<|im_end|>" and got.rejected.startswith("<|im_start|>assistant\nno")


def test_extra_columns_survive(docs):
    table = docs("a", "A", "b", None).withColumns({name: F.col("doc_id") + 7 for name in ("steps", "_n", "_key", "_digest", "key", "digest", "row", "place", "repeats")})
    for kept in (exact_dedup.distinct_documents(table, exact_dedup.new_index(table.sparkSession, 4)), mixing.mix_sources(table, exponent=1, total_chars=40).drop("copy")):
        assert kept.columns == table.columns
        rows = kept.collect()
        assert rows and all(value == row.doc_id + 7 for row in rows for value in row[5:])


def test_pipeline_keeps_clean_texts_once(spark, tmp_path):
    rng = random.Random(8)
    clean = [_words(rng, 80) for _ in range(60)]
    texts = clean + [t + " dreadword" * 3 for t in clean[:30]] + [clean[0].upper(), clean[1] + " more", None, ""]
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(60 <= i < 90)) for i in range(94)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    toxic_free, once, unlike, mixed, encoded = kept
    assert toxic_free == set(range(94)) - set(range(60, 90))
    assert once == toxic_free - {0, 92} and unlike == once - {91} and mixed == encoded <= unlike
    assert {"token_ids", "n_tokens"} <= set(docs.columns)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()
