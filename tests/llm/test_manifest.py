"""The manifest against a tree built node by node. The rows are made up for the tests."""

import random
import zlib
from hashlib import sha256

from reviewscope.llm import manifest
from reviewscope.llm.manifest import build_manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The root, and for each leaf the siblings before and after it at every level."""
    level, owners, beside = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, at in enumerate(owners):
            first = at // 16 * 16
            beside[leaf].append((level[first:at], level[at + 1:first + 16]))
        level = [H(*level[i:i + 16]) for i in range(0, len(level), 16)]
        owners = [at // 16 for at in owners]
    return level[0], beside


def _expected(rows):
    """``id -> (leaf, subroot, root, proof, folded_root)`` of ``(id, group, leaf, changed)``."""
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0))):
        groups.setdefault(row[1], []).append(row)
    trees = [_tree([r[2] for r in group]) for group in groups.values()]
    root, above = _tree([subroot for subroot, _ in trees])
    found = {}
    for (subroot, beside), group, upper in zip(trees, groups.values(), above):
        for row, own in zip(group, beside):
            node = row[3] or row[2]
            for before, after in own + upper:
                node = H(*before, node, *after)
            found[row[0]] = (row[2], subroot, root, H(*(x for b, a in own + upper for x in b + a)), node)
    return found


def _check(spark, rows, **options):
    table = spark.createDataFrame(rows, "id long, grp string, leaf string, changed string").repartition(5)
    assert {r[0]: tuple(r[1:]) for r in build_manifest(table, **options).collect()} == _expected(rows)


def test_equals_a_plain_tree(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "a", "B", "é", "", None]), H(str(i)), H("new", str(i)) if i % 5 == 0 else None) for i in rng.sample(range(9999), 600)]
    rows += [(20_000 + i, f"only {i}", H("x"), None) for i in range(20)] + [(None, "a", H("none"), None)]
    _check(spark, rows)


def test_trees_of_several_blocks(spark):
    _check(spark, [(i, "big" if i < 305 else f"s{i}", H(str(i)), H("new", str(i)) if i % 7 == 0 else None) for i in range(330)], levels=1)


def test_one_row_or_none(spark):
    _check(spark, [(1, None, H("x"), H("y"))])
    got = build_manifest(spark.createDataFrame([], "id long, grp string, leaf string, changed string"))
    assert got.count() == 0 and got.columns == ["id", "leaf", "subroot", "root", "proof", "folded_root"]


def test_registered_job_finds_changed_texts(spark, tmp_path):
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "web", len(t or "")) for i, t in enumerate(["Ä Word", "lower", None, ""] * 10)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {i: H(*map(field, (i, source, lang, n, text))) for i, text, lang, source, n in rows}
    for r in manifest.document_proofs(spark, str(tmp_path)).collect():
        assert r.leaf == leaf[r.doc_id]
        assert r.verified == (r.folded_root == r.root) == (zlib.crc32(str(r.doc_id).encode()) % 5 != 0 or r.doc_id % 4 != 0)
