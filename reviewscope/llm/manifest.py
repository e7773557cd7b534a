"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Every row is a leaf. A group's leaves, in order, are hashed together 16 at a
time, then those hashes, until one is left; the groups' hashes form the top tree
in the same way. A changed leaf gives a new version of the tree, which shares
every node but the leaf's ancestors with the old one.

The trees are worked on in aligned blocks of three levels, up to 4096 nodes with
everything between them and their common ancestor. On the way up a block passes
on its top only, so each round leaves 1 in 4096 nodes. On the way down a block
receives what lies beside its own path to the root. With that it proves its
nodes and continues their changed versions, so no task ever holds a whole tree.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from reviewscope.llm.storage import stored

FANOUT = 16
BLOCK_LEVELS = 3

# What lies beside a node's path to the root, lowest level first: siblings before and after it, as joined hashes.
_PATH = "array<struct<before: string, after: string>>"


def field_hash(*fields: Column) -> Column:
    """SHA-256 of the fields' values, each written as its UTF-8 byte count, a colon and the value, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``at``, each row's place in its group from 0, and ``size``, the group's number of rows.

    The rows are sorted across tasks. Each task counts its groups, and a row's
    place follows from the counts before it, so a group may be of any size.
    """
    spread = stored(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                    .withColumn("place", F.monotonically_increasing_id()), "sorted-leaves")
    spread = spread.withColumn("part", F.shiftright("place", 33))
    counts = spread.groupBy("part", *group).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored(counts.select("part", *group, (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")), "group-starts")
    same = F.lit(True)
    for name in ("part", *group):
        same &= spread[name].eqNullSafe(starts[name])
    return spread.join(starts, same).select(*(spread[c] for c in rows.columns), (F.col("place") + F.col("shift")).alias("at"), "size")


class _Block:
    """Neighbouring nodes with their ancestors, ``levels`` of them or up to the root of their tree."""

    def __init__(self, nodes: list[str], levels: int, whole_tree: bool):
        self.levels = [nodes]
        while len(self.levels) <= levels and (len(self.levels[-1]) > 1 or not whole_tree):
            below = self.levels[-1]
            self.levels.append([_hash(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
        self.top = self.levels[-1][0]

    def beside(self, at: int) -> list[tuple[str, str]]:
        """The siblings before and after each node on the path from node ``at`` to the block's top."""
        found = []
        for level in self.levels[:-1]:
            first = at - at % FANOUT
            found.append(("".join(level[first:at]), "".join(level[at + 1:first + FANOUT])))
            at //= FANOUT
        return found


def climb(node: str, path: list[tuple[str, str]]) -> str:
    """The root of the version in which ``node`` stands at the foot of ``path``: only its ancestors are made anew."""
    for before, after in path:
        node = _hash(before, node, after)
    return node


def _sorted_block(nodes: pa.Table, levels: int) -> tuple[pa.Table, _Block]:
    nodes = nodes.sort_by("at")
    return nodes, _Block(nodes["hash"].to_pylist(), levels, nodes["size"][0].as_py() <= FANOUT**levels)


def _block_of(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / FANOUT**levels))


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The tops of all blocks, as the nodes ``(tree, at, size, hash)`` of a level to come."""
    def run(block: pa.Table) -> pa.Table:
        nodes, built = _sorted_block(block, levels)
        size = -(-nodes["size"][0].as_py() // FANOUT**levels)
        return pa.table({"tree": nodes["tree"][:1], "at": nodes["block"][:1], "size": [size], "hash": [built.top]})

    return (_block_of(nodes.select("tree", "at", "size", "hash"), levels).groupBy("tree", "block")
            .applyInArrow(run, "tree long, at long, size long, hash string"))


def _downwards(nodes: DataFrame, above: DataFrame, work: Callable[[pa.Table, _Block, list[tuple[str, str]], pa.Table], pa.Table],
               levels: int, schema: str) -> DataFrame:
    """Hand ``work`` each block of ``nodes``, its built levels, its top's path and its top's row in ``above (tree, at, path, ...)``."""
    def run(block: pa.Table, top: pa.Table) -> pa.Table:
        nodes, built = _sorted_block(block, levels)
        return work(nodes, built, [(x["before"], x["after"]) for x in top["path"][0].as_py()], top)

    return (_block_of(nodes, levels).groupBy("tree", "block").cogroup(above.withColumnRenamed("at", "block").groupBy("tree", "block"))
            .applyInArrow(run, schema))


def _paths(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``(tree, at, path)`` of every node, given the paths of the blocks' tops."""
    def work(nodes: pa.Table, built: _Block, path: list[tuple[str, str]], _: pa.Table) -> pa.Table:
        paths = [[{"before": b, "after": a} for b, a in built.beside(i) + path] for i in range(nodes.num_rows)]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"tree": nodes["tree"], "at": nodes["at"], "path": pa.array(paths, kind)})

    return _downwards(nodes.select("tree", "at", "size", "hash"), above, work, levels, f"tree long, at long, path {_PATH}")


def _bottoms(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The lowest nodes of a forest's blocks, round by round; the last table holds the trees' roots."""
    found = [nodes]
    while True:
        found.append(stored(_tops(found[-1], levels), "block-tops"))
        if found[-1].where("size > 1").isEmpty():
            return found


def build_manifest(leaves: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Hash all rows to one root and prove each: one row for every row of ``leaves``.

    ``leaves`` holds ``id`` and ``grp`` of any type that can be sorted, the
    leaf's hash, and ``changed``, another hash for it or null. Groups are in
    ascending order, null first, and so are ids in a group; repeated ids are
    ordered by their hashes, and equal rows are interchangeable. Returns ``id,
    leaf, subroot`` (the group's hash), ``root``, ``proof`` (the hash of all
    siblings beside the leaf's path, from the leaf up and left to right) and
    ``folded_root``: the root of the version with the changed leaf, or, for an
    unchanged one, the root that its block leads to. An empty table gives no
    rows. ``levels`` is the height of a block.
    """
    rows = numbered(stored(leaves.select("id", "grp", "leaf", "changed"), "leaves"), ["grp"], ["id", "leaf", "changed"])
    groups = stored(rows.where("at = 0").select("grp", "size"), "groups")
    trees = stored(numbered(groups.select("grp", "size", F.lit(0).alias("all")).withColumnRenamed("size", "leaves"), ["all"], ["grp"])
                   .select("grp", F.col("at").alias("tree"), F.col("size").alias("trees")), "trees")
    nodes = rows.join(trees, rows["grp"].eqNullSafe(trees["grp"])).select("id", F.col("leaf").alias("hash"), "changed", "tree", "at", "size")
    nodes = stored(nodes, "placed-leaves")

    lower = _bottoms(nodes, levels)
    subroots = lower.pop()
    of_tree = trees.select("tree", "trees")
    upper = _bottoms(stored(subroots.join(of_tree, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                                                                 F.col("trees").alias("size"), "hash"), "subroots"), levels)
    top = upper.pop()
    root = top.select("hash").first()
    if root is None:
        return leaves.sparkSession.createDataFrame([], _proved_schema(leaves))
    above = top.select("tree", "at", F.expr(f"CAST(array() AS {_PATH})").alias("path"))
    for bottom in reversed(upper):
        above = stored(_paths(bottom, above, levels), "paths")
    above = above.select(F.col("at").alias("tree"), F.lit(0).cast("long").alias("at"), "path")
    for bottom in reversed(lower[1:]):
        above = stored(_paths(bottom, above, levels), "paths")
    return _proved(nodes, above.join(subroots.select("tree", F.col("hash").alias("subroot")), "tree"), root.hash, levels, _proved_schema(leaves))


def _proved_schema(leaves: DataFrame) -> str:
    kind = leaves.schema["id"].dataType.simpleString()
    return f"id {kind}, leaf string, subroot string, root string, proof string, folded_root string"


def _proved(nodes: DataFrame, above: DataFrame, root: str, levels: int, schema: str) -> DataFrame:
    def work(nodes: pa.Table, built: _Block, path: list[tuple[str, str]], top: pa.Table) -> pa.Table:
        unchanged = climb(built.top, path)
        proofs, folded = [], []
        for i, changed in enumerate(nodes["changed"].to_pylist()):
            own = built.beside(i) + path
            proofs.append(_hash(*(side for sides in own for side in sides)))
            folded.append(unchanged if changed is None else climb(changed, own))
        n = nodes.num_rows
        return pa.table({"id": nodes["id"], "leaf": nodes["hash"], "subroot": top["subroot"].to_pylist() * n, "root": [root] * n,
                         "proof": proofs, "folded_root": folded})

    return _downwards(nodes, above, work, levels, schema)


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prove every document's place in the corpus manifest, a fifth of them after their text was lower-cased."""
    docs = spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0) & (lowered != F.col("text"))
    proved = build_manifest(docs.select(F.col("doc_id").alias("id"), F.col("source").alias("grp"), field_hash(*fields, F.col("text")).alias("leaf"),
                                        F.when(tampered, field_hash(*fields, lowered)).alias("changed")))
    return proved.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
