"""A Merkle manifest: one digest that vouches for every row of a dataset.

The rows of a source are the leaves of a tree, and the roots of all sources are
the leaves of a last one. Each parent hashes up to ``FAN`` children one after
the other and retains a copy of the hash state before every child slot. To fold
a changed child into its parent, the state before its slot is resumed with the
replacement and the siblings to the right; those to the left are never hashed
again.

A task holds the nodes of one chunk, ``LEVELS`` levels of one tree. The tops of
all chunks are the nodes of the next pass, so neither a task nor the driver ever
holds a tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.llm.tables import join_totals
from lagoon.operators.relational import global_rank
from lagoon.session import cut_lineage

FAN = 16
LEVELS = 3
CHUNK = FAN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Parent:
    """The digest of some children, and the hash state before each of them."""

    def __init__(self, children: list[str]):
        self.children, self.before, state = [child.encode() for child in children], [], sha256()
        for child in self.children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest()

    def fold(self, slot: int, replacement: str) -> str:
        """The digest with another child in ``slot``."""
        state = self.before[slot].copy()
        state.update(replacement.encode())
        state.update(b"".join(self.children[slot + 1 :]))
        return state.hexdigest()


class Subtree:
    """Some levels of parents over consecutive nodes of one tree."""

    def __init__(self, nodes: list[str], levels: int):
        self.levels = []
        for _ in range(levels):
            self.levels.append([Parent(nodes[at : at + FAN]) for at in range(0, len(nodes), FAN)])
            nodes = [parent.digest for parent in self.levels[-1]]
        self.top = nodes[0]

    def fold(self, place: int, replacement: str) -> str:
        """The top with another node in ``place``."""
        for parents in self.levels:
            place, slot = divmod(place, FAN)
            replacement = parents[place].fold(slot, replacement)
        return replacement

    def path(self, place: int) -> list[dict[str, str]]:
        """The siblings at every level, left and right of the node's ancestor."""
        found = []
        for parents in self.levels:
            place, slot = divmod(place, FAN)
            children = parents[place].children
            found.append({"left": b"".join(children[:slot]).decode(), "right": b"".join(children[slot + 1 :]).decode()})
        return found


def height(leaves: Column) -> Column:
    """Levels above so many leaves: none above a single one."""
    return F.size(F.filter(F.array(*(F.lit(FAN**k) for k in range(15))), lambda most: most < leaves))


def _chunk() -> Column:
    return F.expr(f"place div {CHUNK}").alias("chunk")


def _chunk_paths(nodes: DataFrame) -> DataFrame:
    """For each chunk of ``nodes`` the way up: ``tree``, ``chunk``, ``path`` from the chunk's top and ``top``, the tree's.

    ``nodes`` has ``tree``, ``place`` (from 0), ``node`` (digest) and
    ``levels``, the number of levels above it.
    """

    def fold(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree, place, levels = (rows[c][0].as_py() for c in ("tree", "place", "levels"))
        top = Subtree(rows["node"].to_pylist(), min(levels, LEVELS)).top
        return pa.table({"tree": [tree], "place": [place // CHUNK], "node": [top], "levels": pa.array([max(0, levels - LEVELS)], pa.int32())})

    tops = cut_lineage(nodes.groupBy("tree", _chunk()).applyInArrow(fold, "tree long, place long, node string, levels int"))
    if tops.where("levels > 0").isEmpty():
        return tops.select("tree", F.col("place").alias("chunk"), F.array().cast(PATH).alias("path"), F.col("node").alias("top"))
    return node_paths(tops).withColumnRenamed("place", "chunk")


def node_paths(nodes: DataFrame) -> DataFrame:
    """The way up from each node: ``tree``, ``place``, ``path`` (siblings by level) and ``top``."""

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        subtree, way = Subtree(rows["node"].to_pylist(), min(rows["levels"][0].as_py(), LEVELS)), above["path"][0].as_py()
        paths = [subtree.path(place % CHUNK) + way for place in rows["place"].to_pylist()]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": rows["tree"], "place": rows["place"], "path": pa.array(paths, kind), "top": [above["top"][0].as_py()] * len(paths)})

    above = _chunk_paths(nodes)
    both = nodes.groupBy("tree", _chunk()).cogroup(above.groupBy("tree", "chunk"))
    return cut_lineage(both.applyInArrow(extend, f"tree long, place long, path {PATH}, top string"))


def leaf(values: dict[str, Column]) -> Column:
    """Digest of a row's :data:`FIELDS`: each as its number of UTF-8 bytes, a colon and the value, or ``-`` if null."""
    texts = [values[name].cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def merkle_manifest(docs: DataFrame, claimed: Column | None = None) -> DataFrame:
    """Prove every row of ``docs``, and check a claimed version of some rows against the proof.

    ``docs`` has the columns in :data:`FIELDS`; others are ignored. ``claimed``
    is the text that a row has in the version to check, null where that version
    leaves the row alone. Returns one row per input row: ``doc_id``, ``source``,
    ``leaf``, ``subroot`` (of its source), ``root`` (of all), ``proof`` (the
    siblings of its ancestors by level, ``left`` and ``right`` of them, up to
    the root), ``folded_root`` (the root with the claimed leaf in its place) and
    ``verified``, whether the two roots agree.

    Leaves ascend by ``doc_id`` within a source, null first, repeated ids by
    their digest. Sources ascend by their bytes; a null source comes first and
    is a source of its own. Null and empty values have different digests. An
    empty table gives an empty table.
    """
    own = {name: F.col(name) for name in FIELDS}
    changed = F.lit(None).cast("string") if claimed is None else F.when(claimed.isNotNull(), leaf(own | {"text": claimed}))
    source = F.col("source").cast("string")
    rows = cut_lineage(docs.select("doc_id", source.alias("source"), leaf(own).alias("leaf"), changed.alias("claimed")))
    ranked = global_rank(rows, [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "leaf")], dtype="long")
    # a null source needs a key that no text has
    ranked = ranked.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    sizes = ranked.groupBy("key").agg(F.min("rank").alias("first"), F.count("*").alias("n"))
    trees = cut_lineage(global_rank(sizes, [F.col("first").asc()], name="tree", dtype="long"))
    of_tree = trees.select("key", "tree", "first", height(F.col("n")).alias("levels"))
    leaves = join_totals(ranked, of_tree, "key").withColumn("place", F.col("rank") - F.col("first")).drop("rank", "first", "key")
    leaves = cut_lineage(leaves)

    above = _chunk_paths(leaves.select("tree", "place", F.col("leaf").alias("node"), "levels"))
    roots = above.select("tree", "top").distinct()
    levels = trees.agg(height(F.count("*")).alias("levels")).first()[0]
    roots = roots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), F.col("top").alias("node"), F.lit(levels).alias("levels"))
    last = node_paths(roots).select((F.col("place") + 1).alias("tree"), F.col("path").alias("last"), F.col("top").alias("root"))
    above = above.join(last, "tree").select("tree", "chunk", F.concat("path", "last").alias("path"), F.col("top").alias("subroot"), "root")

    def prove(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        way, subroot, root = (above[c][0].as_py() for c in ("path", "subroot", "root"))
        subtree = Subtree(rows["leaf"].to_pylist(), min(rows["levels"][0].as_py(), LEVELS))
        states = [sha256(step["left"].encode()) for step in way]  # the same for all leaves of the chunk
        folded, paths = [], []
        for place, old, new in zip(range(len(rows)), rows["leaf"].to_pylist(), rows["claimed"].to_pylist()):
            node = subtree.fold(place, new or old)
            for before, step in zip(states, way):
                state = before.copy()
                state.update((node + step["right"]).encode())
                node = state.hexdigest()
            folded.append(node)
            paths.append(subtree.path(place) + way)
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        made = {"subroot": [subroot] * len(rows), "root": [root] * len(rows), "proof": pa.array(paths, kind), "folded_root": folded}
        return pa.table({c: rows[c] for c in ("doc_id", "source", "leaf")} | made)

    kind = rows.schema["doc_id"].dataType.simpleString()
    both = leaves.groupBy("tree", _chunk()).cogroup(above.groupBy("tree", "chunk"))
    proven = both.applyInArrow(prove, f"doc_id {kind}, source string, leaf string, subroot string, root string, proof {PATH}, folded_root string")
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))


def manifested_documents(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the documents table, checked against a version that lower-cases one text in five."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    lowered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.translate("text", UPPER, UPPER.lower()))
    proven = merkle_manifest(docs, lowered)
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
