"""Near-duplicate groups of documents from SetSketch registers.

Every document is reduced to a few truncated minima of its word runs. Equal
sets collapse to one class first. Classes that agree in a whole band of
registers are compared: the likelihood of all their registers gives an
estimate of the similarity, and the full sets of word runs decide.

A band value that many classes share is first cut into small chunks. The
classes of a chunk are compared with each other, and all classes of the value
with its hub, the class that meets most others in all bands. Most large groups
of edited copies are so joined through their common original. Where a value
still holds classes of several groups, those whose own word runs rule out any
link leave it. They are most of the classes that only share a passage. All the
others are compared, in blocks of bounded size that any number of tasks can
share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.llm import sketches
from lagoon.llm.components import components
from lagoon.llm.tables import filter_bits, has_bits, join_totals, key_filter, key_slot, map_rows, slot_filter
from lagoon.session import cut_lineage

BLOCK = 1024  # classes in one half of a block
BLOCK_BYTES = 1 << 24  # of their sets
PAIRS = """explode(flatten(transform(ids, (x, i) -> transform(slice(ids, i + 2, size(ids)), y -> struct(x as a, y as b)))))"""


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    registers: int = 150,
    band: int = 6,
    chunk: int = 4,
) -> DataFrame:
    """Group the documents whose sets of word runs are alike.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents
    are linked when their sets of runs of ``words`` words have a Jaccard
    similarity of at least ``similarity``. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` (the
    smallest ``doc_id`` reachable over links, itself included).

    A null, empty or blank text has an empty set and is linked with nothing.
    Rows with the same ``doc_id`` count as one document. A row without
    ``doc_id`` comes back without ``component_id``. An empty table gives an
    empty table.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    factors = sketches.multipliers(registers)

    def sketch(rows: dict[str, list]) -> dict[str, list]:
        sets = [sketches.shingle_hashes(text, words) for text in rows["text"]]
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "registers": [sketches.registers(s, factors).tobytes() for s in sets],
        }

    sketched = cut_lineage(map_rows(texts, sketch, "doc_id long, n_shingles long, content binary, registers binary"))
    first = F.min(F.struct("doc_id", "n_shingles", "registers"))
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("content").agg(first.alias("first"))
    classes = cut_lineage(classes.select("content", "first.*"))
    width = 2 * band
    values = f"transform(sequence(0, {registers // band - 1}), i -> xxhash64(i, substring(registers, i * {width} + 1, {width})))"
    shared = classes.select(F.col("doc_id").alias("id"), F.explode(F.expr(values)).alias("value"))
    links = _confirmed(_likely(candidate_pairs(shared, chunk), classes, similarity), texts, words, similarity)
    found = components(links)
    rest = cut_lineage(unsettled(shared, found, chunk))
    found = components(found.union(_links_in_blocks(rest, texts, words, similarity)))
    found = found.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
    of_class = classes.join(found, "doc_id", "left").select(
        "content", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    grouped = sketched.select("doc_id", "n_shingles", "content").join(of_class, "content", "left")
    return grouped.select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def candidate_pairs(rows: DataFrame, chunk: int = 4) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of ids to compare first, given the band values (``id``, ``value``) of each id.

    Pairs are left out only in values of more than ``2 * chunk`` ids;
    :func:`unsettled` tells which of these need all their pairs.
    """
    sizes = rows.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = cut_lineage(join_totals(rows, sizes, "value"))
    part = F.expr(f"if(n > {2 * chunk}, pmod(xxhash64(value, id), ceil(n / {chunk})), 0)")
    chunks = shared.groupBy("value", part.alias("part")).agg(F.array_sort(F.collect_set("id")).alias("ids"))
    near = chunks.select(F.expr(PAIRS).alias("pair")).select("pair.a", "pair.b")
    weight = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    crowded = join_totals(shared.where(f"n > {2 * chunk}"), weight, "id")
    hubs = crowded.groupBy("value").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("hub"))
    around = join_totals(crowded.select("value", "id"), hubs.select("value", (-F.col("hub.id")).alias("hub")), "value")
    around = around.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).where("a < b")
    return near.union(around).distinct()


def unsettled(rows: DataFrame, found: DataFrame, chunk: int = 4) -> DataFrame:
    """The crowded band values that hold ids of several components: ``id``, ``value`` and ``root``, the id's component.

    ``found`` are the components after the pairs of :func:`candidate_pairs`.
    """
    rooted = rows.join(found.select(F.col("a").alias("id"), "b"), "id", "left")
    rooted = rooted.select("id", "value", F.coalesce("b", "id").alias("root"))
    mixed = rooted.groupBy("value").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    return join_totals(rooted, mixed.where(f"n > {2 * chunk} and low < high").select("value"), "value")


def _links_in_blocks(rows: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) that join the components of :func:`unsettled` rows, from the full sets of all pairs in a value.

    The ids of a value are dealt into parts, and every two parts meet in one
    block. A block returns each id at most once, with the smallest id that it
    reaches there.
    """
    percent = round(similarity * 10_000)

    def hashed(rows: dict[str, list]) -> dict[str, list]:
        return {"id": rows["id"], "hashes": [sketches.shingle_hashes(text, words).tobytes() for text in rows["text"]]}

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        ids, roots = block["id"].to_numpy(), block["root"].to_numpy()
        common, sizes = common_counts([np.frombuffer(x, np.uint64) for x in block["hashes"].to_pylist()])
        near = 10_000 * common >= percent * (sizes[:, None] + sizes - common)
        near &= roots[:, None] != roots
        least, before = np.arange(len(ids)), None
        while not np.array_equal(least, before):
            before = least
            least = np.minimum(before, np.where(near, before, len(ids)).min(axis=1))
        joined = least < np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[least[joined]]})

    wanted = texts_of(texts, rows).join(rows.select("id").distinct(), "id").dropDuplicates(["id"])
    sets = linkable(cut_lineage(map_rows(wanted, hashed, "id long, hashes binary")), similarity)
    sized = cut_lineage(rows.join(sets.select("id", F.length("hashes").alias("bytes")), "id"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("bytes") / BLOCK_BYTES)).alias("parts")
    mixed = sized.groupBy("value").agg(parts, F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    dealt = join_totals(sized, mixed.select("value", "parts"), "value").withColumn("part", F.expr("pmod(xxhash64(value, id), parts)"))
    others = F.expr("filter(sequence(0, parts - 1), i -> i != part or parts = 1)")
    dealt = dealt.select("id", "root", "value", "part", F.explode(others).alias("other"))
    blocks = dealt.select("id", "root", "value", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    return blocks.join(sets, "id").groupBy("value", "i", "j").applyInArrow(compare, "a long, b long").distinct()


def linkable(sets: DataFrame, similarity: float) -> DataFrame:
    """The sets (``id``, ``hashes``) that can have a link to another one.

    A linked set has at least the part ``similarity`` of its members in common
    with one other set. A set with fewer members that occur elsewhere is left
    out, without being compared with any.
    """
    percent = round(similarity * 10_000)
    members = (sets.agg(F.sum(F.length("hashes"))).first()[0] or 0) // 8
    bits = filter_bits(members // 2)  # as many can occur twice
    shift = np.uint64(65 - bits.bit_length())

    def slots(hashes: bytes) -> np.ndarray:
        return (np.frombuffer(hashes, np.uint64) >> shift).astype(np.int64)

    def count(rows: dict[str, list]) -> dict[str, list]:
        slot, n = np.unique(np.concatenate([slots(x) for x in rows["hashes"]] or [np.zeros(0, np.int64)]), return_counts=True)
        return {"slot": slot, "n": n}

    counted = map_rows(sets.select("hashes"), count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    repeated = sets.sparkSession.sparkContext.broadcast(slot_filter(counted.where("n > 1"), F.col("slot"), bits))

    def pick(rows: dict[str, list]) -> dict[str, list]:
        bits = [has_bits(repeated.value, slots(x)) for x in rows["hashes"]]
        own = [i for i, b in enumerate(bits) if 10_000 * int(b.sum()) >= percent * len(b)]
        return {name: [rows[name][i] for i in own] for name in ("id", "hashes")}

    return map_rows(sets, pick, "id long, hashes binary")


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts (``id``, ``text``) of the documents in ``ids``, and those of a few others.

    Only these are shuffled later. They stay texts until they are compared,
    since hashes take more room than words.
    """
    table = key_filter(ids, "id")
    wanted = texts.sparkSession.sparkContext.broadcast(table)

    def pick(rows: dict[str, list]) -> dict[str, list]:
        own = np.flatnonzero(has_bits(wanted.value, np.array(rows["slot"], np.int64)))
        return {name: [rows[name][i] for i in own] for name in ("id", "text")}

    rows = texts.where("doc_id is not null").select(F.col("doc_id").alias("id"), key_slot("doc_id", 8 * len(table)).alias("slot"), "text")
    return map_rows(rows, pick, "id long, text string")


def common_counts(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How many members every two of the sets have in common, and the size of each set."""
    sizes = np.array([len(s) for s in sets])
    _, member, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, often = np.repeat(np.arange(len(sets)), sizes), n > 1
    owner, member = owner[often[member]], (np.cumsum(often) - 1)[member[often[member]]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    common = np.zeros((len(sets), len(sets)))
    for low in range(0, int(often.sum()), 2048):  # bounds the working matrix for long texts
        own = slice(*np.searchsorted(member, [low, low + 2048]))
        has = np.zeros((len(sets), 2048), np.float32)
        has[owner[own], member[own] - low] = 1
        common += has @ has.T
    return common, sizes


def _likely(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose registers make the similarity likely, within four standard errors."""

    def judge(rows: dict[str, list]) -> dict[str, list]:
        if not rows["a"]:
            return {"a": [], "b": []}
        left, right = (np.frombuffer(b"".join(rows[k]), np.uint16).reshape(len(rows["a"]), -1) for k in ("left", "right"))
        sizes = (np.array(rows[k], float) for k in ("n_left", "n_right"))
        margin = 4 * (similarity * (1 - similarity) / left.shape[1]) ** 0.5
        good = np.flatnonzero(sketches.joint_similarity(left, right, *sizes) >= similarity - margin)
        return {k: [rows[k][i] for i in good] for k in ("a", "b")}

    def side(id: str, n: str, name: str) -> DataFrame:
        return classes.select(
            F.col("doc_id").alias(id), F.col("n_shingles").alias(n), F.col("registers").alias(name)
        )

    both = pairs.join(side("a", "n_left", "left"), "a").join(side("b", "n_right", "right"), "b")
    return map_rows(both, judge, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs whose full sets of word runs reach the similarity."""
    percent = round(similarity * 10_000)

    def compare(rows: dict[str, list]) -> dict[str, list]:
        keep = []
        for i, (left, right) in enumerate(zip(rows["left"], rows["right"])):
            x, y = sketches.shingle_hashes(left, words), sketches.shingle_hashes(right, words)
            common = len(np.intersect1d(x, y, assume_unique=True))
            if common and 10_000 * common >= percent * (len(x) + len(y) - common):
                keep.append(i)
        return {k: [rows[k][i] for i in keep] for k in ("a", "b")}

    pairs = cut_lineage(pairs)
    left = texts_of(texts, pairs.select(F.col("a").alias("id"))).toDF("a", "left")
    right = texts_of(texts, pairs.select(F.col("b").alias("id"))).toDF("b", "right")
    return map_rows(pairs.join(left, "a").join(right, "b"), compare, "a long, b long")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-copies in the documents table: runs of three words, similarity 0.85; the first of each group is kept."""
    groups = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), words=3, similarity=0.85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
