"""Mixing of sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and the stream is cut
into blocks of equally many words. A schedule of slots says which source comes
next: points of the golden-ratio sequence fall on the cumulative weights, so
every stretch of the mix is close to the target shares. The n-th slot of a
source takes its n-th block, starting over at the end of the stream. Everything
is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagoon.operators.relational import global_rank
from lagoon.session import cut_lineage

GOLDEN = 0.6180339887498949
WORDS = r"size(filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != ''))"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order,
    null last, get the weights in turn and share the sum of all sizes by them.
    A target stops at ``most_epochs`` times its source's size, and what is left
    over is shared by weight among the others until no target is above.
    Adds ``target``.
    """
    ranked = global_rank(sizes, [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    sources = cut_lineage(ranked.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * most_epochs))
    rate, full = 0.0, None
    while True:
        capped = F.col("most") <= F.col("weight") * rate
        row = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(capped, F.col("most"))).alias("capped"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
            F.count_if(capped).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        rate, full = (row["all"] - (row["capped"] or 0)) / row["open"], row["full"]
    return sources.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * rate).alias("target"))


def _earlier(rows: DataFrame, group: str, part: str, order: tuple[str, ...], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of each group, without bringing a group into one task.

    ``part`` cuts every group into ordered parts. The parts' totals are summed
    first, then the rows within each part.
    """
    before = (Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    above = F.sum("_sum").over(Window.partitionBy(group).orderBy(part).rowsBetween(*before))
    offsets = totals.select(group, part, F.coalesce(above, F.lit(0)).alias("_above"))
    within = F.sum(value).over(Window.partitionBy(group, part).orderBy(*order).rowsBetween(*before))
    total = F.col("_above") + F.coalesce(within, F.lit(0))
    return rows.join(offsets, [group, part]).withColumn(name, total).drop("_above")


def _sized(docs: DataFrame) -> DataFrame:
    """One numbered row per document with its words counted; a null text has none."""
    size = F.coalesce(F.expr(WORDS), F.lit(0)).cast("long")
    columns = ("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    rows = docs.select(*columns).select("doc_id", "source", size.alias("size"))
    return cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))


def mix_order(sized: DataFrame, targets: DataFrame, block: int, most_epochs: int, parts: int = 1024) -> DataFrame:
    """The mix as pieces of documents: ``slot``, ``row``, ``words``.

    ``sized`` has ``row``, ``source``, ``size`` and ``doc_id``; ``targets`` is
    from :func:`source_targets`. Reading the pieces by slot gives the mix.
    """
    blocks = F.ceil(F.col("source_size") / block)
    needed = F.col("target") / F.col("source_size") * blocks
    sources = global_rank(targets.where("target > 0"), [F.col("source").asc_nulls_last()], name="place", dtype="long")
    sources = sources.select("*", blocks.alias("blocks"), needed.alias("needed"), F.lit(0).alias("all"))
    sources = _earlier(sources.withColumn("part", F.expr("place div 1000")), "all", "part", ("place",), "needed", "low")
    sources = cut_lineage(sources.drop("part", "all"))
    total = sources.agg(F.coalesce(F.sum("needed"), F.lit(0.0))).first()[0]
    slots = round(total)

    # a cell of the unit interval holds few sources, so points find theirs by an equality join
    cells = F.sequence(F.floor(F.col("low") / total * 1024), F.floor((F.col("low") + F.col("needed")) / total * 1024))
    ranges = sources.select("place", "blocks", "low", "needed", F.explode(cells).alias("cell")) if slots else None
    if ranges is None:
        return sized.select(F.lit(0).cast("long").alias("slot"), "row", "size").toDF("slot", "row", "words").limit(0)
    points = sized.sparkSession.range(slots).withColumn("point", F.expr(f"(id * {GOLDEN} - floor(id * {GOLDEN})) * {total!r}"))
    points = points.withColumn("cell", F.floor(F.col("point") / total * 1024))
    schedule = points.join(ranges, "cell").where("point >= low and point < low + needed")
    schedule = schedule.select("place", "blocks", F.col("id").alias("slot"), F.expr(f"id * {parts} div {slots}").alias("part"), F.lit(1).alias("one"))
    schedule = _earlier(schedule, "place", "part", ("slot",), "one", "turn").where(F.col("turn") < F.col("blocks") * most_epochs)
    schedule = schedule.select("place", "slot", (F.col("turn") % F.col("blocks")).alias("block"))

    stream = sized.where("size > 0").join(
        sources.select(F.col("source").alias("_source"), "place"), F.col("source").eqNullSafe(F.col("_source"))
    )
    stream = stream.withColumn("shuffle", F.xxhash64("doc_id", F.lit("order")))
    stream = stream.withColumn("part", F.pmod(F.shiftright("shuffle", 20), F.lit(parts)))
    stream = _earlier(stream, "place", "part", ("shuffle", "row"), "size", "start")
    inside = F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})"))
    pieces = stream.select("place", "row", "start", "size", inside.alias("block"))
    words = F.expr(f"least(start + size, (block + 1) * {block}) - greatest(start, block * {block})")
    pieces = pieces.select("place", "block", "row", words.alias("words"))
    return schedule.join(pieces, ["place", "block"]).select("slot", "row", "words")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3, block: int = 64) -> DataFrame:
    """How much of each document a mix with the given source weights takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.
    The mix holds as many words as all documents together. Returns one row per
    input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    wanted from its source) and ``taken`` (words the mix takes from it, repeats
    counted, at most ``most_epochs`` times its size).

    A null source is a source of its own. A null or blank text has size 0 and
    nothing is taken from it. An empty table gives an empty table.
    """
    sized = _sized(docs)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_epochs)
    taken = mix_order(sized, targets, block, most_epochs).groupBy("row").agg(F.sum("words").alias("taken"))
    of_source = targets.select(F.col("source").alias("_source"), "source_size", "target")
    with_target = sized.join(of_source, F.col("source").eqNullSafe(F.col("_source")))
    return with_target.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table mixed by source, with weights 1, 2 and 3 in turn."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet"))


def mixed_rows(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """The mix as rows of ``docs``: each row as often as the mix takes its text, rounded to whole texts.

    See :func:`mix_sources`. Rows without ``doc_id`` or words are not in the mix.
    """
    taken = mix_sources(docs, weights, most_epochs).groupBy("doc_id").agg(F.sum("taken").alias("t"), F.sum("size").alias("s"))
    times = taken.where("2 * t >= s and s > 0").select(
        F.col("doc_id").alias("_taken_id"), F.explode(F.expr("sequence(1, cast(round(t / s) as int))")).alias("_time")
    )
    return docs.join(times, docs["doc_id"] == times["_taken_id"]).select(*(docs[c] for c in docs.columns))
