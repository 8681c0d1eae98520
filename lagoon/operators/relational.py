"""Joins, aggregations, ranking, sorting and set operations.

Design rules that keep these correct at any scale:

- Orderings end with a unique key where the caller has one, so results are
  reproducible; the rank helpers number rows in that total order.
- Global ranks never funnel the data through one task: :func:`global_rank`
  range-partitions, numbers rows inside each partition and adds the sizes of
  the partitions before it (a table with one row per partition). The
  numbered rows are checkpointed so recomputation cannot renumber them.
- Per-group winners are ``row_number`` windows that Spark turns into a
  partial group limit before the shuffle, so a hot group is cut down before
  it is moved.
- Global scalars (a mean, a total) are scalar subqueries, never joins.
  Only top-k tables and per-partition offset tables are broadcast
  explicitly; every other join is left to Spark's statistics and adaptive
  execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagoon.session import cut_lineage

OrderSpec = Sequence[Column | str]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


# ------------------------------------------------------------------- joins

def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row.

    Each column becomes a scalar subquery: Spark computes the aggregate
    once and inlines its value, so there is no join, no Cartesian product
    and nothing but one value moves to the rows.
    """
    return df.withColumns({c: scalars.select(c).scalar() for c in scalars.columns})


def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    return left.join(right, on, "left")


def join_anti(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with no match in ``right``."""
    return left.join(right, on, "left_anti")


def join_semi(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with at least one match, each kept once."""
    return left.join(right, on, "left_semi")


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Left-join a fact to each dimension on its key columns (one copy of each key).

    Dimensions must have unique keys; the join then adds no rows.
    """
    out = fact
    for dim, keys in dims:
        out = out.join(dim, list(keys), "left")
    return out


def above_mean(df: DataFrame, c: str, order: OrderSpec | None = None) -> DataFrame:
    """Rows whose ``c`` is strictly above the mean of ``c`` over all rows.

    The mean is computed once as a scalar subquery.
    """
    mean = df.agg(F.avg(c).alias("_mean"))
    out = with_scalars(df, mean).filter(F.col(c) > F.col("_mean")).drop("_mean")
    return out.orderBy(*_cols(order)) if order else out


def leader_rows(df: DataFrame, key: str, measure: str, tie: OrderSpec | None = None) -> DataFrame:
    """All rows of the ``key`` with the largest total ``measure``.

    Ties go to the smaller key. The leader is a one-row table, so the semi
    join broadcasts a proven single row.
    """
    totals = df.groupBy(key).agg(F.sum(measure).alias("_total"))
    leader = totals.orderBy(F.col("_total").desc_nulls_last(), *(tie or [F.col(key).asc()])).limit(1).select(key)
    return df.join(F.broadcast(leader), key, "left_semi")


# ------------------------------------------------------------ aggregation

def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    src = df.filter(where) if where is not None else df
    return src.agg(F.count(F.lit(1)).alias("rows"))


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs)


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "count", dropna: bool = True) -> DataFrame:
    """Frequency table; NULL keys are left out unless ``dropna`` is False."""
    src = df.dropna(subset=list(cols)) if dropna else df
    return src.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return (df.select(*cols) if cols else df).distinct()


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every copy of a row after its first (k copies give k - 1 rows)."""
    return df.exceptAll(df.distinct())


def dedupe_by_key(df: DataFrame, key: str, order: OrderSpec, drop_empty_keys: bool = True) -> DataFrame:
    """Keep the first row per key in ``order``; optionally drop NULL and zero keys."""
    src = df.filter(F.col(key).isNotNull() & (F.col(key) != 0)) if drop_empty_keys else df
    return best_per_group(src, [key], order)


def count_distinct_by(df: DataFrame, keys: Sequence[str], c: Sequence[str] | str, name: str) -> DataFrame:
    cs = [c] if isinstance(c, str) else list(c)
    return df.groupBy(*keys).agg(F.count_distinct(*[F.col(x) for x in cs]).alias(name))


def summary_stats(df: DataFrame, c: str, keys: Sequence[str] = ()) -> DataFrame:
    """Count, mean, exact median, minimum and maximum of ``c`` per group.

    The median is computed by :func:`exact_median_by`, which never gathers a
    group's values in one task.
    """
    base = df.filter(F.col(c).isNotNull())
    stats = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(c).alias("mean"), F.min(c).alias("min"), F.max(c).alias("max")
    )
    med = exact_median_by(base, list(keys), c)
    if keys:
        return stats.join(med, list(keys), "left")
    return with_scalars(stats, med)


def signed_balance(df: DataFrame, keys: Sequence[str], amount: str, kind: str, debit: str = "D") -> DataFrame:
    """Ledger sum: ``debit`` entries subtract, everything else adds."""
    signed = F.when(F.col(kind) == F.lit(debit), -F.col(amount)).otherwise(F.col(amount))
    return df.groupBy(*keys).agg(F.sum(signed).alias("balance"), F.count(F.lit(1)).alias("entries"))


def top_n_with_other(counts: DataFrame, key: str, measure: str, n: int, other_label: str = "Others") -> DataFrame:
    """Keep the ``n`` largest keys by ``measure``; fold the rest into one row.

    The top ``n`` keys are a bounded table (``n`` rows) and are broadcast.
    Ties go to the smaller key, NULL keys last.
    """
    top = counts.orderBy(F.col(measure).desc(), F.col(key).asc_nulls_last()).limit(n).select(
        key, F.lit(True).alias("_top")
    )
    flagged = counts.join(F.broadcast(top), counts[key].eqNullSafe(top[key]), "left").drop(top[key])
    label = F.when(F.col("_top"), F.col(key)).otherwise(F.lit(other_label))
    return flagged.groupBy(label.alias(key), F.coalesce(F.col("_top"), F.lit(False)).alias("_top")).agg(
        F.sum(measure).alias(measure)
    ).drop("_top")


def nest_by_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str, sort: bool = True) -> DataFrame:
    """Collect child records under their parent key, sorted.

    Safe while each parent has a bounded number of children.
    """
    coll = F.collect_list(F.struct(*cols))
    return df.groupBy(*keys).agg((F.sort_array(coll) if sort else coll).alias(name))


def key_violations(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Keys that map to more than one distinct attribute tuple."""
    return (
        df.select(key, *attrs)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("tuples"))
        .filter(F.col("tuples") > 1)
    )


def aggregate_by_period(df: DataFrame, date: str, unit: str, aggs: Sequence[Column], name: str = "period") -> DataFrame:
    """Roll measures up to a calendar period ('month', 'year', ...)."""
    return df.groupBy(F.trunc(F.col(date), unit).alias(name)).agg(*aggs)


# --------------------------------------------------------------- ranking

def global_rank(df: DataFrame, order: OrderSpec, name: str = "rank", dtype: str = "int") -> DataFrame:
    """Number rows 1..N in ``order`` without moving them into one partition.

    The frame is range-partitioned and sorted by ``order``, and every row
    gets ``monotonically_increasing_id`` (partition index << 33 | position in
    partition). That sorted, tagged frame is checkpointed to the shared
    checkpoint folder so both uses below see the very same partitions even
    if adaptive execution or a lost executor would split them differently
    on recomputation. A table with one row per partition (so bounded by the
    partition count and safe to broadcast) then gives the number of rows in
    all earlier partitions.
    """
    cols = df.columns
    tagged = cut_lineage(df.orderBy(*_cols(order)).select("*", F.monotonically_increasing_id().alias("_m")))
    tagged = tagged.withColumn("_p", F.shiftright(F.col("_m"), 33))
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    pos = (F.col("_off") + F.col("_m") - F.col("_m0") + 1).cast(dtype)
    return tagged.join(F.broadcast(offsets), "_p").select(pos.alias(name), *cols)


def top_k(df: DataFrame, order: OrderSpec, k: int, name: str | None = "rank", dtype: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order``, optionally numbered 1..k.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its own ``k`` best), so only ``k`` rows per partition move.
    """
    top = df.orderBy(*_cols(order)).limit(k)
    if name is None:
        return top
    return top.select(F.row_number().over(Window.orderBy(*_cols(order))).cast(dtype).alias(name), *df.columns)


def arg_extreme(df: DataFrame, order: OrderSpec) -> DataFrame:
    """The single first row in ``order`` (no row for empty input)."""
    return df.orderBy(*_cols(order)).limit(1)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: OrderSpec, n: int, name: str | None = "rank", dtype: str = "int"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    ``row_number() <= n`` is planned with a partial group limit before the
    shuffle, so a large group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    if name is None:
        return ranked.drop("_rn")
    return ranked.withColumn(name, F.col("_rn").cast(dtype)).drop("_rn")


def best_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """One row per group: the first in ``order``.

    Planned as ``row_number() = 1`` with a partial group limit on the map
    side, so a hot group sends one row per map task through the shuffle.
    """
    return top_n_per_group(df, keys, order, 1, name=None)


def sort_rows(df: DataFrame, order: OrderSpec) -> DataFrame:
    return df.orderBy(*_cols(order))


def top_k_entities(df: DataFrame, key: str, measure: str, k: int, name: str | None = "rank") -> DataFrame:
    """Reduce repeated entities to their largest measure, then take the top ``k``."""
    best = df.filter(F.col(measure).isNotNull()).groupBy(key).agg(F.max(measure).alias(measure))
    return top_k(best, [F.col(measure).desc(), F.col(key).asc()], k, name)


def top_k_sum(values: DataFrame, c: str, where: Column, k: int) -> DataFrame:
    """The ``k`` largest qualifying values (descending, repeats kept) and their sum.

    A distributed top-k keeps ``k`` values per partition; the final array
    has at most ``k`` elements.
    """
    best = values.filter(F.col(c).isNotNull() & where).select(c).orderBy(F.col(c).desc()).limit(k)
    return best.agg(
        F.coalesce(F.sort_array(F.collect_list(c), asc=False), F.array().cast(f"array<{values.schema[c].dataType.simpleString()}>")).alias("values"),
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias("total"),
    )


# ----------------------------------------------------------- set operations

def union_conformed(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; missing columns become typed NULLs."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    return union_conformed(dfs).distinct()


# -------------------------------------------------------------- quantiles

def exact_median_by(df: DataFrame, keys: Sequence[str], c: str, name: str = "median") -> DataFrame:
    """Exact median of ``c`` per group (mean of the two middle values if even).

    Equal values are counted first, with partial counts on the map side, so a
    value that a large part of the rows share is one row from then on. The
    distinct values are range-sorted, and running sums of their counts tell
    which of them hold the middle positions. No group's values are ever
    collected into a single task.
    """
    def earlier(window) -> Column:
        return F.coalesce(F.sum("_n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    counts = df.filter(F.col(c).isNotNull()).groupBy(*keys, c).agg(F.count(F.lit(1)).alias("_n"))
    ordered = cut_lineage(counts.orderBy(*keys, c).withColumn("_p", F.spark_partition_id()))
    parts = ordered.groupBy("_p").agg(F.sum("_n").alias("_n"))
    offsets = parts.select("_p", earlier(Window.orderBy("_p")).alias("_off"))
    placed = ordered.withColumn("_at", earlier(Window.partitionBy("_p").orderBy(*keys, c))).join(F.broadcast(offsets), "_p")
    placed = placed.select(*keys, c, "_n", (F.col("_off") + F.col("_at")).alias("_at"))
    bounds = placed.groupBy(*keys).agg(F.sum("_n").alias("_all"), F.min("_at").alias("_start"))
    joined = placed.join(bounds, list(keys)) if keys else with_scalars(placed, bounds)
    first, last = F.col("_at") - F.col("_start"), F.col("_at") - F.col("_start") + F.col("_n") - 1
    mids = joined.filter((first <= F.floor(F.col("_all") / 2)) & (last >= F.floor((F.col("_all") - 1) / 2)))
    return mids.groupBy(*keys).agg(F.avg(c).alias(name))


def approx_median_by(df: DataFrame, keys: Sequence[str], c: str, rank_error: float = 0.01, name: str = "approx_median") -> DataFrame:
    """Approximate median per group with a bounded rank error.

    ``percentile_approx`` keeps a mergeable sketch per group, aggregated
    partially on the map side; accuracy 1/rank_error bounds the rank error.
    The accuracy is ten times the minimum to leave margin.
    """
    accuracy = int(10 / rank_error)
    return df.filter(F.col(c).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(c, 0.5, accuracy).alias(name)
    )
