"""Array and map drills over orders and events.

Each order's line quantities form an integer array (a basket); the drills
filter, map, sort, slice and fold those arrays with Spark's higher-order
functions. Events give per-user maps of event type to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.nested import best_k_mean, distinct_map_values, order_arrays, split_arrays, sum_delimited, transform_arrays
from lagoon.session import read_table


def order_baskets(lines: DataFrame) -> DataFrame:
    """Per order: integer quantities ordered by line number, then value; missing ones are left out."""
    q = F.col("l_quantity").cast("bigint")
    rows = lines.select("l_orderkey", F.struct(F.col("l_linenumber"), q.alias("q")).alias("e"))
    return rows.groupBy("l_orderkey").agg(F.filter(F.sort_array(F.collect_list("e")).getField("q"), lambda x: x.isNotNull()).alias("quantities"))


def order_quantity_arrays(lines: DataFrame) -> DataFrame:
    """Odd squares, distinct descending, thirds, best-three mean, delimited sum."""
    b = order_baskets(lines)
    q = F.col("quantities")
    return b.select(
        "l_orderkey",
        q.alias("quantities"),
        transform_arrays(q, lambda x: x % 2 != 0, lambda x: x * x).alias("odd_squares"),
        order_arrays(q, ascending=False, distinct=True).alias("distinct_desc"),
        split_arrays(q, 3).alias("thirds"),
        best_k_mean(q, 3, 2).cast("decimal(20,2)").alias("best3_mean"),
        sum_delimited(F.array_join(q, ","), ",").alias("delimited_sum"),
    )


def event_type_count_values(events: DataFrame) -> DataFrame:
    """Per user: event type -> count, and the sorted distinct counts."""
    counts = (
        events.filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
        .groupBy("user_id", "event_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_user = counts.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("type_counts")
    )
    return per_user.select("user_id", "type_counts", distinct_map_values("type_counts").alias("distinct_counts"))


# ------------------------------------------------------------------ jobs

def order_quantity_arrays_job(spark: SparkSession, root: str) -> DataFrame:
    return order_quantity_arrays(read_table(spark, root, "lineitem"))


def event_type_count_values_job(spark: SparkSession, root: str) -> DataFrame:
    return event_type_count_values(read_table(spark, root, "events"))


# ------------------------------------------------------ DuckDB statements

ORDER_QUANTITY_ARRAYS_SQL = """
WITH b AS (
  SELECT l_orderkey, coalesce(list(CAST(trunc(l_quantity) AS BIGINT) ORDER BY l_linenumber NULLS FIRST, CAST(trunc(l_quantity) AS BIGINT)) FILTER (WHERE l_quantity IS NOT NULL), []) AS q
  FROM lineitem GROUP BY l_orderkey
), t AS (
  SELECT *, CAST(floor(len(q) / 3) AS BIGINT) AS n, list_slice(list_sort(q, 'DESC'), 1, 3) AS top3 FROM b
)
SELECT l_orderkey, q AS quantities,
       list_transform(list_filter(q, lambda x: x % 2 <> 0), lambda x: x * x) AS odd_squares,
       list_sort(list_distinct(q), 'DESC') AS distinct_desc,
       [list_slice(q, 1, n), list_slice(q, n + 1, 2 * n), list_slice(q, 2 * n + 1, 3 * n)] AS thirds,
       CASE WHEN len(top3) > 0 THEN CAST(CAST((2 * list_sum(top3) * 100 + len(top3)) // (2 * len(top3)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS best3_mean,
       CAST(coalesce(list_sum(q), 0) AS BIGINT) AS delimited_sum
FROM t
"""

EVENT_TYPE_COUNT_VALUES_SQL = """
WITH c AS (
  SELECT user_id, event_type, count(*) AS n FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, map_from_entries(list(struct_pack(k := event_type, v := n))) AS type_counts,
       list_sort(list_distinct(list(n))) AS distinct_counts
FROM c GROUP BY user_id
"""
