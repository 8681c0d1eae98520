"""App store listing: cleaning, quarantine and rankings.

All 13 input columns are text. :func:`clean_apps` types rating, reviews,
installs and price; rows whose values cannot be read (for example a row
shifted one column left, with installs 'Free') are quarantined instead of
silently turning into NULLs. The questions read the cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.cleaning import exact_mean
from lagoon.operators.relational import (
    arg_extreme,
    duplicate_rows,
    global_rank,
    top_k,
    top_k_entities,
    top_n_with_other,
    with_scalars,
)
from lagoon.session import read_table, work_folder
from lagoon.sources.writers import write_parquet

RAW_COLUMNS = [
    "app", "category", "rating", "reviews", "size", "installs", "type", "price",
    "content_rating", "genres", "last_updated", "current_ver", "android_ver",
]


def _typed() -> dict[str, Column]:
    rating_text = F.col("rating")
    return {
        "rating": F.when(rating_text != F.lit("NaN"), rating_text.try_cast("double")),
        "reviews": F.col("reviews").try_cast("bigint"),
        "installs": F.regexp_replace("installs", "[,+]", "").try_cast("bigint"),
        "price": F.regexp_replace("price", r"\$", "").try_cast("decimal(18,2)"),
    }


def _failures() -> dict[str, Column]:
    t = _typed()
    rating_text = F.col("rating")
    return {
        "rating": rating_text.isNotNull() & (rating_text != F.lit("NaN"))
        & (t["rating"].isNull() | ~t["rating"].between(0.0, 5.0)),
        "reviews": F.col("reviews").isNotNull() & t["reviews"].isNull(),
        "installs": F.col("installs").isNotNull() & t["installs"].isNull(),
        "price": F.col("price").isNotNull() & t["price"].isNull(),
    }


def _malformed() -> Column:
    f = _failures()
    return f["rating"] | f["reviews"] | f["installs"] | f["price"]


def clean_apps(raw: DataFrame) -> DataFrame:
    """Distinct well-formed rows with the four numeric columns typed."""
    good = raw.select(*RAW_COLUMNS).filter(~_malformed()).distinct()
    t = _typed()
    return good.select(*[t[c].alias(c) if c in t else F.col(c) for c in RAW_COLUMNS])


def quarantine_uncastable_apps(raw: DataFrame) -> DataFrame:
    """Every malformed row (copies kept) with the names of its failing columns."""
    f = _failures()
    names = F.array(*[F.when(f[c], F.lit(c)) for c in ("rating", "reviews", "installs", "price")])
    return raw.select(*RAW_COLUMNS).filter(_malformed()).withColumn(
        "bad_columns", F.filter(names, lambda x: x.isNotNull())
    )


def app_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Each extra copy of a fully repeated raw row."""
    return duplicate_rows(raw.select(*RAW_COLUMNS))


def most_installed_apps(apps: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` distinct apps with most installs, each at its largest count."""
    return top_k_entities(apps, "app", "installs", k).select("rank", "app", "installs")


def app_category_share(apps: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest categories, the rest as 'Others', with percent shares."""
    counts = apps.groupBy("category").agg(F.count(F.lit(1)).alias("apps"))
    folded = top_n_with_other(counts, "category", "apps", n, "Others")
    total = apps.agg(F.count(F.lit(1)).alias("_total"))
    return with_scalars(folded, total).select(
        "category",
        F.col("apps").cast("bigint").alias("apps"),
        exact_mean(F.col("apps") * 100, F.col("_total"), 1).cast("decimal(5,1)").alias("percent"),
    )


def priciest_app(apps: DataFrame) -> DataFrame:
    """The app with the highest price; ties to the smaller name."""
    rows = apps.filter(F.col("price").isNotNull())
    return arg_extreme(rows, [F.col("price").desc(), F.col("app").asc()]).select("app", "price")


def apps_with_content_rating(apps: DataFrame, rating: str = "Mature 17+") -> DataFrame:
    """Number of clean rows with exactly this content rating (zero if none)."""
    return apps.agg(F.count_if(F.col("content_rating") == F.lit(rating)).alias("apps")).select(
        F.lit(rating).alias("content_rating"), "apps"
    )


def most_reviewed_apps(apps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` apps with the largest review counts, each app once at its largest count."""
    return top_k_entities(apps, "app", "reviews", k).select("rank", "app", "reviews")


def best_rated_apps(apps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated rows, missing ratings last; rows are not reduced per app."""
    order = [
        F.col("rating").desc_nulls_last(),
        F.col("app").asc(),
        F.col("reviews").desc_nulls_last(),
        F.col("category").asc_nulls_first(),
    ]
    return top_k(apps.select("app", "category", "rating", "reviews"), order, k)


def top_app_in_category(apps: DataFrame, category: str = "COMMUNICATION") -> DataFrame:
    """The most installed app of one category; ties to the smaller name."""
    rows = apps.filter((F.col("category") == F.lit(category)) & F.col("installs").isNotNull())
    return arg_extreme(rows, [F.col("installs").desc(), F.col("app").asc()]).select("category", "app", "installs")


def apps_above_mean_price(apps: DataFrame) -> DataFrame:
    """Distinct (app, price) priced strictly above the exact mean price.

    ``price x n > sum`` compares exactly, with no rounded mean.
    """
    priced = apps.filter(F.col("price").isNotNull())
    stats = priced.agg(F.sum("price").alias("_s"), F.count(F.lit(1)).alias("_n"))
    above = (
        priced.select("app", "price")
        .distinct()
        .transform(lambda d: with_scalars(d, stats))
        .filter(F.col("price") * F.col("_n") > F.col("_s"))
        .select("app", "price")
    )
    return global_rank(above, [F.col("price").asc(), F.col("app").asc()])


# ------------------------------------------------------------------ jobs

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "apps_raw")


def _apps(spark: SparkSession, root: str) -> DataFrame:
    return clean_apps(_raw(spark, root))


def clean_apps_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed rows, write the clean table, return it read back."""
    base = work_folder(spark, "clean_apps")
    raw = _raw(spark, root)
    write_parquet(quarantine_uncastable_apps(raw), f"{base}/quarantine")
    write_parquet(clean_apps(raw), f"{base}/apps")
    return spark.read.parquet(f"{base}/apps")


def quarantine_uncastable_apps_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_uncastable_apps(_raw(spark, root))


def app_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return app_duplicate_rows(_raw(spark, root))


def most_installed_apps_job(spark: SparkSession, root: str) -> DataFrame:
    return most_installed_apps(_apps(spark, root))


def app_category_share_job(spark: SparkSession, root: str) -> DataFrame:
    return app_category_share(_apps(spark, root))


def priciest_app_job(spark: SparkSession, root: str) -> DataFrame:
    return priciest_app(_apps(spark, root))


def apps_with_content_rating_job(spark: SparkSession, root: str) -> DataFrame:
    return apps_with_content_rating(_apps(spark, root))


def most_reviewed_apps_job(spark: SparkSession, root: str) -> DataFrame:
    return most_reviewed_apps(_apps(spark, root))


def best_rated_apps_job(spark: SparkSession, root: str) -> DataFrame:
    return best_rated_apps(_apps(spark, root))


def top_app_in_category_job(spark: SparkSession, root: str) -> DataFrame:
    return top_app_in_category(_apps(spark, root))


def apps_above_mean_price_job(spark: SparkSession, root: str) -> DataFrame:
    return apps_above_mean_price(_apps(spark, root))


# ------------------------------------------------------ DuckDB statements

_TYPED = """
  CASE WHEN rating <> 'NaN' THEN TRY_CAST(rating AS DOUBLE) END AS t_rating,
  TRY_CAST(reviews AS BIGINT) AS t_reviews,
  TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) AS t_installs,
  TRY_CAST(replace(price, '$', '') AS DECIMAL(18,2)) AS t_price
"""

_FLAGGED = f"""
(SELECT *,
   (rating IS NOT NULL AND rating <> 'NaN' AND (t_rating IS NULL OR NOT (t_rating BETWEEN 0 AND 5))) AS bad_rating,
   (reviews IS NOT NULL AND t_reviews IS NULL) AS bad_reviews,
   (installs IS NOT NULL AND t_installs IS NULL) AS bad_installs,
   (price IS NOT NULL AND t_price IS NULL) AS bad_price
 FROM (SELECT *, {_TYPED} FROM apps_raw))
"""

_RAW_LIST = ", ".join(RAW_COLUMNS)

CLEAN_APPS_SQL = f"""
WITH f AS {_FLAGGED}, d AS (
  SELECT DISTINCT {_RAW_LIST} FROM f WHERE NOT (bad_rating OR bad_reviews OR bad_installs OR bad_price)
)
SELECT app, category, CASE WHEN rating <> 'NaN' THEN TRY_CAST(rating AS DOUBLE) END AS rating,
       TRY_CAST(reviews AS BIGINT) AS reviews, size,
       TRY_CAST(regexp_replace(installs, '[,+]', '', 'g') AS BIGINT) AS installs, type,
       TRY_CAST(replace(price, '$', '') AS DECIMAL(18,2)) AS price,
       content_rating, genres, last_updated, current_ver, android_ver
FROM d
"""

_CLEAN = "(" + CLEAN_APPS_SQL + ")"

QUARANTINE_UNCASTABLE_APPS_SQL = f"""
SELECT {_RAW_LIST},
       list_filter([CASE WHEN bad_rating THEN 'rating' END, CASE WHEN bad_reviews THEN 'reviews' END,
                    CASE WHEN bad_installs THEN 'installs' END, CASE WHEN bad_price THEN 'price' END],
                   lambda x: x IS NOT NULL) AS bad_columns
FROM {_FLAGGED} WHERE bad_rating OR bad_reviews OR bad_installs OR bad_price
"""

APP_DUPLICATE_ROWS_SQL = f"""
SELECT {_RAW_LIST} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_RAW_LIST}) AS k FROM apps_raw
) WHERE k > 1
"""

MOST_INSTALLED_APPS_SQL = f"""
WITH c AS {_CLEAN}, m AS (SELECT app, max(installs) AS installs FROM c WHERE installs IS NOT NULL GROUP BY app)
SELECT CAST(row_number() OVER (ORDER BY installs DESC, app) AS INTEGER) AS rank, app, installs
FROM m ORDER BY installs DESC, app LIMIT 5
"""

APP_CATEGORY_SHARE_SQL = f"""
WITH c AS {_CLEAN}, k AS (SELECT category, count(*) AS apps FROM c GROUP BY category),
t AS (SELECT category, true AS top FROM k ORDER BY apps DESC, category NULLS LAST LIMIT 5),
f AS (
  SELECT CASE WHEN t.top THEN k.category ELSE 'Others' END AS category, coalesce(t.top, false) AS top, sum(k.apps) AS apps
  FROM k LEFT JOIN t ON k.category IS NOT DISTINCT FROM t.category GROUP BY 1, 2
), n AS (SELECT count(*) AS total FROM c)
SELECT category, CAST(apps AS BIGINT) AS apps,
       CAST(CAST((2 * apps * 1000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(5,1)) AS percent
FROM f, n
"""

PRICIEST_APP_SQL = f"""
WITH c AS {_CLEAN} SELECT app, price FROM c WHERE price IS NOT NULL ORDER BY price DESC, app LIMIT 1
"""

APPS_WITH_CONTENT_RATING_SQL = f"""
WITH c AS {_CLEAN} SELECT 'Mature 17+' AS content_rating, count(*) FILTER (WHERE content_rating = 'Mature 17+') AS apps FROM c
"""

MOST_REVIEWED_APPS_SQL = f"""
WITH c AS {_CLEAN}, m AS (SELECT app, max(reviews) AS reviews FROM c WHERE reviews IS NOT NULL GROUP BY app)
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, app) AS INTEGER) AS rank, app, reviews
FROM m ORDER BY reviews DESC, app LIMIT 10
"""

BEST_RATED_APPS_SQL = f"""
WITH c AS {_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, app, reviews DESC NULLS LAST, category NULLS FIRST) AS INTEGER) AS rank,
       app, category, rating, reviews
FROM c ORDER BY rating DESC NULLS LAST, app, reviews DESC NULLS LAST, category NULLS FIRST LIMIT 10
"""

TOP_APP_IN_CATEGORY_SQL = f"""
WITH c AS {_CLEAN}
SELECT category, app, installs FROM c WHERE category = 'COMMUNICATION' AND installs IS NOT NULL
ORDER BY installs DESC, app LIMIT 1
"""

APPS_ABOVE_MEAN_PRICE_SQL = f"""
WITH c AS {_CLEAN}, p AS (SELECT app, price FROM c WHERE price IS NOT NULL),
s AS (SELECT sum(price) AS s, count(*) AS n FROM p),
a AS (SELECT DISTINCT app, price FROM p, s WHERE price * n > s)
SELECT CAST(row_number() OVER (ORDER BY price, app) AS INTEGER) AS rank, app, price FROM a
"""
