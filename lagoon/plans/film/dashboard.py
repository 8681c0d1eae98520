"""Dashboard questions and headline figures over the unified film star.

Every question reads the fact at its own grain (one row per source, film and
genre) and joins the keyword bridge only when it asks about keywords, so
adding a keyword to a film never changes a rating or popularity mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.cleaning import label_ranges
from lagoon.operators.relational import (
    approx_median_by,
    exact_median_by,
    global_rank,
    top_k,
    top_n_per_group,
    union_conformed,
    with_scalars,
)
from lagoon.plans.film.pipeline import STAR_TABLES
from lagoon.plans.film.refined import STAR_SQL, star_tables
from lagoon.sources.catalog import create_table_as, create_view

# War periods by release year, closed ranges, first match wins.
WAR_PERIODS = [
    (1914, 1918, "World War I"),
    (1939, 1945, "World War II"),
    (1950, 1953, "Korean War"),
    (1955, 1975, "Vietnam War"),
    (1990, 1991, "Gulf War"),
]
NO_WAR = "No war"

# Generic keywords left out of the crime themes.
GENERIC_CRIME_KEYWORDS = ["based on novel or book", "film noir"]


def genre_names(genres: DataFrame) -> DataFrame:
    """One name per genre id (the smallest if the dimension holds several)."""
    return genres.groupBy("genre_id").agg(F.min("genre").alias("genre"))


def normalize_keyword(c: Column) -> Column:
    """Lower-cased keyword without outer spaces."""
    return F.lower(F.trim(c))


def war_of(keyword: Column) -> Column:
    """The normalized keyword if its last word is 'war' or 'wars', else NULL."""
    k = normalize_keyword(keyword)
    return F.when(k.rlike(r"(^|\s)wars?$"), k)


def popular_franchises(fact: DataFrame, genres: DataFrame, franchises: DataFrame, n: int = 15) -> DataFrame:
    """Per genre, the ``n`` franchises with the highest mean film popularity."""
    rows = fact.filter((F.col("source") == "api") & F.col("franchise_id").isNotNull())
    per = rows.groupBy("genre_id", "franchise_id").agg(
        F.count(F.lit(1)).alias("films"), F.avg("popularity").alias("mean_popularity")
    )
    top = top_n_per_group(per, ["genre_id"], [F.col("mean_popularity").desc_nulls_last(), F.col("franchise_id").asc()], n)
    names = franchises.groupBy("franchise_id").agg(F.min("franchise").alias("franchise"))
    out = top.join(names, "franchise_id", "left").join(genre_names(genres), "genre_id", "left")
    return out.select("genre_id", "genre", "rank", "franchise_id", "franchise", "mean_popularity", "films")


def _api_film_years(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("source") == "api").select("film_id", F.year("release_date").alias("release_year")).distinct()


def _film_wars(bridge: DataFrame, fact: DataFrame) -> DataFrame:
    api_films = fact.filter(F.col("source") == "api").select("film_id").distinct()
    wars = bridge.select("film_id", war_of(F.col("keyword")).alias("war")).filter(F.col("war").isNotNull())
    return wars.join(api_films, "film_id", "left_semi").distinct()


def ranked_wars(bridge: DataFrame, fact: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` wars named by the most films, with their rank."""
    counts = _film_wars(bridge, fact).groupBy("war").agg(F.count(F.lit(1)).alias("_films"))
    return top_k(counts, [F.col("_films").desc(), F.col("war").asc()], n, name="war_rank").select("war", "war_rank")


def wars_depicted_by_year(bridge: DataFrame, fact: DataFrame, n: int = 15) -> DataFrame:
    """Films per release year for the ``n`` wars named by most films' keywords."""
    top = ranked_wars(bridge, fact, n)
    rows = _film_wars(bridge, fact).join(F.broadcast(top), "war").join(_api_film_years(fact), "film_id")
    rows = rows.filter(F.col("release_year").isNotNull())
    return rows.groupBy("war", "war_rank", "release_year").agg(F.count(F.lit(1)).alias("films"))


def best_films_of_top_war(bridge: DataFrame, fact: DataFrame, film: DataFrame, min_votes: int = 300) -> DataFrame:
    """Films about the most depicted war with more than ``min_votes`` votes, best rated first."""
    top = ranked_wars(bridge, fact, 1).select("war")
    films = _film_wars(bridge, fact).join(F.broadcast(top), "war")
    stats = fact.filter(F.col("source") == "api").select("film_id", "rating", "votes").distinct()
    rows = films.join(stats, "film_id").filter((F.col("votes") > min_votes) & F.col("rating").isNotNull())
    titles = film.filter(F.col("source") == "api").select("film_id", "title")
    rows = rows.join(titles, "film_id", "left")
    ranked = global_rank(rows, [F.col("rating").desc(), F.col("votes").desc(), F.col("film_id").asc()])
    return ranked.select("rank", "war", "film_id", "title", "rating", "votes")


def crime_films_by_war_period(fact: DataFrame, periods=WAR_PERIODS, genre_id: int = 80) -> DataFrame:
    """Crime films and their mean rating per release year, labelled with the war period of the year.

    ``genre_id`` selects another genre (War films are 10752).
    """
    rows = fact.filter((F.col("genre_id") == genre_id) & F.col("release_date").isNotNull())
    per_film = rows.select("source", "film_id", F.year("release_date").alias("release_year"), "rating").distinct()
    per_year = per_film.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("films"), F.avg("rating").alias("mean_rating")
    )
    return per_year.select(
        "release_year", label_ranges("release_year", periods, NO_WAR).alias("period"), "films", "mean_rating"
    )


def crime_themes(bridge: DataFrame, fact: DataFrame, excluded=GENERIC_CRIME_KEYWORDS) -> DataFrame:
    """Distinct Crime films per normalized keyword, generic keywords excluded, most frequent first."""
    crime = fact.filter((F.col("source") == "api") & (F.col("genre_id") == 80)).select("film_id").distinct()
    words = bridge.join(crime, "film_id", "left_semi").select("film_id", normalize_keyword(F.col("keyword")).alias("keyword"))
    words = words.filter(~F.col("keyword").isin([e.strip().lower() for e in excluded]))
    counts = words.distinct().groupBy("keyword").agg(F.count(F.lit(1)).alias("films"))
    return global_rank(counts, [F.col("films").desc(), F.col("keyword").asc()]).select("rank", "keyword", "films")


def popularity_by_decade(fact: DataFrame, dates: DataFrame, genres: DataFrame) -> DataFrame:
    """Films, mean popularity and mean votes per release decade and genre."""
    rows = fact.filter(F.col("release_date").isNotNull()).join(dates.select("release_date", "decade"), "release_date")
    per = rows.groupBy("decade", "genre_id").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("popularity").alias("mean_popularity"),
        F.avg("votes").alias("mean_votes"),
    )
    return per.join(genre_names(genres), "genre_id", "left").select(
        "decade", "genre_id", "genre", "films", "mean_popularity", "mean_votes"
    )


def franchise_rating_trend(fact: DataFrame, franchises: DataFrame) -> DataFrame:
    """Films and mean rating per franchise and release decade, to follow a saga across time.

    One rating per film (a film in both genres counts once); films without a
    release date are left out.
    """
    films = fact.filter((F.col("source") == "api") & F.col("franchise_id").isNotNull() & F.col("release_date").isNotNull())
    per_film = films.select(
        "franchise_id", "film_id", (F.floor(F.year("release_date") / 10) * 10).cast("int").alias("decade"), "rating"
    ).distinct()
    per = per_film.groupBy("franchise_id", "decade").agg(F.count(F.lit(1)).alias("films"), F.avg("rating").alias("mean_rating"))
    names = franchises.groupBy("franchise_id").agg(F.min("franchise").alias("franchise"))
    return per.join(names, "franchise_id", "left").select("franchise_id", "franchise", "decade", "films", "mean_rating")


def film_count(fact: DataFrame) -> DataFrame:
    """Distinct films in the star, in total and per source."""
    films = fact.select("source", "film_id").distinct()
    return films.agg(
        F.count(F.lit(1)).alias("films"),
        F.count_if(F.col("source") == "api").alias("api_films"),
        F.count_if(F.col("source") == "csv").alias("csv_films"),
    )


def genre_share(fact: DataFrame, genres: DataFrame) -> DataFrame:
    """Films per genre and their share of all films (a film in both genres counts in both)."""
    per = fact.groupBy("genre_id").agg(F.count(F.lit(1)).alias("films"))
    total = film_count(fact).select(F.col("films").alias("_total"))
    out = with_scalars(per, total).join(genre_names(genres), "genre_id", "left")
    return out.select("genre_id", "genre", "films", (F.col("films") / F.col("_total")).alias("share"))


def best_film_per_genre(fact: DataFrame, film: DataFrame, genres: DataFrame, min_votes: int = 300) -> DataFrame:
    """Per genre, the highest-rated film with more than ``min_votes`` votes; ties to votes, source, id."""
    cands = fact.filter((F.col("votes") > min_votes) & F.col("rating").isNotNull())
    best = top_n_per_group(
        cands.select("genre_id", "source", "film_id", "rating", "votes"),
        ["genre_id"],
        [F.col("rating").desc(), F.col("votes").desc(), F.col("source").asc(), F.col("film_id").asc()],
        1,
        name=None,
    )
    out = best.join(film.select("source", "film_id", "title"), ["source", "film_id"], "left").join(
        genre_names(genres), "genre_id", "left"
    )
    return out.select("genre_id", "genre", "source", "film_id", "title", "rating", "votes")


def film_vote_summary(fact: DataFrame) -> DataFrame:
    """Count, mean, exact median, minimum and maximum rating per source."""
    films = fact.select("source", "film_id", "rating").filter(F.col("rating").isNotNull()).dropDuplicates(["source", "film_id"])
    stats = films.groupBy("source").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    med = exact_median_by(films, ["source"], "rating", "median_rating")
    return stats.join(med, "source").select("source", "films", "mean_rating", "median_rating", "min_rating", "max_rating")


def approx_rating_median_by_genre(fact: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Exact rated-film count and an approximate median rating per genre."""
    rated = fact.filter(F.col("rating").isNotNull()).select("genre_id", "source", "film_id", "rating").dropDuplicates(
        ["genre_id", "source", "film_id"]
    )
    counts = rated.groupBy("genre_id").agg(F.count(F.lit(1)).alias("films"))
    med = approx_median_by(rated, ["genre_id"], "rating", rank_error)
    return counts.join(med, "genre_id").select("genre_id", "films", "approx_median")


def linked_themes(bridge: DataFrame) -> DataFrame:
    """Pairs of keywords that films have together, and how much oftener than chance (``lift`` above 1).

    Keywords are compared in lower case without outer spaces. The work follows
    the number of pairs within each film.
    """
    words = bridge.select("film_id", normalize_keyword(F.col("keyword")).alias("keyword")).where("keyword != ''")
    films = words.groupBy("film_id").agg(F.array_sort(F.collect_set("keyword")).alias("words"))
    counts = films.select(F.explode("words").alias("keyword")).groupBy("keyword").agg(F.count(F.lit(1)).alias("films"))
    pairs = films.select(F.posexplode("words").alias("_at", "keyword_a"), "words")
    pairs = pairs.select("keyword_a", F.explode(F.expr("slice(words, _at + 2, size(words))")).alias("keyword_b"))
    both = pairs.groupBy("keyword_a", "keyword_b").agg(F.count(F.lit(1)).alias("films_both"))
    for side in "ab":
        both = both.join(counts.toDF(f"keyword_{side}", f"films_{side}"), f"keyword_{side}")
    counted = with_scalars(both, films.agg(F.count(F.lit(1)).alias("_films")))
    lift = F.col("films_both") * F.col("_films") / (F.col("films_a") * F.col("films_b"))
    return counted.select("keyword_a", "keyword_b", "films_a", "films_b", "films_both", lift.alias("lift"))


# the results that the dashboard shows, each from the tables of the star
RESULTS = {
    "popular_franchises": lambda s: popular_franchises(s["rating_fact"], s["genre_dim"], s["franchise_dim"]),
    "wars_depicted_by_year": lambda s: wars_depicted_by_year(s["film_keyword_bridge"], s["rating_fact"]),
    "best_films_of_top_war": lambda s: best_films_of_top_war(s["film_keyword_bridge"], s["rating_fact"], s["film_dim"]),
    "crime_films_by_war_period": lambda s: crime_films_by_war_period(s["rating_fact"]),
    "crime_themes": lambda s: crime_themes(s["film_keyword_bridge"], s["rating_fact"]),
    "popularity_by_decade": lambda s: popularity_by_decade(s["rating_fact"], s["release_date_dim"], s["genre_dim"]),
    "film_count": lambda s: film_count(s["rating_fact"]),
    "genre_share": lambda s: genre_share(s["rating_fact"], s["genre_dim"]),
    "best_film_per_genre": lambda s: best_film_per_genre(s["rating_fact"], s["film_dim"], s["genre_dim"]),
}


def refresh_dashboard(spark: SparkSession, database: str, folder: str) -> DataFrame:
    """Answer every dashboard question from the star registered in ``database`` and store the results there by name.

    Earlier results are replaced. Returns each table's name and its row count,
    asked of the stored table by SQL.
    """
    star = {name: spark.table(f"{database}.{name}") for name in STAR_TABLES}
    counts = []
    for name, result in RESULTS.items():
        create_view(create_table_as(result(star), f"{database}.{name}", f"{folder.rstrip('/')}/{name}"), f"stored_{name}")
        counts.append(spark.sql(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM stored_{name}"))
    return union_conformed(counts)


# ------------------------------------------------------------------ jobs

def linked_themes_job(spark: SparkSession, root: str) -> DataFrame:
    return linked_themes(star_tables(spark, root)["film_keyword_bridge"])



def popular_franchises_job(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return popular_franchises(s["rating_fact"], s["genre_dim"], s["franchise_dim"])


def wars_depicted_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return wars_depicted_by_year(s["film_keyword_bridge"], s["rating_fact"])


def best_films_of_top_war_job(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return best_films_of_top_war(s["film_keyword_bridge"], s["rating_fact"], s["film_dim"])


def crime_films_by_war_period_job(spark: SparkSession, root: str) -> DataFrame:
    return crime_films_by_war_period(star_tables(spark, root)["rating_fact"])


def war_films_by_war_period_job(spark: SparkSession, root: str) -> DataFrame:
    """War films and their mean rating per release year, labelled with the war period of the year."""
    return crime_films_by_war_period(star_tables(spark, root)["rating_fact"], genre_id=10752)


def crime_themes_job(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return crime_themes(s["film_keyword_bridge"], s["rating_fact"])


def popularity_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return popularity_by_decade(s["rating_fact"], s["release_date_dim"], s["genre_dim"])


def franchise_rating_trend_job(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return franchise_rating_trend(s["rating_fact"], s["franchise_dim"])


def film_count_job(spark: SparkSession, root: str) -> DataFrame:
    return film_count(star_tables(spark, root)["rating_fact"])


def genre_share_job(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return genre_share(s["rating_fact"], s["genre_dim"])


def best_film_per_genre_job(spark: SparkSession, root: str) -> DataFrame:
    s = star_tables(spark, root)
    return best_film_per_genre(s["rating_fact"], s["film_dim"], s["genre_dim"])


def film_vote_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return film_vote_summary(star_tables(spark, root)["rating_fact"])


def approx_rating_median_by_genre_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_rating_median_by_genre(star_tables(spark, root)["rating_fact"])


# ------------------------------------------------------ DuckDB statements

def _dashboard_sql() -> dict[str, str]:
    from lagoon.plans.film.refined import STAR_SQL as S

    fact, bridge, film = S["rating_fact"], S["film_keyword_bridge"], S["film_dim"]
    names = f"SELECT genre_id, min(genre) AS genre FROM ({S['genre_dim']}) GROUP BY genre_id"
    film_wars = f"""
SELECT DISTINCT film_id, lower(trim(keyword, ' ')) AS war FROM ({bridge})
WHERE regexp_matches(lower(trim(keyword, ' ')), '(^|\\s)wars?$') AND film_id IN (SELECT film_id FROM ({fact}) WHERE source = 'api')
"""
    top_wars = f"""
SELECT war, row_number() OVER (ORDER BY n DESC, war) AS war_rank
FROM (SELECT war, count(*) AS n FROM ({film_wars}) GROUP BY war) QUALIFY war_rank <= 15
"""
    out = {}
    out["popular_franchises"] = f"""
WITH p AS (
  SELECT genre_id, franchise_id, count(DISTINCT film_id) AS films, avg(popularity) AS mean_popularity
  FROM ({fact}) WHERE source = 'api' AND franchise_id IS NOT NULL GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY genre_id ORDER BY mean_popularity DESC NULLS LAST, franchise_id) AS rank FROM p)
SELECT r.genre_id, g.genre, CAST(r.rank AS INTEGER) AS rank, r.franchise_id, fr.franchise, r.mean_popularity, r.films
FROM r LEFT JOIN (SELECT franchise_id, min(franchise) AS franchise FROM ({S['franchise_dim']}) GROUP BY 1) fr USING (franchise_id)
LEFT JOIN ({names}) g USING (genre_id) WHERE r.rank <= 15
"""
    out["wars_depicted_by_year"] = f"""
WITH y AS (SELECT DISTINCT film_id, CAST(year(release_date) AS INTEGER) AS release_year FROM ({fact}) WHERE source = 'api')
SELECT war, CAST(war_rank AS INTEGER) AS war_rank, release_year, count(*) AS films
FROM ({film_wars}) JOIN ({top_wars}) USING (war) JOIN y USING (film_id)
WHERE release_year IS NOT NULL GROUP BY war, war_rank, release_year
"""
    out["best_films_of_top_war"] = f"""
WITH w AS (SELECT fw.film_id, fw.war FROM ({film_wars}) fw JOIN ({top_wars}) t USING (war) WHERE t.war_rank = 1),
s AS (SELECT DISTINCT film_id, rating, votes FROM ({fact}) WHERE source = 'api'),
r AS (SELECT w.war, w.film_id, s.rating, s.votes FROM w JOIN s USING (film_id) WHERE s.votes > 300 AND s.rating IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY rating DESC, votes DESC, film_id) AS INTEGER) AS rank, war, film_id, d.title, rating, votes
FROM r LEFT JOIN (SELECT film_id, title FROM ({film}) WHERE source = 'api') d USING (film_id)
"""
    out["crime_films_by_war_period"] = f"""
WITH p AS (
  SELECT DISTINCT source, film_id, CAST(year(release_date) AS INTEGER) AS release_year, rating
  FROM ({fact}) WHERE genre_id = __GENRE__ AND release_date IS NOT NULL
)
SELECT release_year,
       CASE WHEN release_year BETWEEN 1914 AND 1918 THEN 'World War I' WHEN release_year BETWEEN 1939 AND 1945 THEN 'World War II'
            WHEN release_year BETWEEN 1950 AND 1953 THEN 'Korean War' WHEN release_year BETWEEN 1955 AND 1975 THEN 'Vietnam War'
            WHEN release_year BETWEEN 1990 AND 1991 THEN 'Gulf War' ELSE 'No war' END AS period,
       count(*) AS films, avg(rating) AS mean_rating
FROM p GROUP BY release_year
"""
    out["war_films_by_war_period"] = out["crime_films_by_war_period"].replace("__GENRE__", "10752")
    out["crime_films_by_war_period"] = out["crime_films_by_war_period"].replace("__GENRE__", "80")
    out["crime_themes"] = f"""
WITH w AS (
  SELECT DISTINCT film_id, lower(trim(keyword, ' ')) AS keyword FROM ({bridge})
  WHERE film_id IN (SELECT film_id FROM ({fact}) WHERE source = 'api' AND genre_id = 80)
), c AS (SELECT keyword, count(*) AS films FROM w WHERE keyword NOT IN ('based on novel or book', 'film noir') GROUP BY keyword)
SELECT CAST(row_number() OVER (ORDER BY films DESC, keyword) AS INTEGER) AS rank, keyword, films FROM c
"""
    out["popularity_by_decade"] = f"""
SELECT d.decade, f.genre_id, g.genre, count(DISTINCT (f.source, f.film_id)) AS films, avg(f.popularity) AS mean_popularity,
       avg(f.votes) AS mean_votes
FROM ({fact}) f JOIN ({S['release_date_dim']}) d USING (release_date) LEFT JOIN ({names}) g USING (genre_id)
GROUP BY d.decade, f.genre_id, g.genre
"""
    out["franchise_rating_trend"] = f"""
WITH p AS (
  SELECT DISTINCT franchise_id, film_id, CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade, rating
  FROM ({fact}) WHERE source = 'api' AND franchise_id IS NOT NULL AND release_date IS NOT NULL
)
SELECT p.franchise_id, n.franchise, p.decade, count(*) AS films, avg(p.rating) AS mean_rating
FROM p LEFT JOIN (SELECT franchise_id, min(franchise) AS franchise FROM ({S['franchise_dim']}) GROUP BY 1) n USING (franchise_id)
GROUP BY p.franchise_id, n.franchise, p.decade
"""
    out["film_count"] = f"""
WITH p AS (SELECT DISTINCT source, film_id FROM ({fact}))
SELECT count(*) AS films, count(*) FILTER (WHERE source = 'api') AS api_films, count(*) FILTER (WHERE source = 'csv') AS csv_films FROM p
"""
    out["genre_share"] = f"""
WITH p AS (SELECT genre_id, count(DISTINCT (source, film_id)) AS films FROM ({fact}) GROUP BY genre_id),
t AS (SELECT count(*) AS total FROM (SELECT DISTINCT source, film_id FROM ({fact})))
SELECT p.genre_id, g.genre, p.films, p.films / t.total AS share FROM p, t LEFT JOIN ({names}) g ON g.genre_id = p.genre_id
"""
    out["best_film_per_genre"] = f"""
WITH r AS (
  SELECT genre_id, source, film_id, rating, votes,
         row_number() OVER (PARTITION BY genre_id ORDER BY rating DESC, votes DESC, source, film_id) AS k
  FROM ({fact}) WHERE votes > 300 AND rating IS NOT NULL
)
SELECT r.genre_id, g.genre, r.source, r.film_id, d.title, r.rating, r.votes
FROM r LEFT JOIN ({film}) d USING (source, film_id) LEFT JOIN ({names}) g USING (genre_id) WHERE k = 1
"""
    out["film_vote_summary"] = f"""
WITH p AS (SELECT DISTINCT source, film_id, rating FROM ({fact}) WHERE rating IS NOT NULL)
SELECT source, count(*) AS films, avg(rating) AS mean_rating, quantile_cont(rating, 0.5) AS median_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM p GROUP BY source
"""
    return out


DASHBOARD_SQL = _dashboard_sql()
POPULAR_FRANCHISES_SQL = DASHBOARD_SQL["popular_franchises"]
WARS_DEPICTED_BY_YEAR_SQL = DASHBOARD_SQL["wars_depicted_by_year"]
BEST_FILMS_OF_TOP_WAR_SQL = DASHBOARD_SQL["best_films_of_top_war"]
CRIME_FILMS_BY_WAR_PERIOD_SQL = DASHBOARD_SQL["crime_films_by_war_period"]
WAR_FILMS_BY_WAR_PERIOD_SQL = DASHBOARD_SQL["war_films_by_war_period"]
CRIME_THEMES_SQL = DASHBOARD_SQL["crime_themes"]
POPULARITY_BY_DECADE_SQL = DASHBOARD_SQL["popularity_by_decade"]
FRANCHISE_RATING_TREND_SQL = DASHBOARD_SQL["franchise_rating_trend"]
FILM_COUNT_SQL = DASHBOARD_SQL["film_count"]
GENRE_SHARE_SQL = DASHBOARD_SQL["genre_share"]
BEST_FILM_PER_GENRE_SQL = DASHBOARD_SQL["best_film_per_genre"]
FILM_VOTE_SUMMARY_SQL = DASHBOARD_SQL["film_vote_summary"]

LINKED_THEMES_SQL = f"""
WITH w AS (SELECT DISTINCT film_id, lower(trim(keyword, ' ')) AS k FROM ({STAR_SQL['film_keyword_bridge']}) WHERE trim(keyword, ' ') <> ''),
c AS (SELECT k, count(*) AS n FROM w GROUP BY k),
p AS (SELECT a.k AS a, b.k AS b, count(*) AS n FROM w a JOIN w b USING (film_id) WHERE a.k < b.k GROUP BY ALL)
SELECT p.a AS keyword_a, p.b AS keyword_b, ca.n AS films_a, cb.n AS films_b, p.n AS films_both,
       p.n * (SELECT count(DISTINCT film_id) FROM w) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.k = p.a JOIN c cb ON cb.k = p.b
"""

REFRESH_DASHBOARD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({DASHBOARD_SQL[name]})) AS row_count" for name in RESULTS
)
