"""Refined zone: the unified film star schema and the earlier per-source model.

Unified star (one fact, four dimensions and a keyword bridge):

- ``rating_fact``: one row per (source, film_id, genre_id) for the Crime and
  War genres, with rating, votes, popularity, release date and franchise.
  ``source`` is 'api' or 'csv': the two id spaces are unrelated, so the key
  includes the source.
- ``film_dim``: one row per (source, film_id); keywords live in the bridge,
  so joining the dimension never multiplies fact rows.
- ``genre_dim``, ``franchise_dim``, ``release_date_dim``.
- ``film_keyword_bridge``: (film_id, keyword) for API films.

CSV release years become 1 January of the year with ``date_precision``
'year', so they share date rows with real dates without being mistaken for
them.

Scale: the CSV dump repeats a film's fields on every credit line and one
film can hold a large share of all lines; reducing it to one row per film
is an aggregate with map-side partial aggregation, so the hot film is
collapsed before the shuffle. The shared inputs of the star are
checkpointed once before the six tables are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.functions.cleaning import parse_prefixed_id, sentinel_to_null
from lagoon.functions.nested import split_list, zip_to_shorter
from lagoon.operators.relational import union_conformed
from lagoon.plans.film.schemas import CRIME, GENRE_NAMES, WAR
from lagoon.plans.film.snapshot import LATEST_MOVIE_SNAPSHOT_SQL
from lagoon.session import cut_lineage
from lagoon.sources.writers import write_parquet

KEPT_GENRES = [CRIME, WAR]

# Film-level columns of the CSV dump (repeated on every credit line of a film).
FILM_FIELDS = ["id", "tituloPincipal", "tituloOriginal", "anoLancamento", "tempoMinutos", "genero", "notaMedia", "numeroVotos"]

FACT_COLUMNS = [
    "source", "film_id", "genre_id", "rating", "votes", "popularity", "release_date", "date_precision", "franchise_id",
]


def _whole(c: str, t: str) -> Column:
    """Text that is a whole number, as ``t``; anything else is NULL."""
    return F.when(F.col(c).rlike(r"^[+-]?[0-9]+$"), F.col(c).try_cast(t))


def csv_titles(credits: DataFrame, key: str, years: dict[str, str]) -> DataFrame:
    """One typed row per title of a CSV dump of credit lines.

    ``key`` names the id column; ``years`` maps each year column of the result
    to its column in the dump. The text \\N becomes NULL; ids are 'tt' + digits (other lines are
    dropped). Title fields repeat on every credit line; each takes its
    largest non-null value among the title's lines.
    """
    clean = sentinel_to_null(credits.select(*dict.fromkeys([*FILM_FIELDS, *years.values()]))).withColumn(
        key, parse_prefixed_id("id")
    ).filter(F.col(key).isNotNull())
    # Repeated credit lines collapse in a hash aggregate first (map-side, so a
    # title with millions of lines sends few rows); the per-title maxima then
    # run over the small de-duplicated set. The text maxima are written as
    # max_by(c, c) so the optimizer keeps the two aggregates apart instead of
    # folding them into one sort-based aggregate over every line.
    versions = clean.drop("id").distinct()
    per_title = versions.groupBy(key).agg(
        F.max_by("tituloPincipal", "tituloPincipal").alias("title"),
        F.max_by("tituloOriginal", "tituloOriginal").alias("original_title"),
        *[F.max(_whole(c, "int")).alias(name) for name, c in years.items()],
        F.max(_whole("tempoMinutos", "int")).alias("runtime_minutes"),
        F.max(F.col("notaMedia").try_cast("double")).alias("rating"),
        F.max(_whole("numeroVotos", "bigint")).alias("votes"),
        F.max_by("genero", "genero").alias("_genero"),
    )
    return per_title.select(
        key, "title", "original_title", *years, "runtime_minutes", "rating", "votes", split_list("_genero", ",").alias("genres")
    )


def csv_films(credits: DataFrame) -> DataFrame:
    """One typed row per film of the CSV dump."""
    return csv_titles(credits, "film_id", {"release_year": "anoLancamento"})


def _api_genre_rows(snapshot: DataFrame) -> DataFrame:
    """API films with their positional (genre id, genre name) pairs."""
    pairs = zip_to_shorter("id_genres", "genres")
    rows = snapshot.select("*", F.explode(pairs).alias("_g")).select(
        "*", F.col("_g").getField("0").alias("genre_id"), F.col("_g").getField("1").alias("genre")
    )
    return rows.filter(F.col("genre_id").isin(KEPT_GENRES))


def _csv_genre_rows(films: DataFrame) -> DataFrame:
    ids = F.array(*[F.when(F.array_contains("genres", name), F.lit(gid).cast("bigint")) for gid, name in GENRE_NAMES.items()])
    rows = films.select("*", F.explode(F.filter(ids, lambda x: x.isNotNull())).alias("genre_id"))
    names = F.create_map(*[x for gid, name in GENRE_NAMES.items() for x in (F.lit(gid).cast("bigint"), F.lit(name))])
    return rows.withColumn("genre", names[F.col("genre_id")])


def _csv_release_date(year: Column) -> Column:
    return F.try_to_date(F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-01-01")), "yyyy-MM-dd")


def rating_fact(snapshot: DataFrame, films: DataFrame) -> DataFrame:
    """Unified fact: one row per (source, film_id, Crime or War genre)."""
    api_date = F.try_to_date(F.col("release_date"), "yyyy-MM-dd")
    api = _api_genre_rows(snapshot).select(
        F.lit("api").alias("source"),
        F.col("movie_id").alias("film_id"),
        "genre_id",
        F.col("vote_average").alias("rating"),
        F.col("vote_count").alias("votes"),
        "popularity",
        api_date.alias("release_date"),
        F.when(api_date.isNotNull(), F.lit("day")).alias("date_precision"),
        F.col("id_collection").alias("franchise_id"),
    )
    csv_date = _csv_release_date(F.col("release_year"))
    csv = _csv_genre_rows(films).select(
        F.lit("csv").alias("source"),
        "film_id",
        "genre_id",
        "rating",
        "votes",
        F.lit(None).cast("double").alias("popularity"),
        csv_date.alias("release_date"),
        F.when(csv_date.isNotNull(), F.lit("year")).alias("date_precision"),
        F.lit(None).cast("bigint").alias("franchise_id"),
    )
    # A repeated (id, name) pair gives identical rows, and every other column
    # depends on (source, film_id), so a hash-based distinct over all columns
    # leaves exactly one row per key without a sort.
    return api.unionByName(csv).select(*FACT_COLUMNS).distinct()


def fact_films(fact: DataFrame) -> DataFrame:
    """The distinct (source, film_id) pairs of the fact."""
    return fact.select("source", "film_id").distinct()


def film_dim(fact: DataFrame, snapshot: DataFrame, films: DataFrame) -> DataFrame:
    """One row per (source, film_id) of the fact, with title and overview."""
    api = snapshot.select(F.lit("api").alias("source"), F.col("movie_id").alias("film_id"), "title", "overview")
    csv = films.select(F.lit("csv").alias("source"), "film_id", "title", F.lit(None).cast("string").alias("overview"))
    return api.unionByName(csv).join(fact_films(fact), ["source", "film_id"], "left_semi")


def genre_dim(fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct (genre_id, genre) pairs used by the fact."""
    used_api = snapshot.join(
        fact.filter(F.col("source") == "api").select(F.col("film_id").alias("movie_id")).distinct(), "movie_id", "left_semi"
    )
    api = _api_genre_rows(used_api).select("genre_id", "genre")
    csv_ids = fact.filter(F.col("source") == "csv").select("genre_id").distinct()
    names = F.create_map(*[x for gid, name in GENRE_NAMES.items() for x in (F.lit(gid).cast("bigint"), F.lit(name))])
    csv = csv_ids.select("genre_id", names[F.col("genre_id")].alias("genre"))
    return api.unionByName(csv).filter(F.col("genre_id").isNotNull() & F.col("genre").isNotNull()).distinct()


def _used_snapshot(fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    used = fact.filter(F.col("source") == "api").select(F.col("film_id").alias("movie_id")).distinct()
    return snapshot.join(used, "movie_id", "left_semi")


def franchise_dim(fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct (franchise_id, franchise) of the fact's API films with a collection."""
    rows = _used_snapshot(fact, snapshot).filter(F.col("id_collection").isNotNull())
    return rows.select(F.col("id_collection").alias("franchise_id"), F.col("collection").alias("franchise")).distinct()


def release_date_dim(fact: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct non-null release date of the fact."""
    d = F.col("release_date")
    dates = fact.select("release_date").filter(d.isNotNull()).distinct()
    return dates.select(
        "release_date",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.when(F.month(d) <= 6, F.lit(1)).otherwise(F.lit(2)).alias("semester"),
        (F.floor(F.year(d) / 10) * 10).cast("int").alias("decade"),
    )


def film_keyword_bridge(fact: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct (film_id, keyword) of the fact's API films, keywords kept exactly as given."""
    rows = _used_snapshot(fact, snapshot).select(F.col("movie_id").alias("film_id"), F.explode("keywords").alias("keyword"))
    return rows.filter(F.col("keyword").isNotNull()).distinct()


def build_star(snapshot: DataFrame, films: DataFrame, fact: DataFrame | None = None) -> dict[str, DataFrame]:
    """All six tables of the unified star from the latest API snapshot and CSV films."""
    fact = rating_fact(snapshot, films) if fact is None else fact
    return {
        "rating_fact": fact,
        "film_dim": film_dim(fact, snapshot, films),
        "genre_dim": genre_dim(fact, snapshot),
        "franchise_dim": franchise_dim(fact, snapshot),
        "release_date_dim": release_date_dim(fact),
        "film_keyword_bridge": film_keyword_bridge(fact, snapshot),
    }


def star_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per broken law of the star (empty when the star is sound).

    Checks unique dimension keys, that fact films and film_dim match both
    ways, and that every non-null fact key is found in its dimension.
    """
    fact = tables["rating_fact"]
    checks = []

    def count_check(name: str, df: DataFrame) -> None:
        checks.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check"), "rows"))

    for name, keys in [("film_dim", ["source", "film_id"]), ("release_date_dim", ["release_date"]),
                       ("genre_dim", ["genre_id", "genre"]), ("franchise_dim", ["franchise_id", "franchise"])]:
        dupes = tables[name].groupBy(*keys).count().filter(F.col("count") > 1)
        count_check(f"{name} duplicate keys", dupes)
    films = fact_films(fact)
    count_check("fact films missing from film_dim", films.join(tables["film_dim"], ["source", "film_id"], "left_anti"))
    count_check("film_dim films missing from fact", tables["film_dim"].join(films, ["source", "film_id"], "left_anti"))
    count_check("fact genres missing from genre_dim",
                fact.filter(F.col("genre_id").isNotNull()).join(tables["genre_dim"], "genre_id", "left_anti"))
    count_check("fact franchises missing from franchise_dim",
                fact.filter(F.col("franchise_id").isNotNull()).join(tables["franchise_dim"], "franchise_id", "left_anti"))
    count_check("fact dates missing from release_date_dim",
                fact.filter(F.col("release_date").isNotNull()).join(tables["release_date_dim"], "release_date", "left_anti"))
    return union_conformed(checks).filter(F.col("rows") > 0)


def refine_unified(spark: SparkSession, trusted_api: DataFrame, trusted_csv: DataFrame, out_root: str) -> DataFrame:
    """Build, check and write the unified star; return row counts read back."""
    from lagoon.plans.film.snapshot import latest_movie_snapshot

    return refine_from_snapshot(spark, latest_movie_snapshot(trusted_api), trusted_csv, out_root)


def sound_star(snapshot: DataFrame, films: DataFrame) -> dict[str, DataFrame]:
    """The six tables of the star, from inputs that are read once; a star that breaks its laws is an error."""
    snapshot, films = cut_lineage(snapshot), cut_lineage(films)
    tables = build_star(snapshot, films, cut_lineage(rating_fact(snapshot, films)))
    problems = star_problems(tables).collect()
    if problems:
        raise ValueError(f"refined star breaks its laws: {[(r.check, r.rows) for r in problems]}")
    return tables


def refine_from_snapshot(spark: SparkSession, snapshot: DataFrame, trusted_csv: DataFrame, out_root: str) -> DataFrame:
    """Build, check and write the unified star from a latest API snapshot.

    The snapshot (for example one kept current by the snapshot stream) and
    the per-film CSV rows feed all six tables, so they are checkpointed once
    instead of being recomputed per write. A star that breaks its laws is
    not written.
    """
    counts = []
    for name, df in sound_star(snapshot, csv_films(trusted_csv)).items():
        path = f"{out_root.rstrip('/')}/{name}"
        write_parquet(df, path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        )
    return union_conformed(counts)


def flat_films(star: dict[str, DataFrame]) -> DataFrame:
    """The fact with its names: title, genre, franchise and release decade, one row per row of the fact.

    A franchise id with several names takes the first of them.
    """
    names = star["franchise_dim"].groupBy("franchise_id").agg(F.min("franchise").alias("franchise"))
    genre = F.create_map(*[x for gid, name in GENRE_NAMES.items() for x in (F.lit(gid).cast("bigint"), F.lit(name))])[F.col("genre_id")]
    named = star["rating_fact"].join(star["film_dim"].select("source", "film_id", "title"), ["source", "film_id"], "left")
    return named.join(names, "franchise_id", "left").select(
        "source", "film_id", "genre_id", "title", genre.alias("genre"), "franchise_id", "franchise", "rating", "votes", "popularity",
        "release_date", "date_precision", (F.floor(F.year("release_date") / 10) * 10).cast("int").alias("decade"),
    )


def films_in_both_sources(fact: DataFrame, film: DataFrame) -> DataFrame:
    """Films that the star holds twice: one row per title and release year that both sources have, with the ids of each.

    Titles are compared in lower case, with every run of white space as one
    space. Films without a title or a release date can't be compared.
    """
    title = F.trim(F.regexp_replace(F.lower("title"), r"(?U)\s+", " "))
    years = fact.where("release_date is not null").select("source", "film_id", F.year("release_date").alias("release_year")).distinct()
    films = film.select("source", "film_id", title.alias("title")).where("title != ''").join(years, ["source", "film_id"])
    ids = lambda source: F.array_sort(F.collect_set(F.when(F.col("source") == source, F.col("film_id")))).alias(f"{source}_films")
    return films.groupBy("title", "release_year").agg(ids("api"), ids("csv")).where("size(api_films) > 0 and size(csv_films) > 0")


# ------------------------------------------------- earlier per-source model

def refine_per_source(snapshot: DataFrame, credits: DataFrame) -> dict[str, DataFrame]:
    """Seven tables without unifying the sources.

    API: a fact with one row per film x kept genre x keyword (a film with no
    keywords keeps one row with a NULL keyword), and genre, franchise and
    date dimensions. CSV: a fact with one row per credit line (not
    de-duplicated, genre list kept as text) and genre-list and year
    dimensions.
    """
    api_rows = _api_genre_rows(snapshot)
    api_fact = api_rows.select(
        F.col("movie_id").alias("film_id"), "genre_id", F.explode_outer("keywords").alias("keyword"),
        F.col("vote_average").alias("rating"), F.col("vote_count").alias("votes"), "popularity",
        F.try_to_date(F.col("release_date"), "yyyy-MM-dd").alias("release_date"), F.col("id_collection").alias("franchise_id"),
    )
    api_dates = api_fact.select("release_date").filter(F.col("release_date").isNotNull()).distinct()
    clean = sentinel_to_null(credits).withColumn("film_id", parse_prefixed_id("id")).filter(F.col("film_id").isNotNull())
    csv_fact = clean.select(
        "film_id", F.col("tituloPincipal").alias("title"), F.col("genero").alias("genres"),
        F.col("notaMedia").try_cast("double").alias("rating"), _whole("numeroVotos", "bigint").alias("votes"),
        _whole("anoLancamento", "int").alias("release_year"), F.col("nomeArtista").alias("artist"),
    )
    return {
        "api_rating_fact": api_fact,
        "api_genre_dim": api_rows.select("genre_id", "genre").filter(F.col("genre").isNotNull()).distinct(),
        "api_franchise_dim": snapshot.filter(F.col("id_collection").isNotNull())
        .select(F.col("id_collection").alias("franchise_id"), F.col("collection").alias("franchise")).distinct(),
        "api_date_dim": release_date_dim(api_dates),
        "csv_rating_fact": csv_fact,
        "csv_genre_dim": csv_fact.select("genres").filter(F.col("genres").isNotNull()).distinct(),
        "csv_year_dim": csv_fact.select("release_year").filter(F.col("release_year").isNotNull()).distinct()
        .withColumn("decade", (F.floor(F.col("release_year") / 10) * 10).cast("int")),
    }


# ------------------------------------------------------------------ jobs

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Trusted API rows (parsed from the landed files table) and CSV lines."""
    from lagoon.plans.film.zones import parse_movie_files
    from lagoon.session import read_table

    return parse_movie_files(read_table(spark, root, "movie_files")), read_table(spark, root, "film_credits")


def star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six unified star tables computed from the tables under ``root``.

    The inputs that several tables share are checkpointed, so a question that
    joins them reads each source once.
    """
    from lagoon.plans.film.snapshot import latest_movie_snapshot

    api, credits = _inputs(spark, root)
    snapshot, films = cut_lineage(latest_movie_snapshot(api)), cut_lineage(csv_films(credits))
    return build_star(snapshot, films, cut_lineage(rating_fact(snapshot, films)))


def csv_films_job(spark: SparkSession, root: str) -> DataFrame:
    from lagoon.session import read_table

    return csv_films(read_table(spark, root, "film_credits"))


def rating_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["rating_fact"]


def film_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["film_dim"]


def genre_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["genre_dim"]


def franchise_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["franchise_dim"]


def release_date_dim_job(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["release_date_dim"]


def film_keyword_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return star_tables(spark, root)["film_keyword_bridge"]


def refine_unified_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the trusted tables of both sources, refine the star from what was written, and count its tables."""
    from lagoon.plans.film.zones import read_trusted_movies
    from lagoon.session import work_folder
    from lagoon.sources.writers import write_parquet_partitioned

    lake = work_folder(spark, "refine_unified")
    api, credits = _inputs(spark, root)
    write_parquet_partitioned(api, f"{lake}/trusted/films_api", ["ano", "mes", "dia"])
    write_parquet(credits, f"{lake}/trusted/films_csv")
    trusted_csv = spark.read.parquet(f"{lake}/trusted/films_csv")
    return refine_unified(spark, read_trusted_movies(spark, f"{lake}/trusted/films_api"), trusted_csv, f"{lake}/refined")


def films_in_both_sources_job(spark: SparkSession, root: str) -> DataFrame:
    star = star_tables(spark, root)
    return films_in_both_sources(star["rating_fact"], star["film_dim"])


def refine_per_source_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven per-source tables; return their row counts read back."""
    from lagoon.plans.film.snapshot import latest_movie_snapshot
    from lagoon.session import work_folder

    api, credits = _inputs(spark, root)
    base = work_folder(spark, "refine_per_source")
    counts = []
    for name, df in refine_per_source(cut_lineage(latest_movie_snapshot(api)), credits).items():
        write_parquet(df, f"{base}/{name}")
        counts.append(
            spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        )
    return union_conformed(counts)


# ------------------------------------------------------ DuckDB statements

def star_sql(snapshot: str) -> dict[str, str]:
    """DuckDB statements of the star's tables over a statement of the latest API films."""

    def whole(c: str, t: str) -> str:
        return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END"

    csv = f"""
SELECT film_id, max(tituloPincipal) AS title, max(tituloOriginal) AS original_title,
       max({whole('anoLancamento', 'INTEGER')}) AS release_year, max({whole('tempoMinutos', 'INTEGER')}) AS runtime_minutes,
       max(TRY_CAST(notaMedia AS DOUBLE)) AS rating, max({whole('numeroVotos', 'BIGINT')}) AS votes,
       CASE WHEN max(genero) IS NOT NULL THEN
         list_filter(list_transform(string_split(max(genero), ','), lambda x: trim(x, ' ')), lambda x: x <> '') END AS genres
FROM (
  SELECT TRY_CAST(substring(id, 3) AS BIGINT) AS film_id,
         nullif(tituloPincipal, '\\N') AS tituloPincipal, nullif(tituloOriginal, '\\N') AS tituloOriginal,
         nullif(anoLancamento, '\\N') AS anoLancamento, nullif(tempoMinutos, '\\N') AS tempoMinutos,
         nullif(genero, '\\N') AS genero, nullif(notaMedia, '\\N') AS notaMedia, nullif(numeroVotos, '\\N') AS numeroVotos
  FROM film_credits WHERE regexp_full_match(id, 'tt[0-9]+')
) WHERE film_id IS NOT NULL GROUP BY film_id
"""
    api_pairs = f"""
SELECT s.*, s.id_genres[i] AS genre_id, s.genres[i] AS genre
FROM ({snapshot}) s,
     unnest(range(1, least(coalesce(len(s.id_genres), 0), coalesce(len(s.genres), 0)) + 1)) AS t(i)
WHERE s.id_genres[i] IN (80, 10752)
"""
    fact = f"""
SELECT DISTINCT source, film_id, genre_id, rating, votes, popularity, release_date,
       CASE WHEN release_date IS NOT NULL THEN prec END AS date_precision, franchise_id
FROM (
  SELECT 'api' AS source, movie_id AS film_id, CAST(genre_id AS BIGINT) AS genre_id, vote_average AS rating, vote_count AS votes,
         popularity, CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date, 'day' AS prec,
         id_collection AS franchise_id
  FROM ({api_pairs})
  UNION ALL
  SELECT 'csv', film_id, CAST(gid AS BIGINT), rating, votes, CAST(NULL AS DOUBLE),
         CASE WHEN release_year IS NOT NULL THEN make_date(release_year, 1, 1) END, 'year', CAST(NULL AS BIGINT)
  FROM ({csv}) c,
       unnest([CASE WHEN list_contains(c.genres, 'Crime') THEN 80 END, CASE WHEN list_contains(c.genres, 'War') THEN 10752 END]) AS t(gid)
  WHERE gid IS NOT NULL
)
"""
    used_api = f"SELECT * FROM ({snapshot}) WHERE movie_id IN (SELECT film_id FROM ({fact}) WHERE source = 'api')"
    film = f"""
SELECT * FROM (
  SELECT 'api' AS source, movie_id AS film_id, title, overview FROM ({snapshot})
  UNION ALL SELECT 'csv', film_id, title, CAST(NULL AS VARCHAR) FROM ({csv})
) WHERE (source, film_id) IN (SELECT (source, film_id) FROM ({fact}))
"""
    genre = f"""
SELECT DISTINCT genre_id, genre FROM (
  SELECT CAST(genre_id AS BIGINT) AS genre_id, genre FROM ({api_pairs})
  WHERE movie_id IN (SELECT film_id FROM ({fact}) WHERE source = 'api')
  UNION ALL
  SELECT genre_id, CASE genre_id WHEN 80 THEN 'Crime' WHEN 10752 THEN 'War' END FROM ({fact}) WHERE source = 'csv'
) WHERE genre_id IS NOT NULL AND genre IS NOT NULL
"""
    franchise = f"""
SELECT DISTINCT id_collection AS franchise_id, collection AS franchise FROM ({used_api}) WHERE id_collection IS NOT NULL
"""
    dates = f"""
SELECT release_date, CAST(year(release_date) AS INTEGER) AS year, CAST(month(release_date) AS INTEGER) AS month,
       CAST(day(release_date) AS INTEGER) AS day, CASE WHEN month(release_date) <= 6 THEN 1 ELSE 2 END AS semester,
       CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade
FROM (SELECT DISTINCT release_date FROM ({fact}) WHERE release_date IS NOT NULL)
"""
    bridge = f"""
SELECT DISTINCT film_id, keyword FROM (SELECT movie_id AS film_id, unnest(keywords) AS keyword FROM ({used_api}))
WHERE keyword IS NOT NULL
"""
    return {"csv_films": csv, "rating_fact": fact, "film_dim": film, "genre_dim": genre, "franchise_dim": franchise,
            "release_date_dim": dates, "film_keyword_bridge": bridge}


STAR_SQL = star_sql(LATEST_MOVIE_SNAPSHOT_SQL)
CSV_FILMS_SQL = STAR_SQL["csv_films"]
RATING_FACT_SQL = STAR_SQL["rating_fact"]
FILM_DIM_SQL = STAR_SQL["film_dim"]
GENRE_DIM_SQL = STAR_SQL["genre_dim"]
FRANCHISE_DIM_SQL = STAR_SQL["franchise_dim"]
RELEASE_DATE_DIM_SQL = STAR_SQL["release_date_dim"]
FILM_KEYWORD_BRIDGE_SQL = STAR_SQL["film_keyword_bridge"]
REFINE_UNIFIED_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({STAR_SQL[name]})) AS row_count"
    for name in ["rating_fact", "film_dim", "genre_dim", "franchise_dim", "release_date_dim", "film_keyword_bridge"]
)


FILMS_IN_BOTH_SOURCES_SQL = f"""
WITH f AS (
  SELECT DISTINCT source, film_id, year(release_date) AS release_year, trim(regexp_replace(lower(title), '[\\s\\p{{Z}}\\x85]+', ' ', 'g')) AS title
  FROM ({FILM_DIM_SQL}) JOIN (SELECT source, film_id, release_date FROM ({RATING_FACT_SQL})) USING (source, film_id)
  WHERE release_date IS NOT NULL
)
SELECT a.title, CAST(a.release_year AS INTEGER) AS release_year, list_sort(list(DISTINCT a.film_id)) AS api_films, list_sort(list(DISTINCT c.film_id)) AS csv_films
FROM f a JOIN f c USING (title, release_year) WHERE a.source = 'api' AND c.source = 'csv' AND title <> '' GROUP BY ALL
"""


def flat_films_sql(star: dict[str, str]) -> str:
    """DuckDB statement of :func:`flat_films` over the statements of the star's tables."""
    return f"""
SELECT source, film_id, genre_id, title, CASE genre_id WHEN 80 THEN 'Crime' WHEN 10752 THEN 'War' END AS genre, franchise_id, franchise,
       rating, votes, popularity, release_date, date_precision, CAST(year(release_date) // 10 * 10 AS INTEGER) AS decade
FROM ({star['rating_fact']}) f LEFT JOIN (SELECT source, film_id, title FROM ({star['film_dim']})) USING (source, film_id)
LEFT JOIN (SELECT franchise_id, min(franchise) AS franchise FROM ({star['franchise_dim']}) GROUP BY franchise_id) USING (franchise_id)
"""
