"""Library catalogue questions: books, authors, publishers and addresses.

Tables: ``book`` (cod, titulo, autor, editora, valor, publicacao),
``author`` (codautor, nome, nascimento), ``publisher`` (codeditora, nome,
endereco) and ``address`` (codendereco, estado, cidade). The jobs read them
from ``livro``, ``autor`` and ``editora``, which holds the addresses. Semi and anti
joins are written as such, so an author is listed once however many books
match, and an author without books is found by key, not by a NULL title.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.operators.relational import arg_extreme, top_k
from lagoon.session import read_table

# The three southern states whose publishers do not count in authors_outside_states.
SOUTHERN_STATES = ["RIO GRANDE DO SUL", "SANTA CATARINA", "PARANÁ"]


def books_published_after(book: DataFrame, date: dt.date = dt.date(2014, 1, 1)) -> DataFrame:
    """All book columns published strictly after ``date``, by code."""
    return book.filter(F.col("publicacao") > F.lit(date)).orderBy("cod")


def priciest_books(book: DataFrame, k: int = 10) -> DataFrame:
    """Title and price of the ``k`` most expensive books; ties to the smaller code."""
    return top_k(book, [F.col("valor").desc_nulls_last(), F.col("cod").asc()], k, name=None).select("titulo", "valor")


def top_publishers(book: DataFrame, publisher: DataFrame, address: DataFrame, k: int = 5) -> DataFrame:
    """Book count per publisher name, state and city; the ``k`` largest."""
    per_pub = book.groupBy("editora").agg(F.count(F.lit(1)).alias("books"))
    joined = per_pub.join(publisher, per_pub.editora == publisher.codeditora).join(
        address, publisher.endereco == address.codendereco
    )
    counts = joined.groupBy(F.col("nome").alias("publisher"), "estado", "cidade").agg(F.sum("books").alias("books"))
    order = [F.col("books").desc(), F.col("publisher").asc(), F.col("estado").asc(), F.col("cidade").asc()]
    return top_k(counts, order, k, name=None)


def books_per_author(author: DataFrame, book: DataFrame) -> DataFrame:
    """Every author with their book count (zero included), by name."""
    counts = book.groupBy("autor").agg(F.count("cod").alias("books"))
    out = author.join(counts, author.codautor == counts.autor, "left").select(
        "nome", "codautor", "nascimento", F.coalesce(F.col("books"), F.lit(0)).alias("books")
    )
    return out.orderBy("nome", "codautor")


def authors_outside_states(
    author: DataFrame, book: DataFrame, publisher: DataFrame, address: DataFrame, states: Sequence[str] = SOUTHERN_STATES
) -> DataFrame:
    """Distinct names of authors with a book from a publisher outside ``states``."""
    outside = address.filter(~F.col("estado").isin(list(states))).select("codendereco")
    pubs = publisher.join(outside, publisher.endereco == outside.codendereco, "left_semi").select("codeditora")
    books = book.join(pubs, book.editora == pubs.codeditora, "left_semi").select("autor")
    return author.join(books, author.codautor == books.autor, "left_semi").select("nome").distinct()


def most_published_author(author: DataFrame, book: DataFrame) -> DataFrame:
    """Code, name and book count of the author with most books (ties to the smaller code)."""
    counts = book.groupBy("autor").agg(F.count(F.lit(1)).alias("books"))
    joined = author.join(counts, author.codautor == counts.autor).select("codautor", "nome", "books")
    return arg_extreme(joined, [F.col("books").desc(), F.col("codautor").asc()])


def authors_without_books(author: DataFrame, book: DataFrame) -> DataFrame:
    """Distinct names of authors with no book at all, sorted."""
    return author.join(book, author.codautor == book.autor, "left_anti").select("nome").distinct().orderBy("nome")


# ------------------------------------------------------------------ jobs

def _books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "livro")


def _authors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "autor")


def _publishers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Publishers and their addresses; publishers in one building share an address."""
    both = read_table(spark, root, "editora")
    return both.select("codeditora", "nome", "endereco"), both.select(F.col("endereco").alias("codendereco"), "estado", "cidade").distinct()


def books_published_after_job(spark: SparkSession, root: str) -> DataFrame:
    return books_published_after(_books(spark, root))


def priciest_books_job(spark: SparkSession, root: str) -> DataFrame:
    return priciest_books(_books(spark, root))


def top_publishers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_publishers(_books(spark, root), *_publishers(spark, root))


def books_per_author_job(spark: SparkSession, root: str) -> DataFrame:
    return books_per_author(_authors(spark, root), _books(spark, root))


def authors_outside_states_job(spark: SparkSession, root: str) -> DataFrame:
    return authors_outside_states(_authors(spark, root), _books(spark, root), *_publishers(spark, root))


def most_published_author_job(spark: SparkSession, root: str) -> DataFrame:
    return most_published_author(_authors(spark, root), _books(spark, root))


def authors_without_books_job(spark: SparkSession, root: str) -> DataFrame:
    return authors_without_books(_authors(spark, root), _books(spark, root))


# ------------------------------------------------------ DuckDB statements

BOOKS_PUBLISHED_AFTER_SQL = "SELECT * FROM livro WHERE publicacao > DATE '2014-01-01' ORDER BY cod"

PRICIEST_BOOKS_SQL = "SELECT titulo, valor FROM livro ORDER BY valor DESC NULLS LAST, cod LIMIT 10"

TOP_PUBLISHERS_SQL = """
SELECT e.nome AS publisher, estado, cidade, count(*) AS books FROM livro JOIN editora e ON editora = codeditora
GROUP BY 1, 2, 3 ORDER BY books DESC, publisher, estado NULLS FIRST, cidade LIMIT 5
"""

BOOKS_PER_AUTHOR_SQL = """
SELECT nome, codautor, nascimento, count(cod) AS books FROM autor LEFT JOIN livro ON autor = codautor GROUP BY ALL
"""

AUTHORS_OUTSIDE_STATES_SQL = """
SELECT DISTINCT nome FROM autor WHERE codautor IN (
  SELECT l.autor FROM livro l JOIN editora e ON l.editora = e.codeditora
  WHERE estado NOT IN ('RIO GRANDE DO SUL', 'SANTA CATARINA', 'PARANÁ'))
"""

MOST_PUBLISHED_AUTHOR_SQL = """
SELECT codautor, nome, count(*) AS books FROM autor JOIN livro ON autor = codautor GROUP BY ALL ORDER BY books DESC, codautor LIMIT 1
"""

AUTHORS_WITHOUT_BOOKS_SQL = "SELECT DISTINCT nome FROM autor WHERE codautor NOT IN (SELECT autor FROM livro) ORDER BY nome"
