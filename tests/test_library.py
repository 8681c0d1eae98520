"""Library questions and ledger balances on small made-up catalogues."""

import datetime as dt
from decimal import Decimal

import pytest

from lagoon.plans import ledger, library
from tests.oracle import assert_same

QUESTIONS = [
    "books_published_after", "priciest_books", "top_publishers", "books_per_author", "authors_outside_states",
    "most_published_author", "authors_without_books",
]


@pytest.mark.parametrize("name", QUESTIONS)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_library_matches_sql(spark, request, which, name):
    root = request.getfixturevalue(which)
    assert_same(getattr(library, f"{name}_job")(spark, root), root, getattr(library, f"{name.upper()}_SQL"))


def test_library_orders(spark, sf001):
    names = [r[0] for r in library.authors_without_books_job(spark, sf001).collect()]
    assert names == sorted(names) and len(names) == len(set(names))
    codes = [r.cod for r in library.books_published_after_job(spark, sf001).collect()]
    assert codes == sorted(codes)


def catalogue(spark):
    book = spark.createDataFrame(
        [
            (1, "A", 10, 1, Decimal("50.00"), dt.date(2014, 1, 1)),
            (2, None, 10, 2, Decimal("80.00"), dt.date(2014, 1, 2)),
            (3, "C", 11, 2, Decimal("80.00"), dt.date(2013, 5, 1)),
            (4, "D", 12, 1, Decimal("20.00"), dt.date(2015, 3, 1)),
        ],
        "cod int, titulo string, autor int, editora int, valor decimal(18,2), publicacao date",
    )
    author = spark.createDataFrame(
        [(10, "Ana", dt.date(1970, 1, 1)), (11, "Bia", None), (12, "Ana", dt.date(1980, 1, 1)), (13, "Caio", None)],
        "codautor int, nome string, nascimento date",
    )
    publisher = spark.createDataFrame([(1, "Sul", 100), (2, "Norte", 200)], "codeditora int, nome string, endereco int")
    address = spark.createDataFrame([(100, "PARANÁ", "Curitiba"), (200, "BAHIA", "Salvador")], "codendereco int, estado string, cidade string")
    return book, author, publisher, address


def test_library_questions(spark):
    book, author, publisher, address = catalogue(spark)
    assert [r.cod for r in library.books_published_after(book, dt.date(2014, 1, 1)).collect()] == [2, 4]
    assert [(r.titulo, r.valor) for r in library.priciest_books(book, 2).collect()] == [(None, Decimal("80.00")), ("C", Decimal("80.00"))]
    top = library.top_publishers(book, publisher, address, 5).collect()
    assert [(r.publisher, r.books) for r in top] == [("Norte", 2), ("Sul", 2)]
    per = [(r.nome, r.codautor, r.books) for r in library.books_per_author(author, book).collect()]
    assert per == [("Ana", 10, 2), ("Ana", 12, 1), ("Bia", 11, 1), ("Caio", 13, 0)]
    outside = sorted(r.nome for r in library.authors_outside_states(author, book, publisher, address).collect())
    assert outside == ["Ana", "Bia"]
    best = library.most_published_author(author, book).first()
    assert (best.codautor, best.books) == (10, 2)
    assert [r.nome for r in library.authors_without_books(author, book).collect()] == ["Caio"]


def test_ledger_debits_subtract(spark):
    entries = spark.createDataFrame(
        [(1, Decimal("10.00"), "C"), (1, Decimal("25.50"), "D"), (2, Decimal("5.00"), "X"), (2, None, "C")],
        "account long, amount decimal(18,2), kind string",
    )
    got = {r.account: (r.balance, r.entries) for r in ledger.ledger_balance(entries).collect()}
    assert got == {1: (Decimal("-15.50"), 2), 2: (Decimal("5.00"), 2)}
