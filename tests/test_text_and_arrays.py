import pytest

from lagoon.plans import documents, drills
from tests.oracle import assert_same

CASES = [
    ("word_count", documents.word_count_job, documents.WORD_COUNT_SQL),
    ("profile_text", documents.profile_text_job, documents.PROFILE_TEXT_SQL),
    ("largest_even_values", documents.largest_even_values_job, documents.LARGEST_EVEN_VALUES_SQL),
    ("order_quantity_arrays", drills.order_quantity_arrays_job, drills.ORDER_QUANTITY_ARRAYS_SQL),
    ("event_type_count_values", drills.event_type_count_values_job, drills.EVENT_TYPE_COUNT_VALUES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def test_word_count_edge_rows(spark):
    # made-up text for the test: tabs, a no-break space, punctuation, upper case
    docs = spark.createDataFrame(
        [(1, "War war.\tWAR peace"), (2, None), (3, "  "), (4, "war war")], "doc_id long, text string"
    )
    got = {r.word: (r.occurrences, r.rank) for r in documents.word_count(docs).collect()}
    assert got == {"war": (4, 1), "peace": (1, 2), "war.": (1, 3)}


def test_profile_text_edge_rows(spark):
    # made-up text for the test
    docs = spark.createDataFrame([(1, "Anna saw a Level, kayak! Ébé"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in documents.profile_text(docs).collect()}
    assert rows[1].palindromes == ["anna", "kayak", "level", "ébé"]
    assert rows[1].vowels == 8
    assert rows[2].vowels == 0 and rows[2].palindromes == [] and rows[2].palindrome_count == 0


def test_largest_even_values_few(spark):
    docs = spark.createDataFrame([(1, 3), (2, 4), (3, 4), (4, None), (5, 0)], "doc_id long, n_chars long")
    r = documents.largest_even_values(docs).collect()[0]
    assert r["values"] == [4, 4, 0] and r.total == 8
    none = documents.largest_even_values(docs.filter("n_chars = 3")).collect()[0]
    assert none["values"] == [] and none.total == 0
