"""Text jobs over ``documents``: word frequencies, per-document profiles and
the largest even lengths.

Tokens are split on runs of Unicode white space, listed explicitly so that
every engine agrees: tab, line feed, vertical tab, form feed, carriage
return, space, next line, no-break space, ogham space, the en-quad to
hair-space block, line and paragraph separators, narrow no-break space,
medium mathematical space and ideographic space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.operators.relational import global_rank, top_k_sum
from lagoon.session import read_table

WHITE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

# Characters that are neither letters, digits nor white space.
NOT_WORD_CHAR = r"[^\p{L}\p{Nd}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def tokens(text: F.Column) -> F.Column:
    """Lower-cased white-space tokens, empty tokens dropped."""
    return F.filter(F.split(F.lower(text), WHITE_SPACE), lambda t: t != F.lit(""))


def word_count(docs: DataFrame) -> DataFrame:
    """Occurrences per token over all documents, most frequent first.

    Tokens are counted with map-side partial aggregation, so frequent words
    are combined before the shuffle; the rank is a distributed global rank.
    """
    words = docs.filter(F.col("text").isNotNull()).select(F.explode(tokens(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return global_rank(counts, [F.col("occurrences").desc(), F.col("word").asc()], "rank", "bigint")


def profile_text(docs: DataFrame) -> DataFrame:
    """ASCII vowel count and sorted distinct palindromic words per document.

    Words are the white-space tokens of the lower-cased text with every
    character that is neither a letter nor a digit removed. Removing those
    characters from the whole text in one pass (white space excepted) and
    then splitting gives the same words as cleaning token by token.
    """
    text = F.col("text")
    vowels = F.coalesce(F.regexp_count(text, F.lit("[aeiouAEIOU]")), F.lit(0)).cast("bigint")
    kept = F.regexp_replace(F.lower(text), NOT_WORD_CHAR, "")
    words = F.split(kept, WHITE_SPACE)
    pal = F.filter(words, lambda w: (F.length(w) >= 2) & (w == F.reverse(w)))
    pal = F.coalesce(F.array_sort(F.array_distinct(pal)), F.array().cast("array<string>"))
    return docs.select("doc_id", vowels.alias("vowels"), F.size(pal).alias("palindrome_count"), pal.alias("palindromes"))


def largest_even_values(docs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest even document lengths (repeats kept) and their sum."""
    return top_k_sum(docs.select("n_chars"), "n_chars", F.col("n_chars") % 2 == 0, k)


# ------------------------------------------------------------------ jobs

def _documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count(_documents(spark, root))


def profile_text_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_text(_documents(spark, root))


def largest_even_values_job(spark: SparkSession, root: str) -> DataFrame:
    return largest_even_values(read_table(spark, root, "documents"))


# ------------------------------------------------------ DuckDB statements

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

WORD_COUNT_SQL = f"""
WITH w AS (
  SELECT unnest(regexp_split_to_array(lower(text), '{_WS}')) AS word FROM documents WHERE text IS NOT NULL
), c AS (SELECT word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY word)
SELECT row_number() OVER (ORDER BY occurrences DESC, word) AS rank, word, occurrences FROM c
"""

PROFILE_TEXT_SQL = f"""
WITH t AS (
  SELECT doc_id, text,
         list_filter(list_transform(regexp_split_to_array(lower(text), '{_WS}'),
                                    lambda x: regexp_replace(x, '[^\\p{{L}}\\p{{Nd}}]', '', 'g')),
                     lambda w: length(w) >= 2 AND w = reverse(w)) AS pal
  FROM documents
)
SELECT doc_id,
       CAST(coalesce(length(text) - length(regexp_replace(text, '[aeiouAEIOU]', '', 'g')), 0) AS BIGINT) AS vowels,
       CAST(coalesce(len(list_distinct(pal)), 0) AS INTEGER) AS palindrome_count,
       coalesce(list_sort(list_distinct(pal)), []) AS palindromes
FROM t
"""

LARGEST_EVEN_VALUES_SQL = """
WITH v AS (SELECT n_chars FROM documents WHERE n_chars IS NOT NULL AND n_chars % 2 = 0 ORDER BY n_chars DESC LIMIT 5)
SELECT coalesce(list_sort(list(n_chars), 'DESC'), []) AS "values", CAST(coalesce(sum(n_chars), 0) AS BIGINT) AS total FROM v
"""
