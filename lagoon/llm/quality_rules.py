"""Quality rules that vote, weighed by how far they can be trusted.

Each rule votes for or against a document, or abstains. Expectation-maximisation
finds how often each rule is right from the votes alone, and a document is kept
if it is probably good given all its votes. Everything is built from Spark's own
functions.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# name: (measure, votes for the document up to this value, votes against it from this value); abstains between
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.02, 0.1),
    "repeated_words": ("try_divide(n_repeat_words, n_words)", 0.2, 0.5),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.1, 0.5),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.1, 0.3),
    "unended_lines": ("1 - try_divide(n_ended_lines, n_lines)", 0.3, 0.6),
    "word_length": ("abs(try_divide(word_chars, n_words) - 5.5)", 2.0, 4.5),
}


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and use it several times in ``use``."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in windows of three words that occur twice or more in the list.

    Sorting hashed windows puts equal ones side by side; each repeated window
    then covers three words, less those that the next one covers as well.
    """

    def windows(w: Column) -> Column:
        last = F.size(w) - 3
        each = F.transform(
            F.sequence(F.lit(0), last), lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("at"))
        )
        return F.when(last >= 0, F.sort_array(each))

    def repeated(s: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(s, j)["h"] == s[i]["h"], F.lit(False))
        at = F.transform(F.sequence(F.lit(0), F.size(s) - 1), lambda i: F.when(same(i, i - 1) | same(i, i + 1), s[i]["at"]))
        return F.sort_array(F.filter(at, lambda p: p.isNotNull()))

    def covered(p: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last"))
        step = lambda acc, x: F.struct(
            (acc["n"] + F.least(F.lit(3), x - acc["last"])).alias("n"), x.alias("last")
        )
        return F.aggregate(p, start, step, lambda acc: acc["n"])

    found = _let(_let(_let(words, windows), repeated), covered)
    return F.coalesce(found, F.lit(0)).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of counts over one text; a null text counts as empty."""

    def count(whole: Column) -> Column:
        length = lambda c: F.char_length(c).cast("long")
        solid = F.regexp_replace(whole, SPACE, "")
        lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        words = F.filter(F.split(whole, SPACE), lambda x: x != "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            length(solid).alias("word_chars"),
            (length(whole) - length(F.translate(whole, SYMBOLS, ""))).alias("n_symbols"),
            _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
            F.size(lines).alias("n_lines"),
            F.size(F.filter(lines, lambda x: x.rlike(r"[.!?:;\"')\]…][\x20\x09-\x0D]*$"))).alias("n_ended_lines"),
            length(F.regexp_replace(whole, r"[^\p{Lu}]+", "")).alias("n_capitals"),
        )

    return _let(F.coalesce(text.cast("string"), F.lit("")), count)


def rule_accuracies(
    votes: DataFrame, names: list[str], rounds: int = 25, most_false: float = 0.005
) -> tuple[float, list[float], list[float]]:
    """Estimate, from votes alone, how common good documents are and how far each rule is right.

    ``votes`` has a column of 1, -1 or 0 (abstains) per name. Equal vote
    patterns are counted first, so the estimation folds over at most
    ``3 ** len(names)`` patterns. Returns the share of good documents and, per
    rule, the probability of a vote for a good and for a bad document, when it
    votes. At most ``most_false`` of a rule's votes on good documents may be
    against them, which settles what "good" means. Without documents, the
    starting values come back.
    """
    each = f"sequence(0, {len(names) - 1})"
    log_odds = f"""ln(m.share / (1 - m.share)) + aggregate({each}, 0D, (s, j) -> s + CASE p.votes[j]
        WHEN 1 THEN ln(m.good[j] / m.bad[j]) WHEN -1 THEN ln((1 - m.good[j]) / (1 - m.bad[j])) ELSE 0D END)"""
    # patterns with n split into the documents that are good and bad under the model m
    expected = f"""transform(patterns, p -> named_struct('votes', p.votes, 'n', p.n,
        'good', p.n / (1 + exp(-({log_odds})))))"""

    def rate(part: str, yes: int, no: int) -> str:
        """Share of votes for a document, with a few imagined votes that keep it off 0 and 1."""
        total = "aggregate(filter(e, p -> p.votes[j] {test}), {start}D, (s, p) -> s + {part})"
        return f"({total.format(test='= 1', start=yes, part=part)}) / ({total.format(test='<> 0', start=yes + no, part=part)})"

    better = f"""transform(array({expected}), e -> named_struct(
        'share', aggregate(e, 1D, (s, p) -> s + p.good) / aggregate(e, 2D, (s, p) -> s + p.n),
        'good', transform({each}, j -> greatest({1 - most_false}D, {rate("p.good", 9, 1)})),
        'bad', transform({each}, j -> least(0.95D, {rate("p.n - p.good", 1, 1)}))))[0]"""
    start = f"named_struct('share', 0.8D, 'good', array_repeat({1 - most_false}D, {len(names)}), 'bad', array_repeat(0.5D, {len(names)}))"
    patterns = votes.groupBy(F.array(*names).alias("votes")).agg(F.count("*").cast("double").alias("n"))
    model = patterns.agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
    return tuple(model.select(F.expr(f"aggregate(sequence(1, {rounds}), {start}, (m, i) -> {better})").alias("m")).first()["m"])


def posterior(names: list[str], share: float, good: list[float], bad: list[float]) -> Column:
    """Probability that a document is good, given its votes."""
    odds = F.lit(log(share / (1 - share)))
    for name, g, b in zip(names, good, bad):
        odds += F.when(F.col(name) == 1, log(g / b)).when(F.col(name) == -1, log((1 - g) / (1 - b))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_documents(docs: DataFrame, rules: dict[str, tuple[str, float, float]] = RULES) -> DataFrame:
    """Judge each document by the weighed votes of all rules.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    50 words, or over half of them in repeated windows), ``kept`` and
    ``quality``, the probability that the document is good.

    A null or blank text has no words and fails the base rules. Repeated rows
    are judged alike. An empty table gives an empty table.
    """
    measured = docs.select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*")

    def vote(measure: str, good: float, bad: float) -> Column:
        value = F.expr(measure)
        return F.when(value <= good, 1).when(value >= bad, -1).otherwise(0)

    voted = cut_lineage(measured.withColumns({name: vote(*rule) for name, rule in rules.items()}))
    good = posterior(list(rules), *rule_accuracies(voted, list(rules)))
    base_failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return voted.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (good >= 0.5)).alias("kept"),
        good.alias("quality"),
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Keep or reject every document by weighed quality rules."""
    return judge_documents(spark.read.parquet(f"{root}/documents.parquet"))
