import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lagoon.llm.mixing import mix_sources, mixed_rows
from lagoon.llm.quality_model import FactorisationMachine, score_documents
from lagoon.llm.quality_rules import judge_documents


def test_pair_weights_by_sums_equal_all_pairs():
    random = np.random.default_rng(1)
    model = FactorisationMachine(0.5, random.normal(size=9), random.normal(size=(9, 3)))
    slots, values = np.array([1, 4, 7]), np.array([0.5, 2.0, 1.0])
    pairs = sum(
        model.vectors[slots[i]] @ model.vectors[slots[j]] * values[i] * values[j] for i in range(3) for j in range(i)
    )
    odds, _ = model.sums(slots, values, np.array([0]))
    assert np.isclose(odds[0], 0.5 + model.weights[slots] @ values + pairs)


def test_quality_model_learns_and_scores_odd_rows(spark, docs):
    texts = [(i, ("plain good words here " if i % 2 else "### $$$ !!! ") * 20) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scored = score_documents(spark.createDataFrame(texts, "doc_id long, text string"), labels)
    assert all(r.predicted == r.doc_id % 2 for r in scored.where("held_out").collect())
    rows = score_documents(docs, labels.limit(0)).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert score_documents(docs.limit(0), labels).count() == 0


def test_rules_count_and_judge(spark, docs):
    # made-up texts: two thirds clean, one third full of symbols
    letters = random.Random(1)
    word = lambda: "".join(letters.choices("abcdefghij", k=5))
    clean = [(i, "\n".join(" ".join(word() for _ in range(8)) + "." for _ in range(20))) for i in range(40)]
    noisy = [(i, " ".join(f"word{i * j}###" for j in range(80))) for i in range(40, 60)]
    judged = judge_documents(spark.createDataFrame(clean + noisy, "doc_id long, text string")).collect()
    assert {r.doc_id for r in judged if r.kept} == set(range(40))
    row = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert (row[5].n_words, row[5].kept, row[5].base_failed) == (0, False, True)
    assert (row[9].n_words, row[9].n_repeat_words, row[9].kept) == (30_000, 30_000, False)
    assert judge_documents(docs.limit(0)).count() == 0
    text = spark.createDataFrame([(1, "a b c x a b c\na b c\n \nx#\nx#")], "doc_id long, text string")
    one = judge_documents(text).first()
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (12, 14, 2, 1, 9)


def test_mix_comes_near_its_targets(spark, docs):
    rows = [(i, " ".join(["w"] * (i % 50)), "abcd"[min(3, i % 7)]) for i in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    total = mixed.agg(F.sum("size")).first()[0]
    targets, taken, source = {}, Counter(), {id: source for id, _, source in rows}
    for row in mixed.collect():
        targets[source[row.doc_id]] = row.target
        taken[source[row.doc_id]] += row.taken
    assert all(abs(taken[name] - target) < 0.02 * total for name, target in targets.items())
    assert mixed.where("taken > 3 * size").count() == 0
    odd = mix_sources(docs).collect()
    assert len(odd) == docs.count() and all(r.taken == 0 for r in odd if not r.size)
    assert mixed_rows(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0
