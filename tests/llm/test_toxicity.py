import os
import random

from pyspark.sql import functions as F

from lagoon.llm.plain_letters import Restorer, corpus_runs, count_runs, plain, tokens
from lagoon.llm.toxicity import score_toxicity, toxicity_of_documents

CORPUS = "you are a friendly reader of a stupid story and the idiot in it is a loser " * 50


def test_disguised_words_are_restored():
    restorer = Restorer(count_runs([CORPUS]))
    # made-up disguises: lookalikes, marks inside a word, repeats and spaced letters
    found = {w: restorer.restore(w) for w in ("1d10t", "$tup1d", "i.d.i.o.t", "l o s e r", "looooser", "st-upid", "reader!!", "friendly story")}
    assert found == {
        "1d10t": "idiot", "$tup1d": "stupid", "i.d.i.o.t": "idiot", "l o s e r": "loser", "looooser": "loser",
        "st-upid": "stupid", "reader!!": "reader", "friendly story": "friendly story",
    }
    assert (plain("(reader),"), plain("2024"), plain("n0"), plain("sooo"), plain("")) == ("reader", "", None, None, "")
    assert tokens("A b\tc  D e f\n") == {"a", "b", "c", "d", "e", "f", "a b\tc", "d e f"} and tokens(None) == set()


def test_runs_of_a_table_equal_those_of_its_texts(spark, docs):
    texts = [r.text for r in docs.select("text").collect()]
    total = corpus_runs(docs)
    # each group of texts is padded by a space, so only runs of letters are sure to agree
    plain_runs = Restorer(sum(count_runs([text]) for text in texts))
    merged = Restorer(total)
    assert all(merged._count(run) == plain_runs._count(run) > 0 for run in ("w", "wor", "日本語", "ong"))


def test_toxic_texts_are_found_in_disguise(spark, docs):
    # made-up texts: ordinary words, every fifth with insults, and the held-out ones only in disguise
    words = random.Random(3)
    own = ["story", "reader", "friendly", "garden", "window", "letter", "summer", "market"]
    insults, disguised = ["idiot", "stupid", "loser"], ["1d10t", "s.t.u.p.i.d", "l o s e r"]
    ids = spark.range(600).withColumn("out", F.crc32(F.col("id").cast("string")) % 4 == 2).collect()
    texts = [(r.id, " ".join(words.choices(own, k=30) + words.sample(disguised if r.out else insults, 2) * (r.id % 5 == 0))) for r in ids]
    labels = spark.createDataFrame([(r.id, int(r.id % 5 == 0)) for r in ids], "doc_id long, toxic int")
    scored = score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), labels).collect()
    held = [r for r in scored if r.held_out]
    assert len(held) > 100 and all(r.predicted == (r.doc_id % 5 == 0) for r in held)
    odd = score_toxicity(docs, labels.limit(0)).collect()
    assert len(odd) == docs.count() and len({r.score for r in odd}) == 1
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_held_out_documents_are_told_apart(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_of_documents(spark, root).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted and r.toxic for r in rows)
    assert right > 0.92 * sum(r.toxic for r in rows) and right > 0.92 * sum(r.predicted for r in rows)
