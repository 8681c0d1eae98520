import random
from collections import Counter

import numpy as np

import corpus_pipeline
from lagoon.llm import fingerprints, sketches
from lagoon.llm.components import components
from lagoon.llm.line_dedup import drop_repeated_lines, line_keys
from lagoon.llm.near_duplicates import linkable, near_duplicate_groups


def test_near_duplicates_match_all_pairs(spark, docs):
    rows = near_duplicate_groups(docs, words=3, similarity=0.85).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r.component_id for r in rows}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, None: None}
    assert {r.doc_id: r.n_shingles for r in rows}[7] == 1
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_crowded_band_values_are_joined_by_their_hub(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [(i, " ".join(w if j != i else "new" for j, w in enumerate(words))) for i in range(60)]
    groups = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=3, similarity=0.85)
    assert {r.component_id for r in groups.collect()} == {0}


def test_large_groups_near_the_threshold_match_all_pairs(spark):
    # made-up texts: edited copies of one text, each pair about as alike as the threshold asks
    random_words, texts = random.Random(5), []
    for i in range(700):
        edited = [f"w{j}" for j in range(300)]
        for j in random_words.sample(range(300), 5):
            edited[j] = f"new{i}-{j}"
        texts.append((i, " ".join(edited)))
    sets = [set(sketches.shingle_hashes(text, 3).tolist()) for _, text in texts]
    expected = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j in range(i):
            common = len(x & sets[j])
            if expected[i] != expected[j] and common >= 0.85 * (len(x) + len(sets[j]) - common):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    assert max(Counter(expected).values()) > 100
    groups = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=3, similarity=0.85)
    assert {r.doc_id: r.component_id for r in groups.collect()} == dict(enumerate(expected))


def test_texts_that_only_share_a_passage_are_not_compared(spark):
    # made-up texts: a passage that fills 60 % of 400 different texts, and two texts that are alike
    passage = " ".join(f"p{i}" for i in range(120))
    texts = [(i, passage + " " + " ".join(f"own{i}-{j}" for j in range(80))) for i in range(400)]
    texts.append((1000, texts[7][1] + " end"))
    rows = [(i, sketches.shingle_hashes(text, 3).tobytes()) for i, text in texts]
    sets = spark.createDataFrame(rows, "id long, hashes binary")
    assert {r.id for r in linkable(sets, 0.85).collect()} == {7, 1000}
    assert linkable(sets.limit(0), 0.85).count() == 0


def test_register_estimate_is_close_to_the_similarity():
    factors = sketches.multipliers(400)
    a, b = np.arange(1000, dtype=np.uint64), np.arange(200, 1200, dtype=np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    x, y = (sketches.registers((s + np.uint64(1)) * mix ^ (s * mix >> np.uint64(7)), factors)[None] for s in (a, b))
    assert abs(sketches.joint_similarity(x, y, np.array([1000.0]), np.array([1000.0]))[0] - 800 / 1200) < 0.1
    both = np.union1d(a, b)
    merged = sketches.registers((both + np.uint64(1)) * mix ^ (both * mix >> np.uint64(7)), factors)
    assert (merged == np.maximum(x, y)[0]).all()


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (2, 1)]
    found = {r.a: r.b for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)}


def test_shared_lines_match_plain_counting(spark, docs):
    texts = [(i, f"Menu\nown {i}\n menu \nrare" + "\ntwo" * (i < 2)) for i in range(6)]
    rows = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), min_documents=6).collect()
    counts = Counter(k for _, text in texts for k in set(line_keys(text)))
    for row, (_, text) in zip(sorted(rows), texts):
        kept = [line for line, key in zip(text.split("\n"), line_keys(text)) if counts[key] < 6]
        assert row.text == "\n".join(kept) and row.lines.n_dropped == len(text.split("\n")) - len(kept)
    first = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"), min_documents=6, keep_first=True)
    assert [r.text.count("Menu") for r in first.orderBy("doc_id").collect()] == [1, 0, 0, 0, 0, 0]
    cleaned = drop_repeated_lines(docs)
    assert cleaned.count() == docs.count() and set(cleaned.columns) == set(docs.columns)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_shared_passages_stay_once_and_copies_leave_no_fragments(spark):
    # made-up texts: 12 copies of one text, each with another line edited, and a different text with one of its lines
    lines = [" ".join(f"w{i}-{j}" for j in range(60)) for i in range(12)]
    texts = [(i, "\n".join(x + " edited" * (i == j) for j, x in enumerate(lines))) for i in range(12)]
    own = " ".join(f"own{j}" for j in range(90))
    rows = spark.createDataFrame([*texts, (20, f"{own}\n{lines[5]}\nshort line"), (21, "short line")], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.keep_one_of_near_copies):
        rows = stage(spark, rows, "")
    assert {r.doc_id: r.text for r in rows.collect()} == {0: texts[0][1], 20: f"{own}\nshort line", 21: "short line"}


def test_fingerprints_follow_edits(spark, docs):
    text = "".join(random.Random(1).choices("abcdefghijklmnop ", k=3000))
    edited = text[:500] + "XY" + text[500:2000] + text[2003:]
    marks = fingerprints.fingerprints([text, edited, text[::-1], "", None])
    assert fingerprints.likeness(marks[0], marks[1]) > 0.9 and fingerprints.likeness(marks[0], marks[2]) < 0.3
    near = []
    for seed in range(20):
        text = "".join(random.Random(seed).choices("abcdefghijklmnop ", k=12_000))
        near.append(fingerprints.likeness(*fingerprints.fingerprints([text, text[:100] + "twenty letters added" + text[100:]])))
    assert np.mean(near) > 0.5  # unrelated texts have 0.1
    assert marks[3] == marks[4] == "" and fingerprints.likeness("", "") == 1
    rows = {r.doc_id: r.component_id for r in fingerprints.edited_copies(docs.where("doc_id not in (6, 9)"), most_edits=6).collect()}
    assert rows == {1: 1, 2: 2, 3: 1, 4: 4, 5: 5, 7: 7, 8: 8}
