import gzip
import hashlib
import itertools
import random

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lagoon.llm import sentencepieces, token_shards, warc
from lagoon.llm.token_counts import count_tokens


def test_token_counts_equal_the_tokenizers(docs, tokenizers):
    with open(f"{tokenizers}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    plain = Tokenizer.from_str(definition)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = count_tokens(docs, definition).collect()
    assert len(rows) == docs.count()
    assert all(r.n_tokens == len(plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids) for r in rows)


def test_piece_ids_equal_the_models_and_decode(docs, tokenizers):
    model = sentencepieces.model_file(tokenizers)
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = sentencepieces.encode_documents(docs, model).collect()
    assert len(rows) == docs.count() and all(r.lossless for r in rows)
    assert all(r.ids == plain.encode(texts[r.doc_id] or "") for r in rows)
    assert sentencepieces.encode_documents(docs.limit(0), model).count() == 0


def test_best_path_equals_trying_all_paths(spark):
    scores = {"a": -3.0, "b": -2.5, "c": -4.0, "ab": -4.0, "bc": -5.0, "abc": -9.0, "ca": -4.5}
    pieces = spark.createDataFrame([(p, i, s) for i, (p, s) in enumerate(scores.items())], "piece string, id int, score double")
    words = ["".join(w) for n in range(1, 5) for w in itertools.product("abc", repeat=n)]
    rows = sentencepieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces, merges=False).collect()

    def best(word):
        return max((scores[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in scores), default=0.0 if not word else -1e9)

    names = list(scores)
    assert len(rows) == len(words)
    for row in rows:
        assert "".join(names[i] for i in row.ids) == row.word and np.isclose(sum(scores[names[i]] for i in row.ids), best(row.word))


def test_permutation_is_one_to_one():
    for total in (1, 2, 3, 17, 1000):
        assert sorted(token_shards.permute(np.arange(total), total, 5)) == list(range(total))


def test_shards_give_back_every_text(spark, docs, tokenizers, scratch_dir):
    with open(f"{tokenizers}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        encoder = token_shards.Encoder(file.read())
    docs.coalesce(1).write.parquet(scratch_dir + "/docs")
    stored = spark.read.parquet(scratch_dir + "/docs").where("doc_id is not null").dropDuplicates(["doc_id"])
    stored.write.parquet(scratch_dir + "/once")
    stored = spark.read.parquet(scratch_dir + "/once")
    token_shards.write_shards(stored, scratch_dir + "/shards", encoder.ranks, length=16, shard_tickets=1000)
    rows = token_shards.read_shards(spark, scratch_dir + "/shards", length=16).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    found = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.part)):
        found[row.doc_id] = found.get(row.doc_id, b"") + row.tokens
    for row in stored.collect():
        assert found.get(row.doc_id, b"") == encoder([row.text])[0]
    assert isinstance(encoder.encoding, tiktoken.Encoding)


def test_loser_tree_merges_like_sorting():
    numbers = random.Random(4)
    for k in range(6):
        runs = [sorted(numbers.choices(range(20), k=numbers.randrange(9))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(itertools.chain(*runs))


def test_archives_give_back_every_page_in_order(spark, scratch_dir):
    # made-up pages: copies, an archive mark inside a payload, blanks and a broken address
    long = "é" * 60 + "\r\n\r\nWARC/1.1\r\n"
    pages = [(5, "http://b.example/x", long), (2, "https://www.a.example/?q", long), (3, None, None), (4, "http://[", ""), (6, "http://b.example/x", "s"), (7, "http://b.example/x", "s")]
    table = spark.createDataFrame(pages, "page_id long, url string, payload string").withColumn("captured_at", F.timestamp_seconds(F.lit(0)))
    warc.write_archives(table, scratch_dir + "/w")
    rows = warc.capture_index(spark, scratch_dir + "/w", scratch_dir + "/r", in_memory=1).collect()
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes) for r in rows}
    size = len(long.encode())
    assert found == {2: ("response", None, size), 5: ("revisit", 2, size), 3: ("response", None, 0), 4: ("response", None, 0), 6: ("response", None, 1), 7: ("response", None, 1)}
    keys = [(r.url_key.encode(), r.captured_at, r.page_id) for r in rows]
    assert keys == sorted(keys)


def test_one_capture_is_fetched_by_its_place_and_times_are_utc(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "http://a.example/", f"payload {i} " * 50) for i in range(300)], "page_id long, url string, payload string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        warc.write_archives(pages.withColumn("captured_at", F.timestamp_seconds(F.col("page_id") + 1_700_000_000)), scratch_dir + "/w")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    rows = {r.page_id: r for r in warc.capture_index(spark, scratch_dir + "/w", scratch_dir + "/r").collect()}
    assert len(rows) == 300
    for id, time in ((0, "2023-11-14T22:13:20Z"), (299, "2023-11-14T22:18:19Z")):
        row = rows[id]
        with open(f"{scratch_dir}/w/{row.archive}", "rb") as file:
            file.seek(row.archive_offset)
            record = gzip.decompress(file.read(row.archive_length)).decode()
        assert row.captured_at == time and f"WARC-Date: {time}\r\n" in record
        assert record.endswith(f"payload {id} " * 50 + "\r\n\r\n")
        assert row.payload_digest == hashlib.sha256((f"payload {id} " * 50).encode()).hexdigest()
