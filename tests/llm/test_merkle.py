import hashlib
import zlib

from pyspark.sql import functions as F

from lagoon.llm.merkle import FIELDS, leaf, manifested_documents, merkle_manifest, node_paths


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and for each node its siblings on the way up, by plain hashing."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for k, i in enumerate(at):
            run = runs[i // 16]
            proofs[k] += "".join(run[: i % 16] + run[i % 16 + 1 :])
        nodes, at = [digest(*run) for run in runs], [i // 16 for i in at]
    return nodes[0], proofs


def plain_leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_manifest(rows):
    """Every column that the documents query returns, recomputed from scratch for each row."""
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r.source == s), key=lambda r: r.doc_id) for s in sources]
    leaves = [[plain_leaf(r, r.text) for r in group] for group in groups]
    subs = [tree(own) for own in leaves]
    root, upper = tree([sub for sub, _ in subs])
    out = {}
    for g, group in enumerate(groups):
        for i, row in enumerate(group):
            folded = root
            if zlib.crc32(str(row.doc_id).encode()) % 5 == 0 and row.text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in row.text)
                changed = [*leaves[g][:i], plain_leaf(row, text), *leaves[g][i + 1 :]]
                folded = tree([tree(changed)[0] if k == g else sub for k, (sub, _) in enumerate(subs)])[0]
            proof = digest(subs[g][1][i] + upper[g])
            out[row.doc_id] = (leaves[g][i], subs[g][0], root, proof, folded, folded == root)
    return out


def test_manifest_equals_plain_hashing(spark, scratch_dir):
    # made-up rows: a large source, one of 17 rows, one of a single row, nulls, blanks and texts that lower-casing leaves alone
    sizes = {"big": 300, "Ärger": 17, "one": 1, None: 16, "": 2}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            text = [f"Text É {i}", "plain", "", None][min(3, i * 7 % 9)]
            rows.append((i * 37 % 1009, text, None if i % 3 else "en", source, None if i % 5 == 0 else i))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.withColumn("place", F.lit("x")).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in manifested_documents(spark, scratch_dir).collect()}
    assert found == plain_manifest(table.collect())
    assert {True, False} == {r[-1] for r in found.values()}


def test_paths_across_several_passes(spark):
    n = 16**3 * 3 + 5
    nodes = [digest(str(i)) for i in range(n)]
    table = spark.createDataFrame([(0, i, x, 4) for i, x in enumerate(nodes)], "tree long, place long, node string, levels int")
    top, proofs = tree(nodes)
    rows = node_paths(table).collect()
    assert len(rows) == n and all(r.top == top for r in rows)
    assert all("".join(s.left + s.right for s in r.path) == proofs[r.place] for r in rows)


def test_odd_rows_have_proofs(spark, docs):
    odd = docs.withColumns({"lang": F.lit(None).cast("string"), "n_chars": F.lit(1)})
    rows = merkle_manifest(odd, F.lit("changed")).collect()
    assert len(rows) == odd.count() and len({r.root for r in rows}) == 1 and not any(r.verified for r in rows)
    assert merkle_manifest(odd).where("verified").count() == len(rows)
    assert merkle_manifest(odd.limit(0)).count() == 0
    assert odd.select(leaf({c: F.col(c) for c in FIELDS}).alias("leaf")).distinct().count() == len(rows) - 1
