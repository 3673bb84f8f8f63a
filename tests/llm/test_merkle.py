import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from channelhouse.llm import merkle, queries

FIELDS = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root of a level of digests, and each one's siblings on the way to it."""
    proofs, inside = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for i, members in enumerate(inside):
            run = range(i // 16 * 16, min(i // 16 * 16 + 16, len(nodes)))
            for member in members:
                proofs[member] += "".join(nodes[k] for k in run if k != i)
        inside = [sum(inside[k:k + 16], []) for k in runs]
        nodes = [_digest("".join(nodes[k:k + 16])) for k in runs]
    return nodes[0], proofs


def _expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: r[0])
        trees[source] = own, *_tree([_leaf(r) for r in own])
    root, upper = _tree([trees[s][1] for s in sources])
    found = {}
    for source, above in zip(sources, upper):
        own, subroot, proofs = trees[source]
        for row, proof in zip(own, proofs):
            text = row[4] and "".join(c.lower() if c.isascii() else c for c in row[4])
            same = zlib.crc32(str(row[0]).encode()) % 5 or text == row[4]
            found[row[0]] = _leaf(row), subroot, root, _digest(proof + above), bool(same)
    return found


@pytest.mark.parametrize("sizes", [[1], [16, 1], [600, 17, 257, *[2] * 18]])
def test_proofs_equal_a_tree_built_by_hand(spark, tmp_path, sizes):
    texts = [None, "", "lower", "Upper É", "ünï 漢字 😀", "long Text " * 3_000]
    sources = [None, "b", "B", "é", "", *(f"s{i}" for i in range(20))]
    ids = iter(range(sum(sizes)))
    rows = [((i * 7919) % 100_003, source, None if i % 3 else "en", i or None, texts[i % 6])
            for source, size in zip(sources, sizes) for i in (next(ids) for _ in range(size))]
    spark.createDataFrame(rows, FIELDS).withColumn("place", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == _expected(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in got)


def test_manifest_of_odd_rows(frame, odd_rows):
    docs = frame(odd_rows).withColumns({"source": F.col("label"), "lang": F.lit(None), "n_chars": F.lit(1)})
    leaves = docs.select("*", merkle.document_leaf().alias("leaf"), F.lit("x").alias("root"))
    got = merkle.manifest(leaves).withColumn("found", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(odd_rows) and all(r.found == r.root for r in got)
    assert got[0].kept == "x"
    assert merkle.manifest(leaves.limit(0)).count() == 0
