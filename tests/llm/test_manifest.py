"""The manifest against a plain tree built in Python, on small tables that include odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, hash string, at int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def root_and_siblings(nodes):
    """The root of a list of hashes, and each node's (left, right) siblings from the bottom up."""
    ways, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for k, below in enumerate(members):
            pair = nodes[k - k % 2:k - k % 2 + 2]
            for i in below:
                ways[i].append(("".join(pair[:k % 2]), "".join(pair[k % 2 + 1:])))
        nodes = [sha("".join(nodes[k:k + 2])) for k in range(0, len(nodes), 2)]
        members = [sum(members[k:k + 2], []) for k in range(0, len(members), 2)]
    return nodes[0], ways


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[2] == x) for x in langs}
    grown = {x: root_and_siblings([h for *_, h in tree]) for x, tree in trees.items()}
    root, tops = root_and_siblings([grown[x][0] for x in langs])
    return root, sorted((h, grown[x][0], sha("".join(a + b for a, b in way + top)))
                        for x, top in zip(langs, tops) for (*_, h), way in zip(trees[x], grown[x][1]))


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 300])
def test_manifest_equals_a_plain_tree(spark, n):
    odd = [(None, None, None, None, None), (7, "", "", 0, ""), (7, "", "", 0, ""), (7, "s", "", 1, "é 漢字"),
           (8, "s", "é", -1, "x" * 100_000)]
    rows = [(i * 7919 % 1009, "s", "en", i, f"text {i}") for i in range(n)] + (odd if n > 2 else [])
    df = spark.createDataFrame([(*r, "x", "y", 0) for r in rows], SCHEMA)
    root, want = expected(rows)
    got = manifest.verify(df).collect()
    assert sorted((r.leaf, r.subroot, r.proof_sha256) for r in got) == want
    assert all(r.verified and r.root == r.folded_root == root for r in got)


def test_altered_rows_fail(spark):
    df = spark.range(40).selectExpr("id doc_id", "'s' source", "if(id < 9, 'a', 'b') lang", "id n_chars", "'t' text")
    altered = F.struct("doc_id", "source", "lang", F.lit(-1).alias("n_chars"), "text")
    got = manifest.verify(df.withColumn("seen", F.when(F.col("doc_id") % 5 == 0, altered)), "seen")
    assert {r.doc_id for r in got.where("not verified").collect()} == set(range(0, 40, 5))


def test_empty_table(spark):
    assert manifest.verify(spark.createDataFrame([], SCHEMA)).count() == 0
