"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from pyspark.sql import functions as F

from roadmart.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def value(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def tree(leaves):
    """Root, and the siblings of every leaf, level by level."""
    proofs, spans, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for leaf in spans[i]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, spans = [digest(*(nodes[i] for i in run)) for run in runs], [sum((spans[i] for i in run), []) for run in runs]
    return nodes[0], proofs


def expected(rows):
    """{(id, leaf): (group root, root, siblings)} of rows (id, source, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(value, row))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = [tree([leaf for _, _, leaf in sorted(groups[name])]) for name in names]
    root, tops = tree([r for r, _ in built])
    return [(i if known else None, leaf, group_root, root, [*own, *above])
            for name, (group_root, proofs), above in zip(names, built, tops)
            for (known, i, leaf), own in zip(sorted(groups[name]), proofs)]


def found(docs):
    rows = merkle.manifest(docs, merkle.row_digest(FIELDS)).collect()
    return [(r.doc_id, r.leaf, r.group_root, r.root, [(s.left, s.right) for s in r.siblings]) for r in rows]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[4]))


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 2, None: 1}, {"a": 16, "b": 17}, {"hot": 4097, "": 3, None: 40, "é": 1}, {f"s{i}": 1 for i in range(20)}])
def test_equals_tree_built_level_by_level(spark, sizes):
    rows = [(n * 7919 + i, source, f"text {i}") for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, source string, text string").repartition(5)
    assert in_order(found(docs)) == in_order(expected(rows))


def test_odd_rows_and_empty_table(spark, odd_documents, no_documents):
    rows = [tuple(r) for r in odd_documents.select(*FIELDS).collect()]
    assert in_order(found(odd_documents)) == in_order(expected(rows))
    assert found(no_documents) == []


def test_proof_shows_a_changed_row(spark):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit("One").alias("text"))
    docs = docs.withColumn("later", F.when(F.col("doc_id") == 5, F.lit("one")).otherwise(F.col("text")))
    checked = merkle.manifest(docs, merkle.row_digest(FIELDS), keep=["doc_id", "later", "source"]).withColumn(
        "now", merkle.row_digest(["doc_id", "source", "later"]))
    assert [r.doc_id for r in checked.where(merkle.folded("now", "siblings") != F.col("root")).collect()] == [5]


def test_proof_digest_covers_all_siblings(spark):
    rows = spark.createDataFrame([([("ab", "c"), ("", "d")],), ([],)], "siblings array<struct<left: string, right: string>>")
    assert [r[0] for r in rows.select(merkle.proof_digest("siblings")).collect()] == [digest("abcd"), digest("")]
