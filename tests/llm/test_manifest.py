"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from parcel_energy.llm.manifest import document_leaf, folded, manifest, path_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(digests):
    """The root, and the siblings of each leaf, level by level."""
    level, paths, holders = digests, [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(level) > 1:
        parents, held = [], []
        for first in range(0, len(level), 16):
            run = level[first:first + 16]
            for i, leaves in enumerate(holders[first:first + 16]):
                for leaf in leaves:
                    paths[leaf] += run[:i] + run[i + 1:]
            parents.append(sha(*run))
            held.append([leaf for leaves in holders[first:first + 16] for leaf in leaves])
        level, holders = parents, held
    return level[0], paths


def expected(rows):
    def leaf(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([digest for _, digest in sorted(groups[s])]) for s in names}
    root, above = tree([subtrees[s][0] for s in names])
    return {doc_id: (digest, subtrees[s][0], root, sha(*subtrees[s][1][i], *above[names.index(s)]))
            for s in names for i, (doc_id, digest) in enumerate(sorted(groups[s]))}


@pytest.mark.parametrize("sizes", [[1], [2], [16, 1], [17, 256], [257, 3], [4500, 16, 1], [1] * 20])
def test_equals_a_tree_in_plain_python(spark, sizes):
    sources = [None, "", "é", "src1", "src10", "z"][:len(sizes)] + [f"s{i}" for i in range(len(sizes) - 6)]
    rows, doc_id = [], 0
    for source, size in zip(sources, sizes):
        for _ in range(size):
            doc_id += 7
            text = None if doc_id % 11 == 0 else "" if doc_id % 13 == 0 else "Größe " * (doc_id % 5) + str(doc_id)
            rows.append((doc_id, source, "en" if doc_id % 3 else None, doc_id % 9, text))
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string").repartition(5)
    docs = docs.withColumns({"path": F.lit(1), "rank": F.lit("x")})  # names that the tree uses itself
    proved = manifest(spark, docs, document_leaf(), docs["source"], docs["doc_id"], docs["doc_id"])
    got = {r[0]: tuple(r[1:5]) for r in proved.select("row.doc_id", "leaf", "subroot", "root", path_digest(F.col("path"))).collect()}
    assert got == expected(rows)
    assert proved.where(folded(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    if len(rows) > 1:
        assert proved.where(folded(F.sha2("leaf", 256), F.col("path")) == F.col("root")).count() == 0


def test_repeated_rows_and_an_empty_table(spark, documents):
    docs = documents(["a", "a", None, "x" * 300_000], [1, 1, None, 2]).withColumn("source", F.lit(None).cast("string")).withColumn("n_chars", F.lit(1))
    build = lambda df: manifest(spark, df, document_leaf(), F.col("source"), F.col("doc_id"), F.col("doc_id"))
    found = build(docs).select("row.doc_id", "leaf", folded(F.col("leaf"), F.col("path")) == F.col("root")).collect()
    assert len(found) == 4 and len({r[1] for r in found}) == 3 and all(r[2] for r in found)
    assert build(docs.limit(0)).count() == 0
