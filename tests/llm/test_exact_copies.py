"""Exact deduplication against a plain grouping of the same rows."""

from collections import defaultdict

from parcel_energy.llm.exact_copies import copy_groups, keep_one_copy

TEXTS = ["Same text", "same TEXT", "other", None, "", "É", "é", "same text", "a" * 100_000, "A" * 100_000, " other"]


def lower(text):
    return (text or "").encode().lower()


def test_groups_equal_a_plain_grouping(spark, documents):
    expected = defaultdict(list)
    for i, text in enumerate(TEXTS):
        expected[lower(text)].append(i)
    found = {r["doc_id"]: r for r in copy_groups(spark, documents(TEXTS)).collect()}
    assert len(found) == len(TEXTS)
    for members in expected.values():
        for i in members:
            assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (
                max(members), len(members), i == max(members))


def test_one_row_stays_of_repeated_and_null_ids(spark, documents):
    docs = documents(["x", "x", "x", "y", "y"], [1, 1, None, None, None])
    assert [r["kept"] for r in copy_groups(spark, docs).collect()].count(True) == 2
    kept = keep_one_copy(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [("x", 1), ("y", None)]


def test_kept_documents_match_the_groups(spark, documents):
    docs = documents(TEXTS)
    groups = copy_groups(spark, docs).where("kept").select("doc_id").collect()
    assert sorted(r[0] for r in groups) == sorted(r["doc_id"] for r in keep_one_copy(spark, docs).collect())


def test_empty_table(spark, documents):
    docs = documents(["x"]).limit(0)
    assert copy_groups(spark, docs).count() == 0
    assert keep_one_copy(spark, docs).count() == 0
