"""SimHash fingerprints and groups against a plain all-pairs version."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from parcel_energy.operators.components import connected_components
from parcel_energy.llm.simhash import fingerprint, keep_one_of_near, near_groups, near_pairs


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_groups(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints():
    for text in ["", " \n", "One", "one TWO", "a b c", "é É a\x0bb  c d e", "x y " * 5000]:
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_pairs_within_three_bits(spark):
    rng = random.Random(3)
    values = {0}
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(4):
            values.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()
    expected = {frozenset((a, b)) for a in signed for b in signed if 0 < ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {frozenset((r["a"], r["b"])) for r in found} == expected


def test_keys_and_groups_are_not_broadcast(spark, documents):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    for found in (near_pairs(prints), near_groups(spark, documents(["one text", "another"]))):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_long_chain_is_one_component(spark):
    order = list(range(40))
    random.Random(5).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "a bigint, b bigint")
    found = {r["node"]: r["root"] for r in connected_components(spark, links).collect()}
    assert found == {**dict.fromkeys(range(40), 0), 100: 100, 101: 100}


def test_groups_and_kept_rows(spark, documents):
    rng = random.Random(4)
    base = [rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(600)]
    texts = [" ".join(base)]
    for _ in range(12):
        base = base.copy()
        base[rng.randrange(600)] = "changed"
        texts.append(" ".join(base))
    texts += [None, "", "quite another text of its own", "quite another text of its own"]
    ids = list(range(10, 10 + len(texts)))
    prints = {i: plain_fingerprint(t or "") % (1 << 64) for i, t in zip(ids, texts)}
    expected = plain_groups(ids, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    docs = documents(texts, ids)
    found = {r["doc_id"]: r["keep"]["doc_id"] for r in near_groups(spark, docs).collect()}
    assert found == expected
    kept = keep_one_of_near(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_null_ids_and_empty_table(spark, documents):
    docs = documents(["same", "same", "same"], [None, 7, 9])
    assert {r["keep"]["doc_id"] for r in near_groups(spark, docs).collect()} == {7}
    assert keep_one_of_near(spark, docs).count() == 1
    assert keep_one_of_near(spark, docs.limit(0)).count() == 0
