"""Benchmark windows in documents against a plain search, on made-up passages."""

import random
import re

from parcel_energy.llm.decontamination import find_contamination, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(texts, items):
    words = lambda t: WORD.findall((t or "").encode().lower().decode())
    found = []
    for text in texts:
        doc, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(doc) - size + 1):
                if tuple(doc[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(name))
        found.append((len(doc), len(hit), sorted(names)))
    return found


def test_equals_a_plain_search(spark, documents):
    rng = random.Random(6)
    some = lambda n: " ".join(rng.choice(["a", "b", "cé", "D2", "ee", "f"]) for _ in range(n))
    items = [(i, some(rng.choice([1 + i % 3, 9, 10, 11, 40]))) for i in range(3, 30)]
    items += [(50, None), (51, " - "), (3, "x y z"), (52, items[0][1])]
    long = [t for _, t in items if t and len(t.split()) > 10]
    texts = [some(rng.randint(0, 60)) for _ in range(60)] + [None, "", "!", some(20_000)]
    texts += [f"q1 {some(8)}-{rng.choice(long).upper()}; z9 {' '.join(rng.choice(long).split()[:10])}" for _ in range(30)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for rows in (benchmark, benchmark.where("length(text) > 30")):
        left = [(r["item_id"], r["text"]) for r in rows.collect()]
        found = find_contamination(spark, documents(texts), rows).orderBy("doc_id").collect()
        assert [(r["n_words"], r["n_hit"], r["items"]) for r in found] == plain(texts, left)


def test_removal_judges_each_row(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    docs = documents([f"so {passage}", "clean", None, passage], [5, 5, None, None])
    kept = remove_contaminated(spark, docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [(0, ""), (5, "clean")]
    assert remove_contaminated(spark, docs, benchmark.limit(0)).count() == 4
    assert remove_contaminated(spark, docs.limit(0), benchmark).count() == 0
