"""The toxicity classifier on made-up texts with a few telling words."""

import random

import pytest

from parcel_energy.llm.toxicity import fit, held_out, remove_toxic, with_toxicity
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def corpus(spark, documents):
    rng = random.Random(10)
    neutral = [f"w{i}" for i in range(3000)]
    texts, toxic = [], []
    for i in range(1200):
        words = rng.choices(neutral, k=rng.randint(5, 120))
        toxic.append(int(i % 6 == 0))
        if toxic[-1]:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["grumbly", "snarlish", "blorty"]))
        texts.append(" ".join(words))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id bigint, toxic int")
    return documents(texts), labels


def test_held_out_accuracy(spark, corpus):
    docs, labels = corpus
    scored = with_toxicity(spark, docs, labels).join(labels, "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert len(scored) > 200
    right = [(r["toxicity"] >= 0.3) == bool(r["toxic"]) for r in scored]
    assert sum(right) > 0.95 * len(right)


def test_labels_beyond_the_learnt_rows_count_for_thresholds(corpus):
    docs, labels = corpus
    assert fit(docs, labels, rows=200)[1].keys() == {"en"}


def test_odd_rows(spark, documents, corpus):
    odd = documents([None, "", "!?", "blorty " * 40_000, "w1 " * 200_000], [1, 1, None, 2, 3])
    _, labels = corpus
    docs = corpus[0].unionAll(odd)
    kept = remove_toxic(spark, docs, labels.unionAll(spark.createDataFrame([(None, 1), (5, None)], labels.schema)))
    assert kept.columns == docs.columns
    assert kept.where("text is null or text in ('', '!?') or length(text) > 500000").count() == 4
    assert kept.where("length(text) between 200000 and 400000").count() == 0


def test_no_labels_and_no_rows(spark, documents, corpus):
    docs, labels = documents(["a", None]), corpus[1]
    assert remove_toxic(spark, docs, labels.limit(0)).count() == 2
    assert with_toxicity(spark, docs.limit(0), labels).count() == 0
