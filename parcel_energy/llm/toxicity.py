"""A convolutional text classifier for toxicity, trained in NumPy.

A word's embedding is the sum of rows of one table, picked by the hashes of the word and
of its first bytes, so inflected forms share what they have in common.  Filters over
one, two and three neighbouring words follow, then the greatest answer of each filter
over the whole text, then a logistic layer.  Only the text enters a score.  The
decision threshold is calibrated for each language with enough labelled rows; all rows
count for it whose labels are neither held out nor learnt from.

Defined results: null and blank texts get the score of a text without words;
repeated rows are scored each; documents without a label, or with a null one, are not
learnt from; without any label every score is 0.5 and nothing is rejected; an empty
table gives an empty result; further columns are carried along.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from parcel_energy.llm.common import bound_batches, text_blocks, with_results
from parcel_energy.llm.words import GRAM, Words, fingerprints, hash_words, prefix_hashes

#: At most this many labelled rows are learnt from, those with the smallest hash of their id.
TRAINING_ROWS = 5_000
BUCKETS = 1 << 17
PREFIXES = (4, 5)
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
EPOCHS = 6
BATCH = 32
RATE = 0.15
#: Words of fewer training texts keep a neutral embedding.
LEAST_TEXTS = 3
#: The decision threshold where a language has too few labels for one of its own.
THRESHOLD = 0.3
LEAST_LABELS = 20
#: The thresholds to choose from; scores are counted between them.
TRIES = np.linspace(0.1, 0.9, 33)
_POSITIONS = 1 << 16
_GAP = max(WIDTHS) - 1


class Model(NamedTuple):
    """Embeddings, filters ``(width, DIMENSIONS, FILTERS)`` per width, their offsets, and the last layer."""

    table: np.ndarray
    filters: tuple[np.ndarray, ...]
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def word_buckets(words: Words) -> np.ndarray:
    """The table rows of each word, one column per hash; row 0 stays free for gaps."""
    hashes = [words.hashes, *(prefix_hashes(words, n) + np.uint64(n) for n in PREFIXES)]
    return np.stack([(h % np.uint64(BUCKETS - 1)).astype(np.int32) + 1 for h in hashes], axis=1)


def _laid_out(buckets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one row, each followed by a gap that no filter spans; and where each begins."""
    counts = np.diff(offsets)
    starts = offsets[:-1] + _GAP * np.arange(len(counts))
    flat = np.zeros((len(buckets) + _GAP * len(counts), buckets.shape[1]), np.int32)
    flat[np.arange(len(buckets)) + _GAP * np.repeat(np.arange(len(counts)), counts)] = buckets
    return flat, starts


def _answers(model: Model, x: np.ndarray, n: int) -> np.ndarray:
    """What each filter says at the first ``n`` positions of ``x``."""
    out = []
    for width, f in zip(WIDTHS, model.filters):
        y = x[:n] @ f[0]
        for k in range(1, width):
            y[:len(x) - k] += (x[k:n + k] @ f[k])[:n]
        out.append(y)
    return np.concatenate(out, axis=1)


def _embedded(model: Model, flat: np.ndarray) -> np.ndarray:
    x = model.table[flat[:, 0]]
    for column in flat.T[1:]:
        x += model.table[column]
    return x


def scores(model: Model, buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability that each text is toxic, whatever its length."""
    flat, starts = _laid_out(buckets, offsets)
    best = np.full((len(starts), len(WIDTHS) * FILTERS), -np.inf, np.float32)
    for first in range(0, len(flat), _POSITIONS):
        n = min(_POSITIONS, len(flat) - first)
        answers = _answers(model, _embedded(model, flat[first:first + n + _GAP]), n)
        text = np.searchsorted(starts, first, "right") - 1
        last = np.searchsorted(starts, first + n, "left")
        cuts = np.maximum(starts[text:last] - first, 0)
        best[text:last] = np.maximum(best[text:last], np.maximum.reduceat(answers, cuts, axis=0))
    pooled = np.maximum(best + model.offsets, 0)
    return 1 / (1 + np.exp(-(pooled @ model.weights + model.bias[0]).astype(np.float64)))


def train(texts: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> Model:
    """Fit the classifier to word buckets and 0/1 labels on the log loss.

    A word's first coordinate starts from how much more often than by chance it stands in
    texts labelled 1, so a few hundred labels suffice.  Each array has one learning rate,
    by the size of its recent gradients; rare words thus move little.
    """
    rng = np.random.default_rng(seed)
    width, prior = len(WIDTHS) * FILTERS, labels.mean()
    present, positive = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for text, label in zip(texts, labels):
        own = np.unique(text)
        present[own] += 1
        positive[own] += label
    common = present >= LEAST_TEXTS
    common[0] = False
    normal = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
    table = normal(0.01, BUCKETS, DIMENSIONS)
    table[:, 0] = (positive - present * prior) / np.sqrt(present * prior * (1 - prior) + 1) / 4
    table[~common] = 0
    filters = tuple(normal(0.1, w, DIMENSIONS, FILTERS) for w in WIDTHS)
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + 0.3 / len(f)
    model = Model(table, filters, np.full(width, -0.5, np.float32), np.abs(normal(0.3, width)),
                  np.full(1, -3, np.float32))
    arrays = model.table, *model.filters, *model[2:]
    means, sizes, step = [np.zeros_like(p) for p in arrays], np.zeros(len(arrays)), 0
    batches = max(1, len(texts) // BATCH)
    for _ in range(EPOCHS):
        for chosen in np.array_split(rng.permutation(len(texts)), batches):
            gradients = _gradients(model, [texts[i] for i in chosen], labels[chosen])
            gradients[0][~common] = 0
            step += 1
            rate = RATE * (1 - step / (EPOCHS * batches + 1)) / (1 - 0.9 ** step)
            for i, (array, gradient) in enumerate(zip(arrays, gradients)):
                means[i] += 0.1 * (gradient - means[i])
                sizes[i] += 0.01 * (float((gradient * gradient).sum()) - sizes[i])
                array -= rate * means[i] / np.sqrt(sizes[i] / (1 - 0.99 ** step) + 1e-8)
    return model


def _distinct(texts: list[np.ndarray]) -> list[int]:
    """One text of each group with the same least word run: words of copied texts would look telling."""
    first: dict[int, int] = {}
    for i, text in enumerate(texts):
        runs = fingerprints(text[:, 0].astype(np.uint64), max(1, min(GRAM, len(text))))
        first.setdefault(int(runs.min()) if len(runs) else 0, i)
    return list(first.values())


def _gradients(model: Model, texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    offsets = np.cumsum([0, *map(len, texts)])
    flat, starts = _laid_out(np.concatenate(texts), offsets)
    flat = np.concatenate([flat, np.zeros((_GAP, flat.shape[1]), np.int32)])
    x = _embedded(model, flat)
    answers = _answers(model, x, len(x) - _GAP)
    ends = [*starts[1:], len(answers)]
    at = np.stack([s + answers[s:e].argmax(axis=0) for s, e in zip(starts, ends)])
    raw = np.take_along_axis(answers, at, axis=0) + model.offsets
    pooled = np.maximum(raw, 0)
    error = (1 / (1 + np.exp(-(pooled @ model.weights + model.bias[0]))) - labels).astype(np.float32) / len(labels)
    back = error[:, None] * model.weights * (raw > 0)
    table, filters = np.zeros_like(model.table), []
    for i, (width, f) in enumerate(zip(WIDTHS, model.filters)):
        own = slice(i * FILTERS, (i + 1) * FILTERS)
        filters.append(np.stack([np.einsum("tf,tfd->df", back[:, own], x[at[:, own] + k]) for k in range(width)]))
        for k in range(width):
            for column in range(flat.shape[1]):
                np.add.at(table, flat[at[:, own] + k, column], back[:, own, None] * f[k].T)
    return [table, *filters, back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]


def thresholds(counts: dict[str, np.ndarray]) -> dict[str, float]:
    """For each language with enough labels of both kinds, the threshold with the best F1 score.

    ``counts[lang][toxic, n]`` is the number of texts whose score reaches ``n`` of the ``TRIES``.
    """
    found = {}
    for lang, by_label in counts.items():
        if by_label.sum(axis=1).min() < LEAST_LABELS:
            continue
        reached = by_label[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
        f1 = 2 * reached[1] / np.maximum(1, reached.sum(axis=0) + by_label[1].sum())
        found[lang] = float(min(TRIES[f1 == f1.max()], key=lambda t: abs(t - THRESHOLD)))
    return found


@F.arrow_udf(ArrayType(IntegerType()))
def _buckets(texts: pa.Array) -> pa.Array:
    """The text's word buckets, one word after the other."""
    parts, lengths = [], []
    for _, block in text_blocks(texts):
        words = hash_words(block)
        parts.append(word_buckets(words).ravel())
        lengths += np.diff(words.offsets).tolist()
    offsets = np.cumsum([0, *lengths]) * (1 + len(PREFIXES))
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate(parts or [[]]), pa.int32()))


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _scorer(spark: SparkSession, model: Model) -> Callable[[str], Column]:
    """A function of a text column that gives the model's scores."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for _, block in text_blocks(texts):
            words = hash_words(block)
            parts.append(scores(shared.value, word_buckets(words), words.offsets))
        return pa.array(np.concatenate(parts))

    return toxicity


def _count_unlearnt(docs: DataFrame, labels: DataFrame, model: Model) -> DataFrame:
    """How many texts of ``docs`` there are by ``lang``, label and number of ``TRIES`` reached."""
    # Scored before the join, so that no text is shuffled.
    scored = (docs.where(~held_out(F.col("doc_id")))
              .select("doc_id", "lang", _scorer(docs.sparkSession, model)("text").alias("score")))
    reached = sum((F.col("score") >= float(t)).cast("int") for t in TRIES)
    return (scored.join(labels, "doc_id").where("lang is not null")
            .groupBy("lang", "toxic", reached.alias("reached")).count())


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[Model | None, dict[str, float]]:
    """The classifier, learnt from at most ``rows`` labelled documents, and its thresholds by language."""
    usable = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", "toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    known = (docs.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
             .select(_buckets("text").alias("words"), "toxic", "lang", F.xxhash64("doc_id").alias("place"))
             .orderBy("place").toArrow())
    if not len(known):
        return None, {}
    flat = known["words"].combine_chunks()
    ends, values = flat.offsets.to_numpy(), flat.values.to_numpy()
    texts = [values[s:e].reshape(-1, 1 + len(PREFIXES)) for s, e in zip(ends[:-1], ends[1:])]
    kept = _distinct(texts)
    texts = [texts[i] for i in kept]
    toxic, langs = known["toxic"].to_numpy().astype(np.float32)[kept], np.array(known["lang"].to_pylist(), object)[kept]
    model = train(texts, toxic)
    counts = defaultdict(lambda: np.zeros((2, len(TRIES) + 1), np.int64))
    # A third of the learnt rows counts too, by a first model that has not seen them.
    apart = np.arange(len(texts)) % 3 == 0
    if (~apart).any():
        trial = train([t for t, a in zip(texts, apart) if not a], toxic[~apart])
        unseen = [t for t, a in zip(texts, apart) if a]
        scored = scores(trial, np.concatenate(unseen), np.cumsum([0, *map(len, unseen)]))
        for lang, label, reached in zip(langs[apart], toxic[apart], np.searchsorted(TRIES, scored, "right")):
            if lang is not None:
                counts[lang][int(label), reached] += 1
    rest = usable.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti")
    if not rest.isEmpty():
        for lang, label, reached, n in _count_unlearnt(docs, rest, model).collect():
            counts[lang][int(label), reached] += n
    return model, thresholds(counts)


def _judgement(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> tuple[Column, Column]:
    """The score of a row's ``text`` and the threshold of its ``lang``; without labels nothing is rejected."""
    bound_batches(spark)
    model, by_lang = fit(docs, labels)
    if model is None:
        return F.lit(0.5), F.lit(float("inf"))
    threshold = F.lit(THRESHOLD)
    for lang, value in by_lang.items():
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    return _scorer(spark, model)("text"), threshold


def with_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``rejected``, by the threshold of the row's ``lang``."""
    score, threshold = _judgement(spark, docs, labels)
    return with_results(with_results(docs, toxicity=score), rejected=F.col("toxicity") >= threshold)


def remove_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject."""
    score, threshold = _judgement(spark, docs, labels)
    return docs.where(score < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    scored = with_toxicity(spark, docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "rejected")
