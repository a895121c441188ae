"""Token counts of whole texts under a SentencePiece model, without shuffling words.

No piece of the model spans a space that follows another character, so a text's
count is the sum over its chunks: a run of spaces with the characters up to the
next space.  Frequent chunks, those that the model's vocabulary lists as whole words, are
encoded once and broadcast as a table of lengths.  Other chunks are encoded where they
occur and kept in the worker's own cache.

Defined results: null counts as the empty text, which has no tokens; repeated rows
are counted each; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import os
import re
import uuid
from itertools import islice

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.llm.common import bound_batches, per_worker, with_results

#: A worker's own cache loses its older half at this size; longer chunks are not kept.
CACHE_SIZE = 400_000
LONGEST_KEPT = 64
LONG_TEXT = 4096

_SPACED = re.compile(" +[^ ]*")


def chunks(text: str | None) -> list[str]:
    """The text's chunks, each without its first space; the model itself puts one before a text."""
    if not text:
        return []
    text = text.replace("▁", " ")  # the model's own sign for a space
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [chunk[1:] for chunk in _SPACED.findall(" " + text)]
    return text.split(" ")


class ChunkLengths(dict):
    """Tokens per chunk; a miss is encoded and kept within a bounded cache."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__()
        self.frequent = frequent
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.single_space = len(self.model.encode("x ")) - len(self.model.encode("x"))

    def __missing__(self, chunk: str) -> int:
        if (known := self.frequent.get(chunk)) is not None:
            return known
        length = len(self.model.encode(chunk)) if chunk else self.single_space
        if len(chunk) <= LONGEST_KEPT:
            if len(self) >= CACHE_SIZE:
                for old in list(islice(self, CACHE_SIZE // 2)):
                    del self[old]
            self[chunk] = length
        return length


def vocabulary_lengths(model: bytes) -> dict[str, int]:
    """Tokens of every chunk that is an entry of the model's own vocabulary.

    These are the frequent words of the text that the vocabulary was made from, so no pass over the
    documents is needed to choose them, and the table has at most one row an entry.
    """
    lengths = ChunkLengths(model, {})
    pieces = (lengths.model.id_to_piece(i) for i in range(lengths.model.get_piece_size()))
    return {p[1:]: lengths[p[1:]] for p in pieces if p.rfind("▁") == 0 and len(p) > 1}


def count_tokens(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with the column ``n_tokens``."""
    bound_batches(spark)
    with open(model_file, "rb") as f:
        model = f.read()
    table = spark.sparkContext.broadcast((model, vocabulary_lengths(model)))
    key = uuid.uuid4().hex

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        of = per_worker(key, lambda: ChunkLengths(*table.value)).__getitem__
        return pa.array((sum(map(of, chunks(text.as_py()))) for text in texts), pa.int64())

    return with_results(docs, n_tokens=n_tokens("text"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 4,096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > LONG_TEXT).alias("over_limit"))
