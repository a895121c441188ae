"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merge rules yield.  It
starts with one state in which every single symbol may follow, and takes the merges
in order.  For a merge of u and v into w, the state after u is copied without its arc
v, and w gets an arc wherever u then v could be read, to the state after v.  Such a
gadget is kept as what it changes: when w was born, its two parts, and the pair it
cut.

Words are read byte by byte.  A transition table over the spellings of all tokens leads to
the longest token that ends at each byte; the state after that byte is the longest one that
an arc joins to the state before it.  Only one path reaches each byte, so nothing is ever taken
back.  Decoding emits the arcs' labels.

Texts are pre-split as the tokenizer file says: NFC, lower case, special strings kept
whole, then contractions, letter runs, single digits and runs of other signs.
Defined results: null counts as the empty text, which has no tokens; repeated rows are
encoded each; an empty table gives an empty result; further columns are carried along.
"""

from __future__ import annotations

import json
import os
import unicodedata
import uuid
from array import array
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from parcel_energy.llm.common import bound_batches, per_worker, with_results

#: A worker's caches drop their older half at this size; longer words are not kept.
CACHE_SIZE = 200_000
LONGEST_KEPT = 48
#: Signs that stay together after a word.
CLOSING = ".,;:!?"


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def remember(cache: dict, key, value):
    """Put ``value`` into ``cache``; once it is full, its older half goes."""
    if len(cache) >= CACHE_SIZE:
        for old in list(islice(cache, CACHE_SIZE // 2)):
            del cache[old]
    cache[key] = value
    return value


class Automaton:
    """The merge gadgets, the table that reads tokens byte by byte, and arcs as far as they have been asked for."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        made = {left + right for left, right in merges}
        self.ids = {label: i for label, i in vocabulary.items() if label not in made}
        self.born = dict.fromkeys(self.ids.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for self.time, (left, right) in enumerate(merges):
            if left in self.ids and right in self.ids and self._find_arc(self.ids[left], self.ids[right]):
                self._add_gadget(self.ids[left], self.ids[right], left + right, vocabulary[left + right])
        self.time = len(merges)
        self.arcs: dict[int, bool] = {}
        self._compile(suffix)

    def _compile(self, suffix: str) -> None:
        """The transition table.  A node stands for the start of a spelling, 0 for the empty one.

        The last byte of a word is a symbol of its own, 256 higher, as its tokens carry the ``suffix``.
        """
        symbols = {sign: byte for byte, sign in enumerate(byte_signs())}
        self.steps: dict[int, int] = {}
        self.size: dict[int, int] = {}
        ends, edges = {}, []
        for label, token in self.ids.items():
            last = 256 if suffix and label.endswith(suffix) else 0
            spelling = [symbols[sign] for sign in (label[:-len(suffix)] if last else label)]
            spelling[-1] += last
            node = 0
            for depth, symbol in enumerate(spelling):
                key = node << 9 | symbol
                if key not in self.steps:
                    self.steps[key] = len(edges) + 1
                    edges.append((depth, node, symbol, len(edges) + 1))
                node = self.steps[key]
            ends[node] = token
            self.size[token] = len(spelling)
        self.fall = [0] * (len(edges) + 1)  # to the longest other spelling that the node's ends with
        self.longest: list[int | None] = [None] * (len(edges) + 1)
        self.shorter: dict[int, int | None] = {}
        for depth, parent, symbol, node in sorted(edges):
            self.fall[node] = self._step(self.fall[parent], symbol) if depth else 0
            self.longest[node] = ends.get(node, self.longest[self.fall[node]])
            if node in ends:
                self.shorter[ends[node]] = self.longest[self.fall[node]]
        self.reached: dict[int, int] = {}

    def _step(self, node: int, symbol: int) -> int:
        """The longest spelling after ``symbol`` that some token begins with."""
        while (found := self.steps.get(node << 9 | symbol)) is None and node:
            node = self.fall[node]
        return found or 0

    def _add_gadget(self, left: int, right: int, label: str, merged: int) -> None:
        """After ``left``, ``right`` no longer follows; ``merged`` takes both their place."""
        self.cut[left, right] = self.time
        if merged not in self.parts:
            self.ids[label] = merged
            self.parts[merged] = left, right
            self.born[merged] = self.time

    def _find_arc(self, last: int, token: int) -> bool:
        until = self.time
        while True:
            if self.cut.get((last, token), until) < until:
                return False
            if self.born[last] == self.born[token] == -1:
                return True
            if self.born[last] > self.born[token]:  # its state is that after its right part, as it was then
                until = min(until, self.born[last])
                last = self.parts[last][1]
            else:  # its arc was made where its left part had one
                until = min(until, self.born[token] + 1)
                token = self.parts[token][0]

    def encode(self, word: bytes, suffixed: bool = True) -> list[int]:
        """The labels of the one path that spells ``word``."""
        steps, reached, longest, size, arcs = self.steps, self.reached, self.longest, self.size, self.arcs
        states: list[int | None] = [None]  # the path's last label before each byte
        symbols = [*word]
        if suffixed and word:
            symbols[-1] += 256
        node = 0
        for at, symbol in enumerate(symbols, 1):
            key = node << 9 | symbol
            node = steps.get(key) or reached.get(key)
            if node is None:
                node = remember(reached, key, self._step(key >> 9, symbol))
            token = longest[node]
            while token is not None:
                last = states[at - size[token]]
                if last is None:
                    if at == size[token]:
                        break
                else:
                    pair = last << 32 | token
                    joined = arcs.get(pair)
                    if joined is None:
                        joined = remember(arcs, pair, self._find_arc(last, token))
                    if joined:
                        break
                token = self.shorter[token]
            states.append(token)
        path, at = [], len(symbols)
        while at:
            token = states[at]
            if token is None:
                raise ValueError(f"no path spells {word!r}")
            path.append(token)
            at -= size[token]
        return path[::-1]


class Rules(NamedTuple):
    """What the workers need of a tokenizer file."""

    vocabulary: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    suffix: str
    pattern: str
    newer: str


def read_rules(tokenizer_file: str) -> Rules:
    """The vocabulary, merges and pre-splitting pattern of a tokenizer file with word ends."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return Rules(model["vocab"], [tuple(m) for m in model["merges"]], {t["content"]: t["id"] for t in spec["added_tokens"]},
                 model["end_of_word_suffix"], split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"),
                 newer_letters())


def newer_letters() -> str:
    """Letters and digits of later Unicode versions, which the tokenizers' patterns do not know, for a character class."""
    known = regex.compile(r"[\p{L}\p{N}]")
    late = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn" and known.match(c))
    split = pre_tokenizers.Split(Regex(r"[\p{L}\p{N}]+"), "removed")
    return "".join(f"{run[0]}-{run[-1]}" for text, _ in split.pre_tokenize_str(late) for run in _runs(text))


def _runs(text: str) -> Iterator[str]:
    """The stretches of ``text`` whose characters follow each other in Unicode."""
    first = 0
    for i in range(1, len(text) + 1):
        if i == len(text) or ord(text[i]) != ord(text[i - 1]) + 1:
            yield text[first:i]
            first = i


class Encoder(dict):
    """Token ids, as little-endian bytes, of each stretch of text without ASCII white space."""

    def __init__(self, rules: Rules):
        super().__init__()
        self.automaton = Automaton(rules.vocabulary, rules.merges, rules.suffix)
        self.special = rules.special
        self.ascii_words = regex.compile(rules.pattern)
        pattern = rules.pattern
        if rules.newer:
            for kind in (r"\p{L}", r"\p{N}"):
                pattern = pattern.replace(kind, f"[{kind}--[{rules.newer}]]")
        self.any_words = regex.compile(pattern, regex.V1)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, rules.special)) + ")") if rules.special else None
        self.words: dict[str, bytes] = {}

    def __missing__(self, stretch: bytes) -> bytes:
        text = stretch.decode()
        letters = text.rstrip(CLOSING)
        if letters.isalpha() and (word := _normalized(letters)).isalpha():  # most are a word and the signs after it
            out = self.encode_word(word)
            if len(letters) < len(text):
                out += self.encode_word(text[len(letters):])
        else:
            out = b"".join(self._encode_parts(text))
        return remember(self, stretch, out) if len(stretch) <= LONGEST_KEPT else out

    def _encode_parts(self, text: str) -> Iterator[bytes]:
        """Special strings as they are, and the words between them."""
        for i, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if i % 2:
                yield np.int32(self.special[part]).tobytes()
            else:
                words = self.ascii_words if part.isascii() else self.any_words
                yield from map(self.encode_word, words.findall(_normalized(part)))

    def encode_word(self, word: str) -> bytes:
        known = self.words.get(word)
        if known is None:
            known = array("i", self.automaton.encode(word.encode())).tobytes()
            if len(word) <= LONGEST_KEPT:
                remember(self.words, word, known)
        return known

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


#: Knows the versions of Unicode that the tokenizers follow, but takes longer.
_NORMALIZER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


def _normalized(text: str) -> str:
    if text.isascii():
        return text.lower()
    if text.isalpha():
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # each character by itself, wherever it stands
    return _NORMALIZER.normalize_str(text)


def encode_texts(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the token ``ids`` of each whole text."""
    bound_batches(spark)
    rules = spark.sparkContext.broadcast(read_rules(tokenizer_file))
    key = uuid.uuid4().hex

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = per_worker(key, lambda: Encoder(rules.value))
        encoded = [encoder.encode(text.as_py()) for text in texts]
        offsets = np.zeros(len(encoded) + 1, np.int32)
        np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))

    return with_results(docs, ids=ids("text"))


def decode_ids(spark: SparkSession, encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the labels of its ``ids`` joined by a space."""
    bound_batches(spark)
    rules = read_rules(tokenizer_file)
    names = {i: token for token, i in {**rules.vocabulary, **rules.special}.items()}
    labels = spark.sparkContext.broadcast(pa.array([names.get(i) for i in range(max(names) + 1)], pa.string()))

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum(ids.value_lengths().to_numpy(), out=offsets[1:])
        return pa.compute.binary_join(pa.ListArray.from_arrays(pa.array(offsets), labels.value.take(ids.flatten())), " ")

    return with_results(encoded, decoded=decoded("ids"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(spark, encode_texts(spark, docs, tokenizer_file), tokenizer_file)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
