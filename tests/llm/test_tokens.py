"""Token counts, ids and decoded texts against the public tokenizer libraries."""

import os
import random
import unicodedata
from array import array

import pytest
import sentencepiece
from tokenizers import Tokenizer

from parcel_energy.llm import bpe_automaton, token_counts

PARTS = ["a", "A", "aa", "th", "in", "he", "'s", "'LL", "!", "?!", "<|endoftext|>", "</s>", " ", "  ", "\n", "\x1c", "\x85",
         "9", "é", "é", "Σ", "İ", "日本", "😀", "ß", "​", "▁", "\x00"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    return made + [None, "", " ", "x" * 30_000, "word " * 20_000, "!" * 5_000]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts(spark, documents, texts):
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = token_counts.count_tokens(spark, documents(texts), path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [len(library.encode(t or "")) for t in texts]


def test_ids_and_decoded_text(spark, documents, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoded = bpe_automaton.encode_texts(spark, documents(texts), path)
    found = bpe_automaton.decode_ids(spark, encoded, path).orderBy("doc_id").collect()
    assert [r["ids"] for r in found] == expected
    assert [r["decoded"] for r in found] == [library.decode(i, skip_special_tokens=False) for i in expected]


def test_every_character_is_read_like_the_library(texts):
    path = tokenizer_file("word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), bpe_automaton.Encoder(bpe_automaton.read_rules(path))
    marks = [chr(c) for c in range(0x300, 0x2000) if unicodedata.combining(chr(c))]
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    lines = [" ".join(f"a{c}b {c}{c}1 {c}." for c in characters[i:i + 500]) for i in range(0, len(characters), 500)]
    lines += [" ".join(f"e{m}{n}" for n in marks) for m in marks[::7]]
    for line, expected in zip(lines, library.encode_batch(lines, add_special_tokens=False)):
        assert array("i", encoder.encode(line)).tolist() == expected.ids


def test_repeated_letters_merge_from_the_left():
    merges = [("a", "a"), ("aa", "aa"), ("b", "a"), ("ba", "aa")]
    names = ["a", "b", *(x + y for x, y in merges)]
    automaton = bpe_automaton.Automaton({n: i for i, n in enumerate(names)}, merges)

    def plain(word):
        parts = list(word)
        for pair in merges:
            i = 0
            while i < len(parts) - 1:
                if (parts[i], parts[i + 1]) == pair:
                    parts[i:i + 2] = ["".join(pair)]
                i += 1
        return parts

    for n in range(1, 11):
        for code in range(1 << n):
            word = "".join("ab"[code >> i & 1] for i in range(n))
            assert [names[i] for i in automaton.encode(word.encode(), suffixed=False)] == plain(word), word


def test_empty_table(spark, documents):
    docs = documents(["x"]).limit(0)
    path = tokenizer_file("word_bpe_49k.json")
    assert bpe_automaton.decode_ids(spark, bpe_automaton.encode_texts(spark, docs, path), path).count() == 0
    assert token_counts.count_tokens(spark, docs, tokenizer_file("piece_bpe_32k.model")).count() == 0
