"""Token counts against the tokenizer library, over made-up texts of all kinds of characters."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from assaylake.llm.packing import WordTokenizer
from assaylake.llm.token_counts import TokenCounter, n_tokens

PIECES = ["a", "b", "the", " ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "'M", "1", "23", "!", "?", "é", "中", "文", " ", " "]
PIECES += ["́", "😀", "<|endoftext|>", "<|endof", "text|>", "\x00", "\x85", "ا", "Ⅷ", "²", "_", "don't", "​", "ſ"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " ", "a" * 3001, "ab" * 2000, " " * 3000, "the " * 999, "中文" * 1500, "<|endoftext|>", "<|endof", "text|>"]
    texts += ["".join(rng.choices(PIECES, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x3000), rng.randrange(0x10000, 0x1FFFF)])) for _ in range(40)) for _ in range(500)]
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50_000)))
    return texts


def test_counts_equal_the_library(path, monkeypatch):
    texts = _texts()
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert TokenCounter(path)(pa.array(texts)).tolist() == expected
    monkeypatch.setattr("assaylake.llm.token_counts.SLICE", 500)
    assert TokenCounter(path)(pa.array(texts)).tolist() == expected


def test_counts_as_a_column(spark, path):
    rows = spark.createDataFrame([(1, "two words"), (2, None), (3, "")], "n_tokens int, text string")
    assert sorted(tuple(r) for r in rows.select("n_tokens", n_tokens("text", path)).collect()) == [(1, 2), (2, 0), (3, 0)]
    assert rows.limit(0).select(n_tokens("text", path)).collect() == []


def test_other_vocabularies_are_refused(path):
    with pytest.raises(ValueError):
        TokenCounter(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))


def test_empty_column(path):
    assert TokenCounter(path)(pa.array([], pa.string())).tolist() == []


def test_ids_of_words_equal_the_library(path):
    words = os.path.join(os.path.dirname(path), "word_bpe_49k.json")
    # Letters whose lower case or composition depends on more than themselves, before signs and alone.
    texts = [t or "" for t in _texts()] + ["xİ.", "\u0958.", "\u09dc,x", "ΑΣ.", "ÀÉ!'S'll", "e\u0301.", "\u0301 a", "".join(map(chr, range(1, 0x250)))]
    ids, n, after, ends = WordTokenizer(words)(pa.array(texts))
    expected = [e.ids for e in Tokenizer.from_file(words).encode_batch(texts, add_special_tokens=False)]
    assert n.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]
    ids, n, after, ends = WordTokenizer(words)(pa.array(["One two.  Three", "", "four!"]))
    assert after.tolist() == [1, 3, 4, 6] and ends.tolist() == [False, True, False, True] and n.tolist() == [4, 0, 2]
