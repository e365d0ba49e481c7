"""Count the tokens that a byte-level vocabulary gives for whole texts.

Texts are parted into pre-tokens (words with the space before them, numbers, signs, white space) with
numpy, and the distinct pre-tokens of a slice are merged together (``byte_pairs``). What survives is counted.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.byte_pairs import BytePairs, part_endings
from assaylake.llm.words import numbered, run_hashes, slices

#: Texts are handled in slices of about this many bytes; a longer text is one slice.
SLICE = 2 << 20
LETTER, NUMBER, SIGN, SPACE, UNKNOWN = range(5)


class TokenCounter:
    """Counts tokens as ``len(Tokenizer.encode(text, add_special_tokens=False).ids)`` does for a byte-level vocabulary file.

    Special strings within a text are one token each. Raises ValueError for a file of another kind.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, splitter, added = settings["model"], settings["pre_tokenizer"] or {}, settings["added_tokens"]
        plain = (
            model["type"] == "BPE"
            and not model.get("ignore_merges")
            and settings["normalizer"] is None
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        )
        if not plain:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self.pairs = BytePairs(model)

        from tokenizers import Tokenizer

        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        specials = sorted((t["content"] for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, specials))) if specials else None

    def _kind(self, code: int) -> int:
        """The kind of a character, by what the vocabulary's own splitter leaves joined to it."""
        char = chr(code)
        return next((kind for kind, other in ((LETTER, "a"), (NUMBER, "1"), (SIGN, "!")) if len(self.split(other + char)) == 1), SPACE)

    def _kinds_of(self, codes: np.ndarray) -> np.ndarray:
        kinds = self.kinds[codes]
        if (kinds == UNKNOWN).any():
            for code in np.unique(codes[kinds == UNKNOWN]).tolist():
                self.kinds[code] = self._kind(code)
            kinds = self.kinds[codes]
        return kinds

    def _pre_tokens(self, codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Mark the characters at which a pre-token begins; none reaches across the places in ``edges``."""
        kinds = self._kinds_of(codes)
        edge = np.zeros(len(codes) + 3, bool)
        edge[edges] = True
        edge[len(codes) :] = True
        begins = edge.copy()
        begins[1 : len(codes)] |= kinds[1:] != kinds[:-1]
        # Before other characters, the last white space stands alone, or is a part of what follows if it is a blank.
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~edge[1 : len(codes)])
        begins[last] = True
        begins[last[codes[last] == 32] + 1] = False
        part_endings(codes, begins, edge)
        return begins[: len(codes)]

    def _specials(self, texts: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where special strings begin and end, in characters; ``first`` is where each text begins."""
        spans = []
        if self.special is not None:
            for k in np.flatnonzero(pc.match_substring_regex(texts, self.special.pattern).to_numpy(zero_copy_only=False)):
                spans += [(first[k] + m.start(), first[k] + m.end()) for m in self.special.finditer(texts[int(k)].as_py())]
        spans = np.array(spans, np.int64).reshape(-1, 2)
        return spans[:, 0], spans[:, 1]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        counts = np.zeros(len(texts), np.int64)
        for row, part in slices(texts, SLICE):
            joined = "".join(part.to_pylist())
            if not joined:
                continue
            codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
            data = np.frombuffer(joined.encode(), np.uint8)
            n_chars = pc.utf8_length(part).to_numpy(zero_copy_only=False).astype(np.int64)
            first = np.cumsum(n_chars) - n_chars
            low, high = self._specials(part, first)
            edges = np.concatenate([first, low, high])
            begins = self._pre_tokens(codes, edges[edges < len(codes)])
            for a, b in zip(low, high):
                begins[a + 1 : b] = False
            at = np.flatnonzero(begins)
            width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
            start = (np.cumsum(width) - width)[at]
            length = np.diff(start, append=len(data))
            one, number = numbered(run_hashes(data, start))
            sizes = self.pairs.merge(data, start[one], length[one])[1][number]
            sizes[np.searchsorted(at, low)] = 1
            text = np.searchsorted(first, at, side="right") - 1
            counts[row : row + len(part)] = np.bincount(text, sizes, len(part)).astype(np.int64)
        return counts


@cache
def _counter(path: str) -> TokenCounter:
    """One per Python worker, which outlives its tasks."""
    return TokenCounter(path)


def n_tokens(text: str | Column, tokenizer_path: str) -> Column:
    """The number of tokens of a text column under the byte-level vocabulary at ``tokenizer_path``.

    Counts whole texts, without added begin or end tokens; null and empty texts have none. The file must
    be at the same path on every machine.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(_counter(tokenizer_path)(texts))

    return count(text)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    One row per row of ``documents``; a null text has 0 of both, an empty table gives an empty result. The
    vocabulary is the byte-level one of 50,000 merges in the folder named by TOKENIZER_DIR, if none is given.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return docs.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_tokens("text", tokenizer_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
