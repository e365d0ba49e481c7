"""Toxicity of texts whose words may be disguised: restore them under a letter model, then score."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.labelled import held_out, training_texts
from assaylake.llm.storage import stored
from assaylake.llm.words import ALPHANUMERIC, LOWER, NOT_SPACE, Words, buffer_of, first_of_each, mixed, slices, words_of

#: What letters a digit or mark may stand for.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Log probability of writing a letter so, and of writing a letter once more.
DISGUISED, REPEATED = -2.0, -1.5
#: Signs between the letters of a word spelt with gaps.
_GAP_SIGNS = "._-*"
#: Besides whole words, prefixes of so many bytes may tell, so that endings don't matter.
PREFIXES = (4, 5, 6)
#: Uses' worth of doubt that evidence must outweigh, and the most words and prefixes that a model keeps.
DOUBT, MOST_KEYS = 6, 200_000
#: Labelled documents that a model is learned from at most.
MOST_LABELS = 200_000
_KEY_BITS = 44


def _letter_numbers() -> np.ndarray:
    """1 to 26 for a to z, 27 beyond ASCII, else 0."""
    numbers = np.zeros(256, np.int64)
    numbers[97:123] = np.arange(1, 27)
    numbers[128:] = 27
    return numbers


_LETTER = _letter_numbers()


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after each two others, from all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 15, np.int64)
        for batch in batches:
            for _, part in slices(batch.column("text")):
                letters = _LETTER[LOWER[buffer_of(part)[0]]]
                if len(letters) > 2:
                    counts += np.bincount((letters[:-2] << 10) | (letters[1:-1] << 5) | letters[2:], minlength=1 << 15)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["triple", "n"])

    found = docs.select("text").mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full(1 << 15, 0.1)
    counts[found["triple"].to_numpy()] += found["n"].to_numpy()
    counts = counts.reshape(32, 32, 32)
    return np.log(counts / counts.sum(2, keepdims=True))


@dataclass
class Restorer:
    """Reads disguised words as the likeliest letters, by the Viterbi algorithm."""

    letters: np.ndarray
    known: dict[str, str] = field(default_factory=dict)

    def word(self, written: str) -> str:
        """Best reading of one word: each sign is itself, a letter it may stand for, or one more of the letter before."""
        paths = {(0, 0): (0.0, "")}
        before = ""
        for sign in written:
            code = min(ord(sign), 255)
            own = [(sign, 0.0)] if _LETTER[code] or sign not in DISGUISES else []
            options = own + [(letter, DISGUISED) for letter in DISGUISES.get(sign, "")]
            new: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (value, text) in paths.items():
                steps = [((b, int(_LETTER[min(ord(x), 255)])), value + cost + self.letters[a, b, _LETTER[min(ord(x), 255)]], text + x) for x, cost in options]
                if sign == before:
                    steps.append(((a, b), value + REPEATED, text))
                for state, total, read in steps:
                    if state not in new or total > new[state][0]:
                        new[state] = (total, read)
            paths, before = new, sign
        return max((value + self.letters[a, b, 0], text) for (a, b), (value, text) in paths.items())[1]

    def readings(self, words: Words) -> pa.Array:
        """For each text, the readings of its suspect words, or an empty text."""
        found: dict[int, list[str]] = {}
        for text, written in _suspects(words):
            if written not in self.known:
                if len(self.known) > 200_000:
                    self.known.clear()
                self.known[written] = self.word(written)
            found.setdefault(text, []).append(self.known[written])
        return pa.array([" ".join(found.get(i, ())) for i in range(words.n_texts)], pa.string())


def _marked(signs: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(s) for s in signs])


_IS_LETTER = (_LETTER > 0) & (_LETTER < 27)
_IS_SIGN, _IS_GAP = _marked("".join(DISGUISES)), _marked(_GAP_SIGNS)
#: Signs that are no usual punctuation beside a word.
_IS_ODD = _marked("0123456789@$")


def _suspects(words: Words) -> Iterator[tuple[int, str]]:
    """Text number and letters of words with signs for letters, with a letter three times over, or spelt with gaps."""
    data = np.concatenate([words.data, np.full(2, 32, np.uint8)])
    letter, sign, odd, gap = (kind[data] for kind in (_IS_LETTER, _IS_SIGN, _IS_ODD, _IS_GAP))
    beside = (letter[:-2] & odd[1:-1]) | (odd[:-2] & letter[1:-1])
    between = letter[:-2] & sign[1:-1] & letter[2:]
    repeated = letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    spaced = gap[:-2] & letter[1:-1] & gap[2:]
    at = np.flatnonzero(beside | between | repeated | spaced)
    for word in np.unique(np.searchsorted(words.start, at, side="right") - 1):
        start = words.start[word]
        written = bytes(words.data[start : start + words.length[word]]).decode(errors="replace")
        core = written.strip(".,;:?\"'()") if spaced[start : start + words.length[word]].any() else written.strip(".,;:?!\"'()*")
        yield int(words.text[word]), "".join(c for c in core if c not in "._-") or core
    # Runs of three or more single letters in one text.
    single = (words.length == 1) & (letter | sign)[words.start]
    joins = np.zeros(len(single) + 1, bool)
    joins[1:-1] = single[1:] & single[:-1] & (words.text[1:] == words.text[:-1])
    begins, ends = np.flatnonzero(~joins[:-1] & joins[1:]), np.flatnonzero(joins[:-1] & ~joins[1:])
    for first, last in zip(begins, ends):
        letters = words.data[words.start[first : last + 1]]
        if last - first > 1 and (letters != letters[0]).any():
            yield int(words.text[first]), bytes(letters).decode()


def _word_keys(column: pa.Array, restorer: Restorer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, key and use of every word, disguised ones as they read.

    A word's keys are hashes of itself and of its prefixes. A use tells copies from separate evidence: for
    the word itself it is a hash of the words beside it, for a prefix the word that has it.
    """
    read = restorer.readings(words_of(column, NOT_SPACE))
    text, keys, uses = [], [], []
    for part in (column, read):
        words = words_of(part, ALPHANUMERIC)
        around = np.zeros(len(words.hash) + 2, np.uint64)
        around[1:-1] = words.hash
        text.append(words.text)
        keys.append(words.hash >> np.uint64(64 - _KEY_BITS))
        uses.append(mixed(around[:-2] + mixed(around[2:])))
        for size in PREFIXES:
            long = words.length >= size
            start = words.start[long]
            value = np.full(len(start), size, np.uint64)
            for k in range(size):
                value = (value << np.uint64(8)) | words.data[start + k]
            text.append(words.text[long])
            keys.append(mixed(mixed(value)) >> np.uint64(64 - _KEY_BITS))
            uses.append(words.hash[long])
    return np.concatenate(text), np.concatenate(keys), np.concatenate(uses)


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are among the sorted ``wanted``, and where there."""
    if not len(wanted):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = np.uint64((1 << 18) - 1)
    maybe = np.zeros(1 << 18, bool)
    maybe[wanted & bits] = True
    near = np.flatnonzero(maybe[keys & bits])
    at = np.minimum(np.searchsorted(wanted, keys[near]), len(wanted) - 1)
    same = wanted[at] == keys[near]
    return near[same], at[same]


@dataclass
class ToxicityModel:
    """A letter model, and the chance that a document is toxic given each telling word or prefix."""

    letters: np.ndarray
    keys: np.ndarray
    chances: np.ndarray
    floor: float

    def scores(self, column: pa.Array, restorer: Restorer) -> np.ndarray:
        text, keys, _ = _word_keys(column, restorer)
        hit, at = _found(keys, self.keys)
        best = np.full(len(column), self.floor)
        np.maximum.at(best, text[hit], self.chances[at])
        return best


def fit_toxicity_model(docs: DataFrame, training: DataFrame) -> ToxicityModel:
    """Learn letters from all of ``docs`` and telling words from ``text`` and ``label`` of ``training``.

    Words and prefixes that mostly stand in toxic documents are found first. The chance of each is then the
    share of its separate uses that only toxic documents have, drawn to the overall share by DOUBT uses:
    a text copied many times is no more evidence than one, and a prefix tells only if many words with it
    do. Without training rows every text scores low.
    """
    letters = letter_model(docs)
    share = training.agg(F.avg("label")).first()[0] or 0.0

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in batches:
            label, kept = batch.column("label").to_numpy(), [np.zeros(0, np.uint64)]
            for first, part in slices(batch.column("text")):
                text, keys, _ = _word_keys(part, restorer)
                once = first_of_each((text.astype(np.uint64) << np.uint64(_KEY_BITS)) | keys)
                kept.append((keys[once] << np.uint64(1)) | label[first + text[once]].astype(np.uint64))
            found, n = np.unique(np.concatenate(kept), return_counts=True)
            toxic = (found & np.uint64(1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(1)).astype(np.int64)), pa.array(n * toxic), pa.array(n)], names=["key", "toxic", "n"])

    def drawn(toxic: str, n: str) -> Column:
        return (F.sum(toxic) + DOUBT * share) / (F.sum(n) + DOUBT)

    telling = (
        training.mapInArrow(by_document, "key long, toxic long, n long")
        .groupBy("key")
        .agg(drawn("toxic", "n").alias("chance"))
        .where(F.col("chance") > min(2 * share, 0.4))
        .orderBy(F.desc("chance"), "key")
        .limit(MOST_KEYS)
        .toArrow()
    )
    wanted = np.sort(telling["key"].to_numpy()).astype(np.uint64)

    def by_use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in batches:
            label = batch.column("label").to_numpy()
            for first, part in slices(batch.column("text")):
                text, keys, use = _word_keys(part, restorer)
                hit, _ = _found(keys, wanted)
                # A document counts once for a prefix, and so do all its copies: by the least hash.
                hit = hit[np.lexsort((use[hit], keys[hit], text[hit]))]
                new = np.ones(len(hit), bool)
                new[1:] = (text[hit[1:]] != text[hit[:-1]]) | (keys[hit[1:]] != keys[hit[:-1]])
                hit = hit[new]
                columns = [keys[hit].astype(np.int64), use[hit].view(np.int64), label[first + text[hit]].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "use", "toxic"])

    chances = (
        training.mapInArrow(by_use, "key long, use long, toxic long")
        .groupBy("key", "use")
        .agg(F.min("toxic").alias("toxic"))
        .withColumn("n", F.lit(1))
        .groupBy("key")
        .agg(drawn("toxic", "n").alias("chance"))
        .orderBy("key")
        .toArrow()
    )
    return ToxicityModel(letters, chances["key"].to_numpy().astype(np.uint64), chances["chance"].to_numpy(), share / 2)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) of every text; null reads as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.letters)
        for batch in batches:
            for first, part in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), pa.array(model.scores(part, restorer))], names=["doc_id", "score"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from the labels of four fifths of it."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity_model(docs, stored(training_texts(docs, labels, "toxic", most_rows=MOST_LABELS), "labelled_texts"))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
