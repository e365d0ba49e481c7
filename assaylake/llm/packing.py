"""Pack token streams into training sequences, cutting where a dynamic program finds it cheapest."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.byte_pairs import BytePairs, part_endings
from assaylake.llm.words import numbered, run_hashes, slices

#: Cost, in padding tokens, of a cut after a sentence and of one within a sentence; at a document's end it is free.
SENTENCE_CUT, WORD_CUT = 2, 8
#: Within longer stretches without a sentence end, every so many tokens a word end may be cut at.
LONGEST_STRETCH = 32
#: Texts are handled in slices of about this many bytes; a longer text is one slice.
SLICE = 1 << 20
#: Latin letters, whose code points are below this one, have one lower case form and nothing to compose.
LATIN = 0x250
LETTER, NUMBER, SIGN, SPACE, OTHER = range(5)


def _latin() -> tuple[np.ndarray, np.ndarray]:
    """Kind and lower case of each Latin code point; the last entry stands for all others."""
    kinds, lower = np.full(LATIN + 1, OTHER, np.uint8), np.arange(LATIN + 1, dtype=np.uint32)
    for code in range(LATIN):
        category = unicodedata.category(chr(code))[0]
        space = code in (*range(9, 14), 0x20, 0x85, 0xA0)
        small = chr(code).lower()
        if len(small) == 1:
            kinds[code] = SPACE if space else {"L": LETTER, "N": NUMBER}.get(category, SIGN)
            lower[code] = ord(small)
    return kinds, lower


class WordTokenizer:
    """Token ids of texts under a lower-casing vocabulary of whole words, which drops white space.

    Gives exactly the ids of ``Tokenizer.encode(text, add_special_tokens=False)``. Words of Latin letters,
    digits and signs are merged together with numpy; the others go to the tokenizer, each distinct one once.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.pairs = BytePairs(settings["model"])
        self.specials = [t["content"] for t in settings["added_tokens"]]
        self.kinds, self.lower = _latin()

    def _other_words(self, joined: str, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words in a row, how many each has, and which of them each given word is."""
        words = [joined[a:b] for a, b in zip(first.tolist(), end.tolist())]
        number = {word: k for k, word in enumerate(dict.fromkeys(words))}
        ids = [self.tokenizer.encode(word, add_special_tokens=False).ids for word in number]
        sizes = np.array([len(i) for i in ids], np.int64)
        return np.array([i for word in ids for i in word], np.int64), sizes, np.array([number[w] for w in words], np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, ids per text, and the places after each word with whether it ends a sentence."""
        part = texts.to_pylist()
        sizes_of_texts = np.array([len(t) for t in part], np.int64)
        joined = "".join(part)
        none = np.zeros(0, np.int64)
        if not joined:
            return none.astype(np.uint32), np.zeros(len(part), np.int64), none, none.astype(bool)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[np.minimum(codes, LATIN)]
        edge = np.zeros(len(codes) + 3, bool)
        edge[np.cumsum(sizes_of_texts) - sizes_of_texts] = True
        edge[len(codes) :] = True
        space = kinds == SPACE
        word = edge.copy()
        word[1 : len(codes)] |= space[1:] != space[:-1]
        word_at = np.flatnonzero(word[: len(codes)])

        # Words with another letter, or a special string, are left whole for the tokenizer.
        odd = kinds == OTHER
        for special in self.specials:
            for found in re.finditer(re.escape(special), joined):
                odd[found.start()] = True
        odd_words = np.flatnonzero(np.logical_or.reduceat(odd, word_at))
        codes = np.where(codes < LATIN, self.lower[np.minimum(codes, LATIN)], codes)
        begins = word.copy()
        begins[1 : len(codes)] |= (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
        part_endings(codes, begins, word)
        word_end = np.append(word_at[1:], len(codes))
        for k in odd_words.tolist():
            begins[word_at[k] + 1 : word_end[k]] = False
        at = np.flatnonzero(begins[: len(codes)])

        data = np.frombuffer(codes.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        width = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        start = (np.cumsum(width) - width)[at]
        length = np.diff(start, append=len(data))
        keys = run_hashes(data, start)
        by_tokenizer = np.searchsorted(at, word_at[odd_words])
        plain = ~space[at]
        plain[by_tokenizer] = False
        which = np.zeros(len(at), np.int64)
        of_plain = np.flatnonzero(plain)
        one, number = numbered(keys[of_plain])
        one = of_plain[one]
        # Entry 0 is white space, without ids.
        ids, sizes = self.pairs.merge(data, start[one], length[one])
        which[of_plain] = number + 1
        more_ids, more_sizes, number = self._other_words(joined, word_at[odd_words], word_end[odd_words])
        which[by_tokenizer] = number + len(one) + 1
        ids, sizes = np.concatenate([ids, more_ids]), np.concatenate([[0], sizes, more_sizes]).astype(np.int64)
        begin = np.cumsum(sizes) - sizes
        count = sizes[which]
        total = np.cumsum(count)
        flat = np.repeat(begin[which] - (total - count), count) + np.arange(total[-1])

        # A word's ids end where its last pre-token's do.
        last = np.searchsorted(at, word_end[~space[word_at]]) - 1
        ends_sentence = np.isin(codes[word_end[~space[word_at]] - 1], [ord(c) for c in ".!?"])
        texts_end = np.searchsorted(at, np.cumsum(sizes_of_texts))
        upto = np.concatenate([[0], total])[texts_end]
        return ids[flat].astype(np.uint32), np.diff(upto, prepend=0), total[last], ends_sentence


def best_cuts(places: np.ndarray, costs: np.ndarray, capacity: int) -> list[int]:
    """Choose places to cut a stream so that padding plus cut costs are least.

    ``places`` ascend, no two more than ``capacity`` apart, the first from 0; ``costs`` are theirs. What
    follows the last cut, at most ``capacity``, is left for later. The best earlier cut for each place
    comes from a queue that holds, within reach, only the ones that can still be best.
    """
    at, cost = [0, *places.tolist()], [0, *costs.tolist()]
    total, before = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > capacity:
            queue.popleft()
        i = queue[0]
        total[j] = total[i] + capacity - (at[j] - at[i]) + cost[j]
        before[j] = i
        worth = total[j] + at[j]
        while queue and total[queue[-1]] + at[queue[-1]] >= worth:
            queue.pop()
        queue.append(j)
    reach = next(i for i in range(len(at)) if at[-1] - at[i] <= capacity)
    j = min(range(reach, len(at)), key=lambda i: (total[i] + at[i], i))
    cuts = []
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def _merged(*ascending: np.ndarray) -> np.ndarray:
    """The distinct numbers of some ascending arrays, in order."""
    numbers = np.sort(np.concatenate(ascending), kind="stable") if len(ascending) > 1 else ascending[0]
    return numbers[np.diff(numbers, prepend=-1) > 0]


def _cut_places(after: np.ndarray, stops: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a stream may be cut, with their costs: document ends, sentence ends, and words in long stretches."""
    ends = _merged(after[stops], doc_ends)
    gaps = np.diff(ends, prepend=0)
    words = _merged(after)
    stretch = np.searchsorted(ends, words)
    begun = ends - gaps
    inside = words[gaps[np.minimum(stretch, len(ends) - 1)] > LONGEST_STRETCH]
    step = (inside - begun[np.searchsorted(ends, inside)]) // LONGEST_STRETCH
    spare = inside[np.diff(step, prepend=-1) != 0]
    places = _merged(ends, spare)
    places = places[places > 0]
    costs = np.full(len(places), WORD_CUT)
    costs[np.searchsorted(places, ends)] = SENTENCE_CUT
    costs[np.searchsorted(places, doc_ends)] = 0
    return places, costs


def _bridged(places: np.ndarray, costs: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Add places where two neighbours lie more than ``capacity`` apart, as in a single endless word."""
    gaps = np.diff(places, prepend=0)
    wide = np.flatnonzero(gaps > capacity)
    if not len(wide):
        return places, costs
    more = np.concatenate([np.arange(places[k] - gaps[k] + capacity, places[k], capacity) for k in wide])
    where = np.searchsorted(places, more)
    return np.insert(places, where, more), np.insert(costs, where, WORD_CUT)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Lay documents end to end, in the order in which they are stored, and cut them into sequences.

    ``docs`` needs ``doc_id`` and ``text`` (null reads as empty); other columns are ignored. Each document
    is its token ids and ``end_id``. Returns one row per piece of a document in a sequence: ``doc_id``,
    ``start`` (ids of the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. No id is lost or repeated. An empty
    table gives an empty result. The file at ``tokenizer_path`` must be there on every machine.

    Each task packs what it reads, so nothing is shuffled. What is left at its end is cut into sequences
    whose lengths are powers of two, which need no padding.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 32
        ids, docs_left, places, costs = np.zeros(0, np.uint32), [], np.zeros(0, np.int64), np.zeros(0, np.int64)

        def pieces(cuts: list[int]) -> pa.RecordBatch:
            nonlocal sequence, ids, docs_left, places, costs
            rows: list[tuple] = []
            k, begin = 0, 0
            for cut in cuts:
                while k < len(docs_left) and docs_left[k][1] < cut:
                    doc_id, first, size = docs_left[k]
                    low, high = max(first, begin), min(first + size, cut)
                    rows.append((doc_id, low - first, high - low, ids[low:high].tobytes(), size, sequence, low - begin))
                    if first + size > cut:
                        break
                    k += 1
                begin, sequence = cut, sequence + 1
            ids, docs_left = ids[begin:], [(d, first - begin, size) for d, first, size in docs_left[k:]]
            costs, places = costs[places > begin], places[places > begin] - begin
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names=names)

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            for first, part in slices(batch.column("text"), SLICE):
                new, sizes, after, stops = encode(part)
                text_ends = np.cumsum(sizes)
                doc_ends = text_ends + np.arange(1, len(sizes) + 1)
                after = after + np.searchsorted(text_ends, after)  # earlier documents' end ids
                after = np.minimum(after, doc_ends[-1])
                more, their_costs = _cut_places(after, stops, doc_ends)
                doc_ids = batch.column("doc_id").slice(first, len(part)).to_pylist()
                docs_left += [(d, len(ids) + int(e) - int(n) - 1, int(n) + 1) for d, e, n in zip(doc_ids, doc_ends, sizes)]
                places = np.concatenate([places, more + len(ids)])
                costs = np.concatenate([costs, their_costs])
                ids = np.concatenate([ids, np.insert(new, text_ends, end_id)])
                places, costs = _bridged(places, costs, capacity)
                yield pieces(best_cuts(places, costs, capacity))
        rest, at = [], 0
        while at < len(ids):
            at += 1 << ((len(ids) - at).bit_length() - 1)
            rest.append(at)
        yield pieces(rest)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of the whole ``documents`` table in sequences of 4096 tokens, with a checksum of their ids."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
