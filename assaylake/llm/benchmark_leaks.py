"""Benchmark passages in training texts, found by random walks that turn edit distance into Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.words import ALPHANUMERIC, Words, mixed, slices, words_of

#: Passages with fewer words say too little to be told from chance.
LEAST_WORDS = 5
#: Passages with fewer words are told by the word pairs that edits leave, longer ones by word triples.
SHORT = 10
#: Least number of random walks over each passage and each window of text that may hold one, and of their steps together.
WALKS, WALKED_STEPS = 3, 240
#: Steps between the words of a walk that make up one sample.
SAMPLED_STEPS = (0, 3, 6)
#: Passages are walked over together if the longest has at most this many times the words of the shortest.
SIZE_RATIO = 1.25
#: Steps of walks over a text that are held in memory at a time.
STEPS_AT_A_TIME = 1 << 20
#: Text that is looked through at a time.
TEXT_BYTES = 1 << 20
#: Benchmark text that one pass over the documents looks for.
BLOCK_BYTES = 16 << 20


def passage_place(item: np.ndarray, text: np.ndarray, most: int) -> tuple[int, int, int]:
    """Fewest words to put in, leave out or change to turn ``item`` into a part of ``text``, its first word and length.

    Of equally good places it gives the last and shortest. Beyond ``most`` edits only their number counts.
    """
    edits, back = _edits(item[::-1], text[::-1], most, np.zeros(len(text) + 1, np.int64))
    first = len(text) - back
    if edits > most:
        return edits, first, 0
    rest = text[first : first + len(item) + most]
    return edits, first, _edits(item, rest, most, np.arange(len(rest) + 1))[1]


def _edits(item: np.ndarray, text: np.ndarray, most: int, row: np.ndarray) -> tuple[int, int]:
    """Fewest edits and the end of the part of ``text``; ``row`` has the cost of beginning at each word."""
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            break
    end = int(row.argmin())
    return int(row[end]), end


def _run_slots(hashes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A number of ``bits`` bits for each run of ``n`` words."""
    slots = np.full(max(len(hashes) - n + 1, 0), n, np.uint64)
    for k in range(n):
        slots = mixed(slots + hashes[k : k + len(slots)])
    return (slots >> np.uint64(64 - bits)).astype(np.int64)


def walked(hashes: np.ndarray, start: np.ndarray, steps: int, walks: int) -> np.ndarray:
    """Where random walks from each ``start`` stand, by step, walk and start.

    A walk notes its word at every step and then stays or goes on to the next one, as a random bit of the step and
    the word says. So two walks over equal words stay together, and after an edit they soon meet again: texts a
    few edits apart give notes that differ in few steps. At the end a walk stays at the last word.
    """
    at = np.empty((steps, walks, len(start)), np.int64)
    at[0] = start
    salt = mixed(np.arange(1, steps * walks + 1, dtype=np.uint64)).reshape(steps, walks, 1)
    for step in range(1, steps):
        here = at[step - 1]
        at[step] = here + (mixed(hashes[here] + salt[step]) >> np.uint64(63)).astype(np.int64)
        np.minimum(at[step], len(hashes) - 1, out=at[step])
    return at


def _sampled(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A key for the words noted at each sample of steps, by first step, walk and start."""
    notes, samples = hashes[at], len(at) - SAMPLED_STEPS[-1]
    keys = np.arange(samples * at.shape[1], dtype=np.uint64).reshape(samples, -1, 1)
    for later in SAMPLED_STEPS:
        keys = mixed(keys + notes[later : later + samples])
    return keys


class PassageIndex:
    """Benchmark passages by samples of the random walks over them.

    Passages of about one size form a class. Each of its walks takes two steps for every word of the shortest, which
    brings it to about the end, and is sampled from start to end. Short passages get more walks.
    """

    def __init__(self, ids: list[int], texts: pa.Array, edit_share: float) -> None:
        words = words_of(texts, ALPHANUMERIC)
        cuts = words.bounds()
        items = sorted(((i, words.hash[a:b]) for i, a, b in zip(ids, cuts[:-1], cuts[1:]) if b - a >= LEAST_WORDS), key=lambda x: len(x[1]))
        self.items = items
        self.sizes = np.array([len(w) for _, w in items], np.int64)
        self.most = (self.sizes * edit_share).astype(np.int64)
        #: How many words a run has by which windows are chosen, and how many runs of a passage its edits leave.
        self.run = np.where(self.sizes < SHORT, 2, 3)
        self.left = self.sizes - self.run + 1 - self.run * self.most
        self.bits = max(20, int(self.sizes.sum() * 16).bit_length())
        self.seen = {n: np.zeros(1 << self.bits, bool) for n in np.unique(self.run).tolist()}
        for (_, item), n in zip(items, self.run.tolist()):
            self.seen[n][_run_slots(item, n, self.bits)] = True
        #: By class: its passages, steps, sorted keys, which key ends may occur, and each key's passage and place in it.
        self.classes: list[tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        first = 0
        while first < len(items):
            longest = self.sizes[first] * SIZE_RATIO if self.sizes[first] >= SHORT else SHORT - 1
            end = int(np.searchsorted(self.sizes, longest, "right"))
            self.classes.append(self._walked_class(np.arange(first, end)))
            first = end

    def _walked_class(self, members: np.ndarray) -> tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        steps = 2 * int(self.sizes[members[0]])
        flat = np.concatenate([self.items[m][1] for m in members])
        begin = np.cumsum(self.sizes[members]) - self.sizes[members]
        at = walked(flat, begin, steps, max(WALKS, -(-WALKED_STEPS // steps)))
        # A sample that has one word twice, or words of the next passage, tells nothing.
        noted = np.stack([at[k : len(at) - SAMPLED_STEPS[-1] + k] for k in SAMPLED_STEPS])
        telling = (noted[1:] > noted[:-1]).all(0) & (noted[-1] < begin + self.sizes[members])
        every, which = _sampled(flat, at)[telling], np.nonzero(telling)[2]
        place = noted[0][telling] - begin[which]
        order = np.argsort(every, kind="stable")
        ends = np.zeros(1 << max(16, int(len(every) * 16).bit_length()), bool)
        ends[every & np.uint64(len(ends) - 1)] = True
        return members, steps, every[order], ends, members[which][order], place[order]

    def candidates(self, hashes: np.ndarray, text: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Text number, passage number, and begin and end of the words in which the passage may stand.

        ``text`` is the text number of each word, and ``bounds`` has the begin and end of each text.
        """
        total = {}
        for n, seen in self.seen.items():
            known = np.cumsum(seen[_run_slots(hashes, n, self.bits)])
            total[n] = np.concatenate([[0], known, np.full(n, known[-1])])
        found = [np.zeros((0, 4), np.int64)]
        for members, steps, keys, ends, key_member, key_place in self.classes:
            # An edit changes as many runs as a run has words, so a window worth walking over holds many of the benchmark's.
            n, width = int(self.run[members[0]]), int((self.sizes + self.most)[members[-1]])
            after = np.minimum(np.arange(len(hashes)) + width - n + 1, len(hashes))
            starts = np.flatnonzero(total[n][after] - total[n][: len(hashes)] >= self.left[members].min())
            walks = max(WALKS, -(-WALKED_STEPS // steps))
            for part in np.array_split(starts, len(starts) * steps * walks // STEPS_AT_A_TIME + 1):
                at = walked(hashes, part, steps, walks)
                own = _sampled(hashes, at).ravel()
                maybe = np.flatnonzero(ends[own & np.uint64(len(ends) - 1)])
                low, high = np.searchsorted(keys, own[maybe], "left"), np.searchsorted(keys, own[maybe], "right")
                count = high - low
                hit = np.repeat(np.arange(len(maybe)), count)
                key = low[hit] + np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
                word, member = at.ravel()[maybe[hit]], key_member[key]
                start, own_text = word - key_place[key], text[word]
                begin = np.maximum(start - self.most[member], bounds[own_text, 0])
                end = np.minimum(start + self.sizes[member] + self.most[member], bounds[own_text, 1])
                near = total[n][np.maximum(end - n + 1, begin)] - total[n][begin] >= self.left[member]
                found.append(np.unique(np.stack([own_text, member, begin, end], 1)[near], axis=0))
        places = np.unique(np.concatenate(found), axis=0)
        if not len(places):
            return places
        # Places of one passage that begin within its edits of each other are looked through as one.
        apart = (places[1:, :2] != places[:-1, :2]).any(1) | (places[1:, 2] - places[:-1, 2] > self.most[places[1:, 1]])
        first = np.flatnonzero(np.concatenate([[True], apart]))
        return np.concatenate([places[first, :3], np.maximum.reduceat(places[:, 3], first)[:, None]], 1)

    def found(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """The best place of each passage in each text: text number, passage id, first word, words, edits."""
        if not self.items or not len(words.hash):
            return
        # Empty words part the texts, so that a window can begin before a text that lacks a passage's first words.
        gap = int(self.most[-1]) + 3
        cuts = words.bounds()
        bounds = np.stack([cuts[:-1], cuts[1:]], 1) + gap * np.arange(1, len(cuts))[:, None]
        hashes = np.zeros(len(words.hash) + gap * len(cuts), np.uint64)
        hashes[np.arange(len(words.hash)) + gap * (words.text + 1)] = words.hash
        text_of = np.minimum(np.searchsorted(bounds[:, 1], np.arange(len(hashes)), "right"), len(bounds) - 1)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, member, begin, end in self.candidates(hashes, text_of, bounds).tolist():
            least = best.get((text, member), (int(self.most[member]) + 1, 0, 0))[0]
            if least:
                edits, first, length = passage_place(self.items[member][1], hashes[begin:end], least - 1)
                if edits < least:
                    best[text, member] = (edits, begin + first - int(bounds[text, 0]), length)
        for (text, member), (edits, first, length) in best.items():
            yield text, self.items[member][0], first, length, edits


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.2) -> DataFrame:
    """Find benchmark passages in documents, up to an edit distance of ``edit_share`` of their words.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are
    ignored. Words are compared without punctuation and A-Z lower-cased. Returns one row per document and passage
    found in it: ``doc_id``, ``item_id``, ``first_word`` and ``n_words`` of its best place, and ``edits``. Null and
    empty texts, and passages of fewer than LEAST_WORDS words, match nothing.

    The benchmark is looked for in blocks of bounded size, each in one pass over the documents without a shuffle.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    schema = "doc_id long, item_id long, first_word long, n_words long, edits int"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def scan(index: PassageIndex) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, part in slices(batch.column("text"), TEXT_BYTES):
                    rows = list(index.found(words_of(part, ALPHANUMERIC)))
                    if rows:
                        text, *rest = zip(*rows)
                        ids = batch.column("doc_id").take(pa.array([first + t for t in text]))
                        columns = [pa.array(c, pa.int64()) for c in rest[:3]] + [pa.array(rest[3], pa.int32())]
                        yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "item_id", "first_word", "n_words", "edits"])

        return texts.mapInArrow(run, schema)

    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        scanned = scan(PassageIndex(part["item_id"].to_pylist(), part["text"].combine_chunks(), edit_share))
        found = scanned if found is None else found.unionByName(scanned)
    return found


def leaked_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in the whole ``documents`` table."""
    return benchmark_passages(*(spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark")))
