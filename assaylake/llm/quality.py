"""Text quality by support vectors over n-gram indicators scaled with naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.labelled import held_out, training_texts
from assaylake.llm.storage import stored
from assaylake.llm.words import NOT_SPACE, first_of_each, mixed, slices, words_of

#: N-grams are hashed into so many columns.
COLUMN_BITS = 18
COLUMNS = 1 << COLUMN_BITS
#: Labelled documents that log-count ratios are taken from at most, and those of them that the linear model is fitted on.
MOST_LABELS, FIT_ROWS = 200_000, 8000
#: Largest weight of one document, and passes over the sample.
BOX, PASSES = 1.0, 12

_BYTES = np.arange(256)
#: Kind of a byte: small letter, digit, white space or control, mark, beyond ASCII.
_KIND = np.select([(_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57), _BYTES <= 32, _BYTES >= 128], [0, 1, 2, 4], 3).astype(np.uint64)


def indicators(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and column of every n-gram that occurs in each text, once each, in any order.

    N-grams are single words, word pairs, and triples of word forms: the kinds of a word's first and last
    byte, its length class, and whether it repeats the word before it.
    """
    words = words_of(column, NOT_SPACE)
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    same = np.zeros(n, np.uint64)
    same[1:] = words.hash[1:] == words.hash[:-1]
    length = np.minimum(words.length, 31).astype(np.uint64) // np.uint64(4)
    form = ((_KIND[words.data[words.start]] * np.uint64(5) + _KIND[words.data[words.start + words.length - 1]]) * np.uint64(8) + length) * np.uint64(2) + same
    found, text = [words.hash], [words.text]
    for size, values in ((2, words.hash), (3, form)):
        runs = np.full(max(n - size + 1, 0), size, np.uint64)
        for k in range(size):
            runs = mixed(runs) + values[k : k + len(runs)]
        whole = words.text[: len(runs)] == words.text[size - 1 :] if len(runs) else np.zeros(0, bool)
        found.append(mixed(runs)[whole])
        text.append(words.text[: len(runs)][whole])
    keys = (np.concatenate(text) << COLUMN_BITS) | (np.concatenate(found) >> np.uint64(64 - COLUMN_BITS)).astype(np.int64)
    keys = keys[first_of_each(keys)]
    return keys >> COLUMN_BITS, keys & (COLUMNS - 1)


@dataclass
class QualityModel:
    """Weights by n-gram column, with the line that turns a text's mean-free sum into log odds."""

    weights: np.ndarray
    scales: np.ndarray
    bias: float
    slope: float
    shift: float

    def margins(self, text: np.ndarray, column: np.ndarray, n_texts: int) -> np.ndarray:
        norm = np.sqrt(np.bincount(text, self.scales[column] ** 2, n_texts)) + 1e-12
        return np.bincount(text, self.weights[column], n_texts) / norm + self.bias

    def scores(self, column: pa.Array) -> np.ndarray:
        margins = self.margins(*indicators(column), len(column))
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _support_vectors(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Hinge-loss weights over ratio-scaled indicators of unit length, by dual coordinate descent."""
    weights, bias = np.zeros(COLUMNS), 0.0
    signs = np.where(labels == 1, 1.0, -1.0)
    values = [ratios[r] / (np.sqrt((ratios[r] ** 2).sum()) + 1e-12) for r in rows]
    # Both classes weigh the same in total.
    box = BOX * len(rows) / (2 * np.maximum(np.where(labels == 1, (labels == 1).sum(), (labels == 0).sum()), 1))
    dual = np.zeros(len(rows))
    rng = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - gradient / 2, 0.0), box[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * signs[i] * values[i]
                bias += (new - dual[i]) * signs[i]
                dual[i] = new
    return weights, bias


def _log_odds_line(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that fit the labels' log odds to the margins, by Newton steps."""
    x = np.stack([margins, np.ones(len(margins))], 1)
    # Targets a little inside 0 and 1 keep the line finite when the classes part cleanly.
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * line)
        line = line + np.clip(step, -2, 2)
    return float(line[0]), float(line[1])


def fit_quality_model(training: DataFrame) -> QualityModel:
    """Learn from ``text``, ``label`` and ``fit`` (which rows the linear model sees, a bounded number).

    The log-count ratios come from all rows. Without any row, or with one class only, every text scores
    that class's share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, COLUMNS), np.int64)
        names = ["column", "negative", "positive", "label", "columns"]
        for batch in batches:
            label, fit = batch.column("label").to_numpy(), batch.column("fit").to_numpy(zero_copy_only=False)
            for first, part in slices(batch.column("text")):
                text, column = indicators(part)
                own = label[first : first + len(part)]
                for k in (0, 1):
                    counts[k] += np.bincount(column[own[text] == k], minlength=COLUMNS)
                chosen = np.flatnonzero(fit[first : first + len(part)])
                if len(chosen):
                    none = pa.nulls(len(chosen), pa.int64())
                    lists = pa.array([column[text == i].astype(np.int32) for i in chosen], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([none, none, none, pa.array(own[chosen], pa.int32()), lists], names=names)
        used = np.flatnonzero(counts.sum(0))
        none = [pa.nulls(len(used), pa.int32()), pa.nulls(len(used), pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used]), *none], names=names)

    found = stored(training.mapInArrow(run, "column long, negative long, positive long, label int, columns array<int>"), "ngram_counts")
    counts = found.where("column is not null").groupBy("column").agg(F.sum("negative").alias("n"), F.sum("positive").alias("p")).toArrow()
    sample = found.where("column is null").select("label", "columns").toArrow()
    smooth = np.ones((2, COLUMNS))
    at = counts["column"].to_numpy()
    smooth[0, at] += counts["n"].to_numpy()
    smooth[1, at] += counts["p"].to_numpy()
    ratios = np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())
    labels = sample["label"].to_numpy()
    share = (labels.sum() + 1) / (len(labels) + 2)
    if len(np.unique(labels)) < 2:
        return QualityModel(np.zeros(COLUMNS), ratios, 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = [np.asarray(r, np.int64) for r in sample["columns"].to_numpy()]
    # A fifth of the sample sets the scale of the scores.
    tune = np.arange(len(rows)) % 5 == 0
    if len(np.unique(labels[~tune])) < 2 or len(np.unique(labels[tune])) < 2:
        tune[:] = True
        learn = tune
    else:
        learn = ~tune
    weights, bias = _support_vectors([r for r, x in zip(rows, learn) if x], labels[learn], ratios)
    model = QualityModel((weights * ratios).astype(np.float32), ratios.astype(np.float32), bias, 1.0, 0.0)
    text = np.repeat(np.arange(tune.sum()), [len(r) for r, x in zip(rows, tune) if x])
    margins = model.margins(text, np.concatenate([r for r, x in zip(rows, tune) if x]), int(tune.sum()))
    model.slope, model.shift = _log_odds_line(margins, labels[tune])
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every text; null and empty texts score as texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(part)), pa.array(model.scores(part).astype(np.float64))], names=["doc_id", "score"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from the labels of four fifths of it."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality_model(training_texts(docs, labels, "quality", FIT_ROWS, MOST_LABELS))
    return quality_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
