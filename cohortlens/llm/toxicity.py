"""Toxicity scores of texts from a convolutional classifier trained in numpy.

Words are hashed to buckets; buckets that enough labelled texts hold get an embedding. Filters over one,
two and three words run over the whole text, each keeps its highest response, and these give the
score. Training needs only a bounded sample of labelled rows and runs in the Spark driver; scoring runs
in the tasks. Thresholds are set for each language on labelled rows that training did not see.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cohortlens.llm.text_arrays import ASCII_SIGNS, text_slices, with_columns, word_hashes
from cohortlens.session import let_workers_import

SAMPLE_ROWS = 8_000  # labelled texts that training and calibration read
BUCKETS = 1 << 22
MIN_TEXTS = 4  # labelled texts that must hold a word
WIDTHS = (1, 2, 3)
FILTERS = 8  # of each width
DIMENSIONS = 8
EPOCHS = 12
BATCH = 64
CALIBRATION_SHARE = 0.25
MIN_LANGUAGE_ROWS = 100  # labelled texts of a language for a threshold of its own
_PAD = max(WIDTHS) - 1


def word_buckets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, the bucket of each word, each row's range of words."""
    for first, data, offsets in text_slices(texts):
        hashes, ranges = word_hashes(data, offsets, breaks=ASCII_SIGNS)
        yield first, (hashes >> np.uint64(42)).astype(np.uint32), ranges


def _padded(words: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put empty places (0) after each row, so that filters never reach into the next one."""
    rows = np.arange(len(ranges) - 1)
    out = np.zeros(len(words) + _PAD * len(rows), np.int32)
    out[np.arange(len(words)) + np.repeat(_PAD * rows, np.diff(ranges))] = words
    return out, ranges[:-1] + _PAD * rows


@dataclass
class TextClassifier:
    place: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.int32))  # bucket -> embedding; 0: none
    embeddings: np.ndarray = field(default_factory=lambda: np.zeros((1, DIMENSIONS), np.float32))
    filters: list[np.ndarray] = field(default_factory=lambda: [np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS])
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS * len(WIDTHS), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FILTERS * len(WIDTHS), np.float32))
    bias: float = -5.0
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def responses(self, words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
        """The response of every filter at every place, for each width."""
        found = []
        for kernel in self.filters:
            total = (self.embeddings @ kernel[0])[words]
            for step in range(1, len(kernel)):
                total[:-step] += (self.embeddings @ kernel[step])[words[step:]]
            found.append(total)
        return found

    def logits(self, buckets: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        words, starts = _padded(self.place[buckets], ranges)
        highest = [np.maximum.reduceat(r, starts, axis=0) for r in self.responses(words, starts)]
        return np.maximum(np.hstack(highest) + self.offsets, 0) @ self.weights + self.bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that separates the labels with the fewest errors, in the middle of its gap."""
    order = np.argsort(logits)
    logits, toxic = logits[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    k = int(best[len(best) // 2])
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    return float((edges[k] + edges[k + 1]) / 2)


def train(texts: list[np.ndarray], toxic: np.ndarray, languages: list[str | None], seed: int = 5) -> TextClassifier:
    """Fit the classifier and its thresholds to texts given as word buckets.

    Without texts of both labels the result scores every text near 0.
    """
    model, random = TextClassifier(), np.random.default_rng(seed)
    toxic = np.asarray(toxic, np.float32)
    if len(texts) < 2 or toxic.min() == toxic.max():
        return model
    order = random.permutation(len(texts))
    held = order[:max(1, int(CALIBRATION_SHARE * len(texts)))]
    fitted = order[len(held):]
    in_toxic = np.concatenate([np.unique(texts[k]) for k in fitted if toxic[k]] or [np.zeros(0, np.uint32)])
    in_any = np.concatenate([np.unique(texts[k]) for k in fitted])
    buckets, counts = np.unique(in_any, return_counts=True)
    buckets, counts = buckets[counts >= MIN_TEXTS], counts[counts >= MIN_TEXTS]
    found, hits = np.unique(in_toxic, return_counts=True)
    own = np.zeros(len(buckets))
    if len(found):
        at = np.minimum(np.searchsorted(found, buckets), len(found) - 1)
        own = np.where(found[at] == buckets, hits[at], 0)
    model.place[buckets] = np.arange(1, len(buckets) + 1)
    # The first dimension starts from how much more often toxic texts hold the word than chance would have it.
    expected = counts * max(float(toxic[fitted].mean()), 1e-3)
    model.embeddings = random.normal(0, 0.1, (len(buckets) + 1, DIMENSIONS)).astype(np.float32)
    model.embeddings[1:, 0] = np.clip((own - expected) / np.sqrt(expected + 1) / 4, -1, 2)
    model.embeddings[0] = 0
    model.filters = [random.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in model.filters:
        kernel[0, 0] += 0.5
    model.weights = np.full(FILTERS * len(WIDTHS), 0.2, np.float32)
    model.bias = -2.0

    values = [model.embeddings, *model.filters, model.offsets, model.weights, np.array([model.bias], np.float32)]
    first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(fitted), max(1, len(fitted) // BATCH)):
            ranges = np.cumsum([0, *(len(texts[k]) for k in batch)])
            words, starts = _padded(model.place[np.concatenate([texts[k] for k in batch])], ranges)
            sizes, gradients = np.diff([*starts, len(words)]), [np.zeros_like(v) for v in values]
            responses = model.responses(words, starts)
            highest = [np.maximum.reduceat(r, starts, axis=0) for r in responses]
            active = np.maximum(np.hstack(highest) + model.offsets, 0)
            error = (_sigmoid(active @ values[-2] + values[-1][0]) - toxic[batch]) / len(batch)
            gradients[-2][:], gradients[-1][0] = error @ active, error.sum()
            back = np.outer(error, values[-2]) * (active > 0)
            gradients[-3][:] = back.sum(axis=0)
            for number, (kernel, response, top) in enumerate(zip(model.filters, responses, highest)):
                place, which = np.nonzero(response == np.repeat(top, sizes, axis=0))
                row = np.searchsorted(starts, place, "right") - 1
                _, once = np.unique(row * FILTERS + which, return_index=True)  # of equal responses the first
                place, which, row = place[once], which[once], row[once]
                share = back[row, number * FILTERS + which][:, None]
                for offset in range(len(kernel)):
                    word = words[np.minimum(place + offset, len(words) - 1)]
                    np.add.at(gradients[0], word, share * kernel[offset][:, which].T)
                    np.add.at(gradients[1 + number][offset].T, which, share * model.embeddings[word])
            gradients[0][0] = 0
            step += 1
            for value, gradient, mean, square in zip(values, gradients, first, second):  # Adam
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient * gradient - square)
                value -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-7)
    model.bias = float(values[-1][0])

    ranges = np.cumsum([0, *(len(texts[k]) for k in held)])
    logits = model.logits(np.concatenate([texts[k] for k in held]), ranges)
    if 0 < toxic[held].sum() < len(held):
        cut = _best_cut(logits, toxic[held])
        model.bias -= cut  # so that 0.5 is the best single threshold
        logits -= cut
        spoken = np.array([language or "" for language in languages], object)[held]
        for language in sorted(set(spoken) - {""}):
            rows = spoken == language
            if rows.sum() >= MIN_LANGUAGE_ROWS and 0 < toxic[held][rows].sum() < rows.sum():
                model.thresholds[language] = float(_sigmoid(np.array(_best_cut(logits[rows], toxic[held][rows]))))
    return model


def _as_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, buckets, ranges in word_buckets(batch["text"]):
            part = batch.slice(first, len(ranges) - 1)
            words = [buckets[a:b].tobytes() for a, b in zip(ranges[:-1], ranges[1:])]
            yield pa.RecordBatch.from_arrays([part["toxic"], part["lang"], pa.array(words, pa.binary())],
                                             names=["toxic", "lang", "words"])


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 language_column: str = "lang", label_column: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> TextClassifier:
    """Train on at most `sample_rows` labelled documents, chosen by a hash of their id.

    Rows without a label or without a document are not used.
    """
    let_workers_import(documents.sparkSession)
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).alias("key"), F.col(label_column).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("key"), "key", "toxic").limit(sample_rows))
    texts = documents.select(F.col(id_column).alias("key"), F.col(text_column).alias("text"),
                             F.col(language_column).cast("string").alias("lang"))
    rows = (texts.join(F.broadcast(chosen), "key")  # at most sample_rows small rows
            .select("toxic", "lang", "text").mapInArrow(_as_buckets, "toxic int, lang string, words binary").toArrow())
    return train([np.frombuffer(w, np.uint32) for w in rows["words"].to_pylist()],
                 rows["toxic"].to_numpy(), rows["lang"].to_pylist())


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: TextClassifier = shared.value
        for batch in batches:
            for first, buckets, ranges in word_buckets(batch["text"]):
                part = batch.slice(first, len(ranges) - 1)
                scores = _sigmoid(model.logits(buckets, ranges).astype(np.float64))
                limits = np.array([model.thresholds.get(x, model.threshold) for x in part["lang"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(scores), pa.array(scores >= limits), *part.columns[3:]],
                                                 names=["id", "score", "toxic", *part.schema.names[3:]])
    return run


def score_toxicity(documents: DataFrame, model: TextClassifier, id_column: str = "doc_id", text_column: str = "text",
                   language_column: str = "lang", carry: Sequence[str] = ()) -> DataFrame:
    """(id, score, toxic) for every whole text.

    The score lies between 0 and 1 and depends on the text alone; `toxic` compares it with the threshold
    of the row's language, or with 0.5 where the language is null or has none. A null or empty text gets
    the score of a text without words. Rows with null or repeated ids are scored like all others.
    The columns in `carry` come back with their row; their names must differ from all names used here.
    """
    let_workers_import(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                             F.col(language_column).cast("string").alias("lang"), *[F.col(c) for c in carry])
            .mapInArrow(_scores(shared), with_columns("id long, score double, toxic boolean", documents, carry)).withColumnRenamed("id", id_column))
