"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text, the
strongest answer of each filter in a window is kept, and a softmax layer turns
these into languages.  The network is trained in numpy on a bounded sample of
labelled text and applied to every window of every document in Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.text import SLICE_BYTES, slices, utf8

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BYTE_FEATURES = 8

# Labelled documents that training reads at most, and windows of their whole texts that it learns from at most.
SAMPLE_DOCUMENTS = 4096
SAMPLE_WINDOWS = 12_288

UNKNOWN = "und"

# A-Z count as a-z.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


@dataclass
class ByteNetwork:
    """Trained weights: byte features, one filter bank per width, and the softmax layer."""

    languages: list[str]
    features: np.ndarray
    banks: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray


def windows_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows, zeros after a text's end; with each window's text number."""
    lengths = np.diff(starts)
    per_text = -(-lengths // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(lengths)), per_text)
    first = np.cumsum(per_text) - per_text
    windows = np.zeros((len(owner), WINDOW_BYTES), np.uint8)
    shift = np.repeat(first * WINDOW_BYTES - starts[:-1], lengths)
    windows.reshape(-1)[np.arange(len(data)) + shift] = FOLD[data]
    return windows, owner


def _unfold(features: np.ndarray, width: int) -> np.ndarray:
    """Features of ``width`` neighbouring bytes at every place where the widest filter fits."""
    places = features.shape[1] - max(WIDTHS) + 1
    return np.concatenate([features[:, i:i + places] for i in range(width)], axis=2)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 400, batch: int = 96,
          rate: float = 0.01, seed: int = 1) -> ByteNetwork:
    """Fit the network with Adam on labelled windows; training windows are cut to random lengths."""
    rng = np.random.default_rng(seed)
    sizes = [(256, BYTE_FEATURES), *[(w * BYTE_FEATURES, FILTERS) for w in WIDTHS]]
    weights = [rng.normal(0, (1 if i == 0 else 1 / np.sqrt(s[0])), s) for i, s in enumerate(sizes)]
    total = FILTERS * len(WIDTHS)
    weights += [np.zeros(total), rng.normal(0, 0.1, (total, len(languages))), np.zeros(len(languages))]
    weights = [w.astype(np.float32) for w in weights]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        x, y = windows[pick].copy(), labels[pick]
        x[np.arange(WINDOW_BYTES) >= rng.integers(12, 2 * WINDOW_BYTES, batch)[:, None]] = 0
        features, banks, bias, dense, dense_bias = weights[0], weights[1:-3], *weights[-3:]
        embedded = features[x]
        unfolded = [_unfold(embedded, w) for w in WIDTHS]
        answers = [u @ b for u, b in zip(unfolded, banks)]
        best = [a.argmax(axis=1) for a in answers]
        pooled = np.concatenate([np.take_along_axis(a, b[:, None], 1)[:, 0] for a, b in zip(answers, best)], 1) + bias
        active = np.maximum(pooled, 0)
        logits = active @ dense + dense_bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = chance
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ dense.T) * (pooled > 0)
        slopes = [np.zeros_like(features)]
        rows = np.arange(batch)[:, None]
        for i, (u, b, bank) in enumerate(zip(unfolded, best, banks)):
            own = back[:, i * FILTERS:(i + 1) * FILTERS]
            slopes.append(np.einsum("nfk,nf->kf", u[rows, b], own))
            seen = own[:, :, None] * bank.T
            for j in range(WIDTHS[i]):
                np.add.at(slopes[0], x[rows, b + j], seen[:, :, j * BYTE_FEATURES:(j + 1) * BYTE_FEATURES])
        slopes += [back.sum(0), active.T @ error, error.sum(0)]
        for w, g, m, s in zip(weights, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-7)
    return ByteNetwork(languages, weights[0], weights[1:-3], *weights[-3:])


class Predictor:
    """Applies a network with lookup tables.

    What a filter makes of two neighbouring bytes depends on this pair alone,
    so all answers are read from tables by pairs of bytes and added up.
    """

    def __init__(self, network: ByteNetwork):
        self.network = network
        taps = [b.reshape(w, BYTE_FEATURES, FILTERS) for w, b in zip(WIDTHS, network.banks)]

        def pairs(at: int, chosen: list[np.ndarray]) -> np.ndarray:
            tables = []
            for tap in chosen:
                left = network.features @ tap[at]
                right = network.features @ tap[at + 1] if at + 1 < len(tap) else np.zeros_like(left)
                tables.append((left[:, None] + right[None]).reshape(1 << 16, FILTERS))
            return np.ascontiguousarray(np.concatenate(tables, axis=1))

        self.first, self.second = pairs(0, taps), pairs(2, taps[1:])

    def windows(self, windows: np.ndarray, block: int = 16) -> np.ndarray:
        """Chance of each language for each window."""
        pooled = np.empty((len(windows), self.first.shape[1]), np.float32)
        for at in range(0, len(windows), block):
            part = windows[at:at + block].astype(np.intp)
            pair = (part[:, :-1] << 8) + part[:, 1:]
            answers = self.first.take(pair[:, :-2], axis=0)
            answers[:, :, FILTERS:] += self.second.take(pair[:, 2:], axis=0)
            pooled[at:at + block] = answers.max(axis=1)
        logits = np.maximum(pooled + self.network.bias, 0) @ self.network.dense + self.network.dense_bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        return chance / chance.sum(1, keepdims=True)

    def texts(self, column: pa.Array) -> np.ndarray:
        """Chance of each language for each text: the mean over its windows, by their bytes."""
        data, starts = utf8(column)
        windows, owner = windows_of(data, starts)
        weight = np.count_nonzero(windows, axis=1)
        chances = self.windows(windows) * weight[:, None]
        total = np.stack([np.bincount(owner, c, len(column)) for c in chances.T], axis=1)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-30)


def labelled_sample(docs: DataFrame, text_col: str, lang_col: str, limit: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Windows from the whole texts of at most ``limit`` labelled documents, with about as many of each language.

    Documents are drawn by a hash of their text, so that the same table gives
    the same sample; rare languages get an earlier place in the draw, and copies
    count once.  Every drawn document gives one window from anywhere in its text,
    then every longer one a second, and so on up to ``SAMPLE_WINDOWS``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            windows, owner = windows_of(*utf8(part.column("text")))
            luck = np.random.default_rng(1).permutation(len(owner))
            order = np.lexsort((luck, owner))
            turn = np.arange(len(owner)) - np.searchsorted(owner, owner)
            yield pa.RecordBatch.from_arrays(
                [part.column("lang").take(pa.array(owner)), pa.array(turn), pa.array([w.tobytes() for w in windows[order]], pa.binary())],
                ["lang", "turn", "window"])

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    keyed = labelled.withColumn("key", F.xxhash64("text"))
    keys = keyed.select("lang", "key").distinct()
    luck = (F.pmod("key", F.lit(1 << 30)) + 1) / float(1 << 30)
    drawn = (keys.join(keys.groupBy("lang").agg(F.count("*").alias("total")), "lang")
             .orderBy(-F.log(luck) * F.col("total"), "lang", "key").limit(limit).select("lang", "key"))
    texts = keyed.join(F.broadcast(drawn), ["lang", "key"], "left_semi").select("lang", "text")
    return (texts.mapInArrow(cut, "lang string, turn long, window binary").distinct()
            .orderBy("turn", F.xxhash64("window"), "lang").limit(SAMPLE_WINDOWS).select("lang", "window"))


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    limit: int = SAMPLE_DOCUMENTS) -> ByteNetwork | None:
    """Train a network on labelled documents; None if no document has a label and a letter.

    At most ``limit`` documents are read for that, whatever the size of the table.
    """
    sample = labelled_sample(docs, text_col, lang_col, limit).toPandas()
    if not len(sample):
        return None
    languages = sorted(set(sample["lang"]))
    windows = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW_BYTES)
    return train(windows, np.array([languages.index(lang) for lang in sample["lang"]]), languages)


def language(text: Column, network: ByteNetwork | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for every whole text.

    Null text and text without a letter are ``und`` with score 0, and so is
    every text if there is no network.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown

    @F.arrow_udf("struct<lang:string, score:double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor, names = Predictor(network), np.array(network.languages, object)
        for column in texts:
            answers, at = [np.zeros((0, len(names)))], 0
            sizes = np.cumsum(np.diff(utf8(column)[1]))
            while at < len(column):
                done = sizes[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
                answers.append(predictor.texts(column.slice(at, stop - at)))
                at = stop
            chances = np.concatenate(answers)
            yield pa.StructArray.from_arrays([pa.array(names[chances.argmax(axis=1)], pa.string()),
                                              pa.array(np.minimum(chances.max(axis=1), 1.0))], ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(F.coalesce(text, F.lit("")))).otherwise(unknown)
