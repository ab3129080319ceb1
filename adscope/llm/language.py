"""Language identification with a small byte-level convolutional network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope.llm.storage import corpus_table

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
# At most this many labelled documents of each language are used for fitting.
SAMPLE_PER_LANGUAGE = 1_000
UNKNOWN = "und"
_WINDOWS_AT_ONCE = 128


@dataclass
class LanguageModel:
    """Filters of several widths over bytes, pooled by maximum, then softmax.

    ``taps[w][k]`` holds, for each byte value, what it adds to every filter of
    width ``w`` when it stands at place ``k``; it is the filter applied to
    one-hot bytes.
    """

    languages: list[str]
    taps: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's highest response per window, and where it was."""
        found, places = [], []
        for taps in self.taps:
            span = windows.shape[1] - len(taps) + 1
            response = taps[0][windows[:, :span]]
            for k in range(1, len(taps)):
                response += taps[k][windows[:, k : k + span]]
            place = response.argmax(axis=1)
            found.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
            places.append(place)
        return np.concatenate(found, axis=1), np.concatenate(places, axis=1)

    @cached_property
    def pairs(self) -> list[list[np.ndarray]]:
        """The fitted filters' taps, summed for every pair of neighbouring bytes."""
        return [
            [(taps[k][:, None] + taps[k + 1]).reshape(1 << 16, -1) for k in range(0, len(taps) - 1, 2)]
            for taps in self.taps
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language, per window."""
        single = windows.astype(np.intp)
        double = single[:, :-1] << 8 | single[:, 1:]
        found = []
        for taps, pairs in zip(self.taps, self.pairs):
            span = windows.shape[1] - len(taps) + 1
            response = pairs[0].take(double[:, :span], axis=0)
            for i, more in enumerate(pairs[1:], 1):
                response += more.take(double[:, 2 * i : 2 * i + span], axis=0)
            if len(taps) % 2:
                response += taps[-1].take(single[:, len(taps) - 1 :], axis=0)
            found.append(response.max(axis=1))
        return _softmax(np.maximum(np.concatenate(found, axis=1), 0) @ self.weights + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def lower_bytes(text: str) -> bytes:
    """UTF-8 bytes of the lower-cased text, which is what the network sees."""
    return text.lower().encode("utf-8")


def byte_windows(data: bytes, size: int = WINDOW_BYTES) -> np.ndarray:
    """All of ``data`` as rows of ``size`` bytes, the last one padded with zeros."""
    rows = max(1, -(-len(data) // size))
    return np.frombuffer(data.ljust(rows * size, b"\0"), np.uint8).reshape(rows, size)


def fit_language_model(
    texts: list[str], languages: list[str], epochs: int = 5, batch: int = 64, seed: int = 0
) -> LanguageModel:
    """Train the network on one window of each text by Adam steps.

    Every second text is also shown cut to a random short length, so that
    short documents are recognised too.  Without texts the model knows no
    language.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    model = LanguageModel(
        names,
        [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    if not names:
        return model
    data, target = [], []
    for i, (text, language) in enumerate(zip(texts, languages)):
        raw = lower_bytes(text)[:WINDOW_BYTES]
        for part in (raw, raw[: int(rng.integers(4, 64))])[: 1 + i % 2]:
            data.append(byte_windows(part)[0])
            target.append(names.index(language))
    x, y = np.stack(data), np.array(target)
    params = [*model.taps, model.weights, model.bias]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    steps = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            steps += 1
            for p, g, m, v in zip(params, _gradients(model, x[rows], y[rows]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.005 * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
    return model


def _gradients(model: LanguageModel, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy; only the pooled places pass any on."""
    pooled, places = model.pooled(x)
    active = np.maximum(pooled, 0)
    error = _softmax(active @ model.weights + model.bias)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = (error @ model.weights.T) * (pooled > 0)
    out = []
    rows = np.arange(len(x))[:, None]
    for i, taps in enumerate(model.taps):
        part = slice(i * FILTERS, (i + 1) * FILTERS)
        grad = np.zeros_like(taps)
        for k in range(len(taps)):
            np.add.at(grad[k], (x[rows, places[:, part] + k], np.arange(FILTERS)), back[:, part])
        out.append(grad)
    return [*out, active.T @ error, error.sum(axis=0)]


def train_on(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a bounded sample of ``labelled(text, lang)`` rows.

    The sample takes, for each language, the ``per_language`` rows with the
    smallest text hashes, and of each a window from a place that the hash
    names.  Rows with a null or letterless text or a null language are not
    used.
    """
    key = F.xxhash64("text")
    room = F.greatest(F.length("text") - WINDOW_BYTES // 2, F.lit(1))
    excerpt = F.expr("text").substr((F.pmod(key, room) + 1).cast("int"), F.lit(WINDOW_BYTES))
    newest = Window.partitionBy("lang").orderBy("key", "excerpt")
    sample = (
        labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", key.alias("key"), excerpt.alias("excerpt"))
        .withColumn("place", F.row_number().over(newest))
        .filter(F.col("place") <= per_language)
        .orderBy("lang", "place")
        .collect()
    )
    return fit_language_model([r["excerpt"] for r in sample], [r["lang"] for r in sample])


def _classify(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """Best language and its mean probability over all windows of each text."""
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    known = [i for i, t in enumerate(texts) if model.languages and t and any(map(str.isalpha, t))]
    at = 0
    while at < len(known):
        group, windows = [], []
        while at < len(known) and sum(map(len, windows)) < _WINDOWS_AT_ONCE:
            group.append(known[at])
            windows.append(byte_windows(lower_bytes(texts[known[at]])))
            at += 1
        rows = np.concatenate(windows)
        found = [
            model.probabilities(rows[k : k + _WINDOWS_AT_ONCE]) for k in range(0, len(rows), _WINDOWS_AT_ONCE)
        ]
        first = np.cumsum([0, *map(len, windows[:-1])])
        means = np.add.reduceat(np.concatenate(found), first) / np.array([[len(w)] for w in windows])
        for i, mean in zip(group, means):
            names[i], scores[i] = model.languages[mean.argmax()], min(1.0, float(mean.max()))
    return names, scores


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    A text is cut into windows of fixed length that cover all of it; its
    language has the highest mean probability over them.  A null text or one
    without a letter gets ``und`` with score 0, and so does every text if the
    model knows no language.  Rows are kept one to one, columns named
    lang_pred and score are replaced, and all others are passed on.
    """
    # All other columns travel as one, so that no name of theirs can clash.
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    others = [c for c in kept if c != "text"]
    rows = docs.select("text", F.struct(*(others or [F.lit(0)])).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = _classify(model, b.column(0).to_pylist())
            columns = [*b.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["text", "row", "lang_pred", "score"])

    schema = rows.select("*").schema.add("lang_pred", "string").add("score", "double")
    back = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in kept]
    return rows.mapInArrow(run, schema).select(*back, "lang_pred", "score")


def held_out() -> F.Column:
    """One document in four, by its id, that the model never learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, from a model fitted on the others."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = train_on(docs.filter(~held_out()).select("text", "lang"))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score")
