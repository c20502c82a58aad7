"""Toxicity scores from a convolutional text classifier, trained and run in numpy.

Words become sums of hashed embeddings: of the whole word and of its first bytes, so that
inflected forms of one stem are alike. Filters over one, two and three words are pooled to their
highest value in the whole text, however long it is.

Training begins on a small share of the labelled texts in one task, so that the filters come to
stand for something. Then every partition of all labelled texts goes on from there, and what
they learned is averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.llm.tables import read_table, store
from cardlife.llm.words import ALPHANUMERIC, LOWER, find_words, mix, slices

WIDTHS = (1, 2, 3)
#: Values of an embedding, and filters of each width: the same, so that all parameters are rows of one table.
DIMENSIONS = FILTERS = 16
BUCKETS = 1 << 15
#: Leading bytes of a word that are embedded besides the whole word.
STEMS = (4, 6)
#: About the most texts, and their bytes, that training begins on.
START_ROWS = 5000
START_BYTES = 1 << 25
#: How often training then goes through all labelled texts.
ROUNDS = 2
#: Texts that one task learns from before the tasks' results are averaged.
PART_ROWS = 10_000
#: One in so many labelled texts isn't trained on but sets the thresholds.
_HELD = 4
_FOLDS = 5
_PADDING = max(WIDTHS)
_SLICE = 1 << 18
_TRAINED_SLICE = 1 << 22


def token_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (one column each for the word and its stems) and each text's first row.

    ``_PADDING`` rows of zeros end each text, so that filters don't reach into the next one and
    a text without words has a place too.
    """
    words = find_words(texts, ALPHANUMERIC)
    hashes = [words.hashes(lower=True)]
    padded = np.append(LOWER[words.buffer], np.zeros(max(STEMS), np.uint8))
    for size in STEMS:
        key = np.zeros(len(words.starts), dtype=np.uint64)
        for k in range(size):
            byte = padded[words.starts + k].astype(np.uint64)
            key |= np.where(words.starts + k < words.ends, byte, np.uint64(0)) << np.uint64(8 * k)
        hashes.append(mix(key + np.uint64(size)))
    counts = words.counts()
    firsts = words.bounds[:-1] + _PADDING * np.arange(len(counts))
    rows = np.zeros((len(words.starts) + _PADDING * len(counts), len(hashes)), dtype=np.int32)
    places = np.arange(len(words.starts)) + np.repeat(_PADDING * np.arange(len(counts)), counts)
    for column, h in enumerate(hashes):
        rows[places, column] = 1 + column * BUCKETS + (h % np.uint64(BUCKETS)).astype(np.int32)
    return rows, firsts


@dataclass
class TextClassifier:
    """Weights of the network; ``shift`` moves the score at which both classes are as likely to 0.5."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def start(cls, seed: int = 7) -> TextClassifier:
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(0, 0.02, (1 + BUCKETS * (1 + len(STEMS)), DIMENSIONS)).astype(np.float32)
        embeddings[0] = 0
        filters = [rng.normal(0, 0.4, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        biases = [np.zeros(FILTERS, dtype=np.float32) for _ in WIDTHS]
        weights = rng.normal(0, 0.3, FILTERS * len(WIDTHS)).astype(np.float32)
        return cls(embeddings, filters, biases, weights)

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Word vectors, and every filter's value at every place."""
        vectors = self.embeddings[rows[:, 0]]
        for column in range(1, rows.shape[1]):
            vectors += self.embeddings[rows[:, column]]
        padded = np.concatenate([vectors, np.zeros((max(WIDTHS), DIMENSIONS), np.float32)])
        values = []
        for kernel, bias in zip(self.filters, self.biases, strict=True):
            out = padded[: len(rows)] @ kernel[0] + bias
            for k in range(1, len(kernel)):
                out += padded[k : k + len(rows)] @ kernel[k]
            values.append(out)
        return padded, values

    def logits(self, texts: pa.Array) -> np.ndarray:
        out = []
        for first, last in slices(texts, _SLICE):
            rows, firsts = token_ids(texts[first:last])
            _, values = self.responses(rows)
            ends = np.append(firsts[1:], len(rows)) - _PADDING
            pooled = []
            for value in values:
                # places after a text's first padding row would see the next text
                for k in range(1, _PADDING):
                    value[ends + k] = -np.inf
                pooled.append(np.maximum.reduceat(value, firsts))
            pooled = np.maximum(np.concatenate(pooled, axis=1), 0)
            out.append(pooled @ self.weights + self.bias)
        return np.concatenate(out).astype(np.float64) if out else np.empty(0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.shifted(self.logits(texts))

    def shifted(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(logits - self.shift, -30, 30)))

    def settle(self, logits: np.ndarray, toxic: np.ndarray, other: np.ndarray, languages: np.ndarray) -> None:
        """Set the middle score and each language's threshold from how many texts of each class have which logit.

        A language with fewer than 10 texts of a class keeps the threshold 0.5.
        """
        if toxic.sum() and other.sum():
            self.shift = best_threshold(logits, toxic, other)
        scores = self.shifted(logits)
        for language in sorted({x for x in languages if x}):
            own = languages == language
            if min(toxic[own].sum(), other[own].sum()) >= 10:
                self.thresholds[language] = float(np.clip(best_threshold(scores[own], toxic[own], other[own]), 0.05, 0.95))


def _step(value: np.ndarray, gradient: np.ndarray, squares: np.ndarray, rate: float) -> None:
    squares += gradient**2
    value -= rate * gradient / np.sqrt(squares + 1e-8)


def _arrays(table: np.ndarray) -> tuple:
    """The network's embeddings, filters, biases, weights and last bias, as views of a table's rows."""
    sizes = [1 + BUCKETS * (1 + len(STEMS)), *(w * DIMENSIONS for w in WIDTHS), len(WIDTHS), len(WIDTHS), 1]
    embeddings, *filters, biases, weights, bias = np.split(table, np.cumsum(sizes)[:-1])
    kernels = [f.reshape(w, DIMENSIONS, FILTERS) for f, w in zip(filters, WIDTHS, strict=True)]
    return embeddings, kernels, list(biases), weights.reshape(-1), bias[0, :1]


class Learner:
    """A network in training: ``state`` holds its parameters and, in the same rows, their squared gradients."""

    def __init__(self, state: np.ndarray | None = None):
        if state is None:
            first = TextClassifier.start()
            tables = [first.embeddings, *(f.reshape(-1, FILTERS) for f in first.filters), first.biases]
            values = np.concatenate([*tables, first.weights.reshape(-1, FILTERS), np.zeros((1, FILTERS), np.float32)])
            state = np.stack([values, np.zeros_like(values)])
        self.state = state

    def classifier(self) -> TextClassifier:
        *arrays, bias = _arrays(self.state[0])
        return TextClassifier(*arrays, bias=float(bias[0]))

    def learn(self, texts: pa.Array, labels: np.ndarray, passes: int = 1, batch: int = 32, rate: float = 0.05) -> None:
        """Go through the texts by gradient steps; only the places that pooling picked pass gradients on."""
        model, rng = self.classifier(), np.random.default_rng(1)
        last = _arrays(self.state[0])[-1]
        embedding_squares, kernel_squares, bias_squares, weight_squares, last_squares = _arrays(self.state[1])
        rows, firsts = token_ids(texts)
        ends = np.append(firsts[1:], len(rows)) - _PADDING + 1
        for _ in range(passes):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                parts = [rows[firsts[d] : ends[d] + _PADDING - 1] for d in chosen]
                begins = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
                joined = np.concatenate(parts)
                padded, values = model.responses(joined)
                # the place of each filter's highest value in each text
                picks = [
                    np.array([a + v[a : b - _PADDING + 1].argmax(axis=0) for a, b in zip(begins, begins[1:], strict=False)])
                    for v in values
                ]
                raw = np.concatenate([np.take_along_axis(v, p, axis=0) for v, p in zip(values, picks, strict=True)], axis=1)
                pooled = np.maximum(raw, 0)
                logit = pooled @ model.weights + last[0]
                error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30)))) - labels[chosen]).astype(np.float32) / len(chosen)
                back = error[:, None] * model.weights[None, :] * (raw > 0)
                _step(model.weights, pooled.T @ error, weight_squares, rate)
                _step(last, error.sum(keepdims=True), last_squares, rate)
                touched, moved = [], []
                for n, (kernel, pick) in enumerate(zip(model.filters, picks, strict=True)):
                    own = back[:, n * FILTERS : (n + 1) * FILTERS]
                    slope = np.zeros_like(kernel)
                    for k in range(len(kernel)):
                        inputs = padded[pick + k]
                        slope[k] = np.einsum("dfe,df->ef", inputs, own)
                        inside = pick + k < len(joined)
                        touched.append(joined[np.minimum(pick + k, len(joined) - 1)][inside])
                        moved.append((own[:, :, None] * kernel[k].T[None])[inside])
                    _step(kernel, slope, kernel_squares[n], rate)
                    _step(model.biases[n], own.sum(axis=0), bias_squares[n], rate)
                places, slopes = np.concatenate(touched), np.concatenate(moved)
                ids, inverse = np.unique(places, return_inverse=True)
                total = np.zeros((len(ids), DIMENSIONS), np.float32)
                for column in range(places.shape[1]):
                    np.add.at(total, inverse.reshape(places.shape)[:, column], slopes)
                total[ids == 0] = 0
                grown = embedding_squares[ids] + total**2
                embedding_squares[ids] = grown
                model.embeddings[ids] -= rate * total / np.sqrt(grown + 1e-8)


def _passes(rows: int, steps: int = 500, batch: int = 32) -> int:
    """Few texts are gone through more often, so that about ``steps`` batches are seen."""
    return max(1, round(steps * batch / max(rows, 1)))


def best_threshold(values: np.ndarray, toxic: np.ndarray, other: np.ndarray) -> float:
    """The middle of the gap in ``values`` with fewest errors around it; each value has counts of both classes."""
    order = np.argsort(values, kind="stable")
    values, toxic, other = values[order], toxic[order], other[order]
    if len(values) < 2:
        return float(values[0])
    errors = np.cumsum(toxic) + other.sum() - np.cumsum(other)
    k = len(values) - 1 - int(np.argmin(errors[:-1][::-1])) - 1
    return float((values[k] + values[k + 1]) / 2)


def constant(toxic: bool) -> TextClassifier:
    """Gives every text one class."""
    model = TextClassifier.start()
    model.weights[:] = 0
    model.bias = 5.0 if toxic else -5.0
    return model


def fit(texts: pa.Array, labels: np.ndarray, languages: list[str | None]) -> TextClassifier:
    """Train on three quarters of some texts in memory; the rest sets the thresholds.

    With only one class in ``labels``, every text gets that class.
    """
    if len(np.unique(labels)) < 2:
        return constant(bool(len(labels) and labels[0]))
    order = np.random.default_rng(3).permutation(len(labels))
    kept, rest = order[len(order) // _HELD :], order[: len(order) // _HELD]
    learner = Learner()
    learner.learn(texts.take(pa.array(kept)), labels[kept], _passes(len(kept)))
    model = learner.classifier()
    truth = labels[rest]
    model.settle(model.logits(texts.take(pa.array(rest))), truth == 1, truth == 0, np.array(languages, dtype=object)[rest])
    return model


def _learned(learner: Learner, rows: DataFrame, passes: int = 0) -> Learner:
    """``learner`` after ``rows``: the average of what each partition makes of it, weighted by its texts.

    A parameter is averaged over the partitions that changed it. A partition is gone through once
    as it is read; with ``passes``, it is held in memory and gone through so often.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = Learner(learner.state.copy()), 0
        for batch in [pa.Table.from_batches(held).combine_chunks()] if passes and (held := list(batches)) else batches:
            text, labels = batch.column("text"), batch.column("toxic").to_numpy()
            text = pa.concat_arrays(text.chunks) if isinstance(text, pa.ChunkedArray) else text
            for first, last in [(0, len(text))] if passes else slices(text, _TRAINED_SLICE):
                own.learn(text[first:last], labels[first:last], max(passes, 1))
            n += len(text)
        places = np.flatnonzero((own.state[1] != learner.state[1]).any(axis=1))
        values = np.concatenate(own.state[:, places], axis=1)
        ends = pa.array(np.arange(len(places) + 1, dtype=np.int32) * values.shape[1])
        columns = [pa.array(places), pa.array(np.full(len(places), n)), pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1)))]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "n", "means"])

    changes = rows.select("text", "toxic").mapInArrow(learn, "place long, n long, means array<float>")
    means = [(F.sum(F.col("means")[i] * F.col("n")) / F.sum("n")).alias(f"v{i}") for i in range(2 * DIMENSIONS)]
    found = changes.groupBy("place").agg(*means).toArrow()  # no more rows than the network has
    state = learner.state.copy()
    for i in range(2 * DIMENSIONS):
        state[i // DIMENSIONS, found.column("place").to_numpy(), i % DIMENSIONS] = found.column(f"v{i}").to_numpy()
    return Learner(state)


def held_out(doc_id: str = "doc_id"):
    """Documents that are never learned from: those whose id has a CRC-32 that ``_FOLDS`` divides."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(_FOLDS)) == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, start_rows: int = START_ROWS) -> TextClassifier:
    """Fit on all labelled documents but those held out; training begins on about ``start_rows`` of them."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("long"))
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), language.cast("string").alias("lang"))
    # a merge join deals texts out by id and hashes order them, so that neighbours have nothing in common
    rows = texts.where(~held_out()).join(known.hint("merge"), "doc_id").withColumn("lot", F.xxhash64("doc_id", "text"))
    rows = store(rows.sortWithinPartitions("lot", "toxic"), "labelled_texts")
    held = F.pmod("lot", F.lit(_HELD)) == 0
    trained, size = rows.where(~held), F.sum(F.octet_length("text").cast("long"))
    sizes = {r["toxic"]: r for r in trained.groupBy("toxic").agg(F.count(F.lit(1)).alias("n"), size.alias("bytes")).collect()}
    if len(sizes) < 2:
        return constant(1 in sizes)
    n = sum(r["n"] for r in sizes.values())
    share = min(1.0, start_rows / n, START_BYTES / max(1, sum(r["bytes"] for r in sizes.values())))
    lots = 1 << 20
    first = trained.where(F.pmod(F.shiftright("lot", 8), F.lit(lots)) < int(share * lots)).repartition(1)
    learner = _learned(Learner(), first.sortWithinPartitions("lot", "toxic"), _passes(int(share * n)))
    if share < 1:
        for _ in range(ROUNDS):
            learner = _learned(learner, trained.coalesce(math.ceil(n / PART_ROWS)))
    model = learner.classifier()

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(np.clip(model.logits(batch.column(0)), -30, 30))
            yield pa.RecordBatch.from_arrays([values, *batch.columns[1:]], names=["logit", "toxic", "lang"])

    judged = rows.where(held).select("text", "toxic", "lang").mapInArrow(logits, "logit double, toxic long, lang string")
    # thousandths from -30 to 30 bound what is collected
    counts = judged.groupBy(F.round("logit", 3).alias("logit"), "lang").agg(
        F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")
    ).toArrow()
    columns = [counts.column(c).to_numpy() for c in ("logit", "toxic", "other")]
    model.settle(*columns, np.array(counts.column("lang").to_pylist(), dtype=object))
    return model


def score_documents(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """``docs`` plus ``score`` (0 to 1) from the whole text alone, and ``rejected``.

    ``rejected`` compares the score with the threshold of the document's ``lang``, 0.5 where the
    model has none. Null and empty texts get the score of a text without words. Columns of
    ``docs`` named ``score`` or ``rejected`` are replaced.
    """
    docs = docs.drop("score", "rejected")
    names = docs.columns
    language = names.index("lang") if "lang" in names else None
    schema = docs.limit(0).withColumns({"score": F.lit(0.0), "rejected": F.lit(True)}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(names.index("text")))
            languages = batch.column(language).to_pylist() if language is not None else [None] * len(scores)
            limits = np.array([model.thresholds.get(x, 0.5) for x in languages], dtype=np.float64)
            columns = [*batch.columns, pa.array(scores), pa.array(scores >= limits)]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "score", "rejected"])

    return docs.mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit_on_labels(docs, read_table(spark, root, "labels"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_documents(docs, model).withColumn("held_out", held_out())
    return scored.select("doc_id", "held_out", "score", predicted, "rejected")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that a classifier fitted on ``labels`` rejects; all columns stay as they are."""
    own = {c: f"own_{c}" for c in ("score", "rejected") if c in docs.columns}
    scored = score_documents(docs.withColumnsRenamed(own), fit_on_labels(docs, labels))
    kept = scored.where(~F.col("rejected")).drop("score", "rejected")
    return kept.withColumnsRenamed({name: c for c, name in own.items()}).select(docs.columns)
