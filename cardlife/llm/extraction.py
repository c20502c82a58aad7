"""Main text of web pages: a recurrent network labels every text block of a page.

A page is a sequence of blocks. Each is described by its tag path, its hashed words and its
length; a bidirectional LSTM, trained and run in numpy, reads the whole sequence both ways before
it decides on any block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.llm.layouts import make_page
from cardlife.llm.markup import Block, read_blocks
from cardlife.llm.tables import read_table
from cardlife.llm.words import NOT_BLANK, find_words, slices

PATH_BUCKETS = 96
WORD_BUCKETS = 32
_SHAPE = 4
INPUTS = PATH_BUCKETS + WORD_BUCKETS + _SHAPE
HIDDEN = 20
#: Pages read for training, and layouts made up from their texts.
FIT_PAGES = 200
FIT_LAYOUTS = 1200
_MAIN, _ASIDE = {"article", "main"}, {"nav", "aside", "footer", "header", "form", "ad", "comments", "comment"}
_BATCH_PAGES = 256


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Buckets of all tags and names on the path; the innermost elements count most."""
    out = np.zeros(PATH_BUCKETS, dtype=np.float32)
    for depth, element in enumerate(reversed(path)):
        for name in element.split("."):
            bucket = zlib.crc32(name.encode()) % PATH_BUCKETS
            out[bucket] = max(out[bucket], 1 / (1 + 0.1 * depth))
    return out


def features(pages: list[list[Block]]) -> np.ndarray:
    """One row of ``INPUTS`` values for each block of all pages."""
    blocks = [b for page in pages for b in page]
    out = np.zeros((len(blocks), INPUTS), dtype=np.float32)
    if not blocks:
        return out
    paths: dict[tuple[str, ...], int] = {}
    which = [paths.setdefault(b.path, len(paths)) for b in blocks]
    out[:, :PATH_BUCKETS] = np.stack([_path_vector(p) for p in paths])[which]
    texts = pa.array([b.text for b in blocks], pa.string())
    for first, last in slices(texts):
        words = find_words(texts[first:last], NOT_BLANK)
        counts = words.counts()
        hashes = words.hashes(lower=True)
        cell = np.repeat(np.arange(last - first), counts) * WORD_BUCKETS + (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        sign = np.where(hashes >> np.uint64(63), 1.0, -1.0)
        sums = np.bincount(cell, sign, (last - first) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
        out[first:last, PATH_BUCKETS:-_SHAPE] = sums / np.sqrt(np.maximum(counts, 1))[:, None] * 0.3
        out[first:last, -4] = np.log1p(counts) / 4
    length = np.array([len(b.text) for b in blocks], dtype=np.float32)
    out[:, -3] = np.minimum(np.array([b.linked for b in blocks]) / np.maximum(length, 1), 1)
    out[:, -2] = [b.text[-1] in ".!?:\"'" for b in blocks]
    out[:, -1] = 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": scale(2 * HIDDEN), "skip": scale(INPUTS) * 0.1}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_in": scale(INPUTS, 4 * HIDDEN) * 0.5, f"{way}_own": scale(HIDDEN, 4 * HIDDEN)}

    def _run(self, way: str, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        """States over time; ``x`` is time by page by input. Padding leaves the state as it is."""
        drive, own = x @ self.weights[f"{way}_in"], self.weights[f"{way}_own"]
        hidden = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            gates = drive[t] + hidden @ own
            opened = _sigmoid(gates[:, : 3 * HIDDEN])
            enter, keep, leave = opened[:, :HIDDEN], opened[:, HIDDEN : 2 * HIDDEN], opened[:, 2 * HIDDEN :]
            new = np.tanh(gates[:, 3 * HIDDEN :])
            mask = real[t][:, None]
            after = keep * cell + enter * new
            shown = np.tanh(after)
            kept.append((t, hidden, cell, enter, keep, leave, new, shown, mask))
            cell = np.where(mask, after, cell)
            hidden = np.where(mask, leave * shown, hidden)
            states[t] = hidden
        return states, kept

    def forward(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, dict]:
        runs = {way: self._run(way, x, real) for way in ("ahead", "back")}
        states = np.concatenate([runs["ahead"][0], runs["back"][0]], axis=2)
        return states @ self.weights["out"] + x @ self.weights["skip"], {"states": states, "runs": runs}

    def gradients(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        logits, seen = self.forward(x, real)
        error = ((_sigmoid(logits) - labels) * real / max(real.sum(), 1)).astype(np.float32)
        out = {"out": np.einsum("tph,tp->h", seen["states"], error), "skip": np.einsum("tpi,tp->i", x, error)}
        for n, way in enumerate(("ahead", "back")):
            own = self.weights[f"{way}_own"]
            above = error[:, :, None] * self.weights["out"][n * HIDDEN : (n + 1) * HIDDEN]
            to_hidden = to_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
            into, recurrent = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(own)
            for t, hidden, cell, enter, keep, leave, new, shown, mask in reversed(seen["runs"][way][1]):
                arriving = to_hidden + above[t]
                through = to_cell + arriving * leave * (1 - shown**2)
                slopes = np.concatenate(
                    [
                        through * new * enter * (1 - enter),
                        through * cell * keep * (1 - keep),
                        arriving * shown * leave * (1 - leave),
                        through * enter * (1 - new**2),
                    ],
                    axis=1,
                )
                slopes = slopes * mask
                into += x[t].T @ slopes
                recurrent += hidden.T @ slopes
                to_hidden = np.where(mask, slopes @ own.T, arriving)
                to_cell = np.where(mask, through * keep, to_cell)
            out |= {f"{way}_in": into, f"{way}_own": recurrent}
        return out

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 500, batch: int = 32) -> None:
        """Gradient steps with running means of the slopes and of their squares."""
        rng = np.random.default_rng(2)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(len(pages), size=batch)
            x, real = pad([pages[i] for i in chosen])
            truth = np.zeros(real.shape, np.float32)
            for k, i in enumerate(chosen):
                truth[: len(labels[i]), k] = labels[i]
            # hiding some inputs keeps the network from relying on a few names
            x = x * (rng.random((1, batch, INPUTS)) > 0.1)
            rate = 0.01 * (1 - 0.9 * step / steps)
            for k, slope in self.gradients(x.astype(np.float32), real, truth).items():
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                step_size = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                self.weights[k] -= (rate * step_size).astype(np.float32)

    def is_main(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Which blocks of each page are main text; pages of similar length are read together."""
        counts = np.array([len(p) for p in pages], dtype=np.int64)
        table, starts = features(pages), np.concatenate([[0], np.cumsum(counts)])
        out = [np.zeros(n, dtype=bool) for n in counts]
        order = [i for i in np.argsort(counts, kind="stable") if counts[i]]
        for at in range(0, len(order), _BATCH_PAGES):
            chosen = order[at : at + _BATCH_PAGES]
            x, real = pad([table[starts[i] : starts[i + 1]] for i in chosen])
            logits, _ = self.forward(x, real)
            for k, i in enumerate(chosen):
                out[i] = logits[: counts[i], k] > 0
        return out


def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, time first, and which places are real."""
    longest = max(len(p) for p in pages)
    x = np.zeros((longest, len(pages), INPUTS), np.float32)
    real = np.zeros((longest, len(pages)), dtype=bool)
    for k, page in enumerate(pages):
        x[: len(page), k], real[: len(page), k] = page, True
    return x, real


def marked_blocks(blocks: list[Block]) -> np.ndarray | None:
    """Labels of a page that marks its main text with an ``article`` or ``main`` element, else None."""
    names = [{n for element in b.path for n in element.split(".")} for b in blocks]
    if not any(n & _MAIN for n in names):
        return None
    return np.array([bool(n & _MAIN) and not n & _ASIDE for n in names], dtype=np.float32)


def fit_labeller(pages: list[str], layouts: int = FIT_LAYOUTS) -> BlockLabeller:
    """Train on pages that mark their main text and on made-up layouts filled with their texts."""
    rng = np.random.default_rng(11)
    read = [read_blocks(p) for p in pages]
    examples = [(blocks, marks) for blocks in read if blocks and (marks := marked_blocks(blocks)) is not None]
    texts = [b.text for blocks in read for b in blocks] or ["A line of text.", "More", "One more line of text, a longer one."]
    for _ in range(layouts):
        page, labels = make_page(texts, rng)
        examples.append((read_blocks(page), np.array(labels, dtype=np.float32)))
    labeller = BlockLabeller()
    labeller.train([features([blocks]) for blocks, _ in examples], [labels for _, labels in examples])
    return labeller


def extract_text(pages: DataFrame, labeller: BlockLabeller | None = None, fit_pages: int = FIT_PAGES) -> DataFrame:
    """``page_id, url, text`` for every page: its main blocks in page order, joined by one space.

    Null and empty pages, and pages without main text, give an empty text. Without ``labeller``,
    one is trained on at most ``fit_pages`` of the pages, chosen by a hash of their content.
    """
    pages = pages.select("page_id", F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    if labeller is None:
        sample = pages.where(F.octet_length("html").between(1, 100_000)).orderBy(F.xxhash64("html")).select("html")
        labeller = fit_labeller([row["html"] for row in sample.limit(fit_pages).collect()])
    schema = pages.limit(0).select("page_id", "url", F.col("html").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(2)):
                part = batch.slice(first, last - first)
                read = [read_blocks(p) for p in part.column(2).to_pylist()]
                main = labeller.is_main(read)
                texts = [" ".join(b.text for b, m in zip(p, ok, strict=True) if m) for p, ok in zip(read, main, strict=True)]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = extract_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
