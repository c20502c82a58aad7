"""Quality rules as a short-circuit cascade.

Every text gets its base counts. Texts that pass the base limits go through further rules, one
after another; a rule only sees what the rules before it kept. The order is chosen on a sample:
most rejections for each second of work come first. It changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.llm.tables import read_table
from cardlife.llm.words import NOT_BLANK, Words, find_words, mix, slices, span_hashes, window_hashes

FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Texts on which costs and rejections are measured.
SAMPLE_ROWS = 2000
SAMPLE_TEXT_BYTES = 1 << 15

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"


def _bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _bytes_in("#*$%&|<>")
_UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _bytes_in("abcdefghijklmnopqrstuvwxyz")
_LETTER[0x80:] = True
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many set flags lie between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Words of each text inside windows of ``REPEAT_WINDOW`` words that the text has twice or more."""
    texts = np.repeat(np.arange(len(words.bounds) - 1), words.counts())
    windows = window_hashes(hashes, REPEAT_WINDOW)
    whole = texts[: len(windows)] == texts[REPEAT_WINDOW - 1 :]
    at = np.flatnonzero(whole)
    keys = mix(windows[at] + texts[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    cover = np.zeros(len(texts) + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.subtract.at(cover, again + REPEAT_WINDOW, 1)
    return _per_text(np.cumsum(cover[:-1]) > 0, words.bounds)


def _duplicate_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    ends = np.flatnonzero(words.buffer == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    texts = np.searchsorted(words.offsets, starts, side="right") - 1
    keys = mix(span_hashes(words.buffer, starts, ends) + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    n = len(words.offsets) - 1
    first = texts[np.unique(keys, return_index=True)[1]]
    return np.bincount(texts, minlength=n) - np.bincount(first, minlength=n)


def count_text(texts: pa.Array) -> np.ndarray:
    """``COUNTS`` of each text, one row each; null has none of anything."""
    out = []
    for first, last in slices(texts):
        words = find_words(texts[first:last], NOT_BLANK)
        characters = NOT_BLANK[words.buffer] & _FIRST_BYTE[words.buffer]
        out.append(
            np.column_stack([
                words.counts(),
                _per_text(characters, words.offsets),
                _per_text(_SYMBOLS[words.buffer], words.offsets),
                _duplicate_lines(words),
                _repeated_words(words, words.hashes()),
            ])
        )
    return np.concatenate(out) if out else np.empty((0, len(COUNTS)), dtype=np.int64)


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes texts and their counts and tells which texts to leave out."""

    name: str
    rejects: Callable[[pa.Array, np.ndarray], np.ndarray]


def _shares(texts: pa.Array, measure: Callable[[Words], np.ndarray]) -> np.ndarray:
    parts = [measure(find_words(texts[a:b], NOT_BLANK)) / 1.0 for a, b in slices(texts)]
    return np.concatenate(parts) if parts else np.empty(0)


def _many_symbols(texts: pa.Array, counts: np.ndarray) -> np.ndarray:
    return counts[:, 2] > 0.1 * counts[:, 0]


def _odd_word_length(texts: pa.Array, counts: np.ndarray) -> np.ndarray:
    mean = counts[:, 1] / np.maximum(counts[:, 0], 1)
    return (mean < 2) | (mean > 20)


def _many_duplicate_lines(texts: pa.Array, counts: np.ndarray) -> np.ndarray:
    lines = _shares(texts, lambda w: _per_text(w.buffer == ord("\n"), w.offsets))
    return counts[:, 3] > 0.5 * lines


def _stuttering(texts: pa.Array, counts: np.ndarray) -> np.ndarray:
    def share(words: Words) -> np.ndarray:
        hashes = words.hashes()
        same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
        return _per_text(same, words.bounds) / np.maximum(words.counts(), 1)

    return _shares(texts, share) > 0.3


def _mostly_capitals(texts: pa.Array, counts: np.ndarray) -> np.ndarray:
    def share(words: Words) -> np.ndarray:
        letters = _per_text(_LETTER[words.buffer], words.offsets)
        return _per_text(_UPPER[words.buffer], words.offsets) / np.maximum(letters, 1)

    return _shares(texts, share) > 0.5


def _few_letters(texts: pa.Array, counts: np.ndarray) -> np.ndarray:
    def share(words: Words) -> np.ndarray:
        letters = np.concatenate([[0], np.cumsum(_LETTER[words.buffer])])
        with_letter = letters[words.ends] > letters[words.starts]
        return _per_text(with_letter, words.bounds) / np.maximum(words.counts(), 1)

    return _shares(texts, share) < 0.7


RULES = (
    Rule("many symbols", _many_symbols),
    Rule("odd word length", _odd_word_length),
    Rule("many duplicate lines", _many_duplicate_lines),
    Rule("stuttering", _stuttering),
    Rule("mostly capitals", _mostly_capitals),
    Rule("few letters", _few_letters),
)


def base_failures(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < FEWEST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])


def order_rules(texts: pa.Array, counts: np.ndarray, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """``rules`` by rejected texts for each second of work on the given ones, most first."""
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = int(np.count_nonzero(rule.rejects(texts, counts)))
        gain[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return tuple(sorted(rules, key=lambda rule: -gain[rule.name]))


def cascade(texts: pa.Array, counts: np.ndarray, rules: tuple[Rule, ...]) -> np.ndarray:
    """Which texts pass the base limits and every rule; each rule sees only what is still kept."""
    alive = np.flatnonzero(~base_failures(counts))
    for rule in rules:
        if not len(alive):
            break
        alive = alive[~rule.rejects(texts.take(pa.array(alive)), counts[alive])]
    kept = np.zeros(len(counts), dtype=bool)
    kept[alive] = True
    return kept


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, the base counts, ``base_failed`` and ``kept`` of every document.

    A null or empty text has no words and fails. An empty table gives an empty result.
    ``sample_rows`` texts of up to ``SAMPLE_TEXT_BYTES`` are only used to order the rules.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    share = min(1.0, 2.0 * sample_rows / max(docs.select("doc_id").count(), 1))
    short = docs.select("text").where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_TEXT_BYTES)
    sample = short.sample(share, seed=1).limit(sample_rows)
    texts = sample.toArrow().column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    ordered = order_rules(texts, count_text(texts), rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_text(batch.column(1))
            columns = [pa.array(c) for c in counts.T]
            verdict = [pa.array(base_failures(counts)), pa.array(cascade(batch.column(1), counts, ordered))]
            names = ["doc_id", *COUNTS, "base_failed", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, *verdict], names=names)

    return docs.mapInArrow(judge, SCHEMA)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and the cascade's verdict for all documents."""
    return apply_rules(read_table(spark, root, "documents"))
