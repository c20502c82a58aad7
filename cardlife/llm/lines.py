"""Lines of many texts at once: their places, words and hashes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardlife.llm.words import NOT_BLANK, Words, find_words, mix, running_hashes


@dataclass
class Lines:
    """Every line of the texts of one slice, by text and place; ``number`` counts from 0 in each text."""

    words: Words
    text: np.ndarray
    number: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_words: np.ndarray
    #: Equal for lines with the same words, whatever their letter case and white space.
    hashes: np.ndarray

    def second_hashes(self) -> np.ndarray:
        """Hashes like ``hashes`` but independent of them; both together are a 128-bit digest."""
        values = mix(self.words.hashes(lower=True) ^ np.uint64(0x5851F42D4C957F2D))
        a, b = np.searchsorted(self.words.starts, self.starts), np.searchsorted(self.words.starts, self.ends)
        return mix(running_hashes(values, a, b))

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends as characters of the text instead of bytes of the slice."""
        first_bytes = (self.words.buffer & 0xC0) != 0x80
        before = np.concatenate([[0], np.cumsum(first_bytes, dtype=np.int64)])
        begin = before[self.words.offsets[self.text]]
        return before[self.starts] - begin, before[self.ends] - begin


def find_lines(texts: pa.Array) -> Lines:
    """The parts between line breaks; null is a text of one empty line."""
    words = find_words(texts, NOT_BLANK)
    ends = np.flatnonzero(words.buffer == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(ends)]
    text = np.searchsorted(words.offsets, starts, side="right") - 1
    first = np.searchsorted(text, np.arange(len(words.offsets) - 1))
    number = np.arange(len(ends)) - first[text]
    a, b = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    hashes = mix(running_hashes(words.hashes(lower=True), a, b) + (b - a).astype(np.uint64))
    return Lines(words, text, number, starts, ends, b - a, hashes)
