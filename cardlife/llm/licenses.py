"""License scans: notices found in texts, also where a few words differ.

Overlapping windows of each text, as long as the notices looked for, are MinHashed; equal bands
retrieve notices, and the exact share of a notice's shingles decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlife.llm.license_texts import license_templates
from cardlife.llm.tables import read_table
from cardlife.llm.words import ALPHANUMERIC, find_words, mix, slices, window_hashes

SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.75
#: At a similarity of 0.6, the least that a window around a notice with 0.75 of its shingles has,
#: 24 bands of 2 rows miss one notice in 45,000.
BANDS, ROWS = 24, 2
MATCHES = "doc_id bigint, license string, start int, end int, contained double"
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))


def _bands(shingles: np.ndarray) -> list[tuple[int, int]]:
    """Band number and hash for each band of a set's MinHash signature."""
    lowest = mix(shingles[None, :] ^ _SEEDS[:, None]).min(axis=1).reshape(BANDS, ROWS)
    mixed = mix(lowest[:, 0] + np.uint64(3) * mix(lowest[:, 1]))
    return list(enumerate(mixed.tolist()))


class LicenseIndex:
    """Templates with shingles of ``width`` words, by the bands of their signatures."""

    def __init__(self, templates: list[tuple[str, np.ndarray, np.ndarray]], width: int):
        """``templates``: name, hashes of the words, and those that a notice may not lack."""
        self.width, self.names, self.needed = width, [t[0] for t in templates], [t[2] for t in templates]
        shingles = [np.unique(window_hashes(hashes, width), return_index=True) for _, hashes, _ in templates]
        self.sets, self.places = [s for s, _ in shingles], [at for _, at in shingles]
        self.known = np.unique(np.concatenate(self.sets))
        self.sizes = sorted({len(s) for s in self.sets})
        self.by_band: dict[tuple[int, tuple[int, int]], list[int]] = defaultdict(list)
        for k, s in enumerate(self.sets):
            for band in _bands(s):
                self.by_band[len(s), band].append(k)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Places in a row of word hashes where a shingle of any template begins."""
        shingles = window_hashes(hashes, self.width)
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.flatnonzero(self.known[at] == shingles)

    def search(self, hashes: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """``(template, first word, end, share contained)`` for each notice among a text's words.

        A window can only match if it has a template's shingle, so windows are laid around those;
        the others need no signature. Most shingles of a notice stand as far from its beginning as
        in the template, which tells notices in a row apart.
        """
        shingles = window_hashes(hashes, self.width)
        if not len(shingles):
            return
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == shingles)
        best: dict[tuple[int, int], tuple[int, int, float]] = {}
        for size in self.sizes if len(hits) else ():
            step = max(1, size // 8)
            starts = np.unique(np.maximum((hits[:, None] - np.arange(0, size, step)) // step * step, 0))
            for start in starts.tolist():
                window = shingles[start : start + size]
                for k in {k for band in _bands(window) for k in self.by_band.get((size, band), ())}:
                    begin = max(start - step, 0)
                    near = shingles[begin : start + size + step]
                    at = np.minimum(np.searchsorted(self.sets[k], near), size - 1)
                    inside = np.flatnonzero(self.sets[k][at] == near)
                    shifts, counts = np.unique(inside - self.places[k][at[inside]], return_counts=True)
                    shift = shifts[np.argmax(counts)]
                    own = inside[(inside >= shift - step) & (inside < shift + size + step)]
                    share = len(np.unique(near[own])) / size
                    first, end = begin + int(own[0]), begin + int(own[-1]) + self.width
                    if share >= LEAST_CONTAINED and np.isin(self.needed[k], hashes[first : end + 1]).all():
                        place = k, begin + int(shift)
                        if share > best.get(place, (0, 0, 0.0))[2]:
                            best[place] = first, end, share
        for (k, _), found in sorted(best.items()):
            yield k, *found


def license_indexes(templates: list[tuple[str, str]]) -> list[LicenseIndex]:
    """An index for each shingle width: templates of fewer than ``SHINGLE_WORDS`` words are one shingle.

    A notice may lack words of its template, but none with a digit: these name the version.
    """
    words = find_words(pa.array([text for _, text in templates], pa.string()), ALPHANUMERIC)
    hashes = words.hashes(lower=True)
    digits = np.concatenate([[0], np.cumsum((words.buffer >= ord("0")) & (words.buffer <= ord("9")))])
    numbered = digits[words.ends] > digits[words.starts]
    by_width: dict[int, list[tuple[str, np.ndarray, np.ndarray]]] = defaultdict(list)
    for (name, _), a, b in zip(templates, words.bounds[:-1], words.bounds[1:], strict=True):
        by_width[min(SHINGLE_WORDS, int(b - a))].append((name, hashes[a:b], hashes[a:b][numbered[a:b]]))
    return [LicenseIndex(group, width) for width, group in sorted(by_width.items()) if width]


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """License notices in every text: ``doc_id, license, start, end`` (characters), ``contained``.

    Words are compared without letter case and punctuation. Of notices that overlap, the one with
    most shingles found stays, ties by license id. Null and empty texts have none.
    """
    indexes = license_indexes(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for begin, end in slices(batch.column(1)):
                words = find_words(batch.column(1)[begin:end], ALPHANUMERIC)
                hashes = words.hashes(lower=True)
                hits = np.concatenate([np.empty(0, np.int64), *(index.candidates(hashes) for index in indexes)])
                for d in np.unique(np.searchsorted(words.bounds, hits, side="right") - 1).tolist():
                    a, b = words.bounds[d], words.bounds[d + 1]
                    doc_id, taken = batch.column(0)[begin + d].as_py(), []
                    found = [
                        (-share * (len(index.sets[k]) + index.width), index.names[k], first, last, share)
                        for index in indexes
                        for k, first, last, share in index.search(hashes[a:b])
                    ]
                    for _, name, first, last, share in sorted(found):
                        if all(last <= x or first >= y for x, y in taken):
                            taken.append((first, last))
                            text = words.buffer[words.offsets[d] : words.ends[a + last - 1]]
                            before = np.cumsum((text & 0xC0) != 0x80)
                            start = int(before[words.starts[a + first] - words.offsets[d]]) - 1
                            rows.append((doc_id, name, start, int(before[-1]), share))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64()]
            names = [c.split()[0] for c in MATCHES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, MATCHES)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, root, "documents"), license_templates())
