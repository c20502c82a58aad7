"""Passages that begin and end inside lines, compared with a brute-force search for repeated words."""

import random

from cardlife.llm.passages import remove_repeated_passages
from tests.llm.corpus import documents, prose

PLANTED = (40, 49, 50, 51, 58, 66, 80)


def _corpus(seed=3):
    """Made-up documents of one long line or several, some with a passage of another in their middle."""
    rng, rows = random.Random(seed), []
    for k, n in enumerate(PLANTED * 3):
        passage = prose(900 + k, n).replace(" ", "\n", k % 3)
        for copy in range(2 + k % 2):
            own = [prose(10_000 + 10 * k + copy + 5000 * side, rng.randint(3, 40)) for side in (0, 1)]
            shown = passage.upper() if copy == 1 else passage.replace(" ", "  ")
            rows.append((len(rows), f"{own[0]} {shown} {own[1]}"))
    return rows


def _longest_repeats(rows, least=50):
    """For each document the spans of words that an earlier document has too, as long as can be."""
    words = {i: text.lower().split() for i, text in rows}
    seen, found = set(), {}
    for i, own in words.items():
        windows = [tuple(own[k : k + least]) for k in range(len(own) - least + 1)]
        at = [k for k, w in enumerate(windows) if w in seen]
        found[i] = (at[0], at[-1] + least) if at else None
        seen.update(windows)
    return found


def test_repeated_passages_in_lines_go_whole(spark):
    rows = _corpus()
    want = _longest_repeats(rows)
    got = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, rows).repartition(5)).collect()}
    assert sum(w is not None for w in want.values()) > 15
    for i, text in rows:
        removed = [(r["start"], r["end"]) for r in got[i]["removed"]]
        spans = [(len(text[:a].split()), len(text[:b].split())) for a, b in removed]
        assert spans == ([want[i]] if want[i] else []), (i, spans, want[i])
        assert got[i]["text"].split() == [w for k, w in enumerate(text.split()) if not any(a <= k < b for a, b in spans)]
