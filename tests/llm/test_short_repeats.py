"""Repeated runs of a few lines between other text."""

import pytest

from cardlife.llm import line_chunks
from tests.llm.corpus import documents, lines


@pytest.mark.parametrize("n", range(2, 7))
def test_a_shared_run_of_lines_goes_whole(spark, n):
    shared = lines(n, n)
    shared.insert(1, "")
    own = [(lines(20 + k, 3), lines(40 + k, 2)) for k in range(4)]
    rows = [(k, "\n".join(before + shared + after)) for k, (before, after) in enumerate(own)]
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_chunks.drop_repeated_lines(documents(spark, rows)).collect()}
    assert found == {0: (rows[0][1], 0)} | {k: ("\n".join(own[k][0] + own[k][1]), n + 1) for k in (1, 2, 3)}


def test_equal_lines_in_a_row_keep_two(spark):
    (found,) = line_chunks.drop_repeated_lines(documents(spark, [(1, "a\na\na\na\na\nb")])).collect()
    assert (found["text"], found["n_removed"]) == ("a\na\nb", 3)
