"""Small corpora made up for the tests."""

import random

WORDS = [a + b for a in "ka lo mi nu re sa ti vo".split() for b in "bar den fil gom hut jek".split()]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def lines(seed: int, n: int) -> list[str]:
    return [prose(seed * 1000 + k, 12) for k in range(n)]


#: Null, empty, blank, very long, repeated and non-ASCII texts.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, prose(1, 30_000)), (5, "é" * 40), (6, "one"), (7, prose(2, 60)), (8, prose(2, 60))]


def documents(spark, rows=ODD):
    """Documents with more columns than operators need, one with a name that they use themselves."""
    return spark.createDataFrame([(i, t, "en", 1.5) for i, t in rows], "doc_id long, text string, lang string, score double")
