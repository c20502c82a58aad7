"""Token alignment compared with whole texts encoded at once."""

import hashlib
import os
from collections import Counter

from cardlife.llm.alignment import Aligner, Block, align_tokens
from tests.llm.corpus import ODD, documents

#: Made-up texts with characters that tokens share, special tokens written out, and odd white space.
TEXTS = [
    *(text for _, text in ODD),
    "It's 12 o'clock, isn't it?  Two  spaces \n\n and a tab\t! ",
    "héllo 你好 \U0001f642x \U0001d54f\U00012000 á b",
    "<|endoftext|> <s> </s> <0x41> ▁ x",
    "the cat and the dog and the cat",
    "the cat",
    "\x00 \x1c a b 　 c\r\n",
]


def _bytes_and_ends(ids, tokens):
    ends, whole = [], b""
    for i in ids:
        whole += tokens[i]
        ends.append(len(whole))
    return whole, ends


def _links(aligner: Aligner, text):
    """Groups of a whole text by the lengths of its tokens alone."""
    if not text:
        return []
    a = aligner.first.encode(f" {text}", add_special_tokens=False).ids
    b = aligner.second.encode(text)
    (bytes_a, ends_a), (bytes_b, ends_b) = _bytes_and_ends(a, aligner.first_bytes), _bytes_and_ends(b, aligner.second_bytes)
    if not bytes_a == bytes_b == f" {text}".encode():
        return []
    groups, x, y = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        i, j = ends_a.index(end, x) + 1, ends_b.index(end, y) + 1
        groups.append((a[x:i], b[y:j]))
        x, y = i, j
    return groups


def test_alignment_equals_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    aligner = Aligner(folder)
    groups = [_links(aligner, text) for text in TEXTS]
    links = [Counter((a, b) for ours, theirs in g for a in ours for b in theirs) for g in groups]
    count = Counter(pair for found in links for pair in found)
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = {}
    for i, (g, found) in enumerate(zip(groups, links, strict=True)):
        shown = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        want[i] = (
            sum(len(a) for a, _ in g),
            sum(len(b) for _, b in g),
            len(g),
            sum(found.values()),
            sum(n for (a, b), n in found.items() if count[a, b] == most[a]),
            sum(n * count[pair] for pair, n in found.items()),
            hashlib.sha256(shown.encode()).hexdigest() if g else "",
        )
    assert sum(n[0] > 0 for n in want.values()) > 8
    docs = documents(spark, list(enumerate(TEXTS))).repartition(3)
    assert {r[0]: tuple(r[1:]) for r in align_tokens(docs, folder).collect()} == want


def test_no_documents(spark):
    assert align_tokens(documents(spark).limit(0), os.environ["TOKENIZER_DIR"]).collect() == []


def test_blocks_take_few_bytes_for_each_pair_of_a_document():
    block = Block(Aligner(os.environ["TOKENIZER_DIR"]))
    for i in range(300):
        block.add(i, f"the cat and the dog number {i} and the cat")
    *_, holders, ends, places, times = block.row(0)
    assert len(ends) + len(places) + len(times) <= 4 * sum(holders)
