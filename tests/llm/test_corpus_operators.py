"""Corpus operators against brute force, round trips and planted cases."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cardlife.llm import decontaminate, extraction, licenses, line_chunks, near_copies, packing, passages, rules, sharding, toxicity
from cardlife.llm.components import connected_components
from cardlife.llm.license_texts import license_templates
from cardlife.llm.markup import read_blocks
from tests.llm.corpus import documents, lines, prose


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_packed_sequences_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i, prose(i, 40 * i)) for i in range(40)]
    pieces = packing.tokenize(documents(spark, rows), packing.vocabulary_path(), capacity=256)
    packed = packing.pack(pieces, capacity=256).collect()
    texts = {}
    for p in sorted(packed, key=lambda p: (p["doc_id"], p["piece"])):
        ids = texts.setdefault(p["doc_id"], [])
        assert p["start"] == len(ids)
        ids.extend(np.frombuffer(p["ids"], "<u4").tolist())
    assert texts == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in rows}
    filled = Counter()
    for p in sorted(packed, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert max(filled.values()) <= 256
    whole = packing.sequences(spark.createDataFrame(packed)).collect()
    assert {s["sequence_id"]: len(s["ids"]) // 4 for s in whole} == filled


def test_best_fit_takes_the_fullest_bin_and_closes_it_first():
    bins = packing.BestFit(10, 2)
    assert [bins.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert bins.place(3) == (1, 7)
    assert bins.place(5) == (2, 0)
    assert bins.place(9) == (3, 0)  # a third open bin: this one, the fullest, closes
    assert bins.place(1) == (0, 6)


def edited(text: str, changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_near_copies_equal_brute_force(spark):
    common = prose(9, 14)
    rows = [(k, edited(prose(k % 6, 80), k % 9, k) + " " + common) for k in range(120)] + [(200 + k, prose(0, 80)) for k in range(30)]
    rows += [(300, "A b C"), (301, "a B c"), (302, "a b"), (303, None)]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = by_id(near_copies.near_copy_groups(documents(spark, rows)))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_copies.keep_one_of_each_group(documents(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(61)} | {100: 100, 101: 100}


def test_repeated_line_chunks_stay_once(spark):
    shared = lines(7, 40)
    rows = [(k, "\n".join(lines(k + 20, 5) + shared + lines(k + 50, 5))) for k in range(4)]
    found = by_id(line_chunks.drop_repeated_lines(documents(spark, rows)))
    assert found[0]["text"] == rows[0][1]
    for k in (1, 2, 3):
        assert 20 <= found[k]["n_removed"] <= 40
        left = found[k]["text"].split("\n")
        assert set(lines(k + 20, 5) + lines(k + 50, 5)) <= set(left)
        assert len(left) + found[k]["n_removed"] == 50


def test_unequal_text_is_never_cut():
    text = "a\nb\nc"
    assert line_chunks._cut_lines(text, [{"first": 0, "n": 2, "kept": "a\nx"}]) == (text, 0)
    assert line_chunks._cut_lines(text, [{"first": 0, "n": 2, "kept": "a\nb"}]) == ("c", 2)


def test_repeated_passages_go_and_short_lines_stay(spark):
    passage, heading = "\n".join(lines(3, 5)), "Stock phrase here"
    rows = [(1, f"é first\n{passage}\n{heading}"), (2, f"{heading}\nsecond é\n{passage.upper()}\nend"), (3, heading)]
    docs = documents(spark, rows)
    found = by_id(passages.remove_repeated_passages(docs))
    assert {i: len(r["removed"]) for i, r in found.items()} == {1: 0, 2: 1, 3: 0}
    assert (found[1]["text"], found[3]["text"]) == (rows[0][1], heading)
    (removed,) = found[2]["removed"]
    assert rows[1][1][removed["start"] : removed["end"]] == passage.upper()
    assert (removed["first_doc_id"], removed["n_words"]) == (1, 60)
    assert found[2]["text"] == f"{heading}\nsecond é\n\nend"


def test_page_blocks_and_main_text():
    page = "<title>x</title><nav><li><a href='/'>Home</a><li>Two</nav><article><p>A&amp;B <b>c</b>d<br>e\n f<p>Next<script>no</script></article>"
    assert [(b.text, b.path[0]) for b in read_blocks(page)] == [("Home", "nav"), ("Two", "nav"), ("A&B cd e f", "article"), ("Next", "article")]
    texts = [prose(k, 5 + k) for k in range(30)]
    made = [extraction.make_page(texts, np.random.default_rng(k)) for k in range(100)]
    labeller = extraction.fit_labeller([page for page, _ in made[:20]], layouts=600)
    found = labeller.is_main([read_blocks(page) for page, _ in made[20:]])
    right = np.concatenate([f == np.array(labels, bool) for f, (_, labels) in zip(found, made[20:], strict=True)])
    assert right.mean() > 0.97


def test_benchmark_leaks_equal_brute_force(spark):
    items = [("a", prose(1, 25)), ("b", prose(2, 10)), ("c", "only three words"), ("d", prose(3, 30))]
    near = prose(3, 30).split()
    near[5:5] = ["extra"]
    texts = [prose(1, 25).upper(), f"x {prose(2, 10)}, {prose(2, 10)} y", "Only, three-words!", " ".join(near[:11]), prose(8, 500)]
    docs = documents(spark, list(enumerate(texts)))
    found = by_id(decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=100))
    assert [(found[k]["n_hit"], found[k]["items"]) for k in range(5)] == [(25, ["a"]), (20, ["b"]), (3, ["c"]), (0, []), (0, [])]
    assert found[3]["near_items"] == ["d"] and found[4]["near_items"] == []


def test_license_notices_are_found_where_they_stand(spark):
    texts = ["é Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.", prose(1, 90)]
    found = licenses.find_licenses(documents(spark, list(enumerate(texts))), license_templates()).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(0, "MIT"), (1, "GPL-3.0")}
    assert {texts[r["doc_id"]][r["start"] : r["end"]] for r in found} == {texts[0][2:-1], texts[1][:-1]}


def test_toxicity_on_texts_left_out_of_training():
    # made-up insults: one word, and one stem with many endings
    rng, texts, labels = random.Random(4), [], []
    for k in range(900):
        words = prose(k, rng.randrange(5, 120)).split()
        labels.append(int(k % 3 == 0))
        if labels[-1]:
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", f"zwerpa{rng.choice(words)}"]))
        texts.append(" ".join(words))
    labels = np.array(labels)
    model = toxicity.fit(pa.array(texts[:600]), labels[:600], ["en"] * 600)
    assert ((model.scores(pa.array(texts[600:])) >= 0.5) == labels[600:]).mean() > 0.95


def test_rule_order_does_not_change_verdicts():
    texts = pa.array([prose(k, 60) for k in range(20)] + ["WORD " + prose(k, 40).upper() for k in range(9)] + ["a# " * 30, "x y"])
    counts = rules.count_text(texts)
    kept = rules.cascade(texts, counts, rules.RULES)
    assert kept.tolist() == [True] * 20 + [False] * 11
    assert (rules.cascade(texts, counts, rules.RULES[::-1]) == kept).all()
    assert rules.count_text(pa.array(["é a\né a\n\n#", None])).tolist() == [[5, 5, 1, 1, 0], [0, 0, 0, 0, 0]]


def test_shards_are_even_and_large_groups_are_split(spark):
    rows = [(k, prose(k, 20 + k % 50)) for k in range(2000)] + [(5000 + k, "same text " * 9) for k in range(1000)]
    found = sharding.assign_shards(documents(spark, rows), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
