"""Near copies against comparing all pairs, with odd texts and clusters of several blocks."""

import itertools
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from beatwise.llm import near_copies as nc
from beatwise.llm.words import mix, shingles, word_hashes


def runs_of(text):
    words = tuple((text or "").lower().split())
    return {words[i:i + 5] for i in range(max(1, len(words) - 4))}


def words_in_order(a, b):
    """The largest number of words that two texts have in common in the same order."""
    a, b = ((text or "").lower().split() for text in (a, b))
    if (Counter(a) & Counter(b)).total() < 0.7 * max(len(a), len(b)):
        return 0.0
    best, others = np.zeros(len(b) + 1, dtype=int), np.array(b)
    for word in a:
        best[1:] = np.maximum(best[1:], best[:-1] + (others == word))
        best = np.maximum.accumulate(best)
    return best[-1] / max(len(a), len(b), 1)


def groups(rows):
    """Smallest linked id per document, from the similarity of all pairs."""
    label = {doc: doc for doc, _ in rows}
    sets, texts = {doc: runs_of(text) for doc, text in rows}, dict(rows)
    for a, b in itertools.combinations(sets, 2):
        if label[a] != label[b] and (len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) or words_in_order(texts[a], texts[b]) >= 0.8):
            low, high = sorted((label[a], label[b]))
            label = {d: low if x == high else x for d, x in label.items()}
    return label


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [128, 7])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nc, "BLOCK", block)
    rng = random.Random(6)
    rows = []
    for size in (400, 60, 12, 900):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        rows += [edited(rng, base, rng.randrange(1 + size // 40)) for _ in range(25)] + [" ".join(base)] * 3
    rows += ["", None, " \n", "Two words", "two  WORDS", "two words more", "x " * 5000, "x " * 4000 + "y"]
    rows = list(enumerate(rows))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in nc.near_copies(docs).collect()}
    want = groups(rows)
    # a pair at just the threshold can miss all tables: allow very few, never a wrong link
    assert sum(got[d] != want[d] for d in got) <= 2
    assert all(want[got[d]] == want[d] for d in got)


def test_lightly_edited_texts_are_linked(spark):
    """Made-up texts of 300 words, each with a copy in which every twentieth word on average is edited."""
    rng = random.Random(11)
    rows = []
    for k in range(400):
        words = [f"w{rng.randrange(400)}" for _ in range(300)]
        copy = []
        for word in words:
            edit = rng.random()
            copy += [word] if edit > 0.05 else rng.choice([[], [f"n{rng.randrange(400)}"], [word, f"n{rng.randrange(400)}"]])
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(copy))]
    got = {r["doc_id"]: r["component_id"] for r in nc.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[2 * k + 1] == 2 * k for k in range(400)) >= 0.97 * 400
    assert all(component in (doc, doc - doc % 2) for doc, component in got.items())


def test_alignment_measures_words_in_order():
    rng, near, found = random.Random(12), 0, 0
    for _ in range(1000):
        words = [f"w{rng.randrange(200)}" for _ in range(rng.randrange(5, 200))]
        other = [w for w in words if rng.random() > 0.05]
        for _ in range(rng.randrange(8)):
            other.insert(rng.randrange(len(other) + 1), "new")
        exact = words_in_order(" ".join(words), " ".join(other))
        share = nc.aligned_share(*(word_hashes(" ".join(w)) for w in (words, other)))
        assert share <= max(exact, 0.7) + 0.01
        near, found = near + (exact >= 0.85), found + (exact >= 0.85 and share >= 0.8)
    assert near > 500 and found >= 0.99 * near


def test_one_row_per_row_and_clashing_columns(spark):
    text = "a text of more than five words that comes twice"
    docs = spark.createDataFrame([(3, text, 1, "a"), (2, text.upper(), 2, "b"), (2, text, 2, "b"), (None, text, 3, "c"),
                                  (9, "another text without any copy in here", 4, "d")],
                                 "doc_id long, text string, sketch int, component_id string")
    assert nc.near_copies(docs).count() == 5
    left = nc.drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"] for r in left.collect()), key=str) == [2, 2, 9, None]
    assert nc.near_copies(docs.limit(0)).count() == 0


def test_word_runs_do_not_depend_on_case_or_spacing():
    assert np.array_equal(word_hashes("One two\tTHREE "), word_hashes(" one\n\ntwo three"))
    assert len(set(word_hashes("a b ab ba aa").tolist())) == 5
    assert len(shingles(word_hashes("a b c"), 5)) == 1 and len(shingles(word_hashes("a b c d e f"), 5)) == 2
    assert not len(word_hashes(None)) and len(shingles(word_hashes(""), 5)) == 1


def test_order_decides_between_texts_of_the_same_runs():
    runs = np.arange(1000, dtype=np.uint64)
    assert nc.aligned(runs, np.r_[runs[:500], runs[520:]])
    assert not nc.aligned(runs, np.r_[runs[500:], runs[:500]])


def test_moved_passage_stays_a_near_copy(spark):
    # made-up texts: the second starts with the last forty words of the first
    words = [f"w{k}" for k in range(300)]
    rows = [(1, " ".join(words)), (2, " ".join(words[260:] + words[:260])), (3, " ".join(reversed(words)))]
    got = {r["doc_id"]: r["component_id"] for r in nc.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_id_with_two_texts_links_the_copies_of_both(spark):
    # made-up texts: the first two belong to one document and have twenty words of three hundred in common
    one = [f"w{k}" for k in range(300)]
    two = one[:20] + [f"v{k}" for k in range(280)]
    rows = [(1, " ".join(one)), (1, " ".join(two)), (2, " ".join(one[:-5])), (3, " ".join(two[:-5]))]
    # texts of one block, whatever candidates there are
    group = pd.DataFrame(rows, columns=["doc_id", "text"]).assign(own=0, low=0, high=0)
    links = nc._links(group)
    assert {tuple(link) for link in links.to_numpy().tolist()} == {(1, 2), (1, 3)}


def test_short_texts_that_differ_at_one_end_are_candidates():
    # made-up texts of 9 to 40 words, each against itself without some words at one end
    rng = random.Random(3)
    near = missed = 0
    for size in list(range(9, 41)) * 20:
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for cut in range(1, 9):
            for other in (words[cut:], words[:-cut]):
                a, b = " ".join(words), " ".join(other)
                if len(runs_of(a) & runs_of(b)) >= 0.8 * len(runs_of(a) | runs_of(b)):
                    near += 1
                    missed += not set(nc.sketch(a).tolist()) & set(nc.sketch(b).tolist())
    assert near > 3000 and missed <= near / 1000


def test_short_near_copies_are_linked(spark):
    # made-up texts: a sentence of 9 to 40 words, and the same without its last word
    rows = []
    for size in range(9, 41):
        words = [f"w{size}x{k}" for k in range(size)]
        rows += [(2 * size, " ".join(words)), (2 * size + 1, " ".join(words[:-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in nc.near_copies(docs).collect()} == groups(rows)


def test_only_the_copied_text_of_an_id_goes(spark):
    # made-up texts: id 5 holds an exact copy, a near copy and two texts of its own, one of them twice
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    rows = [(3, texts[0]), (4, texts[1]), (5, texts[0]), (5, texts[1] + " more"), (5, texts[2]), (5, texts[3]), (5, texts[3]),
            (8, texts[2]), (None, texts[3]), (None, texts[3])]
    left = nc.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(3, texts[0]), (4, texts[1]), (5, texts[2]), (5, texts[3]), (None, texts[3]), (None, texts[3])]
    assert sorted(map(tuple, left), key=str) == sorted(want, key=str)


def test_repeated_passages_do_not_hide_near_copies():
    # made-up texts: one with a passage that comes twice, and one pasted twice
    rng = random.Random(4)
    for _ in range(50):
        words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
        once = set(nc.sketch(" ".join(words)).tolist())
        assert once & set(nc.sketch(" ".join(words + words[:10])).tolist())
        assert once & set(nc.sketch(" ".join(words * 2)).tolist())


def test_sampled_runs_are_those_of_lowest_rank():
    rng = np.random.default_rng(6)
    seeds = nc.SEEDS[:nc.TABLES]
    for size in (1, 3, 4, 5, 300, 9000, 70_000):
        runs = rng.integers(0, 2**64, size, dtype=np.uint64)
        want = []
        for seed in seeds:
            key = seed
            for run in runs[np.sort(np.argsort(mix(runs ^ seed))[:4])]:
                key = mix(key[None] + run)[0]
            want.append(key)
        assert nc.table_keys(runs, 4, seeds).tolist() == want


def test_long_texts_are_sampled_in_little_memory():
    runs = np.random.default_rng(7).integers(0, 2**64, 50_000, dtype=np.uint64)
    tracemalloc.start()
    nc.table_keys(runs, 4, nc.SEEDS[:nc.TABLES])
    assert tracemalloc.get_traced_memory()[1] < 5e6
    tracemalloc.stop()


def test_groups_keep_repeated_rows_and_empty_texts_apart_from_others():
    # made-up texts: one row comes twice, and two texts have no words
    text = " ".join(f"w{k}" for k in range(40))
    rows = [(7, text, 0), (3, text + " more", 1), (7, text, 0), (9, "", 0), (5, " ", 1), (8, "alone", 1)]
    group = pd.DataFrame(rows, columns=["doc_id", "text", "own"]).assign(low=0, high=1)
    assert sorted(map(tuple, nc._links(group).to_numpy().tolist())) == [(3, 7), (5, 9)]
    assert dict(nc._links(group.head(1)).dtypes) == {"src": "int64", "dst": "int64"}
