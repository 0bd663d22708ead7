"""Repeated stretches of words against a search over all periods."""

import random

import numpy as np
import pytest

from beatwise.llm import periodic
from beatwise.llm.periodic import SquareCatcher, collapse_repetitions


def plain_runs(words, repeats=4, shortest=6):
    """All runs by comparing the words at every distance."""
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                if length >= max(shortest, repeats * period) and (start, length) not in found:
                    found[start, length] = period
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng, letters, size):
    words = []
    while len(words) < size:
        part = rng.choices(letters, k=rng.randrange(1, 12))
        words += part * rng.choice([1, 1, 2, 4, 5, 9]) + part[:rng.randrange(len(part))]
    return words[:size]


@pytest.mark.parametrize("part", [1, 7, 64, 5000])
@pytest.mark.parametrize("repeats", [3, 4])
def test_runs_of_a_growing_stream(part, repeats):
    rng = random.Random(part)
    for _ in range(60):
        words = repetitive(rng, range(rng.choice([1, 2, 3, 50])), rng.randrange(300))
        catcher = SquareCatcher(repeats)
        for at in range(0, len(words), part):
            catcher.append(np.array(words[at:at + part]))
        assert [tuple(r) for r in catcher.found().T.tolist()] == plain_runs(words, repeats)


def test_long_periods_and_hash_collisions():
    rng = random.Random(5)
    unit = [rng.randrange(40) for _ in range(3001)]
    # words in this order have equal polynomial hashes modulo a power of two
    even = [bin(i).count("1") % 2 for i in range(4096)]
    for words, want in ((unit * 5 + unit[:7], [(0, 15012, 3001)]), ((even + [1 - e for e in even]) * 2, [])):
        catcher = SquareCatcher()
        catcher.append(np.array([-1, *words, -2]))
        assert [tuple(r) for r in catcher.found().T.tolist()] == [(s + 1, n, p) for s, n, p in want]


def test_texts_keep_the_first_period(spark, monkeypatch):
    rng = random.Random(6)
    rows = [(i, rng.choice([" ", "\n", "  "]).join(repetitive(rng, ["a", "A", "b\xa0b", "é"], rng.randrange(80)))) for i in range(200)]
    rows += [(None, "go " * 7), (3, "go " * 7), (3, "go " * 7), (900, None), (901, ""), (902, " \n"), (903, "x y " * 40_000 + "z")]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, runs long")
    found = collapse_repetitions(docs.coalesce(1)).collect()
    assert [r["doc_id"] for r in found] == [i for i, _ in rows]
    for (_, text), row in zip(rows, found):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else [(0, 80_000, 2)]
        assert [tuple(r) for r in row["runs"]] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["text"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
    assert collapse_repetitions(docs.limit(0)).count() == 0


def test_streams_of_few_words_give_the_same_rows(spark, monkeypatch):
    texts = [list(b"abcabcabcabcabcabcx"), list(b"zz"), [], list(b"zzzzzzz")]
    words = [[bytes([c]) for c in text] for text in texts]
    whole = periodic._rows([1, 2, 3, 4], words, 4, 6).to_pylist()
    monkeypatch.setattr(periodic, "PART", 3)
    assert periodic._rows([1, 2, 3, 4], words, 4, 6).to_pylist() == whole
    assert [len(r["runs"]) for r in whole] == [1, 0, 0, 1]
