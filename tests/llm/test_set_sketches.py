"""Near duplicates by shared shingles against all pairs.  All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ratelake.llm import set_sketches


def _texts():
    draw = random.Random(11)
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "one two\x0bthree", "a b c d", "a b c d e", "É x y z", "é x y z", "\x1c \x1f"]
    for length in (12, 30, 60, 200, 9000):
        base = [f"w{draw.randrange(500)}" for _ in range(length)]
        for _ in range(30 if length < 9000 else 3):
            copy = list(base)
            for _ in range(draw.randrange(1 + length // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "word", "x1", "x2"])
            texts.append(" ".join(copy[draw.randrange(3):]))
        texts.append(" ".join(base).upper())
    return texts


def _expected(rows):
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize("members, shingles", [(4_000, 4_000_000), (5, 300)])
def test_groups_match_all_pairs(spark, monkeypatch, members, shingles):
    monkeypatch.setattr(set_sketches, "MEMBERS_PER_TASK", members)
    monkeypatch.setattr(set_sketches, "SHINGLES_PER_TASK", shingles)
    texts = _texts()
    rows = [(i + 100, t) for i, t in enumerate(texts)] + [(None, texts[20]), (None, "no id and alone here"), (3, texts[40]), (3, texts[40]), (2, texts[-1])]
    docs = spark.createDataFrame([(*r, "k", "n") for r in rows], "doc_id long, text string, key string, node string")
    assert sorted(map(tuple, set_sketches.similar_documents(docs).collect()), key=str) == _expected(rows)


def test_no_documents_give_no_rows(spark):
    assert set_sketches.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likelihood_tells_similar_sets():
    draw = np.random.default_rng(2)
    for shared, expected in ((0.85, True), (0.8, True), (0.4, False)):
        for size in (40, 1000):
            both = round(2 * size * shared / (1 + shared))
            pool = draw.integers(0, 1 << 63, 2 * size - both, np.uint64)
            a, b = np.sort(pool[:size]), np.sort(pool[-size:])
            got = set_sketches.may_be_similar(set_sketches.registers(a), size, set_sketches.registers(b)[None], np.array([size]))
            assert bool(got[0]) == expected


def test_registers_of_a_union_are_the_larger_ones():
    draw = np.random.default_rng(4)
    a, b = (draw.integers(0, 1 << 63, n, np.uint64) for n in (1, 9000))
    assert (set_sketches.registers(np.union1d(a, b)) == np.maximum(set_sketches.registers(a), set_sketches.registers(b))).all()
