"""Source divergences against plain loops over every term.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ratelake.llm import divergence


def _expected(rows, top):
    rows = [tuple(v or "" for v in r) for r in rows]
    words = [re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) for text, _, _ in rows]
    out = []
    for lang in {r[1] for r in rows}:
        own = [(r[2], w) for r, w in zip(rows, words) if r[1] == lang]
        kept = [t for t, n in Counter(t for _, w in own for t in set(w)).items() if n >= 3]
        sources = {s for s, _ in own}
        uses = {s: Counter(t for o, w in own if o == s for t in w if t in kept) for s in sources}
        uses[None] = sum(uses.values(), Counter())
        price = {s: {t: 1 + 10**9 * (u[t] + 1) // (sum(u.values()) + len(kept)) for t in kept} for s, u in uses.items()}

        def value(s, q, t):
            return (price[s][t] - price[q][t]) ** 2 // price[q][t]

        for s in sources:
            pairs = [(q, sum(value(s, q, t) for t in kept)) for q in sources - {s}]
            terms = [(t, value(s, None, t)) for t in kept if uses[s][t] and price[s][t] > price[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, *x, i) for i, x in enumerate(items[:top if part == "term" else None], 1)]
    return sorted(out)


@pytest.mark.parametrize("groups_at_a_time", [500, 2])
def test_audit_matches_every_term(spark, monkeypatch, groups_at_a_time):
    draw = random.Random(5)
    vocabulary = [draw.choice(["The", "é", "ñandú", "x", "Zo", "𝔘"]) * draw.randrange(1, 5) + draw.choice("abcdeÀ") for _ in range(80)]
    rows = [(" ".join(vocabulary[min(int(draw.expovariate(0.07)), 79)] + draw.choice(["", ".", "1", "@", "\n"]) for _ in range(draw.randrange(80))),
             draw.choice(["en", "en", "fr", None]), draw.choice(["a", "b", "c", "d", None])) for _ in range(250)]
    rows += [(None, "en", "no text"), ("once only", "de", "a"), ("", "de", "b"), ("Mix mix-MIX_ mix", "", "")] * 2
    monkeypatch.setattr(divergence, "GROUPS_PER_PASS", groups_at_a_time)
    monkeypatch.setattr(divergence, "BLOCK_COLUMNS", 30)
    docs = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n int, term string")
    assert sorted(map(tuple, divergence.divergence_audit(docs, 7).collect())) == _expected(rows, 7)


def test_no_documents_give_no_rows(spark):
    assert divergence.divergence_audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
