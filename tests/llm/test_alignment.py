"""Token alignment against plain loops over byte positions.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from ratelake.llm import alignment

ODD = [None, "", " ", "  ", "\n", "a", " a", "\na b\r\n  c\r", "tab\t\tand\t b \t  c", "<|endoftext|> <s>", "a▁b", "é ﬁ ﬃ ́x", "日本語のテキスト", "x\x1cy z\x1f",
       "for (i) {\r\n  }\r\n\r\nend \r", "𝔘𝔫𝔦 👩‍👩‍👧", "nul\x00 here", "<0x0A>", "trailing   ", "ab" * 3000, "\xa0  wide　space", "same text", "same text"]


def _expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))
    byte_of = alignment._printed_bytes()
    links, groups = [], []
    for text in texts:
        links.append([])
        groups.append([])
        whole = f" {text}".encode()
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            continue
        a_at = [n for n, (_, t) in enumerate(a) for _ in t]
        b_at = [n for n, (_, t) in enumerate(b) for _ in t]
        links[-1] = [(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(a_at, b_at))]
        seen = ([], [])
        for at in range(len(whole)):
            for side, place in zip(seen, (a_at, b_at)):
                if not side or side[-1] != place[at]:
                    side.append(place[at])
            if at + 1 == len(whole) or (a_at[at] != a_at[at + 1] and b_at[at] != b_at[at + 1]):
                groups[-1].append((tuple(a[i][0] for i in seen[0]), tuple(b[j][0] for j in seen[1])))
                seen = ([], [])
    counts = Counter(pair for own in links for pair in set(own))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    for own, grouped in zip(links, groups):
        printed = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in grouped)
        yield (sum(len(a) for a, _ in grouped), sum(len(b) for _, b in grouped), len(grouped), len(own),
               sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own),
               hashlib.sha256(printed.encode()).hexdigest() if printed else "", printed)


def test_alignment_matches_byte_positions(spark, monkeypatch):
    draw = random.Random(3)
    texts = ODD + ["".join(draw.choice(["the ", "re", "X", ".", "\n", "\r", " ", "é", "12", "\t", "ing "]) for _ in range(draw.randrange(60))) for _ in range(300)]
    rows = [(i if i else None, t, "k", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, copies int")
    monkeypatch.setattr(alignment, "PAIRS_PER_ROW", 7)
    got = alignment.aligned_documents(docs, keep_groups=True).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        ((r[0], *e) for r, e in zip(rows, _expected(texts))), key=str)


def test_no_documents_give_no_rows(spark):
    assert alignment.aligned_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("most_hot", [1, 3, 10_000])
def test_copies_are_joined_whatever_their_number(spark, most_hot):
    from ratelake.llm.common import join_copies

    rows = spark.createDataFrame([(i, i % 7 if i % 3 else 0) for i in range(60)], "id int, k int")
    unique = rows.groupBy("k").count()
    assert join_copies(rows, unique, "k", "count", most_hot).count() == 60
