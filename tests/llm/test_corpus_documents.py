"""Operators over documents against brute force, on small rows that hold odd cases.  All texts are made up."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from ratelake.llm import decontamination, language, language_model, licenses, near_duplicates, packing, personal_data, quality

SCHEMA = "doc_id long, text string, lang string, component_id string, row string"
LONG = " ".join(f"w{i % 97}x{i % 89}" for i in range(30_000))
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [
    None, "", " \t\n", "Hello World", "hello  world", f"Before {PASSAGE.upper()}, after it.", f"x {PASSAGE} y {PASSAGE}", LONG, LONG, LONG + " end",
    "écrit À l'école", "\x1codd\x1fseparators  and   spaces \n\n", "a b c d e a b c d e a b c d e tail words", "line\nline\n\nother\nline",
    "Mail bob.smith@mail.example.com or call +1 (212) 555-0199, host 10.0.0.256 and 10.0.0.25, card 4111 1111 1111 1111.",
    "4111111111111111 4111111111111111 twice", "call (212) 555-0199 now", "Some text here.\nReleased under the MIT License.\nMore text.", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, a null id, a repeated id with another text, and columns whose names the operators might use."""
    rows = [(i, t, "en" if i % 2 else "fr", "c", "r") for i, t in enumerate(TEXTS)]
    rows += [rows[5], rows[5], (None, "no id at all", None, "c", "r"), (3, "same id, other text", "en", "c", "r")]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_packing_matches_the_vocabulary(spark, docs):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE)
    own, encoder = Tokenizer.from_file(vocabulary), packing.chunk_encoder(vocabulary)
    for text in [t or "" for t in TEXTS] + ["a\r\n\r\n b  c \xa0 d", "x" * 5000]:
        assert packing.np.frombuffer(encoder.ids(text), "<u4").tolist() == own.encode(text, add_special_tokens=False).ids
    placed = packing.packed_documents(docs, vocabulary).collect()
    texts = sorted(own.encode(r["text"] or "", add_special_tokens=False).ids + [packing.END_ID] for r in docs.collect())
    whole, joined = {}, []
    for r in sorted(placed, key=lambda r: (str(r["doc_id"]), r["start"])):
        ids = packing.np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        whole.setdefault((r["doc_id"], r["start"]), []).append(ids)
        joined += ids
    assert len(joined) == sum(map(len, texts)) and Counter(joined) == Counter(i for ids in texts for i in ids)
    assert sum((whole[7, start][0] for start in sorted(s for d, s in whole if d == 7)), []) == own.encode(LONG, add_special_tokens=False).ids + [packing.END_ID]
    filled = {}
    for r in sorted(placed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    total = sum(r["length"] for r in placed)
    assert max(filled.values()) <= 1024 and len(filled) <= total // 1024 + 2
    assert packing.packed_documents(docs.limit(0), vocabulary).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    values = [0, 1, 3, 7, 1 << 63, -1, -1 ^ 5, 1 << 20, (1 << 20) | 7, 0b111100000, 0]
    rows = [(i if i != 4 else None, v - (1 << 64) if v >> 63 == 1 else v) for i, v in enumerate(values)]
    got = near_duplicates.components(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    group = list(range(len(rows)))
    for _ in rows:
        for i, (_, a) in enumerate(rows):
            for j, (_, b) in enumerate(rows):
                if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g and r[0] is not None) for g in set(group)}
    assert sorted(((r["doc_id"], r["component_id"]) for r in got), key=str) == sorted(((r[0], least[g]) for r, g in zip(rows, group)), key=str)


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.distinct_documents(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(5) == 1 and ids.count(0) == 1 and not {1, 2, 8} & set(ids) and None in ids
    assert near_duplicates.distinct_documents(docs.limit(0)).count() == 0


def test_contamination_matches_a_scan(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE), (2, "Hello, World!"), (2, "Hello, World!"), (3, None), (4, "..."), (None, "call now"), (5, "not there")],
                                  "item_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert got == {3: (2, ["2"]), 4: (2, ["2"]), 5: (12, ["1"]), 6: (24, ["1"])}
    clean = decontamination.clean_documents(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 6
    assert decontamination.contamination(docs, items.limit(0)).count() == 0
    phrases = decontamination.with_rarest_term(decontamination.item_phrases(spark.createDataFrame([(1, "two one three")], items.schema)), docs)
    near = decontamination.find_nearby(decontamination.build_index(docs, phrases), phrases, 1.0)
    assert {r["doc_id"] for r in near.collect()} == {5, 6}


def test_changed_copies_are_found(spark):
    words = [f"w{i}" for i in range(16)]
    changed = lambda *places: " ".join("other" if i in places else w for i, w in enumerate(words))
    texts = [changed(), changed(8), changed(7, 8), changed(5, 6, 7, 8, 9, 10), " ".join(reversed(words)), " ".join(words[:8] + ["new"] + words[8:]), "w7 w8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for text, near in ((changed(), {0, 1, 2, 5}), (changed(8).replace("other", "unseen"), {0, 1, 2, 5})):
        items = spark.createDataFrame([(1, text)], "item_id long, text string")
        got = {r["doc_id"]: r for r in decontamination.contamination(docs, items).collect()}
        assert set(got) == near and all(r["near_items"] == ["1"] for r in got.values())
        assert {i for i, r in got.items() if r["n_hit"]} == ({0} if text == texts[0] else set())
        assert {r["doc_id"] for r in decontamination.clean_documents(docs, items).collect()} == set(range(7)) - near


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_changed_copies_match_direct_comparison(spark):
    """Every stretch of every text is compared with every phrase, over random edits of made-up items."""
    random = Random(5)
    items = [[f"i{n}w{random.randrange(12)}" for _ in range(length)] for n, length in enumerate((14, 10, 9, 5, 4, 1))]
    texts = []
    for _ in range(120):
        words = list(random.choice(items))
        for _ in range(random.randrange(5)):
            at = random.randrange(len(words) + 1)
            words[at:at + random.randrange(2)] = random.choice(([], ["new"], [words[at - 1] if words else "x"]))
        texts.append(["x"] * random.randrange(4) + words + ["y"] * random.randrange(4))
    want = set()
    for i, words in enumerate(texts):
        for n, item in enumerate(items):
            for phrase in (item[k:k + 10] for k in range(max(len(item) - 9, 1))):
                most = len(phrase) // 5
                stretches = (words[a:a + size] for a in range(len(words)) for size in range(len(phrase) - most, len(phrase) + most + 1))
                if any(_edits(s, phrase) <= most for s in stretches):
                    want.add((i, str(n)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], item) for r in found.collect() for item in r["near_items"]} == want
    exact = {(i, str(n)) for i, t in enumerate(texts) for n, item in enumerate(items)
             if any(f" {' '.join(item[k:k + 10])} " in f" {' '.join(t)} " for k in range(max(len(item) - 9, 1)))}
    assert {(r["doc_id"], item) for r in found.collect() for item in r["items"]} == exact and exact < want


def test_language_is_learnt_and_backs_off(spark):
    rows = [(i, t, g) for i in range(40) for t, g in (("the house stands over there", "en"), ("das haus steht dort drüben", "de"))]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = ["the house", "das haus", "drübend", "therefore", None, "12 !?", ""]
    predict = language.predictor(spark, model)
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", predict("text").alias("p")).orderBy("i").collect()
    assert [r["p"]["lang"] for r in got] == ["en", "de", "de", "en", "und", "und", "und"]
    assert all(0 <= r["p"]["score"] <= 1 for r in got)
    nothing = language.fit(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language.WordScorer(nothing).score("word") == ("und", 0.0)


def test_language_model_matches_direct_counts(docs):
    folds = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 3 == 0, F.lit(True)))
    rows = [(r["held_out"], _words(r["text"]) + [None]) for r in folds.collect()]
    alone, pairs = Counter(), Counter()
    for out, tokens in rows:
        if not out:
            alone.update(tokens)
            pairs.update(zip([""] + tokens, tokens))
    total, distinct = sum(alone.values()), len(alone)
    alone[""] = sum(not out for out, _ in rows)
    p = lambda w: (alone[w] + 0.1) / (total + 0.1 * (distinct + 1))
    prior = language_model.PRIOR
    want = sorted((len(t), sum(alone[w] > 0 for w in t), round(sum(math.log10(p(w)) for w in t), 3),
                   sum(math.log10((pairs[u, w] + prior * p(w)) / (alone[u] + prior)) for u, w in zip([""] + t, t))) for _, t in rows)
    got = sorted((r["n_tokens"], r["n_known"], round(r["base_score"], 3), r["score"]) for r in language_model.score_documents(folds).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-3 * g[0] for g, w in zip(got, want))
    assert language_model.score_documents(folds.limit(0)).count() == 0


def test_elias_fano_round_trip():
    for values in ([], [0], [0, 0, 5, 5, 1000, 10**6]):
        array = language_model.np.array(values, language_model.np.int64)
        assert language_model.EliasFano(array, 10**6 + 1).values().tolist() == values


def test_personal_data_spans(docs):
    text = TEXTS[14]
    assert [text[a:b] for a, _, b in personal_data.base_spans(text)] == [
        "bob.smith@mail.example.com", "+1 (212) 555-0199", "10.0.0.25", "4111 1111 1111 1111"]
    assert personal_data.base_spans(TEXTS[15]) == []
    assert [TEXTS[15][a:b] for a, _, b in personal_data.proposed_spans(TEXTS[15], [])] == ["4111111111111111"] * 2
    clean = personal_data.redacted_documents(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where("doc_id = 14").first()["text"] == "Mail <EMAIL> or call <PHONE>, host 10.0.0.256 and <IP>, card <CARD>."
    assert zlib.crc32(clean.where("doc_id = 7").first()["text"].encode()) == zlib.crc32(LONG.encode())


def test_addresses_may_have_any_number_of_zeros():
    zeros = "0" * 5000
    assert personal_data.base_spans(f"{zeros}1.1.1.{zeros} {zeros}1.1.1.0256")[0] == (0, personal_data.IP, 10_006)
    assert len(personal_data.base_spans(f"1.2.3.{zeros}256")) == 0


def test_digits_of_any_kind_are_no_letters(spark):
    model = language.fit(spark.createDataFrame([(i, "one word", "en") for i in range(20)], "doc_id long, text string, lang string"))
    assert [language.WordScorer(model).score(t)[0] for t in ("½ ²", "¾x", "٣ 5_")] == ["und", "en", "und"]


def test_quality_measures(docs):
    got = {r["doc_id"]: r for r in quality.measured(docs.where("doc_id <> 3")).collect()}
    for i, text in enumerate(TEXTS):
        if i != 3:
            words = re.findall("[^\x20\x09-\x0D]+", text or "")
            windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
            covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
            assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), len(covered))
    assert got[13]["n_dup_lines"] == 2


def test_measures_leave_other_columns_alone(docs):
    clashing = docs.withColumns({"words": F.lit("w"), "ranked": F.lit(1), "n_words": F.lit(-1)})
    got = quality.measured(clashing)
    assert got.columns[:7] == [*docs.columns, "words", "ranked"] and got.columns.count("n_words") == 1
    assert {(r["words"], r["ranked"]) for r in got.collect()} == {("w", 1)} and got.where("n_words < 0").count() == 0


def test_repeated_labels_are_one_piece_of_evidence(spark):
    """Forty documents prove nothing, however often each is labelled."""
    docs = spark.range(40).selectExpr("id AS doc_id", "'en' AS lang", "concat('a b c d e f g h i j k', IF(id % 2 = 0, ' # # #', '')) AS text")
    labels = spark.range(40_000).selectExpr("id % 40 AS doc_id", "CAST(id % 2 AS int) AS quality")
    assert quality.judged(docs, labels).where("kept").count() == 40
    assert quality.judged(docs.limit(0), labels.limit(0)).count() == 0


def test_cutoffs_hold_their_risk(spark):
    """Good documents never have symbols, bad ones do; only the language with enough labels gets a cutoff."""
    rows = spark.range(20_000).selectExpr("IF(id < 19900, 'en', 'fr') AS stratum", "id % 4 <> 0 AS good", "id % 8 < 4 AS proposes",
                                          "IF(id % 4 = 0, 0.5 + id % 10, 0.0) AS symbols", "0.0 AS lines", "0.0 AS passages")
    cutoffs = quality.certified_cutoffs(rows).collect()
    assert [(r["stratum"], r["rule"]) for r in cutoffs] == [("en", "symbols")] and 0 <= cutoffs[0]["cutoff"] < 1
    exact = sum(math.comb(200, i) * 0.02**i * 0.98 ** (200 - i) for i in range(4))
    assert abs(spark.range(1).select(quality.binomial_tail(F.lit(3), F.lit(200), 0.02)).first()[0] - exact) < 1e-9


def test_license_notices(docs):
    assert {r["doc_id"]: r["licenses"] for r in licenses.scan(docs).collect()} == {17: ["mit"]}


def test_license_classifier_learns_from_every_line(spark, monkeypatch):
    lines = [f"you may not use path {n} of this old park as a way to town {n}" for n in range(4500)]
    docs = spark.createDataFrame([(n, f"{line}\n{lines[0]}\nReleased under the MIT License.") for n, line in enumerate(lines)], "doc_id long, text string")
    learnt, fit = [], licenses.fit
    monkeypatch.setattr(licenses, "fit", lambda notices, others: learnt.append(others.count()) or fit(notices, others))
    assert {r["licenses"][0] for r in licenses.scan(docs).collect()} == {"mit"}
    assert learnt == [9000]
