"""Operators on texts, against brute force. All texts here are made up for the tests."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from leadflow.llm import boosting, byte_bpe, decontamination, personal_data, quality_model, quality_rules

PASSAGE = " ".join(f"alpha{i}" for i in range(20))
ODD = [None, "", " \n\t ", "one", "ÄÖ ß x 😀 " * 40, "same words here\n" * 30, "x" * 200_000]


def _documents(spark, texts, extra=""):
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string" + extra)


# ------------------------------------------------------------ decontamination
def test_contamination_marks_windows_and_their_characters(spark):
    items = [("q1", PASSAGE), ("q2", "Short, question?"), ("q2", "Short, question?"), (None, "nobody asks"), ("q4", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    texts = [f"Äh... {PASSAGE.upper()} end", "a SHORT-question b", "short words question", "nobody asks", *ODD]
    found = decontamination.find_contamination(_documents(spark, texts), benchmark).orderBy("doc_id").collect()
    first = found[0].contamination
    assert (first.n_words, first.n_hit, first["items"]) == (22, 20, ["q1"])
    assert texts[0][first.spans[0].start : first.spans[0].end] == PASSAGE.upper()
    assert [(r.contamination.n_hit, r.contamination["items"]) for r in found[1:4]] == [(2, ["q2"]), (0, []), (2, [])]
    assert all(r.contamination.n_hit == 0 for r in found[4:])


def test_contamination_is_the_same_in_blocks(spark):
    benchmark = spark.createDataFrame([(f"q{i}", f"{PASSAGE} w{i}") for i in range(9)], "item_id string, text string")
    documents = _documents(spark, [f"see {PASSAGE} w{i} and more" for i in range(9)] + ODD)
    whole, blocks = (
        decontamination.find_contamination(documents, benchmark, block_bytes=n).orderBy("doc_id").collect() for n in (1 << 20, 400)
    )
    assert whole == blocks
    kept = decontamination.remove_contaminated(documents, benchmark.limit(0))
    assert kept.columns == documents.columns and kept.count() == documents.count()


def test_passages_equal_a_search_for_every_window():
    rng = np.random.default_rng(11)
    items = [(f"q{i}", " ".join(rng.choice(list("abc"), rng.integers(0, 40)))) for i in range(60)]
    passages = decontamination.Passages(tuple((i, t.encode()) for i, t in items), 5)
    windows = collections.defaultdict(set)
    for item_id, text in items:
        words = text.split()
        for i in range(max(1, len(words) - 4) if words else 0):
            windows[tuple(words[i : i + 5])].add(item_id)
    for _ in range(40):
        words = rng.choice(list("abcde"), 80, p=[0.3, 0.3, 0.3, 0.05, 0.05]).tolist()
        hit, ids = set(), set()
        for size in range(1, 6):
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i : i + size]))) is not None:
                    hit |= set(range(i, i + size))
                    ids |= found
        ranges, items_found = passages.find([w.encode() for w in words])
        assert {i for first, last in ranges for i in range(first, last + 1)} == hit and items_found == ids


# ------------------------------------------------------------------- byte BPE
def test_tokens_equal_the_reference_encoder_and_decode_to_the_text(spark):
    ranks = byte_bpe.rank_file(spark)
    encoding = tiktoken.Encoding(
        "own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={}
    )
    texts = [t for t in ODD if t is None or len(t) < 10_000] + ["don't  stop<|endoftext|> 1234 !!!\r\n", "aaab" * 500, "日本語テキスト"]
    encoded = byte_bpe.encode_texts(_documents(spark, texts), ranks)
    for row in byte_bpe.decode_ids(encoded, ranks).collect():
        want = encoding.encode_ordinary(row.text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want
        assert bytes(row.decoded).decode() == (row.text or "")


def test_perfect_hash_fills_every_slot():
    keys = {str(i).encode(): i for i in range(5000)}
    table = byte_bpe.PerfectHash(keys)
    assert all(table.slots) and all(table.get(k) == i for k, i in keys.items()) and table.get(b"x") is None
    assert byte_bpe.PerfectHash({}).get(b"") is None


# -------------------------------------------------------------- quality rules
def _measured(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    phrases = list(zip(words, words[1:], words[2:]))
    count = collections.Counter(phrases)
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({i + k for i, p in enumerate(phrases) if count[p] > 1 for k in range(3)}),
    )


def test_measures_equal_brute_force_and_replace_columns_of_their_name(spark):
    rng = np.random.default_rng(3)
    texts = ODD + [" ".join(rng.choice(list("abc#|\n"), n)) for n in (3, 4, 9, 60, 500)]
    rows = quality_rules.measure_text(_documents(spark, texts).withColumn("n_words", F.lit("other"))).collect()
    assert [tuple(r[m] for m in quality_rules.MEASURES) for r in sorted(rows, key=lambda r: r.doc_id)] == [*map(_measured, texts)]


def test_binomial_tail_equals_the_sum(spark):
    from math import comb

    rows = spark.createDataFrame([(0, 10), (3, 40), (7, 500)], "k bigint, n bigint")
    for r in rows.withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect():
        assert r.p == pytest.approx(sum(comb(r.n, i) * 0.02**i * 0.98 ** (r.n - i) for i in range(r.k + 1)))


def test_cutoffs_are_only_chosen_where_they_are_proven(spark):
    columns = ["lang", "quality", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    good = [("en", 1, 100, 400, 0, 5, 0, 0)] * 900 + [("en", 1, 100, 400, 30, 5, 0, 0)] * 20
    rows = spark.createDataFrame(good + [("fr", 1, 100, 400, 0, 5, 0, 0)] * 50, columns)
    chosen = quality_rules.select_cutoffs(rows, F.col("quality") == 1).collect()
    assert [r.stratum for r in chosen] == ["en"]  # fr has too few documents to prove anything
    assert chosen[0].cutoffs["symbols_per_word"] == 0.4  # lower ones would reject 20 of 920
    assert quality_rules.select_cutoffs(rows.limit(0), F.col("quality") == 1).count() == 0


def test_chosen_cutoffs_together_reject_little_good_text(spark):
    columns = ["lang", "quality", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    # Each rule alone would reject 30 of 6000 good documents, all four together 120.
    odd = [(100, 400, 90, 5, 0, 0), (100, 400, 0, 5, 4, 0), (100, 400, 0, 5, 0, 45), (100, 1600, 0, 5, 0, 0)]
    good = [("en", 1, 100, 400, 0, 5, 0, 0)] * 5880 + [("en", 1, *row) for row in odd] * 30
    bad = [("en", 0, *odd[0])] * 50
    rows = spark.createDataFrame(good + bad, columns)
    cutoffs = quality_rules.select_cutoffs(rows, F.col("quality") == 1)
    kept = quality_rules.apply_rules(rows, cutoffs).groupBy("quality").agg(F.count_if(~F.col("kept")).alias("n")).collect()
    assert {r.quality: r.n for r in kept} == {1: 30, 0: 50}


def test_filter_keeps_columns_whatever_their_names(spark):
    documents = _documents(spark, [" ".join(f"w{i}" for i in range(60)), None]).withColumn("kept", F.lit(7)).withColumn("cutoffs", F.lit(8))
    cutoffs = spark.createDataFrame([], "stratum string, cutoffs map<string, double>")
    kept = quality_rules.keep_passing(documents, cutoffs)
    assert kept.columns == documents.columns and [r.doc_id for r in kept.collect()] == [0]


# -------------------------------------------------------------- quality model
def test_quality_model_tells_held_out_documents_apart(spark):
    rng = np.random.default_rng(5)
    words = [f"word{i}" for i in range(300)]
    good = [" ".join(rng.choice(words, 80)) for _ in range(300)]
    documents = _documents(spark, [t if i % 2 else t.replace(" ", "### ") for i, t in enumerate(good)] + ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(1, None), (None, 1)], "doc_id bigint, quality int")
    scored = quality_model.score_quality(documents, quality_model.fit_quality(documents, labels)).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scored if 200 <= r.doc_id < 300)
    assert all(0 <= r.score <= 1 for r in scored)
    unlearned = quality_model.fit_quality(documents, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(documents, unlearned).collect()} == {0.5}


def test_trees_learn_a_combination_of_features():
    rows = np.random.default_rng(1).random((4000, 3))
    answers = (rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)
    model = boosting.fit_trees(rows[:3000], answers[:3000])
    assert ((model.predict(rows[3000:]) > 0.5) == answers[3000:]).mean() > 0.97


# -------------------------------------------------------------- personal data
def test_strict_spans_equal_plain_patterns():
    # Invented addresses and numbers; 4111 1111 1111 1111 is a public test number.
    texts = [
        "a.b@c.de x@y, a@b.c_d@e.f @g.h i@@j.k",
        "1.2.3.4.5.6.7.8 999.1.1.1 01.02.03.004",
        "4111 1111 1111 1111 4111-1111-1111-1112 12",
        "+1 (017) 555-7713, +12 +1234567 +49 30 1234567890123456",
    ]
    found = [[(k, t[a:b]) for k, a, b in personal_data.strict_spans(t)] for t in texts]
    assert found[0] == [("email", "a.b@c.de"), ("email", "a@b.c"), ("email", "_d@e.f")]
    assert found[1] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "01.02.03.004")]
    assert found[2] == [("card", "4111 1111 1111 1111")] or found[2] == []
    assert found[3][0] == ("phone", "+1 (017) 555-7713")


def test_learned_spans_add_looser_formats_and_redaction_marks_them(spark):
    # Invented numbers. The strict ones teach the format, the last text lacks the plus sign.
    rng = np.random.default_rng(2)

    def phone():
        return f"1 ({rng.integers(100, 999)}) 555-{rng.integers(1000, 9999)}"

    texts = [f"call +{phone()} or order {rng.integers(10**8, 10**9)} now" for _ in range(600)] + ["call 1 (222) 555-1234 now", *ODD]
    documents = _documents(spark, texts)
    model = personal_data.fit_spans(documents)
    rows = {r.doc_id: r for r in personal_data.redact_personal_data(documents, model).collect()}
    assert rows[600].text == "call [PHONE] now"
    assert re.fullmatch(r"call \[PHONE\] or order \d{9} now", rows[0].text)
    assert [rows[601 + i].text for i in range(len(ODD))] == ODD
    assert personal_data.fit_spans(documents.limit(0)).thresholds == {}


def test_a_rare_kind_gets_a_threshold_beside_a_frequent_one(spark):
    # Invented numbers: eight phone numbers among thousands of addresses.
    addresses = [" ".join(f"10.{i % 200}.{j}.7" for j in range(20)) for i in range(300)]
    phones = [f"call +1 ({200 + i}) 555-12{i}4 now" for i in range(8)]
    model = personal_data.fit_spans(_documents(spark, addresses + phones), training_proposals=800)
    loose = "call 1 (222) 555-1234 now"
    assert personal_data.redact(loose, personal_data.select_spans([loose], model)[0]) == "call [PHONE] now"


def test_formats_that_the_strict_patterns_miss_are_found_however_frequent(spark):
    # Invented numbers and addresses; a third of them lack the marks of the strict patterns.
    def text(i):
        phone, name = f"1 ({200 + i}) 555-{1000 + 7 * i}", f"ann{i}"
        address = f"{name} (at) mail (dot) example (dot) org" if i % 3 == 0 else f"{name}@mail.example.org"
        return f"call {'' if i % 3 == 0 else '+'}{phone} or write {address} by 2024-05-{10 + i % 20} on order {10**8 + i}."

    texts = [text(i) for i in range(300)]
    model = personal_data.fit_spans(_documents(spark, texts))
    for i, spans in enumerate(personal_data.select_spans(texts, model)):
        rest = f"by 2024-05-{10 + i % 20} on order {10**8 + i}."
        assert personal_data.redact(texts[i], spans) == f"call [PHONE] or write [EMAIL] {rest}"


def test_numbers_side_by_side_are_found_one_by_one(spark):
    # Invented phone numbers; 4111 1111 1111 1111 is a public test number.
    texts = [f"call +1 {200 + i} 555 {1000 + 7 * i} now" for i in range(100)]
    texts += ["paid by 4111 1111 1111 1111 now"] * 100 + [f"the order {10**8 + i} came" for i in range(100)]
    model = personal_data.fit_spans(_documents(spark, texts))
    cases = {
        "4111 1111 1111 1111 05/27": "[CARD] 05/27",
        "call 222 555 1234 333 555 9876 now": "call [PHONE] [PHONE] now",
        "4111 1111 1111 1112 05/27": None,
        "order 12345 67890123, 3.14159265 2.71828182, 2019 2020 2021 2022": None,
    }
    for text, spans in zip(cases, personal_data.select_spans(list(cases), model)):
        assert personal_data.redact(text, spans) == (cases[text] or text)
