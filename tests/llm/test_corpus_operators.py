"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from scorecraft.llm import (
    byte_bpe, decontamination, language, licenses, near_duplicates, passages, quality, shards, url_rules, web_archive,
)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int, syllables: str = "an the or in ba ko mi ra tu se lo ve") -> str:
    draw = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


def _documents(spark, texts):
    """Texts as documents with ids from 0, in two sources."""
    rows = [(i, t, "en", f"s{i % 2}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def odd_texts():
    base, shared = _prose(1, 300), _prose(2, 40)
    return [base, base, base.replace("an", "na", 2), None, "", " \n ", "Ünï cødé 日本語", f"{_prose(3, 80)}\n{shared}",
            f"{shared}\n{_prose(4, 90)}", "x" * 5000, _prose(5, 8000), "one two", "one two", "### $$$ " * 40]


def test_shards_are_contiguous_and_even(spark, odd_texts):
    rows = shards.contiguous_shards(_documents(spark, odd_texts * 4), 4).orderBy("doc_id").collect()
    sizes = [len((t or "").encode()) + 1 for t in odd_texts * 4]
    assert [r["size"] for r in rows] == sizes
    assert [r["text_crc32"] for r in rows] == [zlib.crc32((t or "").encode()) for t in odd_texts * 4]
    before, seen = 0, {}
    for row, size in zip(rows, sizes):
        assert row["shard"] == before * 4 // sum(sizes) and row["slot"] == seen.get(row["shard"], 0)
        seen[row["shard"]] = row["slot"] + 1
        before += size


def test_url_rules_choose_the_longest(spark):
    urls = {
        "http://a.example.org/en/12?q": ("block", "example.org/en/1"), "https://ORG/x": ("allow", "org/"),
        "http://forg/x": ("allow", None), "http://x.com/de/1#t": ("block", "com/de/"), "http://x.com": ("allow", None),
        "http://cheap-pills.net/": ("block", None), "no scheme": ("allow", None), None: ("allow", None),
    }
    got = {r["url"]: (r["verdict"], r["rule"]) for r in url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert got == urls


def test_bpe_equals_the_public_library(spark, odd_texts):
    ranks = byte_bpe.shared_ranks(spark)
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                               mergeable_ranks=byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))
    encoded = byte_bpe.encode_documents(_documents(spark, odd_texts), ranks)
    for row in encoded.withColumn("back", byte_bpe.decode(F.col("token_ids"), ranks)).collect():
        assert row["token_ids"] == public.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_passages_equal_brute_force(spark, odd_texts):
    seen, want = set(), {}
    for i, text in enumerate(odd_texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want[i] = (bytes(b for b, g in zip(data, gone) if not g), sum(gone), len(re.findall(b"\1+", bytes(gone))))
    cut = passages.remove_repeated_passages(_documents(spark, odd_texts)).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in cut} == want


def test_near_duplicates_and_repeated_rows(spark, odd_texts):
    rows = near_duplicates.near_duplicate_classes(_documents(spark, odd_texts)).collect()
    classes = {r["doc_id"]: r["class_id"] for r in rows}
    assert classes == {i: {1: 0, 2: 0, 12: 11}.get(i, i) for i in range(len(odd_texts))}
    twice = _documents(spark, odd_texts).unionByName(_documents(spark, odd_texts))
    assert near_duplicates.drop_near_duplicates(twice).count() == len(odd_texts) - 3


def test_near_duplicates_that_repeat_a_block(spark):
    texts = []
    for i in range(60):
        page = _prose(2000 + i, 204).split()
        copy = [*page[:100] * 12, *page[100:]]
        copy[-20], copy[-50], copy[-80] = "x", "y", "z"
        texts += [" ".join(page), " ".join(copy)]
    rows = near_duplicates.near_duplicate_classes(_documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: i - i % 2 for i in range(120)}


def _brute_force_classes(texts, similarity=0.8):
    """Each text's smallest linked partner, directly or over others, by comparing all pairs."""
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared >= similarity * (len(sets[i]) + len(sets[j]) - shared):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in range(len(texts))}


@pytest.mark.parametrize("edits", [2, 4, 7])
def test_near_duplicates_of_one_edited_text_match_all_pairs(spark, edits):
    # Copies of one text, edited so much that most are just alike or just not, with passages added and cut.
    draw, base = random.Random(edits), _prose(77, 160).split()
    texts = []
    for i in range(250):
        words = list(base)
        for _ in range(draw.randint(0, edits)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(400)}"
        cut = draw.choice([0, 0, 5, 12])
        texts.append(" ".join([*words[cut:], *_prose(5000 + i % 7, draw.choice([0, 0, 6, 15])).split()]))
    rows = near_duplicates.near_duplicate_classes(_documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == _brute_force_classes(texts)


def test_rare_shingle_buckets_hold_every_linked_pair(spark):
    draw, base = random.Random(8), list(range(150))
    sets = [{x if draw.random() < 0.93 else draw.randrange(150, 900) for x in base[: draw.randint(110, 150)]} for _ in range(200)]
    table = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "node long, shingles array<long>")
    keys = {}
    for r in near_duplicates._rare_keys(table, 0.8).collect():
        keys.setdefault(r["node"], {})[r["key"]] = r["small"]
    linked = [(i, j) for i in range(200) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(linked) > 100
    for i, j in linked:
        assert any(keys[i][k] or keys[j][k] for k in keys[i].keys() & keys[j].keys())


def test_quality_statistics_and_outliers(spark):
    plain = [_prose(i, 120) for i in range(300)]
    junk = [" ".join(w + "###$$" for w in _prose(1000 + i, 120).split()) for i in range(5)]
    rows = quality.judge_quality(_documents(spark, [*plain, *junk, None, "a b c a b c"]), min_rows=50).orderBy("doc_id").collect()
    assert all(r["kept"] for r in rows[:300]) and not any(r["kept"] for r in rows[300:])
    assert (rows[-1]["n_repeat_words"], rows[-1]["word_chars"], rows[-2]["n_words"]) == (6, 6, 0)


def test_texts_far_more_repetitive_than_their_group_are_rejected(spark):
    plain = [_prose(i, 120) for i in range(300)]
    phrase, line = _prose(3000, 105), _prose(3001, 10)
    texts = [*plain, f"{_prose(3002, 200)} {phrase} {_prose(3003, 190)} {phrase}", f"{_prose(3004, 60)}\n{line}\n{line}"]
    rows = quality.judge_quality(_documents(spark, texts), min_rows=50).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * 300 + [False, True] and not rows[300]["base_failed"]


def test_language_of_held_out_texts(spark):
    kinds = {"aa": "an the or in ing", "bb": "ña cio que rre os"}
    rows = [(i, _prose(i, 60, kinds[lang]), lang, "s", None) for i, lang in enumerate(["aa", "bb"] * 40)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    filters = language.learn_languages(documents.where("doc_id < 60"))
    held = language.identify_languages(documents.where("doc_id >= 60"), filters)
    assert held.where("lang <> lang_pred").count() == 0
    none = language.identify_languages(_documents(spark, [None, "", "123 !"]), filters).collect()
    assert {(r["lang_pred"], r["lang_score"]) for r in none} == {("und", 0.0)}


def test_leaks_are_found_and_plain_texts_left(spark):
    items = [_prose(50 + i, 30) for i in range(5)]
    changed = items[1].split()
    changed[3:5] = ["other", "words"]
    texts = [f"{_prose(90, 200)} {items[0]} {_prose(91, 50)}", f"{_prose(92, 70)} {' '.join(changed)}", _prose(93, 300), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")
    leaks = decontamination.find_leaks(_documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(0, 0), (1, 1)}


@pytest.mark.parametrize("count", [1000, 5000])
def test_leaks_of_a_large_benchmark_are_all_found(spark, count):
    items = [_prose(10_000 + i, 25) for i in range(count)]
    texts = [f"{_prose(i, 60)} {items[i]} {_prose(i + 500, 60)}" for i in range(0, count, 5)]
    leaks = decontamination.find_leaks(_documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} >= {(i // 5, i) for i in range(0, count, 5)}


def test_leaks_of_short_and_long_items(spark):
    items = [_prose(700 + i, n) for i, n in enumerate([5, 8, 5, 200, 800])]
    texts = [f"{_prose(800 + i, 300)} {item} {_prose(900 + i, 300)}" for i, item in enumerate(items)]
    texts[2] = items[2]  # a text of five words
    leaks = decontamination.find_leaks(_documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in leaks.where("overlap = 1").collect()} == {(i, i) for i in range(5)}


def test_licences_by_family(spark):
    texts = [f"{_prose(i, 50)}\n{_prose(i + 500, 40)}" for i in range(60)]
    texts += [f"{texts[0]}\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.\n" + texts[1], None, ""]
    documents = _documents(spark, texts)
    found = licenses.find_licenses(documents, licenses.train_classifier(documents)).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [[]] * 60 + [["mit"], ["apache"], [], []]


def test_licence_notices_over_several_lines(spark):
    mit = """/*
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 */"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    lgpl = """You can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""
    texts = [f"{_prose(i, 50)}\n{_prose(i + 500, 40)}" for i in range(60)]
    texts += [f"{texts[0]}\n\n{mit}\n{texts[1]}", f"{gpl}\n\n{texts[2]}", f"{texts[3]}\n{lgpl}\n{texts[4]}", f"{texts[5]}\n{bsd}"]
    documents = _documents(spark, texts)
    found = licenses.find_licenses(documents, licenses.train_classifier(documents)).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [[]] * 60 + [["mit"], ["gpl"], ["lgpl"], ["bsd"]]
    assert [r["n_notices"] for r in found[60:]] == [1] * 4


def test_archive_records_link_to_their_source(spark):
    # a made-up response with a comment, a script and entities
    page = '<html><title>T &amp; U</title><!-- <p>no</p> --><script>var a="</p>"</script><p>One &lt; two</p><p>Three</html>'
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page.encode()
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [("<r1>", "http://a/", "2024-01-01T00:00:00Z", block), ("<r2>", None, None, image), ("<r3>", None, None, None)]
    records = web_archive.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary"))
    got = {(r["refers_to"], r["warc_type"]): r for r in records.collect()}
    assert sorted(got) == [("<r1>", "conversion"), ("<r1>", "metadata"), ("<r2>", "metadata"), ("<r3>", "metadata")]
    text, about = got["<r1>", "conversion"], got["<r1>", "metadata"]
    assert text["block"] == "One < two\nThree" and "source-header: Content-Type: text/html" in about["block"]
    assert text["related_to"] == about["record_id"] and about["related_to"] == text["record_id"]
    assert text["block_digest"] == "sha256:" + hashlib.sha256(text["block"].encode()).hexdigest()


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (
        shards.contiguous_shards(empty), quality.judge_quality(empty), near_duplicates.near_duplicate_classes(empty),
        passages.remove_repeated_passages(empty), decontamination.find_leaks(empty, benchmark),
        language.identify_languages(empty, language.learn_languages(empty)),
        licenses.find_licenses(empty, licenses.train_classifier(empty)),
    ):
        assert result.count() == 0
