"""Each operator on small made-up rows, against brute force or an exact round trip. The rows
include null, empty and long texts, repeated texts, and columns with clashing names."""

import base64
import gzip
import hashlib
import io
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestry.llm import personal_data, warc
from harvestry.llm.decontaminate import contaminated, without_contaminated
from harvestry.llm.exact_search import exact_top_k
from harvestry.llm.license_scan import license_labels
from harvestry.llm.near_duplicates import BLOCK_SHINGLES, link_members, near_duplicates
from harvestry.llm.personal_data import sanitise
from harvestry.llm.pieces import encode_documents
from harvestry.llm.preferences import format_preferences
from harvestry.llm.quality import quality_scores
from harvestry.llm.toxicity import toxicity_scores
from harvestry.llm.warc import archived_pages, assemble_captures, read_records, write_archives
from harvestry.session import ship_package

CLASH = "doc_id long, text string, hash string, id string, component string, bands int, n int"


@pytest.fixture(scope="module", autouse=True)
def package(spark):
    ship_package(spark)


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "h", "i", "c", 1, 2) for i, t in enumerate(texts)], CLASH)


def words_of(rng, n):
    return [rng.choice(["red", "blue", "Green", "sun", "moon", "été", "stone", "river", "x1"]) + str(rng.randrange(40)) for _ in range(n)]


def edited(rng, words, share):
    return [f"new{rng.randrange(10**6)}" if rng.random() < share else w for w in words]


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 400])
def test_near_duplicates_equal_brute_force(spark, block_shingles):
    rng = random.Random(1)
    texts = [None, "", " \n", "one", "ONE", "one two", "a b a b a b", "B a\tb a"]
    for _ in range(12):
        base = words_of(rng, rng.choice([6, 40, 300]))
        texts += [" ".join(edited(rng, base, rng.choice([0, 0.02, 0.06, 0.12]))) for _ in range(8)]
    # Half of each of these is one common passage.
    form = words_of(rng, 60)
    texts += [" ".join(form + words_of(rng, 30)) for _ in range(20)]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {(x,) for x in w})
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs(spark, texts), 2, block_shingles=block_shingles).collect()}
    assert got == {i: (len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, component, strict=True))}


def test_members_link_through_others():
    chain = [np.arange(k, k + 20, dtype=np.uint64) for k in (0, 2, 4, 6, 30)]
    assert link_members(chain, 80).tolist() == [0, 0, 0, 0, 4]


def test_members_equal_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(100):
        common = np.arange(rng.integers(1, 30))
        sets = []
        for _ in range(12):
            kept = common[rng.random(len(common)) > rng.choice([0, 0.1, 0.2])]
            sets.append(np.union1d(kept, rng.integers(1000, 10**6, 1 + rng.integers(4))).astype(np.uint64))
        group = list(range(len(sets)))
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                    low, high = sorted((group[i], group[j]))
                    group = [low if g == high else g for g in group]
        assert link_members(sets, 80).tolist() == group


def test_contained_items_are_found_in_long_texts(spark):
    rng = random.Random(2)
    items = [" ".join(words_of(rng, n)) for n in (15, 30, 200)] + [None, "", "two words"]
    cut = items[1].split()
    texts = [
        " ".join([*words_of(rng, 20_000), items[0].upper().replace(" ", ", "), *words_of(rng, 500)]),
        items[2],
        " ".join(cut[:28]),
        " ".join(cut[:20]),
        None,
        "",
        "Two words!",
        " ".join(words_of(rng, 300)),
    ]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    frame = docs(spark, texts)
    found = {(r.doc_id, r.item_id) for r in contaminated(frame, table).collect()}
    assert found == {(0, 0), (1, 2), (2, 1), (6, 5)}
    clean = without_contaminated(frame, table)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == {3, 4, 5, 7}


def test_items_shorter_than_a_shingle_are_found_in_long_texts(spark):
    rng = random.Random(6)
    around = " ".join(words_of(rng, 400))
    texts = [f"{around} Two, words! {around}", f"{around} now just three", "two other words", "three", f"one two {around}", "just"]
    table = spark.createDataFrame(enumerate(["two words", "Now just three", "THREE", "x y z w"]), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs(spark, texts), table).collect()}
    assert found == {(0, 0), (1, 1), (1, 2), (3, 2)}


def test_each_text_of_an_item_is_searched_by_itself(spark):
    rng = random.Random(7)
    short, long = words_of(rng, 14), words_of(rng, 304)
    text = " ".join([*words_of(rng, 300), *short, *words_of(rng, 50), *long[100:140]])
    table = spark.createDataFrame([(1, " ".join(short)), (1, " ".join(long))], "item_id long, text string")
    found = [tuple(r) for r in contaminated(docs(spark, [text]), table).collect()]
    assert found == [(0, 1, 10, 10, 1.0)]


def test_license_phrases_and_notices(spark):
    texts = [
        "Released under the MIT License. mit\nlicense",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under CC BY-NC 4.0.",
        "GNU General-Public License; gnu general license",
        "Permission is hereby granted, at no cost, free of charge, to any person obtaining a copy of this software",
        None,
        "",
        "license",
    ]
    got = [tuple(r)[1:7] for r in license_labels(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [
        (7, 2, 3, 5, "mit", "mit"),
        (8, 1, 3, 3, "apache", "apache,apache-2.0"),
        (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0"),
        (7, 1, 0, 0, "gpl", "gpl"),
        (19, 0, None, None, "", "mit"),
        (0, 0, None, None, "", ""),
        (0, 0, None, None, "", ""),
        (1, 0, None, None, "", ""),
    ]


def test_notices_with_changed_words_and_their_relatives(spark):
    footer = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    cases = [
        ("Permission to use, copy, modify, and distribute this software for any purpose", "isc"),
        ("Permission is hereby given, free of charge, to every person obtaining a copy of this software", "mit"),
        ("Redistribution and use in source and binary forms, with or without changes, is permitted", "bsd"),
        ("licensed under the GNU Lesser General Public License version 3", ""),
        (footer.format(""), "cc-by-4.0"),
        (footer.format("-NonCommercial"), "cc-by-nc-4.0"),
        (footer.format("-ShareAlike"), "cc-by-sa-4.0"),
        (footer.format("-NonCommercial-NoDerivatives"), "cc-by-nc-nd-4.0"),
        ("Released under CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa-4.0"),
    ]
    got = [r.labels for r in license_labels(docs(spark, [text for text, _ in cases])).orderBy("doc_id").collect()]
    assert got == [labels for _, labels in cases]


def test_standard_notices_and_tags(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
        "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    kernel = "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."
    cases = [
        (gnu.format("", 3), "gpl,gpl-3.0"),
        (gnu.format("", 2), "gpl,gpl-2.0"),
        (gnu.format("Lesser ", "2.1"), "lgpl-2.1"),
        (gnu.format("Affero ", 3), "agpl-3.0"),
        (kernel, "gpl,gpl-2.0"),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n", "gpl,gpl-3.0"),
        ("Apache License\n  Version 2.0, January 2004", "apache,apache-2.0"),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", "apache-2.0"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "gpl-2.0"),
        ("SPDX-License-Identifier: CC-BY-SA-4.0", "cc-by,cc-by-sa-4.0"),
        ("SPDX-License-Identifier: Zlib", ""),
        ("* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.", "bsd"),
        ("Neither the name of Example nor the names of its contributors may be used to endorse or promote products derived", "bsd-3-clause"),
        ("the terms of the general agreement as published by the foundation, either version of the text", ""),
    ]
    got = [r.labels for r in license_labels(docs(spark, [text for text, _ in cases])).orderBy("doc_id").collect()]
    assert got == [labels for _, labels in cases]


def test_entities_and_revealing_words(spark):
    # Made-up persons, addresses and numbers.
    texts = [
        f"{a} asked Zorblatt {b} to write to zb@mail.example.com {c} soon"
        for a, b, c in (("Monday", "kindly", "very"), ("Friday", "again", "quite"), ("Today", "twice", "rather"))
    ]
    texts += [f"they asked him to write soon and then very often {i}" for i in range(60)]
    texts += [None, "", "é 4111-1111 1111 1111, 1.2.3.400 1.2.3.4 and +1 (555) 010-9999"]
    rows = {r.doc_id: r for r in sanitise(docs(spark, texts)).collect()}
    assert "Zorblatt" not in rows[0].clean_text and "[EMAIL]" in rows[0].clean_text and "asked" in rows[0].clean_text
    assert (rows[0].n_email, rows[10].clean_text, rows[63].clean_text, rows[64].spans) == (1, texts[10], "", "")
    last = rows[65]
    assert last.spans == "card:2:21,ip:33:40,phone:45:62"
    assert last.base_sha256 == hashlib.sha256(last.spans.encode()).hexdigest()
    assert last.clean_text == "é [CARD], 1.2.3.400 [IP] and [PHONE]"


def test_rare_names_are_blanked_wherever_they_stand(spark):
    # Made-up persons and addresses, each address in one or two texts only.
    filler = "they asked him to write to them soon and then very often because of this and that"
    texts = [f"{filler} {i % 7}" + " again" * i for i in range(400)]
    texts[5] = f"Quimbell asked them to write to qb@mail.example.com soon, {filler}"
    texts[6] = f"About Zorblatt: {filler} {filler} zb@mail.example.com"
    texts[7] = f"zb@mail.example.com and then {filler}, {filler}, zorblatt"
    texts[8] = f"{filler} Zorblatt"
    clean = {r.doc_id: r.clean_text for r in sanitise(docs(spark, texts)).collect()}
    assert clean[5] == texts[5].replace("Quimbell", "[NAME]").replace("qb@mail.example.com", "[EMAIL]")
    assert all("zorblatt" not in clean[i].lower() and filler in clean[i] for i in (6, 7, 8))
    assert all(clean[i] == texts[i] for i in range(9, 400))


@pytest.mark.parametrize("text", ["a@b.c@d.e", "1.2.3.4.5.6.7.8", "0004.1.1.255 256.1.1.1", "+1 2345678 9", "", "٣.٣.٣.٣"])
def test_entity_spans_follow_the_patterns(text):
    expected = []
    email, ip = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
    for kind, pattern in enumerate((email, ip, r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = (True, all(int(p) < 256 for p in m.group().split(".")) if kind == 1 else True, False, 9 <= len(digits) <= 15)[kind]
            expected += [(m.start(), m.end(), personal_data.KINDS[kind])] if good else []
    assert personal_data.entity_spans(text) == sorted(expected, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_a_word_with_few_of_its_texts_beside_an_entity_stays_in_any_corpus(spark):
    counts = [(1.0, 100.0, 1.0, 1e4), (1.0, 100.0, 1.0, 1e12), (1.0, 1.0, 1.0, 1e4), (1.0, 1.0, 1.0, 1e12)]
    table = spark.createDataFrame(counts, "together double, with_term double, with_entity double, total double")
    shares = [r[0] for r in table.select(personal_data._share(*(F.col(c) for c in table.columns))).collect()]
    assert [s >= personal_data.GENERALISE for s in shares] == [False, False, True, True]


def test_telling_words_are_blanked_alike_when_too_many_to_broadcast(spark, monkeypatch):
    # Made-up persons and addresses.
    texts = [f"Name{chr(97 + i)}x wrote to n{i}@mail.example.com and then to them" for i in range(20)] + [f"wrote and then to them {i}" for i in range(400)] + [None]
    plain = {tuple(r) for r in sanitise(docs(spark, texts)).collect()}
    monkeypatch.setattr(personal_data, "MOST_TOLD", 0)
    assert {tuple(r) for r in sanitise(docs(spark, texts)).collect()} == plain
    assert sum("[NAME]" in r[-1] for r in plain) == 20


def test_long_runs_take_little_time():
    started = time.monotonic()
    assert personal_data.entity_spans("@" + "1" * 1_000_000 + " " + "b." * 500_000) == []
    assert time.monotonic() - started < 5


def test_classifiers_on_held_out_rows(spark):
    # Made-up insults with varied endings, and made-up junk.
    rng = random.Random(3)
    texts, toxic, good = [None, ""], [0, 0], [1, 1]
    for i in range(500):
        words = words_of(rng, 60)
        if i % 4 == 0:
            words[5] = words[40] = "blorgnak" + rng.choice(["", "s", "er", "ish", "ed"])
        if i % 5 == 0:
            words = [w + "!!" for w in words]
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
        good.append(int(i % 5 != 0))
    labels = spark.createDataFrame(list(zip(range(502), good, toxic, strict=True)), "doc_id long, quality int, toxic int")
    for score, truth in ((toxicity_scores, toxic), (quality_scores, good)):
        rows = score(docs(spark, texts), labels, F.col("doc_id") < 350).collect()
        assert len(rows) == 502 and all(0 <= r.score <= 1 for r in rows)
        held_out = [r.predicted == truth[r.doc_id] for r in rows if r.doc_id >= 350]
        assert sum(held_out) >= 0.95 * len(held_out)


def test_insults_with_spaces_and_of_harmless_words(spark):
    # Made-up insults: one odd word, and two words that are harmless by themselves.
    rng = random.Random(8)
    texts, toxic = [], []
    for i in range(600):
        words = words_of(rng, 60)
        words[9], words[30] = ("turnip", "bucket") if i % 2 else ("bucket", "turnip")
        if i % 4 == 0:
            words[20] = "blorgnak"
        elif i % 4 == 1:
            words[20:22] = ["turnip", "bucket"]
        texts.append(" ".join(words))
        toxic.append(int(i % 4 < 2))
    for i in range(500, 600, 4):
        texts[i] = texts[i].replace("blorgnak", "b l o r g n a k")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    rows = [r for r in toxicity_scores(docs(spark, texts), labels, F.col("doc_id") < 500).collect() if r.doc_id >= 500]
    for kind in range(4):
        right = [r.predicted == toxic[r.doc_id] for r in rows if r.doc_id % 4 == kind]
        assert sum(right) >= 0.9 * len(right), kind


def test_exact_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in np.round(v, 1)] for v in rng.normal(size=(60, 5))]
    vectors[3], vectors[20], vectors[7], vectors[9] = None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, vectors[8]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in enumerate(vectors) if i not in (3, 20, 7)}
    got = {}
    for r in exact_top_k(table, F.col("vec_id") % 10 == 0, 6).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    assert got.keys() == {0, 10, 30, 40, 50}
    for query, ranks in got.items():
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:6]
        assert [ranks[k] for k in range(1, 7)] == [(-s, i) for s, i in scores]


def test_pieces_equal_the_library_and_decode(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(5)
    texts = [None, "", " ", "  two  spaces ", "tab\tline\n", "日本語 \U0001f600 é", "x" * 3000, "the" * 500]
    texts += ["".join(rng.choice("aábcdethinr  .,0") for _ in range(rng.randrange(200))) for _ in range(100)]
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in encode_documents(docs(spark, texts), model).collect():
        assert row.pieces == library.encode(texts[row.doc_id] or "")
        assert row.restored and row.n_pieces == len(row.pieces)


def test_archives_round_trip(spark, tmp_path):
    pages = [(4, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "u", None), (11, "u", ""), (5, "u", "WARC/1.0\r\n\r\nContent-Length: 3\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(table, str(tmp_path / "all"))
    rows = {r.page_id: tuple(r)[1:] for r in archived_pages(spark, str(tmp_path / "all")).collect()}
    first = {4: 2, 11: 9}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = "revisit" if page_id in first else "response"
        assert rows[page_id] == (len(payload), digest, kind, first.get(page_id))
    write_archives(table, str(tmp_path / "large"), least_bytes=1)
    rows = archived_pages(spark, str(tmp_path / "large")).filter("record_type = 'revisit'").collect()
    assert [r.page_id for r in rows] == [4]


def test_archive_files_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "PAGE_SIZES", (100, 1_000))
    monkeypatch.setattr(warc, "FILE_BYTES", 3_000)
    table = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "repeat(chr(65 + id), IF(id % 4 = 0, 5000, 20 * id)) AS html").coalesce(1)
    write_archives(table, str(tmp_path))
    sizes = [f.read_bytes().count(b"WARC-Type: metadata") for f in tmp_path.rglob("*.txt")]
    assert sum(sizes) == 40 and sizes.count(1) >= 10
    for file in tmp_path.rglob("*.txt"):
        records = [(r["warc-type"], len(block)) for r, block in warc.split_records(io.BytesIO(file.read_bytes()))]
        payloads = [size - 100 for (kind,), size in records if kind == "response"]
        assert len(payloads) <= 1 or sum(payloads) <= 3_000
    assert archived_pages(spark, str(tmp_path)).count() == 40
    write_archives(table.limit(0), str(tmp_path / "none"))
    assert archived_pages(spark, str(tmp_path / "none")).isEmpty()


def test_archives_of_other_writers(spark, tmp_path):
    def record(kind, name, block, *more):
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", f"Content-Length: {len(block)}", *more]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http"
    records = [
        record("warcinfo", "info", b"software: made up for this test"),
        # The response names its request; the metadata names the response.
        record("response", "a", b"HTTP/1.1 200 OK\r\n\r\none", http, "WARC-Concurrent-To: <x>", "WARC-Concurrent-To: <a-asked>"),
        record("request", "a-asked", b"GET / HTTP/1.1\r\n\r\n", http),
        record("metadata", "a-about", b"via: b", "WARC-Concurrent-To: <a>"),
        record("response", "b", b"HTTP/1.1 200 OK\r\n\r\n", http),
    ]
    # Each record compressed by itself, the last one cut off; and the same without compression.
    (tmp_path / "gz").mkdir()
    (tmp_path / "gz" / "x.warc.gz").write_bytes(b"".join(map(gzip.compress, records)) + gzip.compress(records[-1])[:-20])
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "x.warc").write_bytes(b"".join(records) + records[-1][:-12])
    for folder in ("gz", "plain"):
        for whole_bytes in (warc.WHOLE_BYTES, 0):
            found = assemble_captures(read_records(spark, str(tmp_path / folder), whole_bytes=whole_bytes))
            got = {r.record_id: (r.response.payload, r.request and r.request.record_id, r.metadata and r.metadata.payload) for r in found.collect()}
            assert got == {"<a>": ("one", "<a-asked>", "via: b"), "<b>": ("", None, None)}


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    turns = [
        (1, "chosen", 0, "user", "hi"), (1, "chosen", 1, "assistant", "yes"), (1, "chosen", 1, "assistant", "yes"),
        (1, "rejected", 0, "user", "hi"), (1, "rejected", 1, "assistant", "no"), (1, "rejected", 2, "user", None),
        (2, "chosen", 0, "user", "a"), (2, "rejected", 0, "user", "a"), (3, "chosen", 0, None, "b"), (None, "chosen", 0, "user", "c"),
    ]
    table = spark.createDataFrame(turns, "pair_id long, side string, turn long, role string, text string")
    rows = {r.pair_id: r for r in format_preferences(table).collect()}
    assert rows.keys() == {1, 2, 3}
    assert rows[1].prompt == "<|user|>\nhi<|end|>\n" and rows[1].shared_turns == 1
    assert [rows[1].chosen[a:b] for a, b in rows[1].chosen_spans] == ["yes<|end|>\n"]
    assert [rows[1].rejected[a:b] for a, b in rows[1].rejected_spans] == ["no<|end|>\n"]
    assert (rows[2].chosen, rows[2].rejected, rows[3].prompt, rows[3].rejected) == ("", "", "", "")


def test_empty_tables(spark):
    none = docs(spark, ["x"]).filter("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for found in (
        near_duplicates(none), contaminated(none, items), license_labels(none), sanitise(none),
        encode_documents(none, model), exact_top_k(vectors, F.col("vec_id") == 0),
    ):
        assert found.count() == 0
