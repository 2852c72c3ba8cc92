"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import base64
import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm import (decontamination, licenses, near_duplicates, packing, private_data, quality, sharding,
                          substring_dedup, toxicity, url_filter)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, kept string"


def made_texts() -> list[str | None]:
    """Random prose with copies, near copies, shared passages, odd white space, and empty and long texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(400)]
    prose = [rng.choices(words, k=rng.randint(30, 120)) for _ in range(40)]
    passage = rng.choices(words, k=25)
    texts = [" ".join(text) for text in prose]
    texts += [" ".join(prose[i][:10] + passage[i % 5:] + prose[i][10:]) for i in range(12)]
    texts += texts[:6]
    texts += [" ".join([*prose[3][:-1], f"end{i}"]) for i in range(5)]
    texts += [None, "", " \n\t", "one", "one", "two words\x1cjoined", "a b c d", "same line\nsame line\nx y\r\n",
              "word " * 3000, " ".join(rng.choices(words, k=5000)), "# $ | <> &"]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with a clashing extra column, over several partitions."""
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(spark, documents, texts):
    first, split = {}, [WORD.findall(text or "") for text in texts]
    for i, words in enumerate(split):
        for at in range(len(words) - 12):
            first.setdefault(tuple(words[at: at + 13]), i)
    rows = {row.doc_id: row for row in substring_dedup.remove_repeated_passages(documents).collect()}
    assert len(rows) == len(texts)
    for i, words in enumerate(split):
        gone = {at + step for at in range(len(words) - 12) if first[tuple(words[at: at + 13])] < i
                for step in range(13)}
        assert rows[i].kept_text == " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone))
        assert {at for span in rows[i].spans for at in range(span.start, span.end)} == gone
    assert substring_dedup.remove_repeated_passages(empty(spark)).count() == 0


def test_near_duplicates(spark, documents, texts):
    sets = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[at: at + 5]) for at in range(max(1, len(words) - 4))} if words else None
    group, links = list(range(len(texts))), {i: set() for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
                if sets[i] != sets[j]:
                    links[i].add(frozenset(sets[j]))
                    links[j].add(frozenset(sets[i]))
    rows = near_duplicates.find_near_duplicates(documents).collect()
    assert {row.doc_id: (row.class_id, row.n_links) for row in rows} == {
        i: (group[i], len(links[i])) for i in sets}
    kept = near_duplicates.keep_one_of_each_group(documents.unionAll(documents))
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(group))
    assert near_duplicates.find_near_duplicates(empty(spark)).count() == 0


def test_connected_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "a long, b long")
    assert {row.root for row in near_duplicates.connected_groups(chain).collect()} == {1}


def test_quality(spark, documents, texts):
    for row in quality.judge_quality(documents).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[at: at + 5]) for at in range(len(words) - 4))
        repeated = {at + step for at in range(len(words) - 4) if windows[tuple(words[at: at + 5])] > 1
                    for step in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    noise = "".join(random.Random(1).choices([chr(c) for c in range(0x4E00, 0x9000)], k=6000))
    judged = quality.judge_quality(spark.createDataFrame([(1, " ".join(noise[i:i + 50] for i in range(0, 6000, 50)),
                                                           "")], SCHEMA)).first()
    assert not judged.base_failed and not judged.kept
    assert quality.judge_quality(empty(spark)).count() == 0


def test_compression_bands(spark):
    """Prose stays at every length; made-up offers and encoded noise of the same length go."""
    rng = random.Random(2)
    prose = next(text for name, text in licenses.KNOWN_LICENSES if name == "GPL-3.0-only" and len(text) > 20000)
    offers = "\n".join(f"Buy item {rng.randrange(10000, 99999)} now for {rng.randrange(100, 999)} dollars only"
                       for _ in range(600))
    noise = base64.encodebytes(rng.randbytes(15000)).decode()
    lengths = (400, 600, 800, 1000, 1300, 1900, 2500, 4000, 6000, 9000, 17000)
    prose = prose[3000:]
    rows = [(at, text[:length], kept) for at, length in enumerate(lengths)
            for text, kept in ((prose, "True"), (offers, "False"), (noise, "False"))]
    for row in quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, wanted string")).collect():
        assert str(row.kept) == row.wanted, (lengths[row.doc_id], row.zstd_ratio, row.text[:40])


def test_last_chunk_counts():
    """Prose followed by made-up encoded noise that ends before a second whole chunk."""
    prose = next(text for name, text in licenses.KNOWN_LICENSES if name == "GPL-3.0-only" and len(text) > 20000)
    noise = base64.encodebytes(random.Random(3).randbytes(3000)).decode()[:4000]
    texts = pa.array([prose[:4096] + noise, prose[:8096], prose[:4096]])
    assert quality.measure(texts)["bad_chunks"].to_pylist() == [0.5, 0.0, 0.0]


def test_packing(spark, documents, texts):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(documents, TOKENIZER, capacity=256).collect()
    ids = {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
           for i, text in enumerate(texts)}
    assert {(row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows} == {
        (i, at // 256, at, len(own[at: at + 256]), zlib.crc32(own[at: at + 256].tobytes()))
        for i, own in ids.items() for at in range(0, len(own), 256)}
    ends = Counter()
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 256
    assert len(ends) <= 1.05 * sum(ends.values()) / 256 + 1
    assert packing.pack_documents(empty(spark), TOKENIZER).count() == 0


def test_shards(spark, documents, texts):
    rows = sharding.assign_shards(documents, 7, key=3).collect()
    slots = {shard: sorted(row.slot for row in rows if row.shard == shard) for shard in range(7)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = sharding.assign_shards(documents.repartition(2), 7, key=3).collect()
    assert {(row.doc_id, row.shard, row.slot) for row in rows} == {(row.doc_id, row.shard, row.slot) for row in again}
    for size in (1, 2, 3, 10, 997):
        places = spark.range(size).select(sharding.permuted(F.col("id"), size, 1).alias("place"))
        assert sorted(row.place for row in places.collect()) == list(range(size))
    assert sharding.assign_shards(empty(spark), 7).count() == 0


def test_urls(spark):
    urls = {"http://A.example.org/es/x": "example.org/es/", "https://example.org/en/12?q": "example.org/en/1",
            "x://example.org/en/2": "org/", "http://notexample.org/es/": "org/", "http://b.com/fr/": "com/fr/",
            "http://b.com/frx": None, "http://org": None, "example.org/es/": None, "": None, None: None,
            "http://com/de/#a": "com/de/"}
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls)] * 2,
                                  "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls)
    verdicts = {host + path: verdict for verdict, host, path in url_filter.RULES}
    for row in rows:
        assert (row.rule, row.verdict) == (urls[row.url], verdicts.get(urls[row.url], "allow"))


def test_licenses(spark):
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license string, text string")
    full = next(text for name, text in licenses.KNOWN_LICENSES if name == "ISC")
    rows = [(1, "Copyright (c) 2020 Someone\n" + full.upper().replace("\n", " \r\n"), ""), (2, full + " more", ""),
            (3, "Prose.\nreleased under the M.I.T licence", ""), (4, "Prose.\n* Released under the MIT Licence!", ""),
            (5, None, ""), (None, "Released under the MIT License.", ""), (6, " .\n", "")]
    found = {row.doc_id: row for row in
             licenses.find_licenses(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert {key: (row.text_licenses, row.notice_licenses) for key, row in found.items()} == {
        1: (["ISC"], []), 2: ([], []), 3: ([], []), 4: ([], ["MIT"]), 5: ([], []), 6: ([], []),
        None: (["MIT"], ["MIT"])}
    assert found[5].text_digest is None and found[6].text_digest is None


def test_rewrapped_licenses(spark):
    known = spark.createDataFrame(licenses.KNOWN_LICENSES, "license string, text string")
    rows, names = [], []
    for name, text in licenses.KNOWN_LICENSES:
        for width in (30, 50, 65, 72, 79, 100, 10**6):
            wrapped = "\n\n".join(textwrap.fill(part, width, break_long_words=False)
                                  for part in re.split(r"\n\s*\n", text))
            rows.append((len(rows), "Copyright 2021 Someone\nAll rights reserved.\n\n" + wrapped, ""))
            names.append(name)
    found = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA), known).collect()
    assert {row.doc_id: row.text_licenses for row in found} == {at: [name] for at, name in enumerate(names)}


def test_common_licenses_are_known():
    whole = {name for name, text in licenses.KNOWN_LICENSES if len(text) > 500}
    assert whole >= {"0BSD", "Apache-2.0", "Artistic-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0",
                     "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "ISC", "LGPL-2.1-only",
                     "LGPL-3.0-only", "MIT", "MPL-2.0", "OFL-1.1", "Unlicense", "Zlib"}


def test_leaks(spark, texts):
    item = " ".join(f"token{i}" for i in range(30))
    words = item.split()
    moved = " ".join([*words[15:], "between", *words[:15]])
    rows = [(1, f"{texts[0]} {item.upper()}! {texts[1]}", ""), (2, f"{texts[2]} {moved}", ""),
            (3, " ".join(words[:12]), ""), (4, texts[3], ""), (5, None, ""), (6, "", "")]
    benchmark = spark.createDataFrame([("a", item), ("b", None), ("c", "too short")], "item_id string, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {row.doc_id: [(leak["item"], leak.n_tiles) for leak in row.leaks] for row in found} == {
        1: [("a", 1)], 2: [("a", 2)], 3: [], 4: [], 5: [], 6: []}


def test_private_data(spark):
    rows = [(1, "Ask jo.doe1@mail.example.com, JO.DOE1@mail.example.com or +1 (212) 555-0147.", ""),
            (2, "Card 4111 1111 1111 1111, host 10.20.30.40, token = \"0a1b2c3d4e5f6071\"", ""),
            (3, "Mary Smith wrote; Smith signed. jo.doe1@mail.example.com", ""),
            (4, "Nothing here, version 2.0 of 1999.", ""), (5, None, ""), (6, "", "")]
    made = {row.doc_id: row for row in
            private_data.replace_private_data(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    assert [made[i].n_replaced for i in range(1, 7)] == [3, 3, 3, 0, 0, 0]
    assert [made[i].text for i in (4, 5, 6)] == [rows[3][1], None, ""]
    one, other = re.findall(r"\S+@[\w.]+\w", made[1].text)
    assert one != "jo.doe1@mail.example.com" and other.lower() == one and one in made[3].text
    card = re.search(r"Card (\d{4} \d{4} \d{4} \d{4}),", made[2].text)[1]
    assert private_data._luhn(card.replace(" ", "")) and card != "4111 1111 1111 1111"
    given, family = made[3].text.split(" ")[:2]
    assert given in private_data.GIVEN_NAMES[1].split() and f"; {family} signed" in made[3].text
    numbers = [f"{i // 100:03d}-{i % 100:02d}-{i:04d}" for i in range(2000)]
    assert len({private_data.surrogate("tax_id", number, b"key") for number in numbers}) == 2000


@pytest.mark.parametrize("value", [
    "Laura Jones", "Hans Weber", "Marie Dubois", "Lucía Moreno", "Ольга Смирнова", "Ελένη Παππά",
    "+33 1 23 45 67 89", "01 23 45 67 89", "030 12345678", "212 555 0147", "612 34 56 78"])
def test_private_data_by_language(value):
    """Made-up people and numbers."""
    text = f"xx {value}, yy"
    assert [text[start:end] for start, end, _ in private_data.find_values(text)] == [value]
    kind = private_data.find_values(text)[0][2]
    made = private_data.surrogate(kind, value, b"key")
    assert made != value and (made[0] == "0") == (value[0] == "0")


def test_numbers_that_are_no_phones():
    for text in ("on 01-02-2003 at 10", "2019 2020 2021", "1 234 567 890 people", "0.123 4567", "pages 12 34 56"):
        assert private_data.find_values(text) == []


def test_toxicity(spark, documents):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=60)
        if i % 6 == 0:
            text[rng.randrange(60)] = rng.choice(["zorkish", "zorkful", "Zorks"])
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(table.drop("label"), table.where("doc_id < 400").select("doc_id", "label"))
    scores = {row.doc_id: row.score for row in toxicity.score_texts(table, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (label == 1) for i, _, label in rows if i >= 400]) > 0.95
    odd = toxicity.score_texts(documents, model).collect()
    assert len(odd) == documents.count() and all(0 <= row.score <= 1 for row in odd)
    flat = toxicity.train(table, table.where("label = 0").select("doc_id", "label"))
    assert len({row.score for row in toxicity.score_texts(table, flat).collect()}) == 1
