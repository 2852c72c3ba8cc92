"""Ranked search against a plain count over all documents; the texts are made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from feedlake.llm import lexical_search
from feedlake.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, rank string"
ITEMS = "item_id long, text string"


def made_texts() -> tuple[list[str | None], list[tuple]]:
    rng = random.Random(3)
    words = ["".join(rng.choices("aBcÉé1 ", k=rng.randint(1, 3))) for _ in range(120)]
    texts = ["".join(word + rng.choice([" ", "-", ", ", "\n", "_"]) for word in rng.choices(words, k=rng.randint(1, 90)))
             for _ in range(250)]
    texts += texts[:40] + [None, "", " .-", "x" * 3_000_000, "ab " * 600_000]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(12)]
    return texts, items + [(3, "added words ab"), (20, None), (21, "nowhere-found"), (None, texts[0])]


def lowered(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda found: found[0].lower(), term) for term in TERM.findall(text or "")]


def ranked_by_counting(texts, items, most: int) -> dict:
    counts = [Counter(lowered(text)) for text in texts]
    lengths = [sum(count.values()) for count in counts]
    docs, total = sum(map(bool, lengths)), sum(lengths)
    held = Counter(term for count in counts for term in count)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(lowered(text))
    found = {}
    for item, terms in wanted.items():
        scores = [(-sum(math.floor(1000 * math.log((2 * docs + 2) / (2 * held[term] + 1)))
                        * (10**9 * count[term] // (1000 * count[term] + 20 * (50 + 50 * length * docs // total)))
                        for term in terms if term in count), i) for i, (count, length) in enumerate(zip(counts, lengths))]
        for rank, (score, i) in enumerate(sorted(row for row in scores if row[0] < 0)[:most], 1):
            found[item, rank] = (i, -score)
    return found


def test_equals_counting(spark, monkeypatch):
    texts, items = made_texts()
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCUMENTS).repartition(4)
    wanted = ranked_by_counting(texts, items, 50)
    table = spark.createDataFrame(items, ITEMS)
    rows = rank_documents(documents, table).collect()
    assert len(rows) == len(wanted)
    assert {(row.item_id, row.rank): (row.doc_id, row.score) for row in rows} == wanted
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 150)
    monkeypatch.setattr(lexical_search, "HITS", 10)
    few = {(row.item_id, row.rank): (row.doc_id, row.score) for row in rank_documents(documents, table, most=2).collect()}
    assert few == {key: value for key, value in wanted.items() if key[1] <= 2}


def test_empty_tables_and_missing_ids(spark):
    documents = spark.createDataFrame([(None, "one two", "x"), (1, "two", "x"), (1, "two", "x")], DOCUMENTS)
    items = spark.createDataFrame([(1, "two")], ITEMS)
    assert [(row.rank, row.doc_id) for row in rank_documents(documents, items).orderBy("rank").collect()] == [(1, 1), (2, 1)]
    assert rank_documents(documents.limit(0), items).count() == 0
    assert rank_documents(documents, items.limit(0)).count() == 0
