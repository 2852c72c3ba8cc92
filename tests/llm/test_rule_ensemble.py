"""The rule ensemble on held-out texts, and its statistics against plain counts; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from feedlake.llm.rule_ensemble import STATISTICS, grade_texts, statistics

SCHEMA = "doc_id long, text string, words string"


def made_texts(count: int = 600) -> list[tuple[str, int]]:
    """Prose with label 1; capitals, menus and repeated words with label 0."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 9))) for _ in range(500)]
    texts = []
    for i in range(count):
        chosen = rng.choices(words, k=rng.randint(20, 200))
        good = " ".join(chosen).capitalize() + "."
        bad = rng.choice([" | ".join(chosen), " ".join(chosen).upper() + "!!", " ".join(word for word in chosen for _ in "12345")])
        texts.append((bad, 0) if i % 4 == 0 else (good, 1))
    return texts


def test_held_out_texts(spark):
    texts = made_texts()
    rows = [(i, text, "x") for i, (text, _) in enumerate(texts)] + [(9000, None, "x"), (9001, "", "x"), (None, "word", "x")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(texts) if i % 5] + [(2, None), (None, 1)],
                                   "doc_id long, label int")
    scores, model = grade_texts(documents, labels)
    found = {row.doc_id: row.score for row in scores.collect()}
    assert len(found) == len(rows) and all(0 <= score <= 1 for score in found.values())
    right = [(found[i] >= 0.5) == bool(label) for i, (_, label) in enumerate(texts) if i % 5 == 0]
    assert sum(right) >= 0.97 * len(right)
    assert found[9000] == found[9001]
    assert 0 < len(model.rules) < 200 and all(model.weights)
    assert {word for rule in model.rules for word in rule.split()} & set(STATISTICS)


def test_without_both_labels(spark):
    documents = spark.createDataFrame([(1, "one text", "x")], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, label int")
    assert grade_texts(documents, none)[0].first().score == 0.5
    assert grade_texts(documents, spark.createDataFrame([(1, 1)], "doc_id long, label int"))[0].first().score > 0.5
    assert grade_texts(documents.limit(0), none)[0].count() == 0


def test_statistics_equal_counts():
    texts = ["One two two\n\nTHREE 44 ,, é.", "", None, "a b c d e f a b c d e f", "x" * 1_200_000, " \n "]
    found = {name: column.to_pylist() for name, column in statistics(pa.array(texts)).items()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        size, data = max(len(words), 1), "".join(words).encode()
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert found["words"][i] == len(words)
        assert found["distinct"][i] == pytest.approx(len(set(words)) / size)
        assert found["top_word"][i] == pytest.approx(max(Counter(words).values(), default=0) / size)
        assert found["word_length"][i] == pytest.approx(sum(map(len, words)) / size)
        assert found["echoes"][i] == pytest.approx(sum(a == b for a, b in zip(words, words[1:])) / size)
        assert found["bare_marks"][i] == pytest.approx(sum(not any(c.isalnum() for c in word) for word in words) / size)
        assert found["mark_ends"][i] == pytest.approx(sum(not word[-1].isalnum() for word in words) / size)
        assert found["capitals"][i] == pytest.approx(sum(65 <= c <= 90 for c in data) / max(len(data), 1))
        assert found["line_words"][i] == pytest.approx(len(words) / max(len(lines), 1))
    assert found["repeated"][3] == 1
