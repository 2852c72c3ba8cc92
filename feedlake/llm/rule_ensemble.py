"""Quality scores from a sparse ensemble of readable rules on text statistics.

Shallow trees are grown on the statistics of labelled texts. Each path from a root to a node
is a rule, such as ``repeated > 0.2 AND words <= 80``. A logistic regression with an L1
penalty weighs the rules and drops most of them; the rest become one Spark column
expression, so scoring needs neither the trees nor the labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.quality import repeated_words
from feedlake.llm.rows import with_columns
from feedlake.llm.steps import saved
from feedlake.llm.words import IS_SPACE, Words, mix

# All but `words` are shares or means, so that they hold for texts of any length.
STATISTICS = ("words", "word_length", "long_words", "capitals", "digits", "marks", "mark_ends", "bare_marks", "echoes",
              "distinct", "top_word", "repeated", "line_words")
# Labelled rows that training may read.
TRAINING_ROWS = 50_000
TREES, DEPTH = 30, 3
# Weight of the L1 penalty: rules that add less to the likelihood of a training row are dropped.
PENALTY = 0.0005
LONG_WORD = 20

_CHAR = np.arange(256)
_DIGIT = (_CHAR >= ord("0")) & (_CHAR <= ord("9"))
_CAPITAL = (_CHAR >= ord("A")) & (_CHAR <= ord("Z"))
_LETTER = _CAPITAL | ((_CHAR >= ord("a")) & (_CHAR <= ord("z"))) | (_CHAR >= 0x80)
_MARK = ~(_DIGIT | _LETTER | IS_SPACE) & (_CHAR > 32)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values between each bound and the next."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def statistics(texts: pa.Array) -> dict[str, pa.Array]:
    """The statistics of each text; a null or empty text has zeros."""
    words = Words(texts)
    data, row, count = words.bytes, words.row, np.diff(words.first)
    character, known = (np.append(0, np.cumsum(flags)) for flags in ((data & 0xC0) != 0x80, (_LETTER | _DIGIT)[data]))
    line = np.append(0, np.cumsum(data == ord("\n")))[words.starts]
    first_of_text = row != np.append(-1, row[:-1])
    first_of_line = first_of_text | (line != np.append(-1, line[:-1]))
    echo = ~first_of_text & (words.hashes == np.append(np.uint64(0), words.hashes[:-1]))
    _, distinct, times = np.unique(mix(words.hashes + row.astype(np.uint64)), return_index=True, return_counts=True)
    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, row[distinct], times)

    by_word = {
        "word_length": character[words.ends] - character[words.starts],
        "long_words": words.ends - words.starts > LONG_WORD,
        "mark_ends": _MARK[data[words.ends - 1]],
        "bare_marks": known[words.ends] == known[words.starts],
        "echoes": echo,
        "repeated": repeated_words(words),
    }
    by_byte = {"capitals": _CAPITAL, "digits": _DIGIT, "marks": _MARK}
    least, size = np.maximum(count, 1), np.maximum(_sums(~IS_SPACE[data], words.offsets), 1)
    found = {"words": count, "top_word": most / least,
             "distinct": np.bincount(row[distinct], minlength=len(texts)) / least,
             "line_words": count / np.maximum(_sums(first_of_line, words.first), 1)}
    found |= {name: _sums(values, words.first) / least for name, values in by_word.items()}
    found |= {name: _sums(flags[data], words.offsets) / size for name, flags in by_byte.items()}
    return {name: pa.array(found[name].astype(np.float64)) for name in STATISTICS}


def text_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id (as ``id``) and the statistics of every row."""
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return with_columns(texts, ", ".join(f"{name} double" for name in STATISTICS), statistics).drop("text")


@dataclass(frozen=True)
class RuleModel:
    """Rules (SQL conditions on the statistics), their weights, and the log-odds of a text that meets none."""

    rules: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1 as a column over the statistics."""
        terms = [f"IF({rule}, {weight!r}D, 0D)" for rule, weight in zip(self.rules, self.weights)]
        return F.expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")


def tree_rules(node, path: tuple[str, ...] = ()) -> set[str]:
    """The path to every node below a tree's root as a conjunction of its conditions."""
    found = {" AND ".join(path)} if path else set()
    if node.subtreeDepth():
        split = node.split()
        name, limit = STATISTICS[split.featureIndex()], f"{split.threshold()!r}D"
        found |= tree_rules(node.leftChild(), (*path, f"{name} <= {limit}"))
        found |= tree_rules(node.rightChild(), (*path, f"{name} > {limit}"))
    return found


def learn_rules(rows: DataFrame, label_col: str = "label") -> RuleModel:
    """Fit the ensemble on rows with the statistics and a label of 0 or 1; other labels are ignored.

    Without rows of both labels there is nothing to tell apart: every text gets the share of
    label 1, or 0.5 where no row has a label.
    """
    known = rows.select(F.col(label_col).cast("double").alias("label"), *STATISTICS).where("label IN (0, 1)")
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    ones, zeros = counts.get(1.0, 0), counts.get(0.0, 0)
    if not ones or not zeros:
        return RuleModel((), (), math.log((ones + 0.5) / (zeros + 0.5)))
    vectors = known.select("label", *STATISTICS, array_to_vector(F.array(*STATISTICS)).alias("features"))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.7, minInstancesPerNode=3,
                                    featureSubsetStrategy="onethird", seed=7).fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree._java_obj.rootNode()) for tree in forest.trees)))
    if not rules:
        return RuleModel((), (), math.log(ones / zeros))
    met = F.expr("array(" + ", ".join(f"IF({rule}, 1D, 0D)" for rule in rules) + ")")
    fit = LogisticRegression(regParam=PENALTY, elasticNetParam=1.0, maxIter=100).fit(
        known.select("label", array_to_vector(met).alias("features")))
    kept = [(rule, float(weight)) for rule, weight in zip(rules, fit.coefficients) if weight]
    return RuleModel(tuple(rule for rule, _ in kept), tuple(weight for _, weight in kept), float(fit.intercept))


def grade_texts(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "label", max_rows: int = TRAINING_ROWS) -> tuple[DataFrame, RuleModel]:
    """Score every row from 0 to 1 by rules learned from ``labels`` (an id and a label of 0 or 1).

    Returns the ids and scores, and the rules. Training reads about ``max_rows`` labelled rows
    picked by a hash, or all where there are fewer. A null or empty text is scored by the
    rules that zeros meet, a null or repeated id like any other.
    """
    table = saved(text_statistics(documents, id_col, text_col))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label IN (0, 1)")
    buckets = 1_000_000
    share = min(buckets, buckets * max_rows // max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(buckets)) < share)
    model = learn_rules(saved(table.join(picked, "id").drop("id")))
    return table.select(F.col("id").alias(id_col), model.score().alias("score")), model


def grade_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four fifths of the ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scores, _ = grade_texts(documents, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
