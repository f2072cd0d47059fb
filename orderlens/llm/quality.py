"""Score document quality with gradient-boosted trees over simple text statistics.

The trees are grown by Spark's histogram-based boosting on a bounded sample of labelled
rows. Their nodes are then flattened into a few arrays, which scan tasks walk for a whole
batch of documents at once; no text moves between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import lists, map_batches, read, written
from orderlens.llm.words import NOT_SPACE, hash_spans, utf8, word_spans
from orderlens.session import new_run_dir

#: Labelled rows used for training, about; a larger set is sampled by a hash of its ids.
TRAINING_ROWS = 200_000

#: Kinds of bytes whose share of a text is a statistic.
KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", "\n", ".,;:", "!?", "|", "#$%&*+=<>@^~_\\/{}[]"]


class Trees(NamedTuple):
    """All nodes of all trees; a leaf's children are the leaf itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # a leaf's share of the sum
    depth: int
    prior: float  # the score when there are no trees


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty text's are all 0."""
    raw, rows = utf8(column)
    size = np.diff(rows)
    share = lambda count, of: count / np.maximum(of, 1)
    found = [np.log1p(size)]
    for kind in KINDS:
        table = np.zeros(256, bool)
        table[list(kind.encode())] = True
        found.append(share(np.diff(np.searchsorted(np.flatnonzero(table[raw]), rows)), size))
    text, first, length, start = word_spans(column, NOT_SPACE)
    words = np.diff(start)
    hashes = hash_spans(text, first, length)
    row = np.repeat(np.arange(len(words)), words)
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1]))[: len(row)]
    order = np.lexsort((hashes, row))
    seen = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (row[order][1:] == row[order][:-1]))[: len(row)]
    count = lambda flags: np.bincount(row[flags], minlength=len(words))
    found += [np.log1p(words), share(size, words), share(count(same), words), share(count(seen), words)]
    return np.column_stack(found).astype(np.float64)


def _flat(model) -> Trees:
    """Walk Spark's trees once and number their nodes."""
    roots, nodes = [], []

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append([0, 0.0, at, at, node.prediction() * weight])
        if node.subtreeDepth():
            nodes[at][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[at][2] = add(node.leftChild(), weight)
            nodes[at][3] = add(node.rightChild(), weight)
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._call_java("rootNode"), weight))
    feature, threshold, left, right, value = map(np.array, zip(*nodes))
    return Trees(np.array(roots), feature, threshold, left, right, value, max(t.depth for t in model.trees), 0.5)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, trees: int = 30, depth: int = 4) -> Trees:
    """Learn to tell label 1 from 0.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``label``. About
    ``rows`` labelled rows are used at most. Rows without id or label are ignored. When the
    rows hold fewer than two labels, every score is their share of label 1 (0.5 without rows).
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("label")).dropna()
    share = min(1.0, rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = statistics(batch["text"])
        return pa.record_batch({
            "label": batch["label"],
            "statistics": lists(found.ravel(), np.arange(len(found) + 1) * found.shape[1]),
        })

    # The sample is bounded by ``rows``, so it can go to every task and no text moves.
    picked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")
    training = written(
        map_batches(picked.select("label", "text"), work, "label double, statistics array<double>"),
        f"{new_run_dir(docs.sparkSession, 'quality')}/training",
    )
    n, ones = training.agg(F.count("*"), F.sum("label")).first()
    if not n or ones in (0, n):
        none = np.zeros(0, np.int64)
        return Trees(none, none, none, none, none, none, 0, ones / n if n else 0.5)
    grower = GBTClassifier(featuresCol="x", labelCol="label", maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.2, seed=1)
    return _flat(grower.fit(training.select("label", array_to_vector("statistics").alias("x"))))


def predict(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    if not len(model.roots):
        return np.full(len(x), model.prior)
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for root in model.roots:
        node = np.full(len(x), root)
        for _ in range(model.depth):
            node = np.where(x[rows, model.feature[node]] <= model.threshold[node], model.left[node], model.right[node])
        total += model.value[node]
    return 1 / (1 + np.exp(-2 * total))


def score(docs: DataFrame, model: Trees, into: str = "score") -> DataFrame:
    """Add column ``into``, the probability of label 1, to every row of ``docs``.

    Only ``text`` is looked at; null counts as empty. All columns stay, but for an earlier
    one of that name, which is replaced.
    """
    docs = docs.drop(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                some = batch.slice(i, 2000)
                found = pa.array(predict(model, statistics(some["text"])))
                yield pa.RecordBatch.from_arrays([*some.columns, found], names=[*some.schema.names, into])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(into)).schema)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> Trees:
    """Learn ``labels.quality`` from the labelled rows that are not held out."""
    labels = read(spark, folder, "labels").where(~held_out())
    return fit(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Quality score of every row of ``documents``; ``predicted`` is 1 from ``least`` on."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return score(docs, quality_model(spark, docs, folder)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted")
    )
