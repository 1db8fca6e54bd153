"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

Weights are learned online with the FTRL-proximal rule: each coordinate has its
own learning rate, and the L1 term leaves most of them at exactly zero.  What
remains is a small table that every task receives.  A text counts each feature
once, so a long text does not gain weight by repeating itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.text_arrays import Words, mix, sliced, span_hashes

FEATURES = 1 << 20
STEMS = (4, 5, 6)
TRAINING_DOCUMENTS = 16_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 1.0
TOXIC_SCORE = 0.7

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text and where each text's begin.

    Features are words without surrounding punctuation, their first ``STEMS``
    bytes, which inflected forms share, and pairs of such stems of neighbouring
    words and of words with one between them.
    """
    words = Words(column, lower=True)
    start, end = words.start.copy(), words.end.copy()
    while (trim := (end - start > 1) & _PUNCTUATION[words.data[end - 1]]).any():
        end -= trim
    while (trim := (end - start > 1) & _PUNCTUATION[words.data[start]]).any():
        start += trim
    text = np.repeat(np.arange(len(column)), words.counts)
    stems = {size: span_hashes(words.data, start, np.minimum(end, start + size)) for size in STEMS}
    found, owner = [span_hashes(words.data, start, end), *stems.values()], [text] * (1 + len(stems))
    for gap in (1, 2):
        near = text[gap:] == text[:-gap]
        pairs = stems[STEMS[-1]]
        found.append(mix(pairs[:-gap][near] * np.uint64(3) + pairs[gap:][near], gap))
        owner.append(text[gap:][near])
    keys = np.concatenate(owner) * FEATURES + (np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64)
    keys = np.unique(keys)
    return keys % FEATURES, np.searchsorted(keys, np.arange(len(column) + 1) * FEATURES)


def _training(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over the rows of one task; yields the weights that are not zero."""
    examples = []
    for batch in sliced(batches, "text"):
        features, first = text_features(batch.column("text"))
        for i, label in enumerate(batch.column("label").to_pylist()):
            examples.append((features[first[i] : first[i + 1]].astype(np.int32), label))
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    bias = np.array([FEATURES], np.int32)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1 * (at != FEATURES), 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    random = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            at = np.concatenate([examples[i][0], bias])
            own = weights(at)
            error = 1 / (1 + np.exp(-np.clip(own.sum(), -35, 35))) - examples[i][1]
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * own
            n[at] += error * error
    final = weights(np.arange(FEATURES + 1))
    used = np.flatnonzero(final)
    yield pa.record_batch({"feature": used, "weight": final[used]})


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    most: int = TRAINING_DOCUMENTS,
) -> np.ndarray:
    """A weight per feature and, last, the bias.

    Learns in one task from a random sample of about ``most`` labelled rows
    (from all, if there are fewer); rows without label or text are left out.
    """
    labelled = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).dropna()
    share = min(1.0, most / max(labelled.count(), 1))
    sample = labelled.sample(share, seed=1)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).dropna()
    rows = texts.join(F.broadcast(sample), "id").select("text", F.col("label").cast("int").alias("label"))
    # written first, so the one training task reads the sample and not all documents
    learned = stored(rows).coalesce(1).mapInArrow(_training, "feature long, weight double").toArrow()
    weights = np.zeros(FEATURES + 1)
    weights[learned.column("feature").to_numpy()] = learned.column("weight").to_numpy()
    return weights


def _scoring(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    used = np.flatnonzero(weights)
    values = weights[used]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES + 1)
        table[used] = values
        for batch in sliced(batches, "text"):
            features, first = text_features(batch.column("text"))
            sums = np.concatenate([[0], np.cumsum(table[features])])
            total = sums[first[1:]] - sums[first[:-1]] + table[FEATURES]
            yield pa.record_batch({"id": batch.column("id"), "score": 1 / (1 + np.exp(-np.clip(total, -35, 35)))})

    return score


def score_toxicity(
    documents: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id`` and ``score`` (0 to 1) of every row; null and empty texts get the score of no features."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_scoring(weights), "id long, score double")


def _held_out(id_column: str = "doc_id") -> Column:
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~_held_out())
    return score_toxicity(documents, train_toxicity_model(documents, labels)).select(
        F.col("id").alias("doc_id"),
        _held_out("id").alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
