"""Language identification by naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as one kind of break.  The
model holds, per language, the log-probability of each of ``BUCKETS`` hashed
n-grams of one to three characters; with a handful of languages that is a few
megabytes, whatever the size of the corpus.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text_arrays import sliced, string_buffers

BUCKETS = 1 << 16
SMOOTHING = 0.1
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n: hashed n-grams that start with a letter, and the index of their text."""
    data, at = string_buffers(pc.utf8_lower(pc.fill_null(column, "")))
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[at]
    text = np.repeat(np.arange(len(column), dtype=np.int32), np.diff(begins))
    letter = _letters()[points]
    code = np.where(letter, points, np.uint32(32))
    hashed = np.zeros(len(code), np.uint32)
    for n in range(1, 4):
        size = len(code) - n + 1
        if size <= 0:
            return
        hashed = hashed[:size] * np.uint32(0x01000193) + code[n - 1 :]
        whole = letter[:size] & (text[:size] == text[n - 1 :])
        spread = (hashed + np.uint32(n)) * np.uint32(0x9E3779B1)
        yield (spread[whole] >> np.uint32(16)).astype(np.int64), text[:size][whole]


def _counting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in sliced(batches, "text"):
        labels = batch.column("language").dictionary_encode()
        rows = labels.indices.to_numpy()
        names = labels.dictionary.to_pylist()
        for buckets, text in ngram_buckets(batch.column("text")):
            found = np.bincount(rows[text] * BUCKETS + buckets, minlength=len(names) * BUCKETS)
            for name, own in zip(names, found.reshape(len(names), BUCKETS), strict=True):
                counts[name] = counts.get(name, 0) + own
    for name, own in counts.items():
        used = np.flatnonzero(own)
        yield pa.record_batch({"language": pa.array([name] * len(used)), "bucket": used, "n": own[used]})


def train_language_model(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", most: int = TRAINING_DOCUMENTS
) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each n-gram bucket (rows) in each of them.

    Learns from a random sample of about ``most`` rows with a language and a
    text; with fewer rows, from all of them.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).dropna()
    share = min(1.0, most / max(rows.count(), 1))
    counted = rows.sample(share, seed=1).mapInArrow(_counting, "language string, bucket long, n long")
    table = counted.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table.column("language").to_pylist()))
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    column = pc.index_in(table.column("language"), pa.array(languages, pa.string())).to_numpy()
    counts[table.column("bucket").to_numpy(), column] += table.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(axis=0))


def _identifying(
    languages: list[str], logs: np.ndarray
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNKNOWN], object)
        by_language = np.ascontiguousarray(logs.T)
        for batch in sliced(batches, "text"):
            total, found = np.zeros((batch.num_rows, len(languages))), np.zeros(batch.num_rows, bool)
            for buckets, text in ngram_buckets(batch.column("text")):
                found[text] = True
                for k, own in enumerate(by_language):
                    total[:, k] += np.bincount(text, own[buckets], batch.num_rows)
            best, score = np.full(batch.num_rows, len(languages)), np.zeros(batch.num_rows)
            if languages:
                likely = total.argmax(axis=1)
                chance = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                best, score = np.where(found, likely, len(languages)), np.where(found, chance, 0.0)
            rest = batch.drop_columns(["text"])
            yield rest.append_column("language", pa.array(names[best], pa.string())).append_column(
                "score", pa.array(score)
            )

    return identify


def identify_languages(
    documents: DataFrame, model: tuple[list[str], np.ndarray], kept: dict[str, str], text_column: str = "text"
) -> DataFrame:
    """``language`` and ``score`` (its probability among the model's languages) of every row.

    ``kept`` maps columns to carry along to their names in the result, which may
    not be ``text``, ``language`` or ``score``.  Null texts and texts without
    letters are ``und`` with score 0, and so is everything under a model that
    learned no language.
    """
    named = [F.col(column).alias(name) for column, name in kept.items()]
    schema = documents.select(*named).schema.add("language", "string").add("score", "double")
    return documents.select(*named, F.col(text_column).alias("text")).mapInArrow(_identifying(*model), schema)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train_language_model(documents.where(~_held_out()))
    return identify_languages(documents, model, {"doc_id": "doc_id"}).select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
    )
