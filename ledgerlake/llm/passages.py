"""Passages that several documents share, by content-defined chunks.

A gear rolling hash over the last ``WINDOW`` bytes decides where a chunk ends,
so equal passages are cut alike wherever they stand and an insertion only
changes the chunks around it.  Chunks are compared by digest across the corpus;
adjacent repeated chunks form a passage.  A passage loses at most a part of a
chunk at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.text_arrays import mix, sliced, span_hashes, string_buffers, to_signed

WINDOW = 16
CUT_BITS = 5
LEAST_CHUNK = 8
LEAST_BYTES = 64

_GEAR = (mix(np.arange(256, dtype=np.uint64), 3) >> np.uint64(40)).astype(np.uint16)


def chunk_ends(data: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    """Offsets where chunks end; every text that is not empty ends its last chunk.

    A cut needs a full window within its text and no other possible cut in the
    ``LEAST_CHUNK`` bytes before it, so it depends on nearby bytes alone.
    """
    gear = _GEAR[data]
    width = 1
    while width < WINDOW:  # each bit of the 16-bit sum has seen as many bytes as its place tells
        gear[width:] += gear[:-width] << np.uint16(width)
        width *= 2
    cuts = np.flatnonzero(gear >> np.uint16(16 - CUT_BITS) == 0) + 1
    begun = text_at[np.searchsorted(text_at, cuts, side="right") - 1]
    cuts = cuts[cuts - begun >= WINDOW]  # other hashes reach into the text before
    cuts = cuts[np.diff(cuts, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    return np.unique(np.concatenate([cuts, text_at[1:][np.diff(text_at) > 0]]))


def _chunking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        data, text_at = string_buffers(batch.column("text"))
        ends = chunk_ends(data, text_at)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
        text = np.searchsorted(text_at, starts, side="right") - 1
        yield pa.record_batch(
            {
                "id": batch.column("id").take(pa.array(text)),
                "start": starts - text_at[text],
                "length": (ends - starts).astype(np.int32),
                "digest": to_signed(span_hashes(data, starts, ends)),
            }
        )


def shared_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_bytes: int = LEAST_BYTES
) -> DataFrame:
    """One row per passage that a document shares with another: ``id``, ``start``, ``length``, ``first_id``, ``first``.

    ``start`` and ``length`` count bytes of the UTF-8 text.  ``first_id`` is the
    smallest id among the documents that hold the passage's chunks, and
    ``first`` tells whether that is this document, whose copy a clean-up keeps.
    Stretches shorter than ``least_bytes`` do not count.  Null and empty texts
    share nothing.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chunks = texts.mapInArrow(_chunking, "id long, start long, length int, digest long")
    holders = chunks.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    repeated = holders.where("first_id < last_id").select("digest", "first_id")
    found = chunks.join(repeated, "digest").withColumn("first", F.col("id") == F.col("first_id"))
    in_text = Window.partitionBy("id").orderBy("start")
    gap = F.coalesce(F.lag(F.col("start") + F.col("length")).over(in_text) != F.col("start"), F.lit(True))
    turn = gap | (F.lag("first").over(in_text) != F.col("first"))
    stretches = (
        found.withColumns({"gap": gap.cast("int"), "turn": turn.cast("int")})
        .withColumns({"stretch": F.sum("gap").over(in_text), "run": F.sum("turn").over(in_text)})
        .withColumn("shared", F.sum("length").over(Window.partitionBy("id", "stretch")))
        .where(F.col("shared") >= least_bytes)
    )
    return stretches.groupBy("id", "run").agg(
        F.min("start").alias("start"),
        F.sum("length").alias("length"),
        F.min("first_id").alias("first_id"),
        F.first("first").alias("first"),
    ).drop("run")


def _cutting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, passages in zip(batch.column("text").to_pylist(), batch.column("passages").to_pylist(), strict=True):
            if passages:
                data, kept, at = text.encode(), [], 0
                for passage in sorted(passages, key=lambda p: p["start"]):
                    start, end = passage["start"], passage["start"] + passage["length"]
                    while start < end and data[start] & 0xC0 == 0x80:
                        start += 1
                    while start < end < len(data) and data[end] & 0xC0 == 0x80:
                        end -= 1
                    kept.append(data[at:start])
                    at = end
                text = b"".join([*kept, data[at:]]).decode()
            texts.append(text)
        yield pa.record_batch({"id": batch.column("id"), "text": pa.array(texts, pa.string())})


def without_repeats(
    documents: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id`` and ``text`` of all documents, without the passages that an earlier document holds.

    A character that a passage holds only in part stays.
    """
    cuts = passages.where(~F.col("first")).groupBy("id").agg(F.collect_list(F.struct("start", "length")).alias("passages"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(cuts, "id", "left").mapInArrow(_cutting, "id long, text string")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every passage that documents share, with the document that keeps it."""
    return shared_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
