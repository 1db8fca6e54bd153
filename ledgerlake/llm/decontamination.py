"""Documents that hold benchmark items, also with other numbers, names or units.

Words become a template: numbers, units and names turn into typed
placeholders, other words lose case and punctuation.  Windows of ``WINDOW``
template words are joined by hash; a shorter item is one window of its own length.  Where a placeholder stands for different
values, the replacement must be consistent: one value of the item always
becomes the same value of the document, as when a question is asked again with
other figures.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.text_arrays import Words, mix, sliced, span_hashes, to_signed, window_hashes

WINDOW = 8
LEAST_PLAIN = 4
LEAST_SHARE = 0.5
LEAST_CONSISTENT = 0.8
FILTER_BITS = 23

# Units of measurement and money that may change together with a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg t gram grams kilogram kilograms ton tons pound pounds ounce ounces lb oz ml l liter liters litre litres "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees dollar dollars cent cents euro euros"
).split()

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?:")] = True


def _unit_hashes() -> np.ndarray:
    return np.sort(Words(pa.array([" ".join(UNITS)])).hashes)


def template_words(words: Words, names: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: the hash of its template form, whether that is a placeholder, and the hash of its value.

    ``words`` keep their case.  A name is a word with only its first
    letter capital that does not begin a text, a line or a sentence; without
    ``names`` it counts as any other word.
    """
    data, start, end = words.data, words.start.copy(), words.end.copy()
    while (trim := (end - start > 1) & _PUNCTUATION[data[end - 1]]).any():
        end -= trim
    while (trim := (end - start > 1) & _PUNCTUATION[data[start]]).any():
        start += trim
    accented = np.zeros(len(data), bool)  # capitals from À to Þ take two bytes
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    upper = (data >= 65) & (data <= 90) | accented
    value = span_hashes(data + upper * np.uint8(32), start, end)
    if not len(value):
        return value, np.zeros(0, bool), value
    lead = data[start]
    wide = lead == 0xC3
    second = np.minimum(start + 1 + wide, len(data) - 1)
    second += data[second] == 0xC3
    capital = upper[np.minimum(start + wide, len(data) - 1)] & ~upper[np.minimum(second, len(data) - 1)]
    opening = np.ones(len(start), bool)
    opening[1:] = _ENDS[data[words.end[:-1] - 1]]
    opening[words.first[:-1][words.counts > 0]] = True
    lines = np.cumsum(data == 10)
    opening[1:] |= lines[words.start[1:]] > lines[words.start[:-1]]
    number = (lead >= 48) & (lead <= 57)
    units = _unit_hashes()
    unit = units[np.minimum(np.searchsorted(units, value), len(units) - 1)] == value
    kind = np.select([number, unit, capital & ~opening & names], [1, 2, 3], 0)
    return np.where(kind > 0, mix(kind.astype(np.uint64), 99), value), kind > 0, value


def _windows(
    ids: pa.Array, words: Words, names: bool = True, sizes: list[int] | None = None, wanted: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """The windows of each of the ``sizes`` that ``wanted`` may hold.

    Without ``sizes`` those of ``WINDOW`` words, and shorter texts as one window.
    """
    template, slot, value = template_words(words, names)
    slots = np.concatenate([[0], np.cumsum(slot)])
    for size in sizes or [WINDOW]:
        hashes, first = window_hashes(template, words.first, size)
        text = np.repeat(np.arange(len(ids)), np.diff(first))
        place = np.arange(len(hashes)) - first[text]
        at = words.first[text] + place
        length = np.minimum(words.counts[text], size)
        keep = length - (slots[at + length] - slots[at]) >= LEAST_PLAIN
        if sizes:
            keep &= length == size
        if wanted is not None:
            keep &= wanted[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
        hashes, text, place, at, length = hashes[keep], text[keep], place[keep], at[keep], length[keep]
        ends = np.concatenate([[0], np.cumsum(length)])
        inside = np.repeat(at - ends[:-1], length) + np.arange(ends[-1])
        yield pa.record_batch(
            {
                "id": ids.take(pa.array(text)),
                "window": to_signed(hashes),
                "place": place,
                "slots": pa.ListArray.from_arrays(
                    ends.astype(np.int32), np.where(slot[inside], to_signed(value)[inside], 0)
                ),
            }
        )


def _windowing(wanted: np.ndarray, sizes: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            yield from _windows(batch.column("id"), Words(batch.column("text")), sizes=sizes, wanted=wanted)

    return window


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """With names as placeholders and as plain words: a document in capitals shows no names."""
    for batch in sliced(batches, "text"):
        words = Words(batch.column("text"))
        yield from _windows(batch.column("id"), words)
        yield from _windows(batch.column("id"), words, names=False)


_WINDOW_SCHEMA = "id long, window long, place long, slots array<long>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """One row per document and benchmark item it holds: ``id``, ``item_id``, ``share``, ``consistent``.

    ``share`` is the part of the item's windows found in the document, at least
    ``least_share``; ``consistent`` the part of placeholders whose value was
    replaced consistently.  An item of fewer than ``WINDOW`` words must occur whole.
    Items of fewer than ``LEAST_PLAIN`` plain words could stand anywhere: they
    have no window and match nothing; neither do null texts.

    The windows of all documents first pass a bitmap of fixed size made from
    the benchmark's, so only likely matches are shuffled.
    """
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text"))
    item_windows = stored(items.mapInArrow(_item_windows, _WINDOW_SCHEMA).distinct())
    bits = item_windows.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).cast("int").alias("bit")).distinct()
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[bits.toArrow().column("bit").to_numpy()] = True

    lengths = sorted(row[0] for row in item_windows.select(F.size("slots")).distinct().collect())  # WINDOW at most

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(_windowing(wanted, lengths or [WINDOW]), _WINDOW_SCHEMA)
    sizes = item_windows.groupBy("id").agg(F.countDistinct("place").alias("windows")).withColumnRenamed("id", "item_id")
    theirs = item_windows.select(
        F.col("id").alias("item_id"), "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots")
    )
    matched = stored(found.join(theirs, "window").select("id", "item_id", "item_place", "slots", "item_slots"))
    shares = (
        matched.groupBy("id", "item_id")
        .agg(F.countDistinct("item_place").alias("found"))
        .join(sizes, "item_id")
        .select("id", "item_id", (F.col("found") / F.col("windows")).alias("share"))
        .where(F.col("share") >= least_share)
    )
    pairs = matched.select("id", "item_id", F.explode(F.arrays_zip("item_slots", "slots")).alias("slot"))
    replaced = (
        pairs.where("slot.item_slots != 0")
        .groupBy("id", "item_id", "slot")
        .agg(F.count("*").alias("n"))
        .groupBy("id", "item_id", "slot.item_slots")
        .agg(F.sum("n").alias("all"), F.max("n").alias("most"))
        .groupBy("id", "item_id")
        .agg((F.sum("most") / F.sum("all")).alias("consistent"))
    )
    return (
        shares.join(replaced, ["id", "item_id"], "left")
        .withColumn("consistent", F.coalesce("consistent", F.lit(1.0)))
        .where(F.col("consistent") >= LEAST_CONSISTENT)
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(documents, benchmark).withColumnRenamed("id", "doc_id")
