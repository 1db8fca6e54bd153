"""Packing tokenized documents into as few fixed-length sequences as possible.

Only lengths matter for packing, so the whole corpus is planned from the number
of pieces per length, a table of at most ``capacity`` rows.  First a dominance
reduction fixes small sets of lengths that no other choice can beat: a piece
that nothing fits beside, two pieces that fill a sequence exactly, and a piece
with its best partner where no other filling of the gap could hold more than
that partner.  The rest is packed best-fit, longest first, whole groups of
equal sequences at a time.  Pieces then look up their place by their rank among
pieces of the same length, which each task counts for its own rows.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.text_arrays import Words, sliced

CAPACITY = 2048
END_OF_TEXT = 0
CACHED_WORDS = 1_000_000

_PIECE_SCHEMA = "id long, piece int, start long, length long, ids_crc32 long, task int, rank long"


class WordTokens:
    """Token ids of words, remembered by word hash.

    For tokenizers that never join tokens across white space, the ids of a text
    are those of its words in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted word hashes
        self.entry = np.zeros(0, np.int64)  # where each word's ids are
        self.used = np.zeros(0, bool)  # met again since it was learnt
        self.ids = np.zeros(0, np.uint32)
        self.at = np.zeros(1, np.int64)

    def forget(self) -> None:
        """Keep only words that were met again, or none if that is most of them."""
        entry, keys = self.entry[self.used], self.keys[self.used]
        if 2 * len(keys) > len(self.keys):
            self.clear()
            return
        counts = self.at[entry + 1] - self.at[entry]
        self.ids = self.ids[_ragged(self.at[entry], counts)]
        self.at = np.concatenate([[0], np.cumsum(counts)])
        self.keys, self.entry, self.used = keys, np.arange(len(keys)), np.zeros(len(keys), bool)

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and the number of tokens of each word."""
        hashes, index, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.keys, hashes)
        known = np.append(self.keys, np.uint64(0))[at] == hashes
        known &= at < len(self.keys)
        self.used[at[known]] = True
        new = np.flatnonzero(~known)
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.start[index[new]].tolist(), words.end[index[new]].tolist(), strict=True)
            texts = [data[a:b].decode() for a, b in spans]
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
            added = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
            self.entry = np.insert(self.entry, at[new], len(self.at) - 1 + np.arange(len(new)))
            self.used = np.insert(self.used, at[new], False)
            self.keys = np.insert(self.keys, at[new], hashes[new])
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, added])
            at = np.searchsorted(self.keys, hashes)
        entry = self.entry[at][place]
        counts = self.at[entry + 1] - self.at[entry]
        return self.ids[_ragged(self.at[entry], counts)], counts


def _ragged(start: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``start[i] .. start[i] + counts[i]`` of all i in one array."""
    ends = np.cumsum(counts)
    return np.repeat(start - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


@functools.lru_cache(maxsize=2)
def _word_tokens(path: str) -> WordTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokens(path)


def _tokenizing(path: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen = _word_tokens(path), np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in sliced(batches, "text"):
            words = Words(batch.column("text"))
            ids, counts = tokens.encode(words)
            at = np.concatenate([[0], np.cumsum(counts)])[words.first]
            rows = []
            for i, key in enumerate(batch.column("id").to_pylist()):
                own = np.append(ids[at[i] : at[i + 1]], np.uint32(END_OF_TEXT)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((key, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)]))
                    seen[len(part)] += 1
            names = ["id", "piece", "start", "length", "ids_crc32", "task", "rank"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return tokenize


def plan_sequences(pieces: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Sequences for ``pieces`` (number per length), as (how many, pieces per length in each).

    Every length is between 1 and ``capacity``.
    """
    left = {length: count for length, count in pieces.items() if count}
    fixed = _dominating(left, capacity)
    return fixed + _best_fit(left, capacity)


def _dominating(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Takes from ``left`` the sets that are part of some best packing."""
    fixed = []
    for length in sorted(left, reverse=True):
        while left.get(length):
            gap = capacity - length
            left[length] -= 1  # this one looks for partners among the others
            lengths = sorted(w for w, count in left.items() if count)
            fitting = [w for w in lengths if w <= gap]
            smallest = [w for w in lengths[:3] for _ in range(min(3, left[w]))][:3]
            left[length] += 1
            if not fitting:
                fixed.append((left.pop(length), {length: 1}))
                break
            partner = fitting[-1]
            if partner != gap and sum(smallest[:2]) <= gap and len(smallest) > 1:
                if len(smallest) > 2 and sum(smallest) <= gap or _best_pair(left, fitting, gap) > partner:
                    break
            times = left[length] // 2 if partner == length else min(left[length], left[partner])
            if not times:
                break
            if partner != gap:
                times = 1  # what is smallest may change
            fixed.append((times, {length: 2} if partner == length else {length: 1, partner: 1}))
            left[length] -= times
            left[partner] -= times
    for length in [w for w, count in left.items() if not count]:
        del left[length]
    return fixed


def _best_pair(left: dict[int, int], lengths: list[int], gap: int) -> int:
    """The largest sum up to ``gap`` of two pieces; 0 if no two fit."""
    best, low, high = 0, 0, len(lengths) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > gap or (low == high and left[lengths[low]] < 2):
            high -= 1
        else:
            best = max(best, total)
            low += 1
    return best


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Longest pieces first, each into the fullest sequence with room for it."""
    room: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    for length in sorted(left, reverse=True):
        count = left[length]
        for gap in range(length, capacity):
            each = gap // length
            while count and room[gap]:
                many, inside = room[gap].pop()
                full, rest = divmod(count, each)
                if full >= many:
                    room[gap - each * length].append((many, inside | {length: each}))
                    count -= many * each
                    continue
                if full:
                    room[gap - each * length].append((full, inside | {length: each}))
                if rest:
                    room[gap - rest * length].append((1, inside | {length: rest}))
                if many - full - bool(rest):
                    room[gap].append((many - full - bool(rest), inside))
                count = 0
            if not count:
                break
        full, rest = divmod(count, capacity // length)
        if full:
            each = capacity // length
            room[capacity - each * length].append((full, {length: each}))
        if rest:
            room[capacity - rest * length].append((1, {length: rest}))
    return [group for groups in room.values() for group in groups]


def _places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """For each length and group of sequences: length, first rank, first sequence, offset, pieces in each."""
    rows, taken, sequence = [], defaultdict(int), 0
    for many, inside in plan:
        offset = 0
        for length, each in inside.items():
            rows.append((length, taken[length], sequence, offset, each))
            taken[length] += many * each
            offset += length * each
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document is its token ids and ``END_OF_TEXT``; null and empty texts have
    only the latter.  Documents of more than ``capacity`` ids are cut every
    ``capacity`` ids.  Columns: ``id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (over little-endian 32-bit ids), ``sequence_id``, ``offset``.
    ``tokenizer_path`` is a tokenizer file that every executor can read and
    whose tokens never span white space.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = stored(texts.mapInArrow(_tokenizing(tokenizer_path, capacity), _PIECE_SCHEMA))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("count"))
    per_length = {r["length"]: r["count"] for r in by_task.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    places = _places(plan_sequences(per_length, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] * (1 << 48) + places[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = places[np.searchsorted(keys, length * (1 << 48) + rank, side="right") - 1]
            beyond = rank - run[:, 1]
            kept = batch.select(["id", "piece", "start", "length", "ids_crc32"])
            yield kept.append_column("sequence_id", pa.array(run[:, 2] + beyond // run[:, 4])).append_column(
                "offset", pa.array(run[:, 3] + beyond % run[:, 4] * length)
            )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.select("id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place,
        "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return packed.withColumnRenamed("id", "doc_id")
