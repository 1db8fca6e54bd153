"""Alignment of two tokenizers over a corpus: which tokens end together, and how often.

Each text is cut into the smallest groups of tokens that cover the same bytes
in both tokenizers; the last tokens of a group are linked.  How often an id pair
is linked is counted outside memory: every task cuts its pair-document records
by side B's id into sorted, compressed runs; the runs of a part are merged over a
heap, a bounded number at a time; and as merged pairs come in side B's order, the
highest count of each of its ids is at hand when the counts go back to the
documents of each run.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.text_arrays import sliced

PARTS = 32  # runs of a task, by side B's id
FAN_IN = 64  # runs merged at once
RUN_LINKS = 1 << 20  # links that a task holds before it writes runs
KNOWN_PIECES, KNOWN_CHARS = 600_000, 1 << 24  # how much a Python worker remembers

# Neither side has a token across the start of a single space.
_CUT = re.compile(r"(?<=\S)(?= [^ ])")
_SPACE = "▁"


def _byte_of_character() -> dict[str, int]:
    """The byte for which each character stands in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, characters from 256 on for the other bytes in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class Aligner:
    """Aligns texts piece by piece, each distinct piece once while it is remembered."""

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        byte = _byte_of_character()
        entries = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte.get(c, 0) for c in entry) for entry in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(_SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array([len(entry) for entry in side]) for side in (self.a_bytes, self.b_bytes))
        # how an id is written: inside a group, at its side's end of one, and for side B at a piece's end
        self.shown = [f"{i}{mark}" for i in range(len(entries)) for mark in ",|"]
        self.shown += [f"{i}{mark}" for i in range(len(pieces)) for mark in ",;\n"]
        self.whole = any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str | None] = []  # None: the tokens do not give the text back
        self.sizes = np.zeros((0, 3), np.int64)  # tokens of both sides, groups
        self.links = np.zeros(0, np.int64)
        self.at = np.zeros(1, np.int64)

    def pieces(self, text: str) -> list[str]:
        """The text behind a space, cut where both sides start a token in any case."""
        return [" " + text] if self.whole else _CUT.split(" " + text)

    def places(self, pieces: list[str]) -> np.ndarray:
        """Where each piece's alignment is kept."""
        if len(self.known) > KNOWN_PIECES or self.chars > KNOWN_CHARS:
            self.clear()
        new = [piece for piece in dict.fromkeys(pieces) if piece not in self.known]
        if new:
            a = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
            b = self.b.encode([piece[1:] for piece in new], num_threads=1)
            groups, sizes, links = self._aligned(new, a, b)
            self.groups += groups
            self.known.update(zip(new, itertools.count(len(self.known))))
            self.chars += sum(map(len, new))
            self.sizes = np.concatenate([self.sizes, sizes])
            self.links = np.concatenate([self.links, links])
            self.at = np.concatenate([[0], np.cumsum(self.sizes[:, 2])])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _aligned(
        self, pieces: list[str], a: list[list[int]], b: list[list[int]]
    ) -> tuple[list[str | None], np.ndarray, np.ndarray]:
        """Each piece's groups as text and its sizes, and the linked ids of all, side B's in the upper half."""
        a_bytes, b_bytes = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        whole = [
            b"".join(map(a_bytes, a_ids)) == piece.encode() == b"".join(map(b_bytes, b_ids))
            for piece, a_ids, b_ids in zip(pieces, a, b, strict=True)
        ]
        a_ids, a_at = _flat(itertools.compress(a, whole))
        b_ids, b_at = _flat(itertools.compress(b, whole))
        # all pieces in a row: both sides cover the same bytes, so ends are compared at once
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        a_closes, b_closes = _among_ends(a_ends, b_ends), _among_ends(b_ends, a_ends)
        b_last = b_closes.astype(np.int64)
        b_last[b_at[1:] - 1] = 2
        groups = [np.cumsum(closes) - closes for closes in (a_closes, b_closes)]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        shown = np.concatenate([2 * a_ids + a_closes, 2 * len(self.a_bytes) + 3 * b_ids + b_last])[order]
        texts = iter("".join(map(self.shown.__getitem__, shown.tolist())).split("\n"))
        sizes = np.zeros((len(pieces), 3), np.int64)
        n_groups = np.diff(np.concatenate([[0], np.cumsum(a_closes)])[a_at])
        sizes[whole] = np.stack([np.diff(a_at), np.diff(b_at), n_groups], axis=1)
        return [next(texts) if kept else None for kept in whole], sizes, b_ids[b_closes] << 32 | a_ids[a_closes]


def _flat(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All lists in a row, and where each begins."""
    lists = list(lists)
    at = np.concatenate([[0], np.cumsum([len(ids) for ids in lists], dtype=np.int64)])
    return np.fromiter(itertools.chain.from_iterable(lists), np.int64, at[-1]), at


def _among_ends(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ends`` are also among ``others``, which reach as far."""
    marked = np.zeros(ends[-1] + 1 if len(ends) else 1, bool)
    marked[others] = True
    return marked[ends]


@functools.lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def _run(**columns: np.ndarray) -> bytes:
    """Columns of equal length as one compressed run that is read in pieces."""
    table, sink = pa.table(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table, max_chunksize=1 << 16)
    return sink.getvalue().to_pybytes()


def _columns(run: bytes) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.ipc.open_stream(run).read_all().columns]


def _sorted_runs(links: list[np.ndarray], positions: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
    """For each part: its pairs with their counts, and its records (pair, document, count), both in side B's order."""
    pair, position = np.concatenate(links), np.concatenate(positions)
    order = np.lexsort((position, pair))
    pair, position = pair[order], position[order]
    first = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(position, prepend=-1))
    pair, position, count = pair[first], position[first], np.diff(first, append=len(pair))
    part = (pair >> 32) % PARTS
    for number in np.unique(part):
        own = part == number
        p, c = pair[own], count[own]
        starts = np.flatnonzero(np.diff(p, prepend=-1))
        yield int(number), _run(pair=p[starts], count=np.add.reduceat(c, starts)), _run(pair=p, position=position[own], count=c)


def align_texts(
    documents: DataFrame, a_path: str, b_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document ``id``, ``n_a``, ``n_b``, ``n_groups`` and ``groups``, and the runs of their linked pairs.

    ``groups`` lists side A's and side B's ids of each group, as in
    ``a1,a2|b1;a3|b2,b3``.  Side A is a byte-level tokenizer, side B one with
    word pieces that starts a text with a space; both files must be readable on
    every executor.  Null and empty texts, and those that either side does not
    give back exactly, have zeros and empty ``groups``.  Equal rows count each.
    Rows with a ``part`` hold runs instead of documents; ``with_link_counts`` reads them.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fields = "n_a long, n_b long, n_groups long, groups string, block long, position int, part int, pairs binary, records binary"
    schema = texts.select("id", *[F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, fields.split(", "))]).schema

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = _aligner(a_path, b_path), TaskContext.get().partitionId()
        kinds = None

        def rows(**columns: Iterable) -> pa.RecordBatch:
            size = len(columns["block"])
            arrays = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in kinds]
            return pa.RecordBatch.from_arrays(arrays, schema=kinds)

        def runs() -> Iterator[pa.RecordBatch]:
            for part, pairs, records in _sorted_runs(links, positions):
                yield rows(block=[block], part=[part], pairs=[pairs], records=[records])

        block, seen, held, links, positions = task << 32, 0, 0, [], []
        for batch in sliced(batches, "text"):
            kinds = kinds or _arrow_schema(batch.schema.field("id"))
            cut = [aligner.pieces(text) if text else [] for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(pieces) for pieces in cut])
            places = aligner.places(list(itertools.chain(*cut)))
            groups, sizes = [], np.zeros((len(cut), 3), np.int64)
            for i, own in enumerate(np.split(places, ends[:-1])):
                texts = [aligner.groups[place] for place in own.tolist()]
                if None in texts or not texts:
                    groups.append("")
                    continue
                groups.append(";".join(texts))
                sizes[i] = aligner.sizes[own].sum(axis=0)
                counts = aligner.sizes[own, 2]
                ahead = np.repeat(aligner.at[own] - np.cumsum(counts) + counts, counts)
                links.append(aligner.links[ahead + np.arange(len(ahead))])
                positions.append(np.full(len(ahead), seen + i, np.int32))
                held += len(ahead)
            yield rows(
                id=batch.column("id"), n_a=sizes[:, 0], n_b=sizes[:, 1], n_groups=sizes[:, 2], groups=groups,
                block=np.full(len(cut), block), position=np.arange(seen, seen + len(cut), dtype=np.int32),
            )
            seen += len(cut)
            if held > RUN_LINKS:
                yield from runs()
                block, seen, held, links, positions = block + 1, 0, 0, [], []
        if held:
            yield from runs()

    return texts.mapInArrow(align, schema)


def _arrow_schema(id_field: pa.Field) -> pa.Schema:
    return pa.schema([
        id_field, ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
        ("block", pa.int64()), ("position", pa.int32()), ("part", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary()),
    ])


def _entries(run: bytes) -> Iterator[tuple[int, int]]:
    for batch in pa.ipc.open_stream(run):
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)


def _merged(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
    """One run with the summed counts of all ``runs`` of a part."""
    pairs, counts = [], []
    for pair, same in itertools.groupby(heapq.merge(*map(_entries, runs.column("pairs").to_pylist())), lambda e: e[0]):
        pairs.append(pair)
        counts.append(sum(count for _, count in same))
    run = _run(pair=np.array(pairs, np.int64), count=np.array(counts, np.int64))
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "block": [key[1].as_py()], "pairs": pa.array([run], pa.binary())})


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the counts of all documents add to each document of a run."""
    for batch in batches:
        for block, records, totals in zip(*[batch.column(c).to_pylist() for c in ("block", "records", "totals")], strict=True):
            known, total = _columns(totals)
            firsts = np.flatnonzero(np.diff(known >> 32, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(total, firsts), np.diff(firsts, append=len(known)))
            pair, position, count = _columns(records)
            at = np.searchsorted(known, pair)
            sums = np.zeros((2, position.max() + 1), np.int64)
            np.add.at(sums[0], position, count * (total[at] == highest[at]))
            np.add.at(sums[1], position, count * total[at])
            here = np.unique(position)
            yield pa.record_batch({
                "block": np.full(len(here), block), "position": here, "n_best": sums[0, here], "count_sum": sums[1, here],
            })


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """The documents of ``align_texts`` with what their links count over all of them.

    ``n_best`` is how many links have the highest count of their side B id, ties
    included, and ``count_sum`` the sum of the links' counts.  Columns may have
    been added to or dropped from ``aligned``, but not those from ``block`` on.
    """
    table = stored(aligned)
    runs = table.filter("part IS NOT NULL")
    groups = runs.select("block").distinct().count()
    merged, rounds = runs.select("part", "block", "pairs"), []
    while not rounds or rounds[-1] > 1:
        rounds.append(-(-groups // FAN_IN))
        groups = rounds[-1]
        merged = (
            merged.withColumn("block", F.pmod(F.xxhash64("block"), F.lit(max(groups, 1))))
            .groupBy("part", "block")
            .applyInArrow(_merged, "part int, block long, pairs binary")
        )
    # counts are repeated for every so many runs, so no part of the records is bound to one task
    copies = max(rounds[0], 1)
    totals = stored(merged).select("part", F.col("pairs").alias("totals"), F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    given = runs.select("part", F.pmod(F.hash("block"), F.lit(copies)).alias("copy"), "block", "records").join(totals, ["part", "copy"])
    added = given.select("block", "records", "totals").mapInArrow(
        _contributions, "block long, position int, n_best long, count_sum long"
    )
    sums = added.groupBy("block", "position").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    documents = table.filter("part IS NULL").drop("part", "pairs", "records")
    joined = documents.join(sums, ["block", "position"], "left").drop("block", "position")
    return joined.fillna(0, ["n_best", "count_sum"])


def document_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two public tokenizers cut every document, and how usual its linked tokens are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aligned = align_texts(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    narrow = aligned.withColumn("groups_sha256", digest).drop("groups")
    return with_link_counts(narrow).select(
        F.col("id").alias("doc_id"),
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        "groups_sha256",
    )
