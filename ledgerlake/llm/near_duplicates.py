"""Groups of near-duplicate documents by fast similarity sketches.

A document is the set of its word shingles.  Its sketch has ``COORDINATES``
places that are filled in rounds: each round hashes every shingle to one place
and keeps the smallest value there, and a value of an earlier round always
wins.  After as many rounds as there are places, each further round fills one
given place from all shingles, so every place is filled whatever the size of
the set, and the share of equal places of two sketches is concentrated around
the Jaccard similarity as for independent hash functions.

``BANDS`` bands of ``ROWS`` places give the candidates: at similarity 0.8 two
documents miss each other in all bands with a probability below 1e-7.
Only two bits of each place are kept after that.  Places of different shingles
agree in them by chance one time in four, which is allowed for: candidates that
agree in a share of places more than ``MARGIN`` below the one expected at the
wanted similarity are dropped (a true link with a probability of some 1e-6), all
others are compared on the full shingle sets.  Documents with equal sets are
folded into one beforehand.

Links are only needed between different groups, so the search runs twice: each
band bucket's members are first compared with the bucket's smallest document;
then only members that are still in different groups meet, in blocks of
``BLOCK`` sketches.  There, full sets are compared within the block, so what
leaves it follows its members and not their pairs.  No bucket is capped.  Texts and band keys are filtered where
they are read, by a bitmap of fixed size, so only those of candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storage import stored
from ledgerlake.llm.text_arrays import Words, mix, sliced, to_signed, window_hashes

COORDINATES = 512
BANDS, ROWS = 32, 4
MARGIN = 0.072
BLOCK = 1024
FILTER_BITS = 1 << 26

_EMPTY = np.iinfo(np.uint64).max
_SKETCH_SCHEMA = "id long, n_shingles long, digest binary, places binary, short_bands binary, bands array<long>"


def similarity_sketches(shingles: np.ndarray, first: np.ndarray, places: int = COORDINATES) -> np.ndarray:
    """Sketches of many shingle sets; ``first`` tells where each set begins.

    ``places`` is a power of two up to 512.  An empty set keeps unfilled places.
    """
    sets = len(first) - 1
    out = np.full((sets, places), _EMPTY, np.uint64)
    flat = out.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(first))
    left = shingles
    for turn in range(2 * places):
        hashed = mix(left, turn + 1)
        place = (hashed & np.uint64(places - 1)).astype(np.int64) if turn < places else turn - places
        value = (np.uint64(turn) << np.uint64(54)) | (hashed >> np.uint64(10))
        np.minimum.at(flat, owner * places + place, value)
        unfilled = (out == _EMPTY).any(axis=1)[owner]
        if not unfilled.all():
            owner, left = owner[unfilled], left[unfilled]
        if not len(left):
            break
    return out


def _shingle_sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's begin."""
    found = Words(batch.column("text"), lower=True)
    shingles, first = window_hashes(found.hashes, found.first, words)
    sets = [np.unique(shingles[first[i] : first[i + 1]]) for i in range(batch.num_rows)]
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _sketching(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            shingles, first = _shingle_sets(batch, words)
            sizes = np.diff(first)
            sketches = similarity_sketches(shingles, first)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands * np.uint64(3) + sketches[:, row : BANDS * ROWS : ROWS], row)
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
            sums = [np.concatenate([[0], np.cumsum(mix(shingles, seed))]).astype(np.uint64) for seed in (11, 12)]
            digests = np.stack([s[first[1:]] - s[first[:-1]] for s in sums] + [sizes.astype(np.uint64)], axis=1)
            filled = sizes > 0
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_shingles": pa.array(sizes),
                    "digest": _binary_rows(digests),
                    "places": _binary_rows(_two_bits(sketches)),
                    "short_bands": _binary_rows(bands.astype(np.uint32)),
                    "bands": pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(filled * bands.shape[1])]).astype(np.int32),
                        to_signed(np.ascontiguousarray(bands[filled])).reshape(-1),
                    ),
                }
            )

    return sketch


def _two_bits(sketches: np.ndarray) -> np.ndarray:
    """The lowest bits of all places of a sketch, then their second lowest bits."""
    planes = [np.packbits((sketches >> np.uint64(bit)).astype(np.uint8) & 1, axis=1) for bit in (0, 1)]
    return np.concatenate(planes, axis=1)


def _agreement(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of places in which rows of two-bit sketches agree."""
    apart = left ^ right
    half = apart.shape[1] // 2
    return 1 - np.bitwise_count(apart[:, :half] | apart[:, half:]).sum(axis=1, dtype=np.int64) / COORDINATES


def _binary_rows(table: np.ndarray) -> pa.Array:
    width = table.shape[1] * table.itemsize
    data = np.ascontiguousarray(table)
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(table), [None, pa.py_buffer(data)])
    return fixed.cast(pa.binary())


def _rows_of(column: pa.Array, dtype: type) -> np.ndarray:
    """Equal-sized binary values as the rows of one table."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, dtype).reshape(len(column), -1)


def _alike(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps pairs whose sketches agree in at least ``least`` of the places."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (_rows_of(batch.column(name), np.uint64) for name in ("places_a", "places_b"))
                yield batch.select(["a", "b"]).filter(pa.array(_agreement(left, right) >= least))

    return keep


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block at a time, from rows that arrive sorted by ``block``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        blocks = batch.column("block").to_numpy()
        cuts = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(blocks)], strict=True):
            if waiting and waiting[-1].column("block")[0].as_py() != blocks[start]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, stop - start))
    if waiting:
        yield pa.Table.from_batches(waiting)


class _Block:
    """Two blocks of a bucket that meet, or one that meets itself (``side`` 0).

    They have at most two times ``BLOCK`` members in expectation.  Members that
    also share an earlier band meet there, so each pair is looked at once.
    """

    def __init__(self, block: pa.Table, least: float):
        self.least = least
        self.groups = block.column("component").to_numpy().copy()
        self.places = _rows_of(block.column("places").combine_chunks(), np.uint64)
        self.bands = _rows_of(block.column("short_bands").combine_chunks(), np.uint32)
        self.earlier = block.column("number")[0].as_py()
        side = block.column("side").to_numpy()
        self.meets_itself = not side[0]
        self.rows, self.columns = np.flatnonzero(side <= 1), np.flatnonzero(side != 1)

    def partners(self, i: int) -> np.ndarray:
        """Members of other groups whose sketches are like that of member ``i``, the most alike first."""
        others = self.columns[self.columns > i] if self.meets_itself else self.columns
        others = others[self.groups[others] != self.groups[i]]
        agreement = _agreement(self.places[others], self.places[i : i + 1])
        near = agreement >= self.least
        others, agreement = others[near], agreement[near]
        met = (self.bands[others, : self.earlier] == self.bands[i, : self.earlier]).any(axis=1)
        return others[~met][np.argsort(-agreement[~met], kind="stable")]


def _candidates(least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the members of each block that have a partner in it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            block, found = _Block(table, least), np.zeros(len(table), bool)
            for i in block.rows:
                partners = block.partners(i)
                found[partners] = True
                found[i] |= len(partners) > 0
            yield from table.filter(pa.array(found)).to_batches()

    return search


def _linking(least: float, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links between the groups of each block, confirmed on full sets.

    A link joins two groups, and members of one group are not compared any
    more, so a block gives fewer links than it has members.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _blocks(batches):
            block, ids, sets = _Block(table, least), table.column("id").to_numpy(), table.column("shingles")
            found = []
            for i in block.rows:
                partners = block.partners(i)
                while len(partners):
                    j, partners = partners[0], partners[1:]
                    if _linked(sets[int(i)], sets[int(j)], percent):
                        found.append((ids[i], ids[j]))
                        block.groups[block.groups == block.groups[j]] = block.groups[i]
                        partners = partners[block.groups[partners] != block.groups[i]]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": pa.array(a), "b": pa.array(b)})

    return link


def _linked(a: pa.Scalar, b: pa.Scalar, percent: int) -> bool:
    """Whether two sorted sets of hashes share at least ``percent`` hundredths of their union."""
    both = np.concatenate([np.frombuffer(side.as_buffer(), np.uint64) for side in (a, b)])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def _shingling(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            shingles, first = _shingle_sets(batch, words)
            sets = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch({"id": batch.column("id"), "shingles": pa.array(sets, pa.binary())})

    return shingle


def _confirming(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [_linked(a, b, percent) for a, b in zip(batch.column("set_a"), batch.column("set_b"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _among(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``column`` is among ``keys``, and a few others.

    The keys are marked in a bitmap of ``FILTER_BITS`` bits, 8 MB whatever their
    number, so ``table`` is filtered without a shuffle.  A row whose key shares its
    bit with another key passes too; the joins that follow drop it.
    """

    def marked(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))

    bits = keys.select(marked(F.col(keys.columns[0])).alias("bit"))
    bitmaps = (
        bits.select(F.bitmap_bucket_number("bit").alias("part"), F.bitmap_bit_position("bit").alias("bit"))
        .repartition("part")
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("marks"))
    )
    bit = marked(table[column])
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(bitmaps["marks"], F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.getbit(byte, (at % 8).cast("int")) == 1
    near = table.join(F.broadcast(bitmaps), F.bitmap_bucket_number(bit) == bitmaps["part"])
    return near.where(is_marked).select(*[table[name] for name in table.columns])


def near_duplicate_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component``.

    Two documents are linked when their shingle sets of ``words`` lower-cased
    words share at least ``percent`` hundredths of their union; ``component``
    is the smallest id that links lead to.  A text of fewer words is one
    shingle.  Null, empty and blank texts have no shingle and no link.
    ``id_column`` holds distinct bigints; other columns are not read.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketched = stored(texts.mapInArrow(_sketching(words), _SKETCH_SCHEMA))
    least = percent / 100 + (1 - percent / 100) / 4 - MARGIN

    filled = sketched.where("n_shingles > 0")
    folded = filled.groupBy("digest").agg(F.min("id").alias("folded_into"), F.count("*").alias("copies"))
    repeated = folded.where("copies > 1").select("digest", "folded_into")
    copies = stored(
        filled.select("id", "digest").join(repeated, "digest").where("id != folded_into").select("id", "folded_into")
    )
    single = filled.join(copies, "id", "left_anti")

    banded = single.select("id", F.posexplode("bands").alias("number", "band"))
    leaders = stored(
        banded.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("size")).where("size > 1")
    )
    buckets = stored(_among(banded, "band", leaders.select("band")).join(leaders, "band"))
    places = stored(_among(sketched.select("id", "places", "short_bands"), "id", buckets.select("id")))

    def side(name: str) -> DataFrame:
        return places.select(F.col("id").alias(name), F.col("places").alias(f"places_{name}"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        ends = pairs.select("a").union(pairs.select("b"))
        sets = stored(_among(texts, "id", ends).mapInArrow(_shingling(words), "id long, shingles binary"))
        both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
            sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"
        )
        return stored(both.mapInArrow(_confirming(percent), "a long, b long"))

    stars = buckets.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    likely = stars.join(side("a"), "a").join(side("b"), "b").mapInArrow(_alike(least), "a long, b long")
    links = confirmed(stored(likely))
    groups = stored(connected_components(links))

    grouped = buckets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_buckets = (
        grouped.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("band")
    )
    blocks = _block_pairs(grouped.join(open_buckets, "band", "left_semi")).join(places, "id")
    met = blocks.repartition("block").sortWithinPartitions("block")
    candidates = stored(met.mapInArrow(_candidates(least), met.schema))
    sets = _among(texts, "id", candidates.select("id")).mapInArrow(_shingling(words), "id long, shingles binary")
    crossing = (
        candidates.join(sets, "id")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_linking(least, percent), "a long, b long")
    )
    links = links.union(stored(crossing))
    edges = links.union(copies.select("folded_into", "id"))
    components = connected_components(edges)
    return (
        sketched.select("id", "n_shingles")
        .join(components, "id", "left")
        .select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Each member once per pair of blocks of its bucket that it takes part in."""
    cuts = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("id"), cuts)
    return members.withColumns({"cuts": cuts, "own": own}).select(
        "id",
        "component",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("other"),
        "own",
        "band",
        "number",
    ).select(
        "id",
        "component",
        "number",
        F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles; one document of each is kept."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=4)
    return groups.select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
