"""Removal of repeated lines, also of lines that differ in one word.

Words are what single spaces separate.  Lines of at least ``NEAR_WORDS`` words
are near-equal when one replaced, inserted or missing word tells them apart.
They are found by their deletion neighbourhood: a line emits a hashed key for itself and for itself without each
of its words, and lines with an equal key are near-equal.  All members of a key
are near-equal to one another, so each line is compared, word by word, with the
earliest line of each of its keys only.  Keys are made of neighbouring words, so
lines that hold the same neighbours in another order can share one.  Where a
comparison fails, the members of that key are told apart by keys of the whole
sequence and compared again.

Most lines have no near-equal partner and need no neighbourhood.  Two
near-equal lines share the words before or after their middle, counted for the
length of the shorter one, so only lines that share such a half with another
line go on.

A line is removed when an earlier one, by document id and place, is equal or
near-equal; lines without a word stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

NEAR_WORDS = 8


def _lines(documents: DataFrame) -> DataFrame:
    """``id``, ``place``, ``line`` (trimmed) and its hash ``key`` of every line with a word."""
    lines = documents.select("id", F.posexplode(F.split("text", "\n")).alias("place", "raw"))
    lines = lines.select("id", "place", F.btrim("raw", F.lit(" \t\r\f\u000b")).alias("line")).where("line != ''")
    return lines.withColumn("key", F.xxhash64("line"))


def _half_keys(words: Column) -> Column:
    """Hashes of the first and last half, for a partner of the same length, one longer and one shorter."""

    def halves(length: Column) -> list[Column]:
        middle = F.floor(length / 2).cast("int")
        return [
            F.xxhash64(length, F.lit("first"), F.slice(words, F.lit(1), middle)),
            F.xxhash64(length, F.lit("last"), F.slice(words, -(length - middle), length - middle)),
        ]

    size = F.size(words)
    return F.array(*halves(size), *halves(size - 1))


def _neighbourhood(line: Column) -> Column:
    """Keys of a line without each of its words in turn, and of the whole line.

    A line is hashed as its set of neighbouring words, so leaving one out
    replaces two neighbourhoods by one.  ``role`` 0 is the whole line, 1 a line
    with a word too many, 2 a line with another word in the same place.
    """

    def near(words: Column, left: Column, right: Column) -> Column:
        return F.xxhash64(F.get(words, left), F.get(words, right))

    def keys(words: Column) -> Column:
        whole = F.aggregate(
            F.sequence(F.lit(0), F.size(words)),
            F.lit(0).cast("long"),
            lambda total, i: total.bitwiseXOR(near(words, i - 1, i)),
        )
        return _once(whole, lambda total: variants(words, total))

    def variants(words: Column, total: Column) -> Column:
        size = F.size(words)

        def without(i: Column) -> Column:
            joined = near(words, i - 1, i).bitwiseXOR(near(words, i, i + 1)).bitwiseXOR(near(words, i - 1, i + 1))
            return total.bitwiseXOR(joined)

        def shortened(i: Column) -> Column:
            def both(rest: Column) -> Column:
                return F.array(_variant(1, size - 1, rest), _variant(2, size, i, rest))

            return _once(without(i), both)

        return F.concat(
            F.array(_variant(0, size, total)), F.flatten(F.transform(F.sequence(F.lit(0), size - 1), shortened))
        )

    return _once(F.transform(F.split(line, " "), lambda word: F.xxhash64(word)), keys)


def _variant(role: int, *parts: Column) -> Column:
    return F.struct(F.xxhash64(*parts).alias("variant"), F.lit(role).alias("role"))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed a single time, however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _with_earliest(variants: DataFrame) -> DataFrame:
    """Members of the keys that several lines share, with the earliest line that each is to be compared with."""
    earliest = variants.groupBy("variant").agg(
        F.min(F.when(F.col("role") != 1, F.col("at"))).alias("same"),
        F.min(F.when(F.col("role") == 1, F.col("at"))).alias("longer"),
        F.min("at").alias("low"),
        F.max("at").alias("high"),
    )
    met = variants.join(earliest.where("low < high").drop("low", "high"), "variant")
    nearest = F.when(F.col("role") == 0, F.least("same", "longer")).otherwise(F.col("same"))
    return met.select("at", "variant", nearest.alias("earlier"))


def _compared(met: DataFrame, candidates: DataFrame) -> DataFrame:
    """``at``, ``earlier`` and whether the two lines are ``near``, for each pair once."""
    before = candidates.select(F.col("at").alias("earlier"), F.col("line").alias("earlier_line"))
    pairs = met.where("earlier < at").select("at", "earlier").distinct()
    near = _one_word_apart(F.split("line", " "), F.split("earlier_line", " "))
    return pairs.join(candidates, "at").join(before, "earlier").select("at", "earlier", near.alias("near"))


def _sequence_variants(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """The variants of ``members`` (``at``, ``variant``) with keys of the whole sequence of words."""
    lines = candidates.join(members.select("at").distinct(), "at", "left_semi")
    placed = lines.select("at", "line", F.posexplode(_neighbourhood(F.col("line"))).alias("n", "v"))
    placed = placed.select("at", "line", "n", "v.*").join(members.distinct(), ["at", "variant"], "left_semi")
    left_out = F.floor(F.greatest(F.col("n") - 1, F.lit(0)) / 2).cast("int")  # two variants per word follow the whole line
    words = F.split("line", " ")
    rest = F.when(F.col("role") == 0, words).otherwise(
        F.concat(F.slice(words, F.lit(1), left_out), F.slice(words, left_out + 2, F.size(words)))
    )
    place = F.when(F.col("role") == 2, left_out).otherwise(-1)
    return placed.select("at", "role", F.xxhash64(place, rest).alias("variant"))


def _one_word_apart(left: Column, right: Column) -> Column:
    """Whether one replaced, inserted or missing word tells two arrays of words apart."""

    def shared_start(a: Column, b: Column) -> Column:
        return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1

    shared = shared_start(left, right) + shared_start(F.reverse(left), F.reverse(right))
    longest, shortest = F.greatest(F.size(left), F.size(right)), F.least(F.size(left), F.size(right))
    return (longest - shortest <= 1) & (shared >= longest - 1)


def repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``place`` (from 0) of every line that repeats an earlier one."""
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = _lines(texts)
    at = F.struct("id", "place")
    distinct = stored(lines.groupBy("key").agg(F.min(at).alias("at"), F.count("*").alias("copies")))

    worded = lines.withColumn("words", F.split("line", " ")).where(F.size("words") >= NEAR_WORDS)
    halves = stored(worded.select("key", F.explode(_half_keys(F.col("words"))).alias("half")))
    shared = halves.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    likely = halves.join(shared.select("half"), "half", "left_semi").select("key").distinct()
    firsts = distinct.join(likely, "key", "left_semi").select("key", "at.id", "at.place")
    candidates = worded.select("key", "id", "place", "line").join(firsts, ["key", "id", "place"])
    candidates = stored(candidates.select(at.alias("at"), "line"))

    variants = candidates.select("at", F.explode(_neighbourhood(F.col("line"))).alias("v")).select("at", "v.*")
    met = stored(_with_earliest(variants))
    compared = stored(_compared(met, candidates))
    near = compared.where("near").select("at")
    failed = compared.where("NOT near")
    if not failed.isEmpty():
        mixed = met.join(failed, ["at", "earlier"], "left_semi").select("variant").distinct()
        members = met.join(mixed, "variant", "left_semi").select("at", "variant")
        again = _with_earliest(_sequence_variants(members, candidates))
        near = near.union(_compared(again, candidates).where("near").select("at"))
    near = near.distinct()

    marked = distinct.join(near.withColumn("near", F.lit(True)), "at", "left").where("copies > 1 OR near")
    return (
        lines.select("id", "place", "key")
        .join(marked, "key")
        .where(F.col("near").isNotNull() | (F.struct("id", "place") > F.col("at")))
        .select("id", "place")
    )


def without_repeated_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All documents and columns, with repeated lines cut from the text, and the number ``removed_lines``.

    Texts without repeated lines, and null texts, stay as they are.  A text of
    which every line is repeated becomes empty.
    """
    removed = repeated_lines(documents, id_column, text_column)
    per_text = removed.groupBy("id").agg(F.collect_list("place").alias("places"))
    per_text = per_text.select(F.col("id").alias("_repeated_id"), F.col("places").alias("_repeated"))
    joined = documents.join(per_text, F.col(id_column) == F.col("_repeated_id"), "left")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeated"))
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    text = F.get(F.transform(F.array(F.split(text_column, "\n")), kept), F.lit(0))
    return joined.withColumns(
        {
            text_column: F.when(F.col("_repeated").isNull(), F.col(text_column)).otherwise(text),
            "removed_lines": F.coalesce(F.size("_repeated"), F.lit(0)),
        }
    ).drop("_repeated_id", "_repeated")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text less the lines that an earlier document or line holds."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(documents)
