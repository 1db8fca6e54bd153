"""Quality rules as decision lists learned from labelled text statistics.

Sequential covering learns one rule at a time: a conjunction of thresholds is
grown on one part of the labelled rows until it covers hardly any good text,
pruned on the other part, and what it covers is set aside before the next rule
is learned.  The ordered rules become one Spark conditional expression, so a
person can read, edit and version them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text_arrays import Words, mix, sliced, span_hashes

TRAINING_DOCUMENTS = 50_000
MOST_RULES = 12
LEAST_PRECISION = 0.85
LEAST_COVERED = 5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_marks"]


def _repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its text holds it earlier, and how often its text holds it."""
    _, index, place, counts = np.unique(
        mix(hashes + mix(owner.astype(np.uint64), 5)), return_index=True, return_inverse=True, return_counts=True
    )
    earlier = np.ones(len(hashes), bool)
    earlier[index] = False
    return earlier, counts[place]


def _measuring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text"):
        rows = batch.num_rows
        words = Words(batch.column("text"))
        hashes, data, at = words.hashes, words.data, words.text_at
        text = np.repeat(np.arange(rows), words.counts)

        def total(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(flags)])
            return sums[cuts[1:]] - sums[cuts[:-1]]

        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        repeated = np.zeros(len(hashes) + 1, np.int64)
        whole = np.flatnonzero(text[2:] == text[:-2])
        if len(whole):
            windows = mix(mix(hashes[whole] * np.uint64(3) + hashes[whole + 1]) + hashes[whole + 2])
            often = whole[_repeats(text[whole], windows)[1] > 1]
            np.add.at(repeated, often, 1)
            np.add.at(repeated, np.minimum(often + 3, len(hashes)), -1)

        breaks, filled = np.flatnonzero(data == 10), np.diff(at) > 0
        starts = np.sort(np.concatenate([breaks + 1, at[:-1][filled]]))
        ends = np.sort(np.concatenate([breaks, at[1:][filled]]))
        worded = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
        starts, ends = starts[worded], ends[worded]
        line_text = np.searchsorted(at, starts, side="right") - 1
        duplicate = _repeats(line_text, span_hashes(data, starts, ends))[0]

        last = data[words.end - 1] if len(hashes) else data[:0]
        columns = {
            "id": batch.column("id"),
            "n_words": words.counts,
            "word_chars": total(points[words.end] - points[words.start], words.first),
            "n_symbols": total(_SYMBOLS[data], at),
            "n_dup_lines": np.bincount(line_text[duplicate], minlength=rows),
            "n_repeat_words": total(np.cumsum(repeated[:-1]) > 0, words.first),
            "n_lines": np.bincount(line_text, minlength=rows),
            "n_distinct": total(~_repeats(text, hashes)[0], words.first),
            "n_marks": total((last == 33) | (last == 63), words.first),
        }
        yield pa.record_batch(columns)


def text_statistics(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over the whole text of every row; a null text has none of anything.

    ``word_chars`` are characters in words, ``n_dup_lines`` lines with a word
    that equal an earlier line, ``n_repeat_words`` words inside three-word
    windows that the text holds more than once, ``n_marks`` words ending in
    ``!`` or ``?``.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_measuring, "id long, " + ", ".join(f"{c} long" for c in _COUNTS))


def features() -> dict[str, Column]:
    """What rules may test, as expressions over ``text_statistics``."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "distinct_word_share": F.col("n_distinct") / words,
        "words_per_line": F.col("n_words") / lines,
        "marks_per_word": F.col("n_marks") / words,
    }


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def expression(self) -> Column:
        value = features()[self.feature]
        return value >= self.threshold if self.above else value <= self.threshold


def _holds(table: dict[str, np.ndarray], rule: list[Condition]) -> np.ndarray:
    held = np.ones(len(next(iter(table.values()))), bool)
    for name, above, threshold in rule:
        held &= table[name] >= threshold if above else table[name] <= threshold
    return held


def learn_decision_list(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 1) -> list[list[Condition]]:
    """Ordered rules that reject; what no rule covers is kept.

    ``table`` has a column of values per feature and ``bad`` marks the rows to
    reject.  Without bad rows there are no rules.
    """
    part = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < MOST_RULES:
        grow, prune = left & part, left & ~part
        rule = _pruned(table, bad, prune, _grown(table, bad, grow))
        covered = _holds(table, rule) & left
        if not rule or bad[covered].sum() < max(LEAST_COVERED, LEAST_PRECISION * covered.sum()):
            return rules
        rules.append(rule)
        left &= ~covered
    return rules


def _grown(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> list[Condition]:
    """Adds the condition with the largest information gain until only bad rows are covered."""
    rule, covered = [], rows.copy()
    while covered.any() and not bad[covered].all() and len(rule) < 4:
        before = np.log2(max(bad[covered].mean(), 1e-9))
        best, chosen = 1e-9, None
        for name, values in table.items():
            own = values[covered]
            order = np.argsort(own, kind="stable")
            own, hits = own[order], np.cumsum(bad[covered][order])
            cuts = np.flatnonzero(own[1:] > own[:-1])
            for above in (False, True):
                found = hits[-1] - hits[cuts] if above else hits[cuts]
                size = len(own) - cuts - 1 if above else cuts + 1
                gain = found * (np.log2(np.maximum(found, 1e-9) / size) - before)
                if len(gain) and gain.max() > best:
                    at = cuts[gain.argmax()]
                    best, chosen = gain.max(), Condition(name, above, float((own[at] + own[at + 1]) / 2))
        if chosen is None:
            break
        rule.append(chosen)
        covered &= _holds(table, [chosen])
    return rule


def _pruned(
    table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, rule: list[Condition]
) -> list[Condition]:
    """The beginning of the rule that tells bad from good rows best where it was not grown."""

    def worth(length: int) -> float:
        covered = _holds(table, rule[:length]) & rows
        return (2 * bad[covered].sum() - covered.sum()) / (covered.sum() + 1)

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n))] if rule else rule


def train_quality_rules(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", most: int = TRAINING_DOCUMENTS
) -> list[list[Condition]]:
    """Rules learned from a random sample of about ``most`` rows labelled 1 (good) or 0 in ``quality``."""
    labelled = labels.select(F.col(id_column).alias("id"), "quality").dropna()
    share = min(1.0, most / max(labelled.count(), 1))
    sample = F.broadcast(labelled.sample(share, seed=1))
    texts = documents.select(F.col(id_column).alias("id"), F.col("text").alias("text"))
    measured = text_statistics(texts.join(sample.select("id"), "id", "left_semi"), "id")
    rows = measured.join(sample, "id").select("quality", *[c.alias(n) for n, c in features().items()]).toArrow()
    table = {name: rows.column(name).to_numpy() for name in features()}
    return learn_decision_list(table, rows.column("quality").to_numpy() == 0)


def verdict(rules: list[list[Condition]]) -> Column:
    """False where a rule rejects, true elsewhere, over the columns of ``text_statistics``."""
    decision = None
    for rule in rules:
        matched = rule[0].expression()
        for condition in rule[1:]:
            matched = matched & condition.expression()
        decision = F.when(matched, False) if decision is None else decision.when(matched, False)
    return F.lit(True) if decision is None else decision.otherwise(True)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, and whether fixed limits and learned rules keep it."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules = train_quality_rules(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_statistics(documents).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & verdict(rules)).alias("kept"),
    )
