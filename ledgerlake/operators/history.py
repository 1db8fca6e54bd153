"""Versioned history: slowly changing dimensions and validity-flagged change logs.

All operators take a *batch* of changes and give the result of applying them
one at a time in sequence order per key.  A batch may hold many changes per
key, and one key may hold a large share of all changes, so no operator puts
a key's changes into one window partition:

* the first or last change per key is an aggregation (``min``/``max`` of a
  struct), combined map-side;
* neighbours (the change before or after) are taken inside the ranges of one
  sort over all changes, which also cut a hot key into even parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import neighbours_within_groups, rank_within_groups
from ledgerlake.session import ensure_checkpoint_dir


def first_per_key(changes: DataFrame, key: str, seq: str, cols: list[str]) -> DataFrame:
    """The earliest change per key."""
    first = F.min(F.struct(F.col(seq), *[F.col(c) for c in cols])).alias("c")
    return changes.groupBy(key).agg(first).select(key, *[f"c.{c}" for c in cols], f"c.{seq}")


def last_per_key(changes: DataFrame, key: str, seq: str, cols: list[str]) -> DataFrame:
    """The latest change per key."""
    last = F.max(F.struct(F.col(seq), *[F.col(c) for c in cols])).alias("c")
    return changes.groupBy(key).agg(last).select(key, *[f"c.{c}" for c in cols], f"c.{seq}")


def with_neighbours(
    changes: DataFrame,
    key: str,
    order: list[str],
    next_cols: dict[str, str] | None = None,
    prev_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Each row with columns of the key's next and previous row in ``order``.

    ``next_cols``/``prev_cols`` map a source column to its output name.  A
    boolean ``is_last`` marks the key's final row.  ``order`` must be unique
    per key.
    """
    return neighbours_within_groups(changes, [key], order, next_cols, prev_cols, last="is_last")


def _stack(
    changes: DataFrame, prior: DataFrame | None, cols: list[str], carried: list[str]
) -> DataFrame:
    """The batch's changes (``_origin`` 1) behind each key's prior current row (0).

    ``carried`` columns exist only on prior rows and are NULL on changes.
    """
    batch = changes.select(
        *cols, *[F.lit(None).alias(c) for c in carried], F.lit(1).alias("_origin")
    )
    if prior is None:
        return batch
    return prior.select(*cols, *carried, F.lit(0).alias("_origin")).unionByName(
        batch, allowMissingColumns=False
    )


def _drop_unchanged(stacked: DataFrame, key: str, seq: str, attrs: list[str]) -> DataFrame:
    """Drop batch changes whose attributes all equal the key's previous row.

    Comparing with the previous row is enough: a dropped change equals the
    row before it, so the next change meets the same values either way.
    """
    prev = {a: f"_was_{a}" for a in attrs}
    prev["_present"] = "_has_prev"
    marked = with_neighbours(
        stacked.withColumn("_present", F.lit(True)), key, ["_origin", seq], prev_cols=prev
    )
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col(prev[a]))
    keep = (F.col("_origin") == 0) | F.col("_has_prev").isNull() | ~same
    return marked.filter(keep).drop("is_last", "_present", *prev.values())


def scd0(
    changes: DataFrame, key: str, seq: str, attrs: list[str], dim: DataFrame | None = None
) -> DataFrame:
    """Insert unseen keys from their first change; existing rows never change."""
    if dim is None:
        return first_per_key(changes, key, seq, attrs)
    fresh = changes.join(dim.select(key), key, "left_anti")
    return dim.select(key, *attrs, seq).unionByName(first_per_key(fresh, key, seq, attrs))


def scd1(
    changes: DataFrame, key: str, seq: str, attrs: list[str], dim: DataFrame | None = None
) -> DataFrame:
    """Overwrite (or insert) every attribute from each key's last change; NULLs overwrite."""
    last = last_per_key(changes, key, seq, attrs)
    if dim is None:
        return last
    kept = dim.select(key, *attrs, seq).join(last.select(key), key, "left_anti")
    return kept.unionByName(last)


def _new_keys(rows: DataFrame, seq: str, surrogate: str, dim: DataFrame | None) -> DataFrame:
    """Surrogate keys for new rows, continuing after the dimension's largest key."""
    numbered = surrogate_keys(rows, [seq], "_n")
    top = 0 if dim is None else (dim.agg(F.max(surrogate)).first()[0] or 0)
    return numbered.withColumn(surrogate, F.lit(top) + F.col("_n")).drop("_n")


def _versioned(
    changes: DataFrame,
    key: str,
    seq: str,
    attrs: list[str],
    effective: str,
    dim: DataFrame | None,
    surrogate: str | None,
    tracked: str | None,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Shared body of types 2 and 6: close the open version, open one per change."""
    previous = f"previous_{tracked}" if tracked else None
    carried = ([surrogate] if surrogate and dim is not None else []) + (
        [previous] if previous and dim is not None else []
    )
    prior = None
    if dim is not None:
        prior = dim.filter("is_current").withColumnRenamed("start_ts", effective)
    stacked = _stack(changes, prior, [key, seq, *attrs, effective], carried)
    if skip_unchanged:
        stacked = _drop_unchanged(stacked, key, seq, attrs)
    versions = with_neighbours(
        stacked,
        key,
        ["_origin", seq],
        next_cols={effective: "end_ts"},
        prev_cols={tracked: "_prev"} if tracked else None,
    )
    if previous:
        stored = F.col(previous) if previous in carried else F.lit(None).cast("string")
        versions = versions.withColumn(
            previous, F.when(F.col("_origin") == 0, stored).otherwise(F.col("_prev"))
        ).drop("_prev")
    versions = versions.select(
        seq,
        key,
        *attrs,
        *([previous] if previous else []),
        F.col(effective).alias("start_ts"),
        "end_ts",
        F.col("is_last").alias("is_current"),
        *([surrogate] if surrogate and dim is not None else []),
        "_origin",
    )
    if surrogate:
        fresh = _new_keys(versions.filter(F.col("_origin") == 1), seq, surrogate, dim)
        if dim is None:
            versions = fresh
        else:
            versions = versions.filter(F.col("_origin") == 0).unionByName(fresh)
    versions = versions.drop("_origin")
    if dim is None:
        return versions
    closed = dim.filter(~F.col("is_current")).select(*versions.columns)
    return closed.unionByName(versions)


def scd2(
    changes: DataFrame,
    key: str,
    seq: str,
    attrs: list[str],
    effective: str,
    dim: DataFrame | None = None,
    surrogate: str | None = None,
    skip_unchanged: bool = False,
) -> DataFrame:
    """One version per change, valid from its ``effective`` time to the next change's.

    Columns: ``seq, key, attrs, start_ts, end_ts`` (NULL for the open version),
    ``is_current`` and, with ``surrogate``, a key numbered in ``seq`` order after
    the dimension's largest one.  With ``dim`` (an earlier result) its current
    version is closed by the first change of its key.  Ranges are half-open; a
    late change can end a version before it starts, which is kept as recorded.
    A change is versioned even when nothing differs, unless ``skip_unchanged``.
    """
    return _versioned(changes, key, seq, attrs, effective, dim, surrogate, None, skip_unchanged)


def scd2_batch(
    current: DataFrame | None, changes: DataFrame, key: str, seq: str, attrs: list[str], effective: str, surrogate: str, batch: int
) -> DataFrame:
    """The versions that a batch of changes closes or opens on top of the ``current`` ones.

    ``changes`` come with their ``surrogate`` keys.  ``opened_batch`` and ``closed_batch``
    name the batches that opened and closed a version.
    """
    cols = [seq, surrogate, key, *attrs]
    stacked = changes.select(*cols, F.col(effective).alias("start_ts"), F.lit(batch).alias("opened_batch"), F.lit(1).alias("_origin"))
    if current is not None:
        stacked = stacked.unionByName(current.select(*cols, "start_ts", "opened_batch", F.lit(0).alias("_origin")))
    versions = with_neighbours(
        stacked, key, ["_origin", seq], next_cols={"start_ts": "end_ts", "opened_batch": "closed_batch"}
    )
    return versions.select(
        *cols, "start_ts", "end_ts", F.col("is_last").alias("is_current"), "opened_batch", "closed_batch"
    )


def scd3(
    changes: DataFrame,
    key: str,
    seq: str,
    attrs: list[str],
    tracked: str,
    dim: DataFrame | None = None,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Current attributes per key plus the tracked column's value before the last change.

    Keys without changes keep their stored row, previous value included.
    With ``skip_unchanged`` a change equal to the current values is ignored.
    """
    previous = f"previous_{tracked}"
    stacked = _stack(changes, dim, [key, seq, *attrs], [])
    if skip_unchanged:
        stacked = _drop_unchanged(stacked, key, seq, attrs)
    versions = with_neighbours(stacked, key, ["_origin", seq], prev_cols={tracked: previous})
    changed = versions.filter(F.col("is_last") & (F.col("_origin") == 1)).select(
        key, *attrs, previous, seq
    )
    if dim is None:
        return changed
    kept = dim.select(key, *attrs, previous, seq).join(changed.select(key), key, "left_anti")
    return kept.unionByName(changed)


def scd4(
    changes: DataFrame,
    key: str,
    seq: str,
    attrs: list[str],
    effective: str,
    dim: DataFrame | None = None,
    skip_unchanged: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(current, history): the last change per key, and every version replaced by
    this batch with the time of the change that replaced it.  A first insert
    writes no history.  With ``dim`` (the current table) its rows are replaced
    by their key's changes and join the history."""
    prior = dim.withColumn(effective, F.lit(None).cast("timestamp_ntz")) if dim is not None else None
    stacked = _stack(changes, prior, [key, seq, *attrs, effective], [])
    if skip_unchanged:
        stacked = _drop_unchanged(stacked, key, seq, attrs)
        changes = stacked.filter(F.col("_origin") == 1)
    current = scd1(changes, key, seq, attrs, dim)
    versions = with_neighbours(stacked, key, ["_origin", seq], next_cols={effective: "replaced_at"})
    history = versions.filter(~F.col("is_last")).select(seq, key, *attrs, "replaced_at")
    return current, history


def scd6(
    changes: DataFrame,
    key: str,
    seq: str,
    attrs: list[str],
    tracked: str,
    effective: str,
    dim: DataFrame | None = None,
    surrogate: str | None = None,
    skip_unchanged: bool = False,
) -> DataFrame:
    """Type 2 versions that also carry the tracked value of the version they closed.

    Older versions are never rewritten apart from closing the open one.
    """
    return _versioned(
        changes, key, seq, attrs, effective, dim, surrogate, tracked, skip_unchanged
    )


def surrogate_keys(df: DataFrame, order_cols: list[str], name: str) -> DataFrame:
    """Dense keys 1, 2, 3, ... in ``order_cols`` order (unique), without a
    single-partition window."""
    return rank_within_groups(df, [], order_cols, name=name)


def apply_change_requests(
    requests: DataFrame,
    key: str,
    value: str,
    seq: str,
    current: DataFrame | None = None,
) -> DataFrame:
    """Rows inserted into a validity-flagged history by applying requests in order.

    Per key: with no valid row a request inserts one; a request for the value
    already valid does nothing; any other value inserts a new valid row.  The
    state after a request is always that request's value, so a request
    inserts exactly when its value differs from the key's previous request
    (or from the valid row in ``current``, which holds ``key, value, seq`` of
    each key's valid row before this batch).  Returns ``seq, key, value`` of
    the inserted rows.
    """
    batch = requests.select(seq, key, value, F.lit(1).alias("_origin"))
    if current is not None:
        batch = batch.unionByName(current.select(seq, key, value, F.lit(0).alias("_origin")))
    behind = neighbours_within_groups(batch, [key], ["_origin", seq], prev_cols={value: "_prev"})
    return behind.filter(
        (F.col("_origin") == 1) & (F.col("_prev").isNull() | (F.col(value) != F.col("_prev")))
    ).select(seq, key, value)


def flag_valid(inserted: DataFrame, key: str, seq: str) -> DataFrame:
    """Mark each key's last inserted row as the valid one."""
    last = inserted.groupBy(key).agg(F.max(seq).alias(seq)).withColumn("is_valid", F.lit(True))
    return inserted.join(last, [key, seq], "left").withColumn(
        "is_valid", F.coalesce("is_valid", F.lit(False))
    )


def extend_history(history: DataFrame, requests: DataFrame, key: str, value: str, seq: str) -> DataFrame:
    """A validity-flagged history after more requests: ``seq, key, value, is_valid``.

    The valid row of a key that gets a new one becomes invalid; no other row changes.
    """
    ensure_checkpoint_dir(history.sparkSession)
    inserted = apply_change_requests(requests, key, value, seq, current=history.filter("is_valid")).checkpoint()
    replaced = inserted.select(key).distinct().withColumn("_replaced", F.lit(True))
    kept = history.join(replaced, key, "left").withColumn("is_valid", F.col("is_valid") & F.col("_replaced").isNull())
    return kept.select(seq, key, value, "is_valid").unionByName(flag_valid(inserted, key, seq))
