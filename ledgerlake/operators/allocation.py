"""Allocation of candidates to capacity-limited options by priority and ranked preferences.

The rule is sequential: in priority order, each candidate takes their
best-ranked option that still has a seat.  Because every option ranks the
candidates the same way (by the common priority), this serial dictatorship
gives the same matching as deferred acceptance, which runs in parallel
rounds:

1. Options without seats are dropped.  Each candidate applies to their best-ranked option.
2. Each option holds its best applicants up to its capacity and displaces the others.
3. Only displaced candidates apply again, to their best-ranked option that is
   not full or whose last holder they beat.
4. Repeat until nobody is displaced.

An option's last holder only improves, so who is displaced never gets that
option back, and the loop ends; in practice after a handful of rounds.  After the
first round the preferences of displaced candidates alone are read.  Applicants
are ordered with ``rank_within_groups``, which also cuts the lineage of each
round, so an option that most candidates want does not become one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import rank_within_groups
from ledgerlake.session import ensure_checkpoint_dir


class Allocation(NamedTuple):
    allotments: DataFrame  # candidate, option, rank
    unallocated: DataFrame  # candidate columns of candidates without an option
    capacity: DataFrame  # option, capacity, allotted, remaining
    rounds: int


def allocate_by_preference(
    candidates: DataFrame,
    preferences: DataFrame,
    options: DataFrame,
    candidate: str,
    option: str,
    rank: str,
    capacity: str,
    priority: list[Column],
    max_rank: int | None = 5,
) -> Allocation:
    """Allocate each candidate at most one option.

    ``candidates`` has one row per candidate; ``preferences`` holds
    (candidate, option, rank) rows, lower rank preferred; ``options`` holds
    (option, capacity).  ``priority`` lists column expressions over
    ``candidates`` whose ascending order is the priority order (best first);
    it must be unique per candidate.  Ranks above ``max_rank`` are ignored,
    as are options not in ``options`` or without seats.
    """
    ensure_checkpoint_dir(candidates.sparkSession)
    prio = candidates.select(
        F.col(candidate), F.struct(*[p.alias(f"p{i}") for i, p in enumerate(priority)]).alias("prio")
    )
    open_options = options.filter(F.col(capacity) > 0).select(option, capacity)
    prefs = preferences.select(candidate, option, rank).filter(F.col(rank) >= 1)
    if max_rank is not None:
        prefs = prefs.filter(F.col(rank) <= max_rank)
    choices = (
        prefs.join(open_options, option)
        .join(prio, candidate)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )

    applied = _best_choice(choices, candidate, option, rank, capacity)
    rounds = 0
    while True:
        rounds += 1
        ranked = rank_within_groups(applied, [option], ["prio"], "_rank")
        displaced = ranked.filter(F.col("_rank") > F.col(capacity))
        if displaced.isEmpty():
            break
        last_held = ranked.filter(F.col("_rank") == F.col(capacity)).select(option, F.col("prio").alias("cutoff"))
        reachable = (
            choices.join(displaced.select(candidate), candidate, "left_semi")
            .join(last_held, option, "left")
            .filter(F.col("cutoff").isNull() | (F.col("prio") < F.col("cutoff")))
        )
        held = ranked.filter(F.col("_rank") <= F.col(capacity)).drop("_rank")
        applied = held.unionByName(_best_choice(reachable, candidate, option, rank, capacity))

    # the final holders back every returned frame and rest on the last ranking's written rows
    final = ranked
    choices.unpersist()
    allotments = final.select(candidate, option, rank)
    unallocated = candidates.join(allotments.select(candidate), candidate, "left_anti")
    taken = allotments.groupBy(option).agg(F.count(F.lit(1)).alias("allotted"))
    remaining = (
        options.select(option, capacity)
        .join(taken, option, "left")
        .select(
            option,
            capacity,
            F.coalesce("allotted", F.lit(0)).alias("allotted"),
            F.greatest(F.col(capacity) - F.coalesce("allotted", F.lit(0)), F.lit(0))
            .cast(options.schema[capacity].dataType)
            .alias("remaining"),
        )
    )
    return Allocation(allotments, unallocated, remaining, rounds)


def _best_choice(choices: DataFrame, candidate: str, option: str, rank: str, capacity: str) -> DataFrame:
    """Each candidate's best-ranked option among the given choices."""
    best = choices.groupBy(candidate).agg(F.min(F.struct(rank, option, capacity, "prio")).alias("b"))
    return best.select(candidate, "b.*")
