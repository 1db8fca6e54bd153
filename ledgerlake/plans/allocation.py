"""Elective allocation: students by GPA priority, ranked preferences, seat limits.

``allocate_electives`` writes the allotment, unallotted-student and
remaining-seat tables to the dataset's table store; the two companion
reports compute the same allocation without writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.allocation import Allocation, allocate_by_preference
from ledgerlake.plans.history import consume_requests, subject_requests
from ledgerlake.sources.catalog import Tables
from ledgerlake.sources.store import TableStore


def allocate_students(t: Tables) -> Allocation:
    """Higher GPA first, then lower student id; ranks 1 to 5; seats from max_seats."""
    apps = t.student_application
    prefs = apps.select("student_id", F.explode("preferences").alias("p")).select(
        "student_id",
        F.col("p.subject_id").alias("subject_id"),
        F.col("p.preference").alias("preference"),
    )
    return allocate_by_preference(
        candidates=apps.select("student_id", "gpa"),
        preferences=prefs,
        options=t.elective_subject.select("subject_id", "max_seats"),
        candidate="student_id",
        option="subject_id",
        rank="preference",
        capacity="max_seats",
        priority=[-F.col("gpa"), F.col("student_id")],
        max_rank=5,
    )


def _remaining(result: Allocation) -> DataFrame:
    return result.capacity.select(
        "subject_id", "max_seats", "allotted", F.col("remaining").alias("remaining_seats")
    )


def allocate_electives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allot electives and store allotments, unallotted students and remaining seats."""
    result = allocate_students(Tables(spark, source_dir))
    store = TableStore.for_dataset(spark, source_dir)
    allotted = store.overwrite(
        "elective_allotments", result.allotments.select("student_id", "subject_id", "preference")
    )
    store.overwrite("elective_unallotted", result.unallocated.select("student_id", "gpa"))
    store.overwrite("elective_remaining_seats", _remaining(result))
    return allotted


def unallocated_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students who get no elective, including those who listed none."""
    return allocate_students(Tables(spark, source_dir)).unallocated.select("student_id", "gpa")


def remaining_subject_capacity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seats left per subject after the allocation, never below zero."""
    return _remaining(allocate_students(Tables(spark, source_dir)))


def allocation_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per branch and section: students, how many got an elective, how many got their
    first choice, and how many got none, under the GPA-priority allocation."""
    t = Tables(spark, source_dir)
    result = allocate_students(t)
    got = result.allotments.select("student_id", "preference")
    return (
        t.student_application.select("student_id", "branch", "section")
        .join(got, "student_id", "left")
        .groupBy("branch", "section")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.count("preference").alias("allotted"),
            F.count(F.when(F.col("preference") == 1, True)).alias("first_choice"),
            F.count(F.when(F.col("preference").isNull(), True)).alias("unallotted"),
        )
    )


def elective_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allot electives, apply the change-request inbox on top, and list each student's allotted and current subject.

    The stored history starts with the allotments; later runs keep them and apply only
    requests that were not consumed before.
    """
    t = Tables(spark, source_dir)
    store = TableStore.for_dataset(spark, source_dir)
    started = store.committed("elective_roster") is not None
    allotments = None if started else allocate_students(t).allotments
    history = consume_requests(store, "elective_roster", subject_requests(t), start=allotments)
    allotted, valid = F.col("request_id").isNull(), F.col("is_valid")
    return history.groupBy("student_id").agg(
        F.max(F.when(allotted, F.col("subject_id"))).alias("allotted_subject_id"),
        F.max(F.when(valid, F.col("subject_id"))).alias("current_subject_id"),
        F.count("request_id").alias("changes"),
        F.max(F.when(valid, F.col("request_id"))).alias("request_id"),
    )
