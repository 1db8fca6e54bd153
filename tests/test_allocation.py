"""Allocation against a plain one-candidate-at-a-time model."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.allocation import allocate_by_preference
from ledgerlake.plans import allocation as P


def model(students, prefs, seats, max_rank=5):
    """students: {id: gpa}; prefs: {id: [(rank, subject)]}; seats: {subject: n}."""
    left = dict(seats)
    out = {}
    for sid in sorted(students, key=lambda s: (-students[s], s)):
        for rank, subj in sorted(prefs.get(sid, [])):
            if 1 <= rank <= max_rank and left.get(subj, 0) > 0:
                left[subj] -= 1
                out[sid] = (subj, rank)
                break
    return out


def run(spark, students, prefs, seats):
    cands = spark.createDataFrame([(s, float(g)) for s, g in students.items()], "id long, score double")
    pref_rows = [(s, subj, r) for s, ps in prefs.items() for r, subj in ps]
    pdf = spark.createDataFrame(pref_rows, "id long, option string, rank int")
    odf = spark.createDataFrame(list(seats.items()), "option string, seats int")
    res = allocate_by_preference(
        cands, pdf, odf, "id", "option", "rank", "seats", [-F.col("score"), F.col("id")]
    )
    return {r.id: (r.option, r.rank) for r in res.allotments.collect()}, res


def test_later_candidate_takes_second_choice(spark):
    students = {1: 3.0, 2: 2.0, 3: 1.0}
    prefs = {1: [(1, "X")], 2: [(1, "X"), (2, "Y")], 3: [(1, "Y")]}
    got, res = run(spark, students, prefs, {"X": 1, "Y": 1})
    assert got == {1: ("X", 1), 2: ("Y", 2)}
    assert [r.id for r in res.unallocated.collect()] == [3]


def test_ties_gaps_and_closed_options(spark):
    students = {5: 3.5, 4: 3.5, 6: 2.0}
    prefs = {5: [(1, "A"), (3, "B")], 4: [(1, "A")], 6: [(2, "Z"), (4, "B")]}
    got, res = run(spark, students, prefs, {"A": 1, "B": 2, "Z": 0})
    assert got == model(students, prefs, {"A": 1, "B": 2, "Z": 0})
    assert got[4] == ("A", 1) and got[5] == ("B", 3) and got[6] == ("B", 4)


@pytest.mark.parametrize("seed", range(3))
def test_random_cases_match_model(spark, seed):
    rng = random.Random(seed)
    subjects = [f"S{i}" for i in range(6)]
    seats = {s: rng.randint(0, 4) for s in subjects}
    students = {i: rng.choice([2.0, 2.5, 3.0, 3.5, 4.0]) for i in range(60)}
    prefs = {}
    for s in students:
        k = rng.randint(0, 6)
        # the favourite subject sits among most students' first two choices
        chosen = rng.sample(subjects, k) if rng.random() < 0.5 else (["S0"] + rng.sample(subjects[1:], max(k - 1, 0)))[:k]
        prefs[s] = [(r + 1 + (r > 2 and rng.random() < 0.3), c) for r, c in enumerate(chosen)]
    got, _ = run(spark, students, prefs, seats)
    assert got == model(students, prefs, seats)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_electives_match_model_on_tables(spark, data_root, dataset):
    source = f"{data_root}/{dataset}"
    apps = pq.read_table(f"{source}/student_application.parquet").to_pylist()
    subj = pq.read_table(f"{source}/elective_subject.parquet").to_pylist()
    students = {a["student_id"]: a["gpa"] for a in apps}
    prefs = {a["student_id"]: [(p["preference"], p["subject_id"]) for p in a["preferences"]] for a in apps}
    seats = {s["subject_id"]: s["max_seats"] for s in subj}
    want = model(students, prefs, seats)
    got = {r.student_id: (r.subject_id, r.preference) for r in P.allocate_electives(spark, source).collect()}
    assert got == want
    unalloc = {r.student_id for r in P.unallocated_students(spark, source).collect()}
    assert unalloc == set(students) - set(want)
    rem = {r.subject_id: (r.allotted, r.remaining_seats) for r in P.remaining_subject_capacity(spark, source).collect()}
    for s, n in seats.items():
        taken = sum(1 for v in want.values() if v[0] == s)
        assert rem[s] == (taken, max(n - taken, 0))


def test_allocation_by_branch_matches_model(spark, data_root):
    source = f"{data_root}/odd"
    apps = pq.read_table(f"{source}/student_application.parquet").to_pylist()
    subj = pq.read_table(f"{source}/elective_subject.parquet").to_pylist()
    want_alloc = model(
        {a["student_id"]: a["gpa"] for a in apps},
        {a["student_id"]: [(p["preference"], p["subject_id"]) for p in a["preferences"]] for a in apps},
        {s["subject_id"]: s["max_seats"] for s in subj},
    )
    want = {}
    for a in apps:
        key = (a["branch"], a["section"])
        s, al, fc, un = want.get(key, (0, 0, 0, 0))
        got = want_alloc.get(a["student_id"])
        want[key] = (s + 1, al + (got is not None), fc + (got is not None and got[1] == 1), un + (got is None))
    rows = P.allocation_by_branch(spark, source).collect()
    assert {(r.branch, r.section): (r.students, r.allotted, r.first_choice, r.unallotted) for r in rows} == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_roster_matches_model_and_a_rerun_changes_nothing(spark, data_root, dataset):
    source = f"{data_root}/{dataset}"
    apps = pq.read_table(f"{source}/student_application.parquet").to_pylist()
    subj = pq.read_table(f"{source}/elective_subject.parquet").to_pylist()
    inbox = {r["request_id"]: r for r in pq.read_table(f"{source}/subject_change_request.parquet").to_pylist()}
    allotted = model(
        {a["student_id"]: a["gpa"] for a in apps},
        {a["student_id"]: [(p["preference"], p["subject_id"]) for p in a["preferences"]] for a in apps},
        {s["subject_id"]: s["max_seats"] for s in subj},
    )
    want = {student: [subject, subject, 0, None] for student, (subject, _) in allotted.items()}
    for number in sorted(inbox):
        student, subject = inbox[number]["student_id"], inbox[number]["subject_id"]
        row = want.setdefault(student, [None, None, 0, None])
        if row[1] != subject:
            row[1:] = [subject, row[2] + 1, number]
    for _ in range(2):
        assert {r[0]: list(r[1:]) for r in P.elective_roster(spark, source).collect()} == want
