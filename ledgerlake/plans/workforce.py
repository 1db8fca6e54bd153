"""Workforce reports: departments, managers, reporting tree, pay and names.

A *current department* is a ``department_history`` element whose end date is
NULL; an employee may have none or several.  A *manager* is an employee whose
job title contains 'manager', case ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import month_key
from ledgerlake.functions.numeric import percent
from ledgerlake.functions.text import ci_contains
from ledgerlake.operators.hierarchy import roll_up_hierarchy
from ledgerlake.operators.ranking import rank_within_groups
from ledgerlake.sources.catalog import Tables


def current_departments(employee: DataFrame) -> DataFrame:
    """Distinct (employee_id, department_id, is_manager) of current departments."""
    return (
        employee.select(
            F.col("business_entity_id").alias("employee_id"),
            ci_contains("job_title", "manager").alias("is_manager"),
            F.explode(
                F.filter("department_history", lambda d: d["end_date"].isNull())
            ).alias("d"),
        )
        .select("employee_id", "is_manager", F.col("d.department_id").alias("department_id"))
        .distinct()
    )


def _manager_headcount(t: Tables) -> DataFrame:
    current = current_departments(t.employee)
    members = current.groupBy("department_id").agg(
        F.count_distinct("employee_id").alias("members")
    )
    return (
        current.filter("is_manager")
        .join(members, "department_id")
        .select(
            F.col("employee_id").alias("manager_id"),
            "department_id",
            (F.col("members") - 1).alias("other_members"),
        )
    )


def manager_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per manager and current department, the other current members (0 kept).

    Members are counted once per department and the manager subtracted, so
    no employee pairs are formed.
    """
    return _manager_headcount(Tables(spark, source_dir))


_CURRENT_SQL = """
WITH cur AS (
  SELECT DISTINCT e.business_entity_id AS employee_id, d.department_id,
         contains(lower(e.job_title), 'manager') AS is_manager
  FROM employee e, unnest(e.department_history) AS u(d)
  WHERE d.end_date IS NULL)
"""

MANAGER_HEADCOUNT_SQL = _CURRENT_SQL + """
SELECT m.employee_id AS manager_id, m.department_id,
       (SELECT count(DISTINCT o.employee_id) FROM cur o
        WHERE o.department_id = m.department_id AND o.employee_id <> m.employee_id) AS other_members
FROM cur m WHERE m.is_manager
"""


def managers_over_headcount(
    spark: SparkSession, source_dir: str, threshold: int = 4
) -> DataFrame:
    """Managers whose current department has more than ``threshold`` other members."""
    return _manager_headcount(Tables(spark, source_dir)).filter(
        F.col("other_members") > threshold
    )


MANAGERS_OVER_HEADCOUNT_SQL = (
    "SELECT * FROM (" + MANAGER_HEADCOUNT_SQL + ") WHERE other_members > 4\n"
)


def employee_supervisors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each non-manager with every manager of each current department (NULL if none)."""
    current = current_departments(Tables(spark, source_dir).employee)
    staff = current.filter(~F.col("is_manager")).select("employee_id", "department_id")
    managers = current.filter("is_manager").select(
        F.col("employee_id").alias("manager_id"), "department_id"
    )
    return staff.join(managers, "department_id", "left").select(
        "employee_id", "department_id", "manager_id"
    )


EMPLOYEE_SUPERVISORS_SQL = _CURRENT_SQL + """
SELECT s.employee_id, s.department_id, m.employee_id AS manager_id
FROM cur s LEFT JOIN cur m ON m.department_id = s.department_id AND m.is_manager
WHERE NOT s.is_manager
"""


def department_manager_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each non-manager and current department with its number of managers and their lowest id.

    One row per assignment, however many managers a department has.
    """
    current = current_departments(Tables(spark, source_dir).employee)
    managers = (
        current.filter("is_manager")
        .groupBy("department_id")
        .agg(F.count_distinct("employee_id").alias("managers"), F.min("employee_id").alias("first_manager_id"))
    )
    return (
        current.filter(~F.col("is_manager"))
        .join(managers, "department_id", "left")
        .select("employee_id", "department_id", F.coalesce("managers", F.lit(0)).alias("managers"), "first_manager_id")
    )


DEPARTMENT_MANAGER_COUNTS_SQL = _CURRENT_SQL + """
SELECT s.employee_id, s.department_id, count(DISTINCT m.employee_id) AS managers,
       min(m.employee_id) AS first_manager_id
FROM cur s LEFT JOIN cur m ON m.department_id = s.department_id AND m.is_manager
WHERE NOT s.is_manager
GROUP BY s.employee_id, s.department_id
"""


def employees_by_name(spark: SparkSession, source_dir: str, fragment: str = "a") -> DataFrame:
    """Employees whose first name contains ``fragment``, case ignored."""
    t = Tables(spark, source_dir)
    persons = t.person.filter(ci_contains("first_name", fragment)).select(
        "business_entity_id", "first_name", "last_name"
    )
    return t.employee.select("business_entity_id", "job_title").join(
        persons, "business_entity_id"
    ).select("business_entity_id", "first_name", "last_name", "job_title")


EMPLOYEES_BY_NAME_SQL = """
SELECT e.business_entity_id, p.first_name, p.last_name, e.job_title
FROM employee e JOIN person p ON p.business_entity_id = e.business_entity_id
WHERE contains(lower(p.first_name), 'a')
"""


def headcount_share_by_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount per exact job title and its percentage of all employee rows."""
    t = Tables(spark, source_dir)
    per_title = t.employee.groupBy("job_title").agg(F.count(F.lit(1)).alias("headcount"))
    total = F.sum("headcount").over(Window.partitionBy())
    return per_title.select(
        "job_title", "headcount", percent(F.col("headcount"), total).alias("pct")
    )


HEADCOUNT_SHARE_BY_TITLE_SQL = """
SELECT job_title, count(*)::BIGINT AS headcount,
       round(100 * count(*)::DECIMAL(38,10) / (SELECT count(*) FROM employee), 2)::DOUBLE AS pct
FROM employee GROUP BY job_title
"""


def classify_org_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """'Root' without a manager, else 'Inner' if someone reports to it, else 'Leaf'."""
    t = Tables(spark, source_dir)
    parents = (
        t.employee.select(F.col("manager_id").alias("employee_id"))
        .filter(F.col("employee_id").isNotNull())
        .distinct()
        .withColumn("has_child", F.lit(True))
    )
    return (
        t.employee.select(F.col("business_entity_id").alias("employee_id"), "manager_id")
        .join(parents, "employee_id", "left")
        .select(
            "employee_id",
            F.when(F.col("manager_id").isNull(), "Root")
            .when(F.col("has_child"), "Inner")
            .otherwise("Leaf")
            .alias("node_type"),
        )
    )


CLASSIFY_ORG_NODES_SQL = """
SELECT business_entity_id AS employee_id,
       CASE WHEN manager_id IS NULL THEN 'Root'
            WHEN business_entity_id IN (SELECT manager_id FROM employee WHERE manager_id IS NOT NULL) THEN 'Inner'
            ELSE 'Leaf' END AS node_type
FROM employee
"""


def employees_outranked_by_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees whose manager has a strictly higher pay rate, by manager pay."""
    t = Tables(spark, source_dir)
    staff = t.employee.filter(F.col("pay_rate").isNotNull()).select(
        F.col("business_entity_id").alias("employee_id"), "manager_id", "pay_rate"
    )
    managers = t.employee.filter(F.col("pay_rate").isNotNull()).select(
        F.col("business_entity_id").alias("manager_id"), F.col("pay_rate").alias("manager_pay")
    )
    return (
        staff.join(managers, "manager_id")
        .filter(F.col("manager_pay") > F.col("pay_rate"))
        .select("employee_id", "manager_id", "manager_pay")
        .orderBy("manager_pay", "employee_id")
    )


EMPLOYEES_OUTRANKED_BY_MANAGER_SQL = """
SELECT e.business_entity_id AS employee_id, e.manager_id, m.pay_rate AS manager_pay
FROM employee e JOIN employee m ON m.business_entity_id = e.manager_id
WHERE e.pay_rate IS NOT NULL AND m.pay_rate > e.pay_rate
ORDER BY manager_pay, employee_id
"""


def zero_stripped_pay_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ceiling of the true mean pay minus the mean with every '0' digit deleted.

    Each pay rate is written with two decimals ('10.50'), its zeros removed
    ('1.5') and read back; a text with no digits left counts as 0.  The
    ceiling is taken exactly from the two sums and the count.
    """
    t = Tables(spark, source_dir)
    pay = t.employee.filter(F.col("pay_rate").isNotNull()).select("pay_rate")
    stripped = F.coalesce(
        F.replace(F.col("pay_rate").cast("string"), F.lit("0"), F.lit("")).try_cast(
            T.DecimalType(12, 2)
        ),
        F.lit(0).cast(T.DecimalType(12, 2)),
    )
    sums = pay.agg(
        F.sum("pay_rate").alias("true_sum"),
        F.sum(stripped).alias("stripped_sum"),
        F.count(F.lit(1)).alias("n"),
    )
    # ceil(diff / n) on whole cents: truncating division, plus one for a positive remainder
    cents = ((F.col("true_sum") - F.col("stripped_sum")) * 100).cast(T.LongType())
    denom = F.col("n") * 100
    quotient = (cents / denom).cast(T.LongType())
    remainder = cents - quotient * denom
    return sums.select(
        (quotient + F.when(remainder > 0, 1).otherwise(0)).cast(T.LongType()).alias("error")
    )


ZERO_STRIPPED_PAY_ERROR_SQL = """
WITH s AS (
  SELECT ((sum(pay_rate) - sum(coalesce(TRY_CAST(replace(pay_rate::VARCHAR, '0', '') AS DECIMAL(12,2)), 0))) * 100)::BIGINT AS cents,
         count(*) AS n
  FROM employee WHERE pay_rate IS NOT NULL)
SELECT ceil(cents::DOUBLE / (n * 100))::BIGINT AS error FROM s
"""


def swap_name_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons with the first and last name values exchanged."""
    t = Tables(spark, source_dir)
    return t.person.select(
        "business_entity_id",
        F.col("last_name").alias("first_name"),
        F.col("first_name").alias("last_name"),
    )


SWAP_NAME_COLUMNS_SQL = """
SELECT business_entity_id, last_name AS first_name, first_name AS last_name FROM person
"""

PERSON_TYPE_COLUMNS = {"EM": "employee_name", "IN": "individual_name", "SC": "store_contact_name"}


def ranked_pivot_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """First names per person type in sorted order, one column per type.

    Positions come from a balanced global sort rather than a window per
    type, because each of the three types holds about a third of all persons.
    """
    t = Tables(spark, source_dir)
    people = t.person.filter(F.col("person_type").isin(list(PERSON_TYPE_COLUMNS))).select(
        "person_type", "first_name", "business_entity_id"
    )
    ranked = rank_within_groups(
        people, ["person_type"], ["first_name", "business_entity_id"], name="position"
    )
    pivoted = (
        ranked.groupBy("position")
        .pivot("person_type", list(PERSON_TYPE_COLUMNS))
        .agg(F.max("first_name"))
    )
    return pivoted.select(
        "position", *[F.col(k).alias(v) for k, v in PERSON_TYPE_COLUMNS.items()]
    )


RANKED_PIVOT_NAMES_SQL = """
WITH r AS (
  SELECT person_type, first_name,
         row_number() OVER (PARTITION BY person_type ORDER BY first_name COLLATE "binary", business_entity_id) AS position
  FROM person WHERE person_type IN ('EM', 'IN', 'SC'))
SELECT position,
       max(first_name) FILTER (WHERE person_type = 'EM') AS employee_name,
       max(first_name) FILTER (WHERE person_type = 'IN') AS individual_name,
       max(first_name) FILTER (WHERE person_type = 'SC') AS store_contact_name
FROM r GROUP BY position
"""


def reporting_line_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per employee: the managers above them, their direct reports, and the number and summed
    pay rate of all reports below them, through every level of the reporting tree."""
    staff = Tables(spark, source_dir).employee.select("business_entity_id", "manager_id", "pay_rate")
    return roll_up_hierarchy(staff, "business_entity_id", "manager_id", "pay_rate").select(
        F.col("business_entity_id").alias("employee_id"),
        F.col("above").alias("managers_above"),
        F.col("direct").alias("direct_reports"),
        F.col("below").alias("all_reports"),
        F.col("amount_below").alias("reports_pay"),
    )


REPORTING_LINE_ROLLUP_SQL = """
WITH RECURSIVE line AS (
  SELECT e.business_entity_id AS e, e.manager_id AS m FROM employee e JOIN employee b ON b.business_entity_id = e.manager_id
  WHERE e.manager_id <> e.business_entity_id),
up AS (SELECT e, m FROM line UNION SELECT up.e, line.m FROM up JOIN line ON line.e = up.m),
pairs AS (SELECT e, m FROM up WHERE e <> m)
SELECT business_entity_id AS employee_id,
       (SELECT count(*) FROM pairs WHERE e = business_entity_id) AS managers_above,
       (SELECT count(*) FROM line WHERE m = business_entity_id) AS direct_reports,
       (SELECT count(*) FROM pairs WHERE m = business_entity_id) AS all_reports,
       (SELECT coalesce(sum(r.pay_rate), 0) FROM pairs JOIN employee r ON r.business_entity_id = pairs.e
        WHERE pairs.m = employee.business_entity_id)::DECIMAL(20,2) AS reports_pay
FROM employee
"""


def department_headcount_by_month(spark: SparkSession, source_dir: str, last_month: str = "2024-12") -> DataFrame:
    """Employees of each department on every month's last day, and who came and went since the month before.

    An employee's entries are merged into stays, each from the first month whose last
    day it covers to the first whose last day it does not.  Only the ends of stays are
    counted per month, so no employee is repeated for every month of a stay.
    """
    last = F.lit(f"{last_month}-01").cast("date")
    entries = (
        Tables(spark, source_dir)
        .employee.select("business_entity_id", F.explode("department_history").alias("d"))
        .select("business_entity_id", "d.department_id", "d.start_date", "d.end_date")
        .filter(F.col("department_id").isNotNull() & F.col("start_date").isNotNull())
        .filter(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
        .select(
            "business_entity_id",
            "department_id",
            F.trunc("start_date", "month").alias("joined"),
            F.coalesce(F.trunc(F.date_add("end_date", 1), "month"), F.lit("9999-12-01").cast("date")).alias("left"),
        )
    )
    own = Window.partitionBy("department_id", "business_entity_id").orderBy("joined", "left")
    earlier = F.max("left").over(own.rowsBetween(Window.unboundedPreceding, -1))
    stays = (
        entries.filter(F.col("joined") < F.col("left"))
        .withColumn("opens", F.coalesce(F.col("joined") > earlier, F.lit(True)).cast("int"))
        .withColumn("stay", F.sum("opens").over(own.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("department_id", "business_entity_id", "stay")
        .agg(F.min("joined").alias("joined"), F.max("left").alias("left"))
    )
    moves = (
        stays.select(
            "department_id",
            F.explode(
                F.array(
                    F.struct(F.col("joined").alias("month"), F.lit(1).alias("joiners"), F.lit(0).alias("leavers")),
                    F.struct(F.col("left").alias("month"), F.lit(0).alias("joiners"), F.lit(1).alias("leavers")),
                )
            ).alias("m"),
        )
        .groupBy("department_id", "m.month")
        .agg(F.sum("m.joiners").alias("joiners"), F.sum("m.leavers").alias("leavers"))
    )
    months = (
        entries.groupBy("department_id")
        .agg(F.min("joined").alias("first"))
        .filter(F.col("first") <= last)
        .select("department_id", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    so_far = Window.partitionBy("department_id").orderBy("month")
    return (
        months.join(moves, ["department_id", "month"], "left")
        .fillna(0, ["joiners", "leavers"])
        .select(
            "department_id",
            month_key("month").alias("month"),
            F.sum(F.col("joiners") - F.col("leavers")).over(so_far).alias("headcount"),
            "joiners",
            "leavers",
        )
    )


DEPARTMENT_HEADCOUNT_BY_MONTH_SQL = """
WITH e AS (SELECT business_entity_id AS id, d.department_id AS department_id, d.start_date AS s,
                  coalesce(d.end_date, DATE '9999-12-31') AS e
           FROM (SELECT business_entity_id, unnest(department_history) AS d FROM employee)
           WHERE d.department_id IS NOT NULL AND d.start_date IS NOT NULL
             AND (d.end_date IS NULL OR d.end_date >= d.start_date)),
m AS (SELECT department_id, unnest(generate_series(date_trunc('month', min(s))::TIMESTAMP, TIMESTAMP '2024-12-01',
                                                   INTERVAL 1 MONTH))::DATE AS month
      FROM e GROUP BY department_id),
p AS (SELECT DISTINCT m.department_id, month, id FROM m JOIN e ON e.department_id = m.department_id
      AND s <= last_day(month) AND e >= last_day(month)),
c AS (SELECT department_id, month, id, 1 AS now, 0 AS before FROM p
      UNION ALL SELECT department_id, (month + INTERVAL 1 MONTH)::DATE, id, 0, 1 FROM p),
k AS (SELECT department_id, month, id, max(now) AS now, max(before) AS before FROM c GROUP BY ALL)
SELECT m.department_id, strftime(m.month, '%Y-%m') AS month, coalesce(sum(now), 0)::BIGINT AS headcount,
       count(*) FILTER (now > before) AS joiners, count(*) FILTER (now < before) AS leavers
FROM m LEFT JOIN k ON k.department_id = m.department_id AND k.month = m.month
GROUP BY m.department_id, m.month
"""
