"""Queries on the ``employees`` and ``departments`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import staff
from tallymill.queries.staff_joins import DEPARTMENT_JOIN_CONDITION_SQL
from tallymill.sources.tables import read_table


def _read_employees(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "employees")


def staff_mean_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean salary by employee name."""
    return staff.compute_mean_salary_by_name(_read_employees(spark, tables))


STAFF_MEAN_BY_NAME_SQL = """
    SELECT emp_name, avg(salary) FILTER (salary <> -1) AS avg_salary FROM employees GROUP BY 1
"""


def staff_department_payroll(spark: SparkSession, tables: str) -> DataFrame:
    """Compute headcount and payroll per department, including empty ones and unassigned staff."""
    departments_df = read_table(spark, tables, "departments")
    return staff.compute_department_payroll(
        _read_employees(spark, tables), departments_df
    )


STAFF_DEPARTMENT_PAYROLL_SQL = f"""
    SELECT dept_id, dept_name, count(emp_id) AS headcount,
           sum(nullif(salary, -1))::BIGINT AS payroll, avg(nullif(salary, -1)) AS avg_salary
    FROM employees FULL JOIN departments ON {DEPARTMENT_JOIN_CONDITION_SQL} GROUP BY ALL
"""


def staff_reporting_chain(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each employee's root manager and depth, flagging chains that reach a cycle."""
    return staff.resolve_reporting_chain(_read_employees(spark, tables))


STAFF_REPORTING_CHAIN_SQL = """
    WITH RECURSIVE chain AS (
        SELECT e.emp_id, e.emp_id AS top_emp_id, 0 AS depth
        FROM employees e ANTI JOIN employees s ON e.superior_emp_id = s.emp_id
        UNION ALL
        SELECT e.emp_id, top_emp_id, depth + 1
        FROM employees e JOIN chain ON e.superior_emp_id = chain.emp_id)
    SELECT emp_id, top_emp_id, depth, depth IS NULL AS reaches_ring
    FROM employees LEFT JOIN chain USING (emp_id)
"""


def staff_team_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Count each employee's direct reports and total (direct and indirect) reports."""
    return staff.compute_team_sizes(_read_employees(spark, tables))


STAFF_TEAM_SIZES_SQL = """
    WITH RECURSIVE above AS (
        SELECT emp_id AS report, superior_emp_id AS boss FROM employees
        UNION
        SELECT report, superior_emp_id FROM above JOIN employees ON boss = emp_id)
    SELECT emp_id,
           (SELECT count(*) FROM employees r
            WHERE r.superior_emp_id = e.emp_id AND r.emp_id <> r.superior_emp_id) AS direct_reports,
           (SELECT count(*) FROM above WHERE boss = e.emp_id AND report <> boss) AS all_reports
    FROM employees e
"""
