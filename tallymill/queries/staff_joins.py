"""Seven join types on the ``employees`` and ``departments`` tables, individually and combined."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.staff import relate_staff
from tallymill.plans import staff
from tallymill.sources.tables import read_table, get_table_path
from tallymill.storage import create_scratch_path

DEPARTMENT_JOIN_CONDITION_SQL = r"""
    try_cast(regexp_extract(emp_dept_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) = dept_id
"""
_SELECT_EMPLOYEES = "SELECT emp_id, emp_name, emp_dept_id FROM employees"
_SELECT_EMPLOYEES_AND_DEPARTMENTS = (
    "SELECT emp_id, emp_name, emp_dept_id, dept_id, dept_name FROM employees"
)


def _join_employees(spark: SparkSession, tables: str, join_type: str) -> DataFrame:
    input_dfs = (
        read_table(spark, tables, name) for name in ("employees", "departments")
    )
    return staff.build_join_report(*input_dfs, kinds=[join_type]).drop("join_kind")


def join_inner(spark: SparkSession, tables: str) -> DataFrame:
    """Inner join employees to their departments."""
    return _join_employees(spark, tables, "inner")


JOIN_INNER_SQL = f"{_SELECT_EMPLOYEES_AND_DEPARTMENTS} JOIN departments ON {DEPARTMENT_JOIN_CONDITION_SQL}"


def join_left(spark: SparkSession, tables: str) -> DataFrame:
    """Left join employees to departments, keeping unmatched employees."""
    return _join_employees(spark, tables, "left")


JOIN_LEFT_SQL = f"{_SELECT_EMPLOYEES_AND_DEPARTMENTS} LEFT JOIN departments ON {DEPARTMENT_JOIN_CONDITION_SQL}"


def join_right(spark: SparkSession, tables: str) -> DataFrame:
    """Right join employees to departments, keeping unmatched departments."""
    return _join_employees(spark, tables, "right")


JOIN_RIGHT_SQL = f"{_SELECT_EMPLOYEES_AND_DEPARTMENTS} RIGHT JOIN departments ON {DEPARTMENT_JOIN_CONDITION_SQL}"


def join_full(spark: SparkSession, tables: str) -> DataFrame:
    """Full outer join employees and departments, keeping unmatched rows from both sides."""
    return _join_employees(spark, tables, "full")


JOIN_FULL_SQL = f"{_SELECT_EMPLOYEES_AND_DEPARTMENTS} FULL JOIN departments ON {DEPARTMENT_JOIN_CONDITION_SQL}"


def join_semi(spark: SparkSession, tables: str) -> DataFrame:
    """Return the employees with a matching department (left semi join)."""
    return _join_employees(spark, tables, "semi").drop("dept_id", "dept_name")


JOIN_SEMI_SQL = (
    f"{_SELECT_EMPLOYEES} SEMI JOIN departments ON {DEPARTMENT_JOIN_CONDITION_SQL}"
)


def join_anti(spark: SparkSession, tables: str) -> DataFrame:
    """Return the employees with no matching department (left anti join)."""
    return _join_employees(spark, tables, "anti").drop("dept_id", "dept_name")


JOIN_ANTI_SQL = (
    f"{_SELECT_EMPLOYEES} ANTI JOIN departments ON {DEPARTMENT_JOIN_CONDITION_SQL}"
)


def join_self(spark: SparkSession, tables: str) -> DataFrame:
    """Return the employees who have a manager, with the manager's ID and name (self-join)."""
    return staff.with_managers(read_table(spark, tables, "employees"))


JOIN_SELF_SQL = """
    SELECT e.emp_id, e.emp_name, e.emp_dept_id, s.emp_id AS superior_id, s.emp_name AS superior_name
    FROM employees e JOIN employees s ON e.superior_emp_id = s.emp_id
"""


def staff_join_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the staff job, which writes the results of all seven joins labeled by ``join_kind``."""
    input_paths = (
        get_table_path(tables, name) for name in ("employees", "departments")
    )
    return relate_staff(spark, *input_paths, create_scratch_path(spark, "staff"))


STAFF_JOIN_REPORT_SQL = f"""
    SELECT 'inner' AS join_kind, * FROM ({JOIN_INNER_SQL})
    UNION ALL BY NAME SELECT 'left' AS join_kind, * FROM ({JOIN_LEFT_SQL})
    UNION ALL BY NAME SELECT 'right' AS join_kind, * FROM ({JOIN_RIGHT_SQL})
    UNION ALL BY NAME SELECT 'full' AS join_kind, * FROM ({JOIN_FULL_SQL})
    UNION ALL BY NAME SELECT 'semi' AS join_kind, * FROM ({JOIN_SEMI_SQL})
    UNION ALL BY NAME SELECT 'anti' AS join_kind, * FROM ({JOIN_ANTI_SQL})
    UNION ALL BY NAME SELECT 'self' AS join_kind, * FROM ({JOIN_SELF_SQL})
"""
