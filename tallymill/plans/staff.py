"""Employee, department and manager reports. Employee and department ids are unique."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import sum_or_zero, to_integer
from tallymill.operators import hierarchy
from tallymill.operators.breakdowns import label_rows
from tallymill.operators.joins import lookup_join

JOIN_TYPES = ("inner", "left", "right", "full", "semi", "anti", "self")
UNKNOWN_SALARY = -1

_EMPLOYEE_COLUMNS = ("emp_id", "emp_name", "emp_dept_id")
_DEPARTMENT_COLUMNS = ("dept_id", "dept_name")


def build_join_report(
    employees: DataFrame, departments: DataFrame, kinds: Sequence[str] = JOIN_TYPES
) -> DataFrame:
    """Union the requested joins of employees with departments or, for ``self``, with managers.

    Rows are labeled by ``join_kind``, and columns from an absent side are null. All six department
    joins are derived from one lookup join plus the empty departments. This avoids the skew of a
    native right or full outer join, which would shuffle a whole department to a single task.
    """
    if not kinds or set(kinds) - set(JOIN_TYPES):
        raise ValueError(f"Choose kinds among {JOIN_TYPES}, not {kinds}.")

    def select_requested(**conditions: Column) -> dict[str, Column]:
        return {
            kind: condition for kind, condition in conditions.items() if kind in kinds
        }

    is_matched = F.col("dept_id").isNotNull()
    always_true = F.lit(True)
    join_results = []
    if labels := select_requested(
        inner=is_matched,
        left=always_true,
        right=is_matched,
        full=always_true,
        semi=is_matched,
        anti=~is_matched,
    ):
        labeled = label_rows(
            with_departments(employees, departments), "join_kind", labels
        )
        dept_columns = {
            name: F.when(F.col("join_kind") != "semi", F.col(name))
            for name in _DEPARTMENT_COLUMNS
        }
        join_results.append(labeled.withColumns(dept_columns))
    if labels := select_requested(right=always_true, full=always_true):
        join_results.append(
            label_rows(
                find_empty_departments(employees, departments), "join_kind", labels
            )
        )
    if "self" in kinds:
        join_results.append(
            with_managers(employees).select(F.lit("self").alias("join_kind"), "*")
        )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), join_results
    )


def with_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Left join employees to departments on ``emp_dept_id`` parsed as an integer."""
    keyed_employees = employees.select(
        *_EMPLOYEE_COLUMNS, _department_join_key().alias("_key")
    )
    dept_lookup = departments.select(
        *_DEPARTMENT_COLUMNS, F.col("dept_id").cast("bigint").alias("_key")
    )
    return lookup_join(keyed_employees, dept_lookup, ["_key"]).drop("_key")


def find_empty_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return departments with no employees."""
    employee_dept_ids = employees.select(
        _department_join_key().alias("dept_id")
    ).distinct()
    return departments.select(*_DEPARTMENT_COLUMNS).join(
        employee_dept_ids, "dept_id", "left_anti"
    )


def with_managers(employees: DataFrame) -> DataFrame:
    """Return employees who have a manager, adding ``superior_id`` and ``superior_name``."""
    keyed_employees = employees.select(
        *_EMPLOYEE_COLUMNS, F.col("superior_emp_id").alias("superior_id")
    )
    managers = employees.select(
        F.col("emp_id").alias("superior_id"), F.col("emp_name").alias("superior_name")
    )
    return lookup_join(keyed_employees, managers, ["superior_id"], "inner")


def compute_mean_salary_by_name(employees: DataFrame) -> DataFrame:
    """Compute the mean salary per employee name, ignoring unknown salaries."""
    return employees.groupBy("emp_name").agg(
        F.avg(_salary_or_null()).alias("avg_salary")
    )


def compute_department_payroll(
    employees: DataFrame, departments: DataFrame
) -> DataFrame:
    """Compute headcount and payroll for every department, plus one row for unassigned employees."""
    dept_totals = employees.groupBy(_department_join_key().alias("_key")).agg(
        F.count("*").alias("headcount"),
        F.sum(_salary_or_null()).alias("payroll"),
        F.count(_salary_or_null()).alias("salaried"),
    )
    return (
        dept_totals.join(departments, F.col("_key") == F.col("dept_id"), "full")
        .groupBy(*_DEPARTMENT_COLUMNS)
        .agg(
            sum_or_zero("headcount").alias("headcount"),
            F.sum("payroll").alias("payroll"),
            F.try_divide(F.sum("payroll"), F.sum("salaried")).alias("avg_salary"),
        )
    )


def resolve_reporting_chain(employees: DataFrame) -> DataFrame:
    """Find each employee's root manager and depth; ``reaches_ring`` flags chains with a cycle."""
    return hierarchy.find_roots(_build_hierarchy_edges(employees)).select(
        F.col("node").alias("emp_id"),
        F.col("root").alias("top_emp_id"),
        F.col("depth").cast("int").alias("depth"),
        F.col("root").isNull().alias("reaches_ring"),
    )


def compute_team_sizes(employees: DataFrame) -> DataFrame:
    """Count each employee's direct reports and total reports at any depth, excluding themselves."""
    descendant_counts = hierarchy.count_descendants(_build_hierarchy_edges(employees))
    return descendant_counts.toDF("emp_id", "direct_reports", "all_reports")


def _build_hierarchy_edges(employees: DataFrame) -> DataFrame:
    return employees.select("emp_id", "superior_emp_id").toDF("node", "parent")


def _department_join_key() -> Column:
    return to_integer(F.trim("emp_dept_id"), "bigint")


def _salary_or_null() -> Column:
    return F.nullif("salary", F.lit(UNKNOWN_SALARY))
