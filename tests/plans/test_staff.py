"""Tests for employee joins and payroll aggregations, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from tallymill.plans import staff
from tests.support import to_multiset, table

EMPLOYEE_SCHEMA = "emp_id BIGINT, emp_name STRING, superior_emp_id BIGINT, emp_dept_id STRING, salary INT"


@pytest.fixture
def employees(spark):
    rows = [
        (1, "Kim", -1, "10", 20),
        (2, "Kim", 1, " 010 ", 25),
        (3, "kim", 1, "20", -1),
        (4, None, 4, "99", 8),
        (5, None, 77, "10.0", None),
        (6, "Lee", None, None, 4),
    ]
    return table(spark, EMPLOYEE_SCHEMA, rows)


@pytest.fixture
def departments(spark):
    return table(
        spark,
        "dept_id BIGINT, dept_name STRING",
        [(10, "Ops"), (20, None), (30, "Ops")],
    )


@pytest.mark.parametrize("kind", ["inner", "left", "right", "full", "semi", "anti"])
def test_each_join_type_matches_native_spark_join(
    employees, departments, either_size, kind
):
    left_df = employees.select("emp_id", "emp_name", "emp_dept_id")
    expected_df = left_df.join(
        departments, F.col("emp_dept_id").try_cast("int") == F.col("dept_id"), kind
    )
    assert to_multiset(
        staff.build_join_report(employees, departments, [kind]).select(
            *expected_df.columns
        )
    ) == to_multiset(expected_df)


def test_each_join_type_populates_only_applicable_columns(employees, departments):
    report_df = staff.build_join_report(employees, departments)
    counts_df = report_df.groupBy("join_kind").agg(
        *map(F.count, ["*", "dept_id", "superior_id"])
    )
    assert {row.join_kind: row[1:] for row in counts_df.collect()} == {
        "inner": (3, 3, 0),
        "left": (6, 3, 0),
        "right": (4, 4, 0),
        "full": (7, 4, 0),
        "semi": (3, 0, 0),
        "anti": (3, 0, 0),
        "self": (3, 0, 3),
    }


def test_employee_can_be_their_own_manager(employees, either_size):
    managers_df = staff.with_managers(employees).select(
        "emp_id", "superior_id", "superior_name"
    )
    assert to_multiset(managers_df) == to_multiset(
        [(2, 1, "Kim"), (3, 1, "Kim"), (4, 4, None)]
    )


def test_mean_salary_excludes_unknown_salaries(employees):
    mean_salaries_df = staff.compute_mean_salary_by_name(employees)
    assert to_multiset(mean_salaries_df) == to_multiset(
        [("Kim", 22.5), ("kim", None), (None, 8.0), ("Lee", 4.0)]
    )


def test_payroll_includes_empty_departments_and_unassigned_employees(
    employees, departments
):
    assert to_multiset(
        staff.compute_department_payroll(employees, departments)
    ) == to_multiset(
        [
            (10, "Ops", 2, 45, 22.5),
            (20, None, 1, None, None),
            (30, "Ops", 0, None, None),
            (None, None, 3, 12, 6.0),
        ]
    )
