"""Tests for census cleaning and reports. All lines, including malformed ones, are synthetic."""

import pytest

from tallymill.plans import census
from tests.samples import CENSUS_HEADER, make_census_line
from tests.support import to_multiset, make_numbered_lines_df, collect_rows

DIRTY_LINES = [
    CENSUS_HEADER,
    make_census_line(
        "PEÑA; ALTA", "LOS  OLMOS", "007", ("", " 5", "n/d", "3000000000")
    ),
    '2;" SUR ";201;"   ";1;2001;1;45+;1;;-3;4;"rev"',
    ' "3" ; "ESTE";"',
    "",
    "   ",
]


def clean_lines(spark, lines):
    return census.clean(make_numbered_lines_df(spark, [CENSUS_HEADER, *lines]))


def test_clean_trims_casts_and_zero_fills(spark):
    cleaned_df = census.with_district_length(
        census.clean(make_numbered_lines_df(spark, DIRTY_LINES))
    )
    assert collect_rows(cleaned_df.orderBy("line_no").drop("file_name", "line_no")) == [
        (1, "PEÑA; ALTA", 101, "LOS  OLMOS", 1, 1001, 1, 7, 0, 5, 0, 0, 10),
        (2, "SUR", 201, None, 1, 2001, 1, None, 1, 0, -3, 4, 3),
        (3, "ESTE", None, None, None, None, None, None, 0, 0, 0, 0, 4),
    ]


def test_audit_distinguishes_blank_from_invalid_fields(spark):
    audit = {
        row.field_no: row[1:]
        for row in census.audit_raw_fields(
            make_numbered_lines_df(spark, DIRTY_LINES)
        ).collect()
    }
    assert (audit[1], audit[3]) == ((0, 0, 3), (2, 0, 1))
    assert audit[7] == audit[11] == (1, 1, 1)
    header_only_audit_df = census.audit_raw_fields(
        make_numbered_lines_df(spark, [CENSUS_HEADER])
    )
    assert collect_rows(header_only_audit_df) == [
        (field_no, 0, 0, 0) for field_no in range(12)
    ]


def test_strict_pattern_flags_all_malformed_lines(spark):
    lines_df = make_numbered_lines_df(
        spark,
        [*DIRTY_LINES, make_census_line("PEÑA; ALTA", "", counts=("", 12, "", 345))],
    )
    *invalid_rows, valid_row = collect_rows(
        census.parse_with_pattern(lines_df).orderBy("line_no")
    )
    assert [row[2:] for row in invalid_rows] == [(False, *[None] * 12)] * 5
    assert valid_row[2:] == (
        True,
        1,
        "PEÑA; ALTA",
        101,
        None,
        1,
        1001,
        1,
        30,
        0,
        12,
        0,
        345,
    )


def test_parse_accepts_custom_pattern_and_columns(spark):
    lines_df = make_numbered_lines_df(spark, ["header", "SOL =1.5"])
    column_types = {"name": "string", "area": "double"}
    assert collect_rows(
        census.parse_with_pattern(lines_df, "(.*)=(.*)", column_types)
    ) == [("a.txt", 2, True, "SOL", 1.5)]


@pytest.fixture
def rows(spark):
    lines = [
        make_census_line("CENTRO", "SOL", 1, (1, 1, 0, 5)),
        make_census_line("CENTRO", "SOL", 1, (2, 3, 1, 0)),
        make_census_line("CENTRO", "", 2, (7, 0, 0, 0)),
        make_census_line("RETIRO", "SOL", 1, (4, 2, 0, 5)),
        make_census_line("RETIRO", "SOL", 2, (0, 0, 0, 0)),
        make_census_line("BARAJAS", "VEGA", 1, (0, 2, 9, 0)),
        make_census_line("BARAJAS", "VEGA", 2, (0, 0, 0, 0)),
        make_census_line("BARAJAS", "VEGA", 10, (0, 1, 0, 0)),
        make_census_line("", "YERMO", "", (0, 0, 0, 0)),
    ]
    return clean_lines(spark, lines)


def test_totals_are_ordered_by_foreign_women_then_foreign_men(rows):
    ascending = collect_rows(census.totals(rows))
    assert ascending[2:] == [
        ("BARAJAS", "VEGA", 0, 3, 9, 0),
        ("RETIRO", "SOL", 4, 2, 0, 5),
        ("CENTRO", "SOL", 3, 4, 1, 5),
    ]
    assert collect_rows(census.totals(rows, descending=True)) == ascending[::-1]


def test_neighborhood_names_are_deduplicated_across_districts(spark, rows):
    names_df = census.get_neighborhood_names(rows)
    assert to_multiset(names_df) == to_multiset(
        [("SOL", 3), ("VEGA", 3), ("YERMO", 3), (None, 3)]
    )
    assert spark.table(census.VIEW).count() == 9


def test_joined_total_matches_window_sum(rows, either_size):
    expected_df = rows.dropna(subset=list(census.AREA_KEYS)).selectExpr(
        "line_no", "sum(native_men) OVER (PARTITION BY district, neighborhood)"
    )
    assert to_multiset(
        census.rows_with_total(rows).select("line_no", "total")
    ) == to_multiset(expected_df)


def test_pivot_returns_null_for_missing_combinations(rows):
    pivot_df = census.pivot_age_by_district(rows, ["CENTRO", "NOWHERE 2.0"])
    assert pivot_df.columns == ["age", "centro", "nowhere 2.0"]
    assert collect_rows(pivot_df) == [
        (None, None, None),
        (1, 4, None),
        (2, 0, None),
        (10, None, None),
    ]


def test_percentages_are_null_for_missing_cells_or_zero_total(rows):
    shares_df = census.age_pivot_share(rows).select(
        "age", "barajas", "centro", "centro_pct"
    )
    assert collect_rows(shares_df)[1:] == [
        (1, 2.0, 2.0, 33.33),
        (2, 0.0, 0.0, None),
        (10, 1.0, None, None),
    ]


def test_shares_are_null_for_zero_population(rows):
    shares = {row[:2]: row[2:] for row in census.foreign_share(rows).collect()}
    assert shares["CENTRO", "SOL"] == (13, 6 / 13, 13 / 20)
    assert shares[None, "YERMO"] == (0, None, None)


def test_statistics_cover_selected_districts_sorted_by_name(rows):
    assert collect_rows(
        census.compute_district_statistics(rows, ["RETIRO", "CENTRO"])
    ) == [
        ("CENTRO", None, 7, 0, 0.0, 1),
        ("CENTRO", "SOL", 2, 1, 0.5, 2),
        ("RETIRO", "SOL", 4, 0, 0.0, 2),
    ]


def test_totals_can_be_filtered_by_district(rows):
    assert collect_rows(census.totals(rows, districts=["RETIRO", "NOWHERE"])) == [
        ("RETIRO", "SOL", 4, 2, 0, 5)
    ]


def test_with_constant_adds_column_and_preserves_existing_data(rows):
    result_df = census.with_constant(rows, "mark", 5)
    assert to_multiset(result_df.select("mark")) == {(5,): 9} and to_multiset(
        result_df.drop("mark")
    ) == to_multiset(rows)


def test_extract_changes_use_previous_extract_per_neighborhood(spark):
    def make_extract(month, **resident_counts):
        lines = [
            make_census_line("CENTRO", name, counts=(n, 1, "", ""))
            for name, n in resident_counts.items()
        ]
        return census.with_constant(clean_lines(spark, lines), "extract_month", month)

    extracts_df = (
        make_extract(8, SOL=5, VEGA=2, ONCE=1)
        .union(make_extract(9, SOL=3))
        .union(make_extract(10, VEGA=9))
    )
    assert to_multiset(
        census.compute_extract_changes(extracts_df).drop("district")
    ) == to_multiset([("SOL", 9, 4, 8, -2), ("VEGA", 10, 10, 8, 7)])
