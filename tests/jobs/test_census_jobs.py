"""End-to-end tests for the census jobs. All input data is synthetic."""

from pathlib import Path

import pytest

from tallymill.jobs import census as jobs
from tallymill.jobs.census_warehouse import build_census_warehouse, district_totals
from tallymill.plans import census
from tallymill.sources.formats import CSV, PARQUET, read_files
from tallymill.storage import make_unique_name
from tests.samples import CENSUS_HEADER, make_census_line
from tests.support import (
    to_multiset,
    make_numbered_lines_df,
    get_physical_plan,
    collect_rows,
    write_lines,
)

AUGUST_LINES = [
    CENSUS_HEADER,
    make_census_line("CENTRO", "SOL", counts=(1, "", "n/d", 4)),
    make_census_line("CENTRO", "SOL", counts=(1, 1, 1, 1)),
    "  ",
    make_census_line("CENTRO", "", counts=(2, 0, 0, 0)),
    make_census_line("PEÑA", "A/B; C", counts=(0, 0, 0, 3)),
]
SEPTEMBER_LINES = [
    CENSUS_HEADER,
    make_census_line("CENTRO", "SOL", counts=(10, 0, 0, 0)),
    '"1";"CENTRO"',
]
EXPECTED_TOTALS = [
    ("CENTRO", None, 2, 0, 0, 0),
    ("PEÑA", "A/B; C", 0, 0, 0, 3),
    ("CENTRO", "SOL", 12, 1, 1, 5),
]


@pytest.fixture
def extracts(tmp_path):
    write_lines(tmp_path / "extracts" / "08.csv", AUGUST_LINES)
    return write_lines(tmp_path / "extracts" / "09.csv", SEPTEMBER_LINES)


def test_overwritten_outputs_match_expected_totals(
    spark, extracts, output, either_size
):
    jobs.report_census(spark, f"{extracts}/08.csv", output)
    assert collect_rows(jobs.report_census(spark, extracts, output)) == EXPECTED_TOTALS
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    for name, file_format in [("csv", CSV), ("parquet", PARQUET)]:
        assert Path(output, name, "district=CENTRO", "neighborhood=SOL").is_dir()
        saved_df = read_files(
            spark, f"{output}/{name}", file_format, census.TYPED_COLUMNS
        )
        assert collect_rows(census.totals(saved_df)) == EXPECTED_TOTALS
    expected_counts = {"neighborhoods": 3, "rows_with_total": 4, "age_pivot_share": 2}
    assert {
        name: spark.read.parquet(f"{output}/{name}").count() for name in expected_counts
    } == expected_counts


def test_cleaned_warehouse_tables_are_consistent_after_rerun(spark, extracts, output):
    build_census_warehouse(spark, extracts, output, "city")
    totals_df = build_census_warehouse(spark, extracts, output, "city")
    assert "PartitionFilters: [district" in get_physical_plan(totals_df)
    assert to_multiset(totals_df) == to_multiset(
        row for row in EXPECTED_TOTALS if row[0] == "CENTRO"
    )
    for name in ("clean_text", "residents", "residents_by_area"):
        assert to_multiset(
            district_totals(spark, f"city.{name}", ["CENTRO", "PEÑA"])
        ) == to_multiset(EXPECTED_TOTALS)
    assert ("PEÑA".ljust(20),) in to_multiset(
        spark.table("city.raw_text").select("district")
    )
    assert set(to_multiset(spark.table("city.clean_text").select("foreign_men"))) == {
        ("0",),
        ("1",),
    }
    assert len(list(Path(extracts).iterdir())) == 2


def test_extract_overwrites_only_neighborhoods_it_contains(spark, extracts, output):
    jobs.apply_extract_files(spark, f"{extracts}/08.csv", 202208, output)
    untouched_files = list(
        Path(output, "residents", "district=PEÑA").rglob("*.parquet")
    )
    for _ in range(2):
        areas_df = jobs.apply_extract_files(spark, f"{extracts}/09.csv", 202209, output)
        assert {row.neighborhood: row[2:] for row in areas_df.collect()} == {
            "SOL": (202209, 1, 10),
            None: (202209, 1, 0),
            "A/B; C": (202208, 1, 3),
        }
    assert untouched_files and all(path.exists() for path in untouched_files)


def test_landing_table_picks_up_new_files_and_keeps_them_on_drop(
    spark, tmp_path, output
):
    landing_dir = write_lines(tmp_path / "landing" / "08.csv", AUGUST_LINES)
    table_name = make_unique_name("landing")
    jobs.record_landing_totals(spark, landing_dir, "before", output, table_name)
    write_lines(Path(landing_dir, "09.csv"), SEPTEMBER_LINES)
    stage_totals_df = jobs.record_landing_totals(
        spark, landing_dir, "after", output, table_name
    )
    spark.sql(f"DROP TABLE {table_name}")
    assert sorted(collect_rows(stage_totals_df)) == [
        ("after", "CENTRO", 5, 21),
        ("after", "PEÑA", 1, 3),
        ("before", "CENTRO", 3, 11),
        ("before", "PEÑA", 1, 3),
    ]
    assert len(list(Path(landing_dir).iterdir())) == 2


def test_all_readers_parse_stray_quotes_and_tabs_consistently(spark, tmp_path, output):
    lines = [
        CENSUS_HEADER,
        '1;CENTRO;1;LOS "A;B" X;1;1;1;3;1;2;3;4',
        "1;\tCENTRO;1;SOL;1;1;1;3;\t5;1;0;0",
        '1;"CENTRO"x;1;SOL;1;1;1;3;0;0;7;0',
        "\t",
    ]
    expected = [
        ("CENTRO", "LOS A;B X", 1, 2, 3, 4),
        ("\tCENTRO", "SOL", 0, 1, 0, 0),
        ("CENTROx", "SOL", 0, 0, 7, 0),
        (None, None, 0, 0, 0, 0),
    ]
    landing_dir = write_lines(tmp_path / "landing" / "08.csv", lines)
    build_census_warehouse(spark, landing_dir, output, "stray")
    parsed_dfs = [
        census.clean(make_numbered_lines_df(spark, lines)),
        jobs.read_extracts(spark, landing_dir),
    ]
    for df in [*parsed_dfs, spark.table("stray.residents")]:
        assert to_multiset(census.totals(df)) == to_multiset(expected)
    landing_totals_df = jobs.record_landing_totals(
        spark, landing_dir, "only", output, make_unique_name("landing")
    )
    assert to_multiset(landing_totals_df.drop("stage")) == to_multiset(
        (row[0], 1, sum(row[2:])) for row in expected
    )


def test_skips_header_of_each_file_with_same_name(spark, tmp_path):
    write_lines(tmp_path / "08" / "census.csv", AUGUST_LINES)
    write_lines(tmp_path / "09" / "census.csv", SEPTEMBER_LINES)
    assert (
        collect_rows(census.totals(jobs.read_extracts(spark, f"{tmp_path}/*")))
        == EXPECTED_TOTALS
    )


def test_age_structure_uses_latest_extract_per_neighborhood(spark, tmp_path, output):
    def write_extract(month, *rows):
        lines = [
            make_census_line(*area, age, (men, 0, 0, 0)) for *area, age, men in rows
        ]
        write_lines(tmp_path / "in" / month / "census.csv", [CENSUS_HEADER, *lines])

    write_extract(
        "202208",
        ("CENTRO", "SOL", 99, 50),
        ("CENTRO", "PAZ", 70, 4),
        ("SUR", "", 5, -2),
    )
    write_extract(
        "202209",
        ("CENTRO", "SOL", 10, 1),
        ("CENTRO", "SOL", 40, 1),
        ("CENTRO", "SOL", "", 3),
    )
    age_structure_df = jobs.report_age_structure(
        spark, f"{tmp_path}/in/*", output, ["SUR"]
    )
    assert to_multiset(age_structure_df.drop(*census.COUNT_COLUMNS[1:])) == to_multiset(
        [
            ("neighborhood", "CENTRO", "SOL", 5, 25.0, 10),
            ("neighborhood", "CENTRO", "PAZ", 4, 70.0, 70),
            ("neighborhood", "SUR", None, -2, None, None),
            ("district", "CENTRO", None, 9, 55.0, 70),
            ("district", "SUR", None, -2, None, None),
            ("city", None, None, 7, 55.0, 70),
        ]
    )
    assert spark.read.parquet(f"{output}/neighborhood_ages").count() == 1
