"""Tests for strict JSON Lines parsing. All lines, including malformed ones, are synthetic."""

import json

from tallymill.plans import postal_areas
from tests.support import to_multiset, make_numbered_lines_df, collect_rows

LINES_BY_OUTCOME = {
    "blank": ["", "   "],
    "broken": [
        "\t",
        '{"zip": "1", "pop": 5',
        '{"pop": 5} trailing',
        '{"pop": 5}{"pop": 6}',
        '{"pop": 5},{"pop": 6}',
        '{"pop": 5}]',
        '[{"pop": 5}]',
        "null",
        "5",
        '""',
        "{'pop': 5}",
        '{"pop": NaN}',
        '{"pop": 05}',
        '{"note": [1,}',
        '{"loc": [1.5 1, 2.5], "pop": 5}',
    ],
    "bad_type": [
        '{"pop": "n/a"}',
        '{"pop": "5"}',
        '{"pop": 5.0}',
        '{"pop": 5e3}',
        '{"pop": 9223372036854775808}',
        '{"zip": 1001}',
        '{"state": true}',
        '{"city": {}}',
        '{"loc": 1.5}',
        '{"loc": [1, "2"]}',
        '{"loc": [[1]]}',
    ],
    "loaded": [
        "{}",
        ' {"zip": null, "loc": null, "pop": null} ',
        '{"loc": []}',
        '{"loc": [null, 1, -2.5, 3e2]}',
        '{"pop": -9223372036854775808, "note": {"pop": "many"}, "POP": "many"}',
        '{"pop": 1, "pop": 2}',
        '{"______": "x", "pop": 2}',
    ],
}


def test_validate_assigns_first_matching_outcome(spark):
    expected = {
        line: outcome for outcome, lines in LINES_BY_OUTCOME.items() for line in lines
    }
    validated_df = postal_areas.validate(make_numbered_lines_df(spark, expected))
    assert dict(validated_df.select("line", "outcome").collect()) == expected
    assert validated_df.filter(
        "outcome <> 'loaded' AND (zip IS NOT NULL OR pop IS NOT NULL)"
    ).isEmpty()


def test_population_filter_preserves_parsed_values(spark):
    lines = [
        r'{"state": "WI", "pop": 10001, "loc": [-0.1, null, 7], "city": "A\u00d1O", "zip": "007"}',
        '{"pop": 20000, "loc": "unknown", "city": null}',
        '{"pop": 10000}',
        '{"pop": "20000"}',
        '{"pop": 20000, "city": "CUT',
    ]
    assert to_multiset(
        postal_areas.populous(postal_areas.parse(make_numbered_lines_df(spark, lines)))
    ) == to_multiset(
        [
            ("007", "AÑO", [-0.1, None, 7.0], 10001, "WI"),
            (None, None, None, 20000, None),
        ]
    )


def test_null_states_and_null_populations_rank_last(spark):
    areas = [("wi", 5), (None, 5), ("TX", 2), ("TX", 3), ("AK", "n/a"), ("CA", 1)]
    lines_df = make_numbered_lines_df(
        spark, [json.dumps({"state": state, "pop": pop}) for state, pop in areas]
    )
    assert collect_rows(
        postal_areas.build_population_report(postal_areas.parse(lines_df), k=4)
    ) == [
        ("one_state", "WI", None),
        ("top_states", "TX", 5),
        ("top_states", "wi", 5),
        ("top_states", None, 5),
        ("top_states", "CA", 1),
    ]


def test_dataframe_and_sql_filters_match_and_only_sql_creates_temp_view(spark):
    areas_df = postal_areas.parse(
        make_numbered_lines_df(spark, ['{"zip": "1", "pop": 6}', '{"pop": 5}', "{}"])
    )
    spark.catalog.dropTempView(postal_areas.VIEW)
    filtered_df = postal_areas.populous(areas_df, 5)
    assert not spark.catalog.tableExists(postal_areas.VIEW)
    sql_filtered_df = postal_areas.filter_populous_with_sql(areas_df, 5)
    assert filtered_df.dtypes == sql_filtered_df.dtypes
    assert (
        collect_rows(filtered_df)
        == collect_rows(sql_filtered_df)
        == [("1", None, None, 6, None)]
    )
