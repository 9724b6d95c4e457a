"""Tests for the command-line interface."""

import pytest

from tallymill import cli
from tests.samples import make_log_line
from tests.support import collect_rows, write_lines


@pytest.mark.parametrize("command", cli.COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out


def test_query_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["query", "--help"])
    assert (
        "fire_top_types\n      The ten most common call types."
        in capsys.readouterr().out
    )


def test_path_list_and_flag_arguments_are_passed_to_job(
    spark, tmp_path, output, capsys
):
    logs_dir = write_lines(tmp_path / "logs" / "a.log", [make_log_line()])
    options = ["--reports", "day", "method", "--separate-years"]
    cli.main(["report-traffic", "--logs", logs_dir, "--output", output, *options])
    assert "2023-07-01" in capsys.readouterr().out
    assert collect_rows(spark.read.parquet(f"{output}/traffic")) == [
        ("day", "2023-07-01", 1),
        ("method", "GET", 1),
    ]


def test_named_query_result_is_written_to_parquet(spark, data_dir, output):
    tables_dir = str(data_dir / "sf0.001")
    cli.main(
        [
            "query",
            "--name",
            "fire_top_types",
            "--tables",
            tables_dir,
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(f"{output}/fire_top_types").count() == 10


def test_arguments_can_be_read_from_file(tmp_path):
    # The URL and password are dummy test values.
    write_lines(tmp_path / "secrets", ["--url=jdbc:example://db", "--password=made up"])
    arguments = [
        "import-table",
        f"@{tmp_path}/secrets",
        "--table=t",
        "--output=o",
        "--partitions=3",
    ]
    options = cli.build_parser().parse_args(arguments)
    assert (options.password, options.partitions, options.key) == ("made up", 3, None)
