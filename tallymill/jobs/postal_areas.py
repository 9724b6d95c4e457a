"""Jobs that process postal area records in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.plans import postal_areas
from tallymill.session import overridden
from tallymill.sources.formats import JSON, read_files
from tallymill.sources.lines import read_lines, read_numbered_lines
from tallymill.sources.reports import save_report, save_reports
from tallymill.storage import cached, scratch_released

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


def report_population(
    spark: SparkSession,
    areas: str,
    output: str,
    state: str = postal_areas.REPORT_STATE,
    k: int = 5,
    populous_above: int = postal_areas.POPULATION_THRESHOLD,
) -> DataFrame:
    """Report one state's population and the ``k`` most populous states from JSON Lines files.

    Writes ``areas`` (with every field found in the input), ``population`` and ``populous``, and
    returns ``population``. The areas remain queryable through the SQL view ``postal_areas``.
    """
    parsed_df = postal_areas.parse(
        read_lines(spark, areas), _infer_schema(spark, areas)
    )
    areas_df = save_report(output, "areas", parsed_df)
    reports = {
        "population": postal_areas.build_population_report(areas_df, state, k),
        "populous": postal_areas.filter_populous_with_sql(areas_df, populous_above),
    }
    return save_reports(output, reports)["population"]


@scratch_released()
def load_area_files(spark: SparkSession, areas: str, output: str) -> DataFrame:
    """Validate JSON Lines against the schema. Writes ``areas``, ``quarantine`` and ``outcomes``."""
    return load_area_lines(read_numbered_lines(spark, areas), output)


def load_area_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Route numbered JSON lines to ``areas`` or ``quarantine``, skipping blank lines.

    Returns ``outcomes``, which records the validation outcome of every input line.
    """
    outcome = F.col("outcome")
    with cached(postal_areas.validate(lines_df)) as validated_df:
        reports = {
            "areas": validated_df.filter(outcome == "loaded").select(
                *postal_areas.SCHEMA.fieldNames()
            ),
            "quarantine": validated_df.filter(
                outcome.isin("broken", "bad_type")
            ).select("file_name", "line_no", "line", "outcome"),
            "outcomes": validated_df.select(
                "file_name", "line_no", "outcome", "zip", "pop"
            ),
        }
        return save_reports(output, reports)["outcomes"]


def _infer_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema from the files, keeping the declared types of known fields.

    With inference alone, a single population of "n/a" would make the whole column a string. If
    field names differ only in case, the first is kept. Nested objects are kept as JSON strings.
    """
    with overridden(spark, "spark.sql.caseSensitive", "true"):
        inferred_df = read_files(
            spark, path, JSON.having(columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
        )
    fields = {field.name: field for field in postal_areas.SCHEMA}
    for field in inferred_df.schema:
        is_nested = "struct<" in field.dataType.simpleString()
        resolved_field = StructField(
            field.name, StringType() if is_nested else field.dataType
        )
        fields.setdefault(field.name.lower(), resolved_field)
    fields.pop(_CORRUPT_RECORD_COLUMN, None)
    return StructType(list(fields.values()))
