"""Parse and analyze postal area populations from JSON Lines input."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from tallymill.functions.json_objects import (
    parse_json_object,
    member_matches_type,
    cast_member,
)
from tallymill.functions.text import is_blank
from tallymill.operators.columns import with_computed

SCHEMA = (
    StructType()
    .add("zip", StringType())
    .add("city", StringType())
    .add("loc", ArrayType(DoubleType()))
    .add("pop", LongType())
    .add("state", StringType())
)

# Default report parameters.
POPULATION_THRESHOLD = 10_000
REPORT_STATE = "WI"

VIEW = "postal_areas"

_POPULOUS_SQL = (
    f"SELECT zip, city, loc, pop, state AS state_code FROM {VIEW} WHERE pop > :above"
)

_STATE_POPULATIONS_SQL = (
    f"SELECT state, sum(pop) AS population FROM {VIEW} GROUP BY state"
)

_POPULATION_REPORT_SQL = """
    SELECT 'one_state' AS report, :state AS state_code,
           sum(population) FILTER (WHERE state = :state) AS population
    FROM {states}
    UNION ALL
    (SELECT 'top_states', state, population
     FROM {states}
     ORDER BY population DESC NULLS LAST, state NULLS LAST
     LIMIT :k)
"""


def parse(lines: DataFrame, schema: StructType = SCHEMA) -> DataFrame:
    """Parse lines that are a single JSON object and drop the rest. Type mismatches become null."""
    parsed = _with_json_object(lines, schema).filter(F.col("_object").isNotNull())
    return parsed.select(
        *(
            cast_member(F.col("_object")[f.name], f.dataType).alias(f.name)
            for f in schema
        )
    )


def validate(lines: DataFrame) -> DataFrame:
    """Add a validation ``outcome`` and the ``SCHEMA`` fields, populated only for ``loaded`` lines.

    The other outcomes are ``blank``, ``broken`` (not a single valid JSON object) and ``bad_type``.
    """
    fields = {
        field.name: (F.col("_object")[field.name], field.dataType) for field in SCHEMA
    }
    outcome = (
        F.when(is_blank(F.col("line")), "blank")
        .when(F.col("_object").isNull(), "broken")
        .when(
            reduce(
                operator.and_, (member_matches_type(*spec) for spec in fields.values())
            ),
            "loaded",
        )
        .otherwise("bad_type")
    )
    typed_columns = {
        name: F.when(F.col("outcome") == "loaded", value.try_cast(data_type))
        for name, (value, data_type) in fields.items()
    }
    validated = with_computed(_with_json_object(lines, SCHEMA), "outcome", outcome)
    return validated.withColumns(typed_columns).drop("_object")


def populous(areas: DataFrame, threshold: int = POPULATION_THRESHOLD) -> DataFrame:
    """Return areas with a population greater than ``threshold``."""
    populous_areas = areas.filter(F.col("pop") > threshold).select(*SCHEMA.fieldNames())
    return populous_areas.withColumnRenamed("state", "state_code")


def filter_populous_with_sql(
    areas: DataFrame, threshold: int = POPULATION_THRESHOLD
) -> DataFrame:
    """Run the SQL equivalent of ``populous``. Leaves ``areas`` registered as temp view ``VIEW``."""
    areas.createOrReplaceTempView(VIEW)
    return areas.sparkSession.sql(_POPULOUS_SQL, {"above": threshold})


def build_population_report(
    areas: DataFrame, state: str = REPORT_STATE, k: int = 5
) -> DataFrame:
    """Return the population of ``state`` and of the ``k`` most populous states.

    Registers ``areas`` as temp view ``VIEW``.
    """
    spark = areas.sparkSession
    areas.createOrReplaceTempView(VIEW)
    state_populations = spark.sql(_STATE_POPULATIONS_SQL)
    return spark.sql(
        _POPULATION_REPORT_SQL, {"state": state, "k": k}, states=state_populations
    )


def _with_json_object(lines: DataFrame, schema: StructType) -> DataFrame:
    return with_computed(
        lines, "_object", parse_json_object(F.col("line"), schema.fieldNames())
    )
