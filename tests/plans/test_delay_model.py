"""Validate the delay model against a direct least-squares solution and on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tallymill.plans import delay_model
from tallymill.queries.fire_calls import fire_delay_regression
from tests import samples
from tests.support import to_multiset, collect_rows

EARLY, LATE = "06/01/2018", "06/01/2019"


def scored(spark, records):
    flagged_df = delay_model.with_training_flag(samples.calls(spark, *records))
    return delay_model.score(flagged_df, delay_model.fit(flagged_df))


def test_model_minimizes_training_error_and_generalizes(spark, data_dir):
    tables_dir = data_dir / "sf0.01"
    calls_pdf = pd.read_parquet(tables_dir / "fire_calls.parquet")
    padded_dates = calls_pdf.call_date.where(calls_pdf.call_date.str.len() == 10)
    years = pd.to_datetime(padded_dates, format="%m/%d/%Y", errors="coerce").dt.year
    training_pdf = calls_pdf[(years < 2019) & np.isfinite(calls_pdf.delay_minutes)]
    design_matrix = pd.get_dummies(
        training_pdf[list(delay_model.CATEGORICAL_FEATURES)].astype(object),
        dummy_na=True,
    )
    design_matrix = design_matrix.assign(
        sequence=training_pdf[delay_model.SEQUENCE_FEATURE].fillna(0)
    ).to_numpy(float)
    delays = training_pdf.delay_minutes.to_numpy(float)
    min_mse = np.mean(
        (design_matrix @ np.linalg.lstsq(design_matrix, delays)[0] - delays) ** 2
    )

    predictions_df = fire_delay_regression(spark, str(tables_dir))
    errors = {
        row.in_training: row for row in delay_model.errors(predictions_df).collect()
    }
    assert (predictions_df.count(), errors[True].n) == (
        len(calls_pdf),
        len(training_pdf),
    )
    assert errors[True].rmse ** 2 == pytest.approx(min_mse, rel=1e-4)
    assert errors[False].rmse < calls_pdf.drop(training_pdf.index).delay_minutes.std()


def test_recovers_exact_linear_relationship_regardless_of_held_out_delays(
    spark, either_size
):
    effects = {None: 4.0, "null": 1.0, "": 2.0, "=": -1.0}
    choose = random.Random(5).choice
    records = []
    for i in range(80):
        call_type = choose(list(effects))
        sequence = choose([None, 1, 2, 5])
        true_delay = 3 + effects[call_type] + 0.5 * (sequence or 0)
        call_date, delay = choose(
            [(EARLY, true_delay)] * 4 + [(LATE, 1e6), (EARLY, math.inf), ("?", 1e6)]
        )
        features = {
            "call_type": call_type,
            delay_model.SEQUENCE_FEATURE: sequence,
            "final_priority": i % 2,
        }
        records.append(
            {
                "row_id": str(true_delay),
                "call_date": call_date,
                "delay_minutes": delay,
                **features,
            }
        )
    rows = scored(spark, records).collect()
    assert len(rows) == len(records)
    for row in rows:
        assert row.predicted_delay == pytest.approx(float(row.row_id), abs=1e-3)


@pytest.mark.parametrize("delay", [0.0, 2.5])
def test_single_training_row_gives_constant_prediction_for_unseen_categories(
    spark, delay
):
    records = [
        {"call_date": EARLY, "delay_minutes": delay},
        {"call_date": LATE, "call_type": "New"},
    ]
    predictions_df = scored(spark, records).select("in_training", "predicted_delay")
    assert to_multiset(predictions_df) == to_multiset([(True, delay), (False, delay)])


def test_predictions_are_null_without_training_rows(spark):
    predictions_df = scored(spark, [{"call_date": LATE, "delay_minutes": 1.0}])
    assert collect_rows(predictions_df.select("in_training", "predicted_delay")) == [
        (False, None)
    ]
