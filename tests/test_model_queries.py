"""Test model queries against brute-force reference fits or, for randomized models, on holdout accuracy."""

import json

import numpy as np
import pandas as pd
import pytest

from modelyard.queries import serving
from modelyard.queries.tables import NUMERIC_FEATURES
from tests.brute_force import logistic, fit_ridge
from tests.support import assert_rows_equal, collect_rows, table


@pytest.fixture
def train(folder):
    return table(folder, "train_set")


@pytest.fixture
def val(folder):
    return table(folder, "val_set")


def count_labelled_rows(pdf):
    return int(np.isfinite(pdf.target).sum())


def assert_best_is_flagged(trials, loss_fn):
    assert [trial for trial in trials if trial.is_best] == [
        min(trials, key=lambda t: (loss_fn(t), t.trial_number))
    ]


def test_saved_model_returns_predictions_in_record_order(spark, folder, train):
    result_df = serving.replay_on_saved_model(spark, folder)
    verdicts_df = serving.check_request_signature(spark, folder).select(
        "request_id", "verdict"
    )
    assert_rows_equal(
        result_df.select("request_id", "verdict").distinct(), collect_rows(verdicts_df)
    )

    valid_request_ids = {
        row.request_id for row in verdicts_df.where("verdict = 'ok'").collect()
    }
    request_bodies = (
        table(folder, "scoring_requests").set_index("request_id").request.to_dict()
    )
    records = pd.DataFrame(
        {**record, "request_id": request_id, "position": position}
        for request_id in valid_request_ids
        for position, record in enumerate(
            json.loads(request_bodies[request_id])["dataframe_records"]
        )
    )
    plan_by_column = {f"is {plan}": plan for plan in train.plan_type.dropna()}

    def one_hot_encode(pdf):
        return pdf.assign(
            **{name: pdf.plan_type == plan for name, plan in plan_by_column.items()}
        )

    predictions = fit_ridge(
        one_hot_encode(train), [*NUMERIC_FEATURES, *plan_by_column], 1e-3
    )(one_hot_encode(records))
    expected = zip(
        records.request_id, records.position.tolist(), predictions.tolist(), strict=True
    )
    assert_rows_equal(result_df.where("position >= 0").drop("verdict"), expected)
