import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from modelyard.functions import payloads
from modelyard.models.scorecards import INPUT_SCHEMA
from modelyard.operators.requests import (
    build_baseline_request,
    parse_and_validate_requests,
    batch_rows_into_requests,
    explode_request_records,
)
from modelyard.queries import monitoring, serving
from modelyard.queries.tables import FEATURES, load
from tests.support import INF, NAN, assert_rows_equal, logical_plan, collect_rows

# Synthetic responses, many deliberately malformed, mapped to their expected predictions.
RESPONSE_CASES = {
    '{"predictions":[1.5,2]}': [1.5, 2.0],
    '{\n "predictions" : [ "2.5" , 6.5e+03, -1E-2 ]\n} ': [2.5, 6500.0, -0.01],
    '{"predictions":[0.30000000000000004]}': [0.30000000000000004],
    '{"shadow":{"predictions":[0]},"predictions":[7]}': [7.0],
    '{"predictions":[null,"yes","NaN","Infinity",1e999,"1d",true,[1],{"a":1},"",3]}': [
        None
    ]
    * 10
    + [3.0],
    '{"predictions":[' + ",".join(["-0.5"] * 100_000) + "]}": [-0.5] * 100_000,
    '{"predictions":[1,' + "9" * 400 + "]}": [1.0, None],
    '{"predictions":[01]}': None,
    '{"predictions":[1,]}': None,
    '{"predictions":[]}': [],
    '{"predictions":5}': None,
    '{"predictions":"[1]"}': None,
    '{"Predictions":[1]}': None,
    '[{"predictions":[1]}]': None,
    '{"error":"x"}': None,
    '{"predictions":[1.5,2': None,
    '{"predictions":[1],"x":': None,
    '{"predictions":[1]} and more': None,
    '{"predictions":[1]}}': None,
    '{"predictions":[1]},{"predictions":[2]}': None,
    '{"predictions":[1.5]},"k":1': None,
    '{"predictions":[1.5]},0] and more': None,
    '{"predictions":[1.5]}]': None,
    '{"predictions":[1.5],"a":1,"a":2}': [1.5],
    '{"predictions":[1],"predictions":[2]}': [2.0],
    "{'predictions':[1]}": None,
    "": None,
    None: None,
}

# Synthetic requests mapped to (verdict, record count, invalid record count, first invalid position).
REQUEST_CASES = {
    '{"dataframe_records":[{"plan_type":"a","monthly_spend":1.5,"tenure_months":2},{}]}': (
        "ok",
        2,
        0,
        None,
    ),
    '{"dataframe_records":[{"monthly_spend":null,"Tenure_months":"x","more":{"plan_type":1}}]}': (
        "ok",
        1,
        0,
        None,
    ),
    '{"dataframe_records":[{"monthly_spend":1e999,"tenure_months":2.5e1}]}': (
        "ok",
        1,
        0,
        None,
    ),
    '{"dataframe_records":[{},{"monthly_spend":"1"},{"plan_type":1},{"tenure_months":true}]}': (
        "bad_record",
        4,
        3,
        1,
    ),
    '{"dataframe_records":[null,[],3,"x",{"plan_type":["a"]}]}': (
        "bad_record",
        5,
        5,
        0,
    ),
    '{"dataframe_records":[]}': ("no_records", 0, 0, None),
    '{"dataframe_records":{"plan_type":"a"}}': ("no_records", 0, 0, None),
    '{"inputs":[{}]}': ("no_records", 0, 0, None),
    "null": ("no_records", 0, 0, None),
    '{"dataframe_records":[{}': ("not_json", 0, 0, None),
    '{"dataframe_records":[{': ("not_json", 0, 0, None),
    '{"dataframe_records":[{"monthly_spend":1}]},"k":1': ("not_json", 0, 0, None),
    '{"dataframe_records":[{"monthly_spend":1,"note":1,"note":2}]}': ("ok", 1, 0, None),
    " ": ("not_json", 0, 0, None),
    None: ("not_json", 0, 0, None),
}


def test_parses_only_finite_predictions_from_well_formed_responses(spark):
    responses_df = spark.createDataFrame(
        [(response,) for response in RESPONSE_CASES], "response string"
    )
    for row in responses_df.select(
        "response", payloads.all_predictions(), F.expr(payloads.first_prediction_sql())
    ).collect():
        expected = RESPONSE_CASES[row.response]
        assert row[1:] == (expected, expected[0] if expected else None), row.response


def test_request_validation_returns_first_matching_verdict(spark):
    requests_df = spark.createDataFrame(
        [(request,) for request in REQUEST_CASES], "request string"
    )
    validated_df = (
        parse_and_validate_requests(requests_df, INPUT_SCHEMA)
        .withColumn("count", payloads.record_count())
        .drop("records")
    )
    assert_rows_equal(
        validated_df,
        [
            (request, *expected, expected[1])
            for request, expected in REQUEST_CASES.items()
        ],
    )


def test_validates_arbitrary_input_names_and_types(spark):
    input_schema = StructType().add("is.new", "boolean").add("n", "integer")
    bodies = [
        ('{"dataframe_records":[{"is.new":true,"n":2}]}',),
        ('{"dataframe_records":[{"is.new":"true"}]}',),
    ]
    assert_rows_equal(
        explode_request_records(
            spark.createDataFrame(bodies, "request string"), input_schema, []
        ),
        [(0, True, 2.0)],
    )


def test_batched_rows_round_trip_without_precision_loss(spark):
    values = [('"é" \\ \n', 0.1 + 0.2), ("", 1e-300), (None, NAN), (" a ", INF)] * 6
    df = spark.createDataFrame(
        [(*value, 1) for value in values], "text string, x double, label int"
    )
    requests_df = batch_rows_into_requests(df, ["text", "x"], 5)
    batches = [
        json.loads(row.request)["dataframe_records"] for row in requests_df.collect()
    ]
    assert sorted(map(len, batches)) == [4, 5, 5, 5, 5]
    assert {tuple(record) for batch in batches for record in batch} == {("text", "x")}
    expected = [(text, x if x < INF else None) for text, x in values]
    assert_rows_equal(
        explode_request_records(requests_df, df.drop("label").schema, []).drop(
            "position"
        ),
        expected,
        tolerance=0,
    )


def test_baseline_request_includes_all_rows_of_small_table(spark):
    assert_rows_equal(
        build_baseline_request(spark.range(2), ["id"]),
        [(2, '{"dataframe_records":[{"id":0},{"id":1}]}')],
    )


def features_without_nan(spark, folder, table_name):
    return collect_rows(
        load(spark, folder, table_name).select(*FEATURES).replace(NAN, None)
    )


def test_baseline_request_contains_ten_validation_rows(spark, folder):
    [(n_records, request)] = serving.build_requests(spark, folder).collect()
    records = json.loads(request)["dataframe_records"]
    assert n_records == len(records) == 10
    assert all(list(record) == FEATURES for record in records)
    assert {tuple(record.values()) for record in records} <= set(
        features_without_nan(spark, folder, "val_set")
    )
    assert (
        build_baseline_request(load(spark, folder, "val_set").repartition(7), FEATURES)
        .first()
        .request
        == request
    )


def test_batches_all_subscribers_into_requests_of_ten(spark, folder):
    result_df = serving.pack_requests(spark, folder)
    expected = features_without_nan(spark, folder, "subscribers")
    assert_rows_equal(result_df.select(*FEATURES), expected, tolerance=0)
    batch_sizes = [
        row[1]
        for row in result_df.groupBy("request_id").agg(F.max("position") + 1).collect()
    ]
    assert sorted(batch_sizes) == [(len(expected) - 1) % 10 + 1] + [10] * (
        (len(expected) - 1) // 10
    )


@pytest.mark.parametrize(
    "query",
    [
        monitoring.parse_payload,
        monitoring.parse_all_predictions,
        monitoring.usage_summary,
        monitoring.daily_profile_approx,
        monitoring.version_profile,
        monitoring.validation_drift,
        serving.check_request_signature,
    ],
)
def test_each_payload_is_parsed_once(spark, small_folder, query):
    assert logical_plan(query(spark, small_folder)).count("parseJson") == 1
