from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from modelyard.functions.columns import quoted
from modelyard.models.features import (
    Identity,
    OneHot,
    OneHotModel,
    TabularFeatures,
    get_indicator_columns,
    spend_and_plan_features,
)
from modelyard.models.packaged import load_stages, save_stages
from modelyard.operators.labels import describe_labels, feature_columns
from modelyard.operators.transform_checks import dry_run, transform_splits
from modelyard.plans.preparation import write_transformed
from modelyard.queries import features
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    march_timestamp,
    collect_rows,
    table,
)

ACCOUNT_SCHEMA = "monthly_spend double, plan_type string"


@pytest.fixture
def train(spark):
    return spark.createDataFrame(
        [(1.0, "pro"), (2.0, "basic"), (3.0, "pro"), (10.0, None), (None, "basic")],
        ACCOUNT_SCHEMA,
    )


def test_example_transformer_fits_on_train_split_only(spark, train):
    test_df = spark.createDataFrame(
        [(None, "pro"), (NAN, "basic"), (5.0, None), (5.1, "team")], ACCOUNT_SCHEMA
    )
    result_df = transform_splits(
        spend_and_plan_features(), {"train": train, "test": test_df}
    )["test"]
    assert result_df.columns == [
        "monthly_spend",
        "plan_type_basic",
        "plan_type_pro",
        "spend_is_high",
    ]
    assert_rows_equal(
        result_df, [(2.5, 0, 1, 0), (2.5, 1, 0, 0), (5.0, 0, 0, 0), (5.1, 0, 0, 1)]
    )


def test_no_imputation_or_high_flag_when_all_train_values_are_missing(spark):
    model = spend_and_plan_features().fit(
        spark.createDataFrame([(NAN, None), (None, None)], ACCOUNT_SCHEMA)
    )
    assert_rows_equal(
        model.transform(
            spark.createDataFrame([(NAN, "a"), (9.0, "b")], ACCOUNT_SCHEMA)
        ),
        [(None, 0), (9.0, 0)],
    )


def test_tabular_features_are_always_finite_numbers(spark):
    rows = [(INF, None, True, "a"), (1.0, None, None, None), (4.0, None, True, "b")]
    df = spark.createDataFrame(rows, "x double, y int, z boolean, c string")
    expected = [(2.5, 0.0, 1.0, 1, 0), (1.0, 0.0, 1.0, 0, 0), (4.0, 0.0, 1.0, 0, 1)]
    assert_rows_equal(TabularFeatures().fit(df).transform(df), expected)


def test_edge_case_categories_get_distinct_columns_in_dataframes_and_tables(
    spark, workspace
):
    plans = sorted(
        [
            "pro",
            "Pro",
            "pro_2",
            "pro ",
            "",
            "${x}",
            "a.b",
            "a,b",
            "`q`",
            'o\'s "gold"',
            "léger",
            "léger",
        ]
    )
    df = spark.createDataFrame(list(enumerate(plans)), "number int, plan string")
    expected = [
        (i, *[int(i == j) for j in range(len(plans))]) for i in range(len(plans))
    ]
    encoded_df = OneHot(inputCol="plan").fit(df).transform(df)
    written_df = write_transformed(workspace, {"train": df}, OneHot(inputCol="plan"))[
        "train"
    ]
    for result_df in (encoded_df, written_df):
        assert list(get_indicator_columns(result_df)) == [
            f"plan_{plan}" for plan in plans
        ]
        assert_rows_equal(
            result_df.selectExpr(
                "number", *map(quoted, get_indicator_columns(result_df).values())
            ),
            expected,
        )


def test_one_hot_rejects_too_many_categories(spark):
    with pytest.raises(ValueError, match="more than 5"):
        OneHot(inputCol="id", maxCategories=5).fit(spark.range(6))


def test_fitted_stages_round_trip_in_mllib_and_manifest_formats(spark, train, tmp_path):
    sql_stage = SQLTransformer(
        statement="SELECT *, 2 * monthly_spend AS doubled FROM __THIS__"
    )
    model = Pipeline(stages=[spend_and_plan_features(), sql_stage]).fit(train)
    model.save(str(tmp_path / "mllib"))
    save_stages(spark, str(tmp_path / "manifest"), [model])
    for loaded_model in (
        PipelineModel.load(str(tmp_path / "mllib")),
        load_stages(spark, str(tmp_path / "manifest")),
    ):
        assert_rows_equal(
            loaded_model.transform(train), collect_rows(model.transform(train))
        )


def test_load_stages_rejects_version_mismatch(spark, train, tmp_path, monkeypatch):
    save_stages(spark, str(tmp_path / "stages"), [spend_and_plan_features().fit(train)])
    monkeypatch.setattr(OneHotModel, "version", "2.0")
    with pytest.raises(ValueError, match="version 1.0.*OneHotModel.*2.0"):
        load_stages(spark, str(tmp_path / "stages"))


class StubTransformer:
    def __init__(self, transform_fn):
        self.transform = transform_fn


class FitsNothing:
    def fit(self, df):
        return None


@pytest.mark.parametrize(
    ("transformer", "error", "message"),
    [
        (object(), AttributeError, "lacks the methods fit and transform"),
        (FitsNothing(), AttributeError, "FitsNothing.*lacks the method transform"),
        (StubTransformer(lambda df: None), ValueError, "train gave NoneType"),
        (StubTransformer(lambda df: df.select()), ValueError, "train left no columns"),
        (
            StubTransformer(lambda df: df.filter("id < 5")),
            ValueError,
            "val left no rows",
        ),
        (
            StubTransformer(
                lambda df: df.select(F.nvl(1 / (F.col("id") - 6), F.lit(0.0)))
            ),
            Exception,
            "DIVIDE_BY_ZERO",
        ),
    ],
)
def test_dry_run_raises_descriptive_errors(spark, transformer, error, message):
    with pytest.raises(error, match=message):
        dry_run(transformer, {"train": spark.range(5), "val": spark.range(5, 8)})


def test_dry_run_counts_missing_values_of_any_type(spark):
    df = spark.createDataFrame(
        [(NAN, None, {"a": 1}), (INF, "", None)],
        "x double, `a.b` string, m map<string, int>",
    )
    assert_rows_equal(dry_run(Identity(), {"train": df}), [("train", 2, 3, 3)])


def test_write_transformed_overwrites_schema_and_records_lineage(workspace, train):
    write_transformed(workspace, {"train": train, "val": train}, Identity())
    written_splits = write_transformed(
        workspace, {"train": train}, spend_and_plan_features()
    )
    assert "spend_is_high" in written_splits["train"].columns
    assert not workspace.exists("val_transformed")
    properties = workspace.properties("train_transformed")
    assert (properties["data_transformed"], properties["transformer"]) == (
        "true",
        "TabularFeatures",
    )
    assert datetime.fromisoformat(properties["transformed_at"]).tzinfo == UTC


def test_empty_transformed_split_aborts_write(workspace, train):
    with pytest.raises(ValueError, match="test left no rows"):
        write_transformed(
            workspace, {"train": train, "test": train.filter("false")}, Identity()
        )
    assert not workspace.exists("train_transformed")


@pytest.mark.parametrize(
    ("data_type", "values", "expected"),
    [
        ("int", [0, 1, 1], ("binary", "classification", 0, True)),
        ("boolean", [True, None], ("binary", "classification", 1, False)),
        ("string", ["a", "A", "a "], ("multiclass", "classification", 0, True)),
        ("double", [1.0, 2.0, 1e300], ("multiclass", "classification", 0, True)),
        ("double", [0.0, -0.0, 1.0, INF], ("binary", "classification", 1, False)),
        ("double", [1.0, -2.5], ("continuous", "regression", 0, True)),
        ("double", [1.5, NAN, None], ("continuous", "regression", 2, False)),
        ("decimal(5, 2)", [Decimal("1.25")], ("continuous", "regression", 0, True)),
        ("timestamp", [march_timestamp(1)], ("unknown", None, 0, False)),
    ],
)
def test_describe_labels_infers_label_type(spark, data_type, values, expected):
    df = spark.createDataFrame([(value,) for value in values], f"y {data_type}")
    assert_rows_equal(
        describe_labels(df, ["y"]).drop("label_name", "n_valid"), [expected]
    )


def test_missing_label_column_raises(train):
    assert feature_columns(train, "plan_type") == ["monthly_spend"]
    with pytest.raises(ValueError, match="no column target"):
        feature_columns(train, "target")


def test_approximate_imputation_uses_single_value_near_median(spark, folder):
    spend = table(folder, "train_set").monthly_spend.dropna()
    result_df = features.impute_median_approx(spark, folder)
    assert result_df.count() == sum(
        len(table(folder, f"{split}_set")) for split in ("train", "val", "test")
    )
    assert result_df.filter(
        "known_spend != filled_spend OR isnan(known_spend)"
    ).isEmpty()
    [(fill_value,)] = (
        result_df.filter("known_spend IS NULL")
        .select("filled_spend")
        .distinct()
        .collect()
    )
    assert (
        max((spend < fill_value).sum(), (spend > fill_value).sum())
        <= 0.501 * len(spend) + 1
    )


def test_max_categories_is_configurable(spark):
    df = spark.range(3).selectExpr("string(id) AS plan")
    assert len(TabularFeatures(maxCategories=3).fit(df).transform(df).columns) == 3
    with pytest.raises(ValueError, match="more than 2"):
        TabularFeatures(maxCategories=2).fit(df)
