import pytest
from pyspark.sql import functions as F

from modelyard.models.kinds import ModelKind
from modelyard.models.scorecards import Scorecards
from modelyard.operators import promotion, selection
from modelyard.operators.metrics import STANDARD_METRICS
from modelyard.operators.promotion import VERSION_KEY
from modelyard.plans import registry
from tests.made_up import make_versions_df, with_constant_models
from tests.support import INF, NAN, assert_rows_equal, march_timestamp, collect_rows

RMSE = STANDARD_METRICS["rmse"]
R2 = STANDARD_METRICS["r2"]
LABELLED_SCHEMA = (
    "plan_type string, monthly_spend double, tenure_months int, label double"
)
COEFFICIENTS_SCHEMA = "spend_median double, intercept double, spend_weight double, tenure_weight double, plan_weights map<string, double>"


def make_trials_df(spark, *values):
    schema = "batch_id string, family string, trial_number int, primary_metric string, metrics map<string, double>"
    return spark.createDataFrame(values, schema).withColumns(
        {
            "experiment": F.lit("m"),
            "run_id": F.concat_ws("/", "batch_id", "family", "trial_number"),
        }
    )


@pytest.fixture
def test_rows(spark):
    return spark.createDataFrame(
        [(None, None, None, 9.0), (None, None, None, 11.0)], LABELLED_SCHEMA
    )


def test_selects_best_trials_by_primary_metric_and_excludes_failures(spark):
    scored_df = selection.get_scored_trials(
        make_trials_df(
            spark,
            ("1", "b", 0, "rmse", {"rmse": 1.0}),
            ("1", "a", 2, "rmse", {"rmse": 1.0}),
            ("1", "a", 1, "rmse", {"rmse": 1.0}),
            ("1", "a", 0, "rmse", {"rmse": -INF}),
            ("1", "c", 0, "rmse", None),
            ("2", "a", 0, "f1_score", {"f1": 0.5}),
            ("2", "a", 1, "f1", {"f1": 0.9}),
            ("2", "a", 2, "f1", {"f1": NAN}),
            ("3", "a", 0, "RMSE", {"RMSE": 1.0, "rmse": 1.0}),
            ("3", "a", 1, None, {"rmse": 1.0}),
        )
    )
    best_trials_df = selection.best_per_study(scored_df).select("run_id", "n_scored")
    assert_rows_equal(best_trials_df, [("1/a/1", 2), ("1/b/0", 1), ("2/a/1", 2)])
    assert_rows_equal(
        selection.best_per_batch(scored_df).select("run_id", "n_families"),
        [("1/a/1", 2), ("2/a/1", 1)],
    )


def test_formats_params_as_sorted_key_value_pairs(spark):
    params_df = spark.createDataFrame(
        [({"a_b": "1", "a": None, "Z": "x"},), ({},), (None,)],
        "params map<string, string>",
    )
    assert_rows_equal(
        params_df.select(selection.format_params(F.col("params"))),
        [("Z=x,a=,a_b=1",), ("",), (None,)],
    )


@pytest.mark.parametrize(
    ("metric", "champion", "challenger", "promoted"),
    [
        (RMSE, 10.0, 9.0, True),
        (RMSE, 10.0, 11.0, False),
        (RMSE, 10.0, 10.0 - 1e-10, False),
        (RMSE, 0.0, 0.0, False),
        (RMSE, NAN, 9.0, False),
        (RMSE, 10.0, None, False),
        (R2, -0.9, -0.8, True),
        (R2, 0.8, 0.7, False),
        (R2, 0.8, NAN, False),
    ],
)
def test_promotes_challenger_only_if_strictly_better(
    spark, metric, champion, challenger, promoted
):
    values = [
        ("m", 1, march_timestamp(1), champion),
        ("m", 3, None, challenger),
        ("new", 1, None, challenger),
    ]
    schema = (
        f"model_name string, version int, promoted_at timestamp, {metric.name} double"
    )
    scored_df = spark.createDataFrame(values, schema)
    decisions_df = promotion.decide_promotions(scored_df, metric).select(
        "model_name", "promoted", "new_champion"
    )
    assert_rows_equal(
        decisions_df, [("m", promoted, 3 if promoted else 1), ("new", True, 1)]
    )


def test_simulated_promotions_compare_against_champion_not_running_best(spark):
    scores = {
        "creeping": [0.5, 0.5 + 6e-10, 0.5 + 12e-10, 0.4, INF, 0.6],
        "unscored first": [NAN, 0.9, 0.95],
    }
    values = [
        (name, 2 * i, r2)
        for name, r2_scores in scores.items()
        for i, r2 in enumerate(r2_scores)
    ]
    simulated_df = promotion.simulate_promotions(
        spark.createDataFrame(values, "model_name string, version int, r2 double"), R2
    )
    decisions = simulated_df.orderBy(*VERSION_KEY).collect()
    assert [row.champion_after for row in decisions] == [0, 0, 4, 4, 4, 10, 0, 0, 0]
    assert [row.version for row in decisions if row.promoted] == [0, 4, 10, 0]


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", 1.0, 1, 5.0)],
        [("a", 1.0, 1, 5.0), ("b", 2.0, None, 5.0)],
        [
            ("a", 1e9 + 1, 1, 2e9 + 9),
            ("b", 1e9 + 2, 3, 2e9 + 8),
            (None, 1e9 + 4, 0, 2e9 + 9),
        ],
        [
            ("a", 0.0, 1, 7.0),
            ("A", NAN, 3, 2.5),
            (None, INF, None, -4.0),
            ("b", 8.0, 2, 30.0),
            ("b", 8.0, 2, 30.0),
        ],
    ],
    ids=[
        "no rows",
        "one row",
        "constant label",
        "perfect fit far from zero",
        "odd rows",
    ],
)
def test_scorecard_metrics_match_row_level_scoring(spark, rows):
    scorecards = [
        (0, 3.0, 1.0, 2.0, 1.0, {"a": 5.0, "unseen": 9.0, "b": None}),
        (1, 0.0, 5.0, 0.0, 0.0, None),
        (2, NAN, 1.0, 0.5, 0.0, {"unseen": NAN}),
        (3, 1.0, INF, 1.0, 1.0, {}),
        (4, 1.0, -2.0, 1.5, -1.0, {"b": INF}),
    ]
    score_args = (
        spark.createDataFrame(scorecards, f"id int, {COEFFICIENTS_SCHEMA}"),
        ["id"],
        spark.createDataFrame(rows, LABELLED_SCHEMA),
    )
    metrics = [RMSE, R2, STANDARD_METRICS["mse"]]
    expected_df = ModelKind.score(Scorecards(), *score_args, metrics).select(
        "id", "rmse", "r2", "mse"
    )
    assert_rows_equal(
        Scorecards().score(*score_args, metrics).select("id", "rmse", "r2", "mse"),
        collect_rows(expected_df),
    )


def test_rmse_is_numerically_stable_when_plan_weights_cancel_intercept(spark):
    scorecard_df = spark.createDataFrame(
        [(0, 0.0, 7.7e11, 0.0, 0.0, {"a": -7.7e11, "b": -7.7e11})],
        f"id int, {COEFFICIENTS_SCHEMA}",
    )
    labelled_df = spark.createDataFrame(
        [("a", 1.0, 1, -1.0), ("b", 2.0, 2, 0.0), ("b", 3.0, 3, 1.0)], LABELLED_SCHEMA
    )
    assert_rows_equal(
        Scorecards().score(scorecard_df, ["id"], labelled_df, [RMSE]).select("rmse"),
        [((2 / 3) ** 0.5,)],
    )


def test_reevaluating_batch_does_not_register_duplicate_version(
    spark, workspace, test_rows
):
    registry.import_versions(
        workspace, make_versions_df(spark, ("m", 4, march_timestamp(1), 0.0))
    )

    def evaluate_and_register(batch_id):
        trials_df = make_trials_df(
            spark,
            (batch_id, "a", 0, "rmse", {"rmse": 1.0}),
            (batch_id, "a", 1, "rmse", {"rmse": 2.0}),
        )
        runs_df = with_constant_models(
            trials_df.withColumn("intercept", F.when(F.col("trial_number") == 1, 10.0))
        )
        scored_df = registry.score_best_runs(
            workspace, runs_df, Scorecards(), test_rows
        )
        return collect_rows(
            registry.register_runs(workspace, scored_df, Scorecards()).select(
                "run_id", "test_score", "version"
            )
        )

    assert (
        evaluate_and_register("x") == evaluate_and_register("x") == [("x/a/1", 1.0, 5)]
    )
    assert evaluate_and_register("y") == [("y/a/1", 1.0, 6)]
    assert workspace.read(registry.VERSIONS_TABLE).count() == 3
    assert_rows_equal(
        workspace.read(registry.TEST_SCORES_TABLE),
        [(run_id, "test_rmse", 2, 1.0) for run_id in ("x/a/1", "y/a/1")],
    )
    with pytest.raises(ValueError, match="Unknown metric"):
        registry.score_best_runs(
            workspace, make_trials_df(spark), Scorecards(), test_rows, "auc"
        )


def test_promotion_is_idempotent_and_retains_all_versions(spark, workspace, test_rows):
    versions = [("better", 1, march_timestamp(1), 0.0), ("better", 2, None, 10.0)]
    versions += [("worse", 1, march_timestamp(1), 10.0), ("worse", 2, None, 0.0)]
    registry.import_versions(workspace, make_versions_df(spark, *versions))
    for _ in range(2):
        registry.evaluate_challengers(workspace, Scorecards(), test_rows, RMSE)
    versions_df = registry.read_versions(workspace)
    assert (versions_df.count(), workspace.read(registry.DECISIONS_TABLE).count()) == (
        4,
        2,
    )
    assert_rows_equal(
        promotion.get_champions(versions_df).select(*VERSION_KEY),
        [("better", 2), ("worse", 1)],
    )
