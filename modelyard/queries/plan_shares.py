"""Example custom transformer that derives features from per-plan statistics of the training data."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import finite_or_null
from modelyard.models.features import MAX_CATEGORIES
from modelyard.models.stage import Stage, param
from modelyard.operators.quantiles import exact_quantiles, compute_medians
from modelyard.runtime import run_concurrently


class PlanShareEncoder(Stage, Estimator):
    """Learns each plan's relative frequency and median spend, and the global median spend."""

    maxPlans = param("maxPlans", "the most plans to keep in a model; more are an error")
    defaults = {"maxPlans": MAX_CATEGORIES}

    def _fit(self, dataset: DataFrame) -> PlanShareEncoderModel:
        spend_df = dataset.select(
            "plan_type", finite_or_null(F.col("monthly_spend")).alias("spend")
        )
        stats_df = exact_quantiles(
            spend_df, ["plan_type"], "spend", {"median": 0.5}, [F.count("*").alias("n")]
        )
        jobs = [
            stats_df.limit(self["maxPlans"] + 2).collect,
            lambda: compute_medians(spend_df, {"all": F.col("spend")}),
        ]
        groups, global_medians = run_concurrently(dataset.sparkSession, jobs)
        plans = [group for group in groups if group.plan_type is not None]
        n_rows = sum(group.n for group in groups)
        if len(plans) > self["maxPlans"]:
            raise ValueError(f"There are more than {self['maxPlans']} plans.")
        return PlanShareEncoderModel(
            shares={plan.plan_type: plan.n / n_rows for plan in plans},
            planMedians={plan.plan_type: plan.median for plan in plans},
            median=global_medians["all"],
        )


class PlanShareEncoderModel(Stage, Model):
    """Replaces the plan and spend columns with ``plan_share`` (0 for unseen plans) and the imputed ``filled_spend``."""

    shares = param("shares", "each plan's share of the train rows")
    planMedians = param(
        "planMedians",
        "each plan's median spend, which fills a spend that is not finite",
    )
    median = param("median", "the median of all spends, for plans without their own")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spend = F.coalesce(
            finite_or_null(F.col("monthly_spend")),
            self._of_plan("planMedians"),
            F.lit(self["median"]),
        )
        features = {
            "plan_share": F.coalesce(self._of_plan("shares"), F.lit(0.0)),
            "filled_spend": spend,
        }
        return dataset.withColumns(features).drop("plan_type", "monthly_spend")

    def _of_plan(self, param_name: str) -> Column:
        plans = F.lit(list(self[param_name])).cast("array<string>")
        values = F.lit(list(self[param_name].values()))
        return F.try_element_at(
            F.map_from_arrays(plans, values.cast("array<double>")), F.col("plan_type")
        )
