"""Select the best trials from a hyperparameter tuning history.

A batch is one training job, and a study is one model family within a batch. Trials are selected with ``min_by``,
whose partial aggregation leaves one row per group before the shuffle, so no task has to hold an entire group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.columns import column, is_finite
from modelyard.operators.joins import lookup_join
from modelyard.operators.metrics import METRIC_ALIASES, STANDARD_METRICS, MetricRegistry
from modelyard.runtime import materialize

BATCH_KEY = ["experiment", "batch_id", "metric"]
STUDY_KEY = [*BATCH_KEY, "family"]


def first_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    extra_aggs: Sequence[Column] = (),
    last: bool = False,
) -> DataFrame:
    """Return the first (or ``last``) row per group by ascending ``order_cols``, with the group's ``extra_aggs``."""
    row = F.struct(*[column(name) for name in df.columns if name not in group_cols])
    agg_fn = F.max_by if last else F.min_by
    return (
        df.groupBy(*group_cols)
        .agg(agg_fn(row, F.struct(*order_cols)).alias("_row"), *extra_aggs)
        .select("*", "_row.*")
        .drop("_row")
    )


def get_scored_trials(
    trials: DataFrame,
    metric: str | None = None,
    metrics: MetricRegistry = STANDARD_METRICS,
) -> DataFrame:
    """Return the trials with a finite score, adding ``metric``, ``score`` and ``loss`` (lower is better).

    Uses ``metric`` if given. Otherwise each trial uses its own primary metric, and is dropped if that is unknown.
    """
    if metric is None:
        primary_metric = F.col("primary_metric")
        metric_name = F.coalesce(
            *[
                F.when(primary_metric == alias, canonical)
                for alias, canonical in METRIC_ALIASES.items()
            ],
            primary_metric,
        )
    else:
        metric_name = F.lit(metrics[metric].name)
    score = F.try_element_at("metrics", metric_name)
    loss = F.coalesce(
        *[
            F.when(metric_name == metric_def.name, metric_def.loss(score))
            for metric_def in metrics
        ]
    )
    return trials.withColumns(
        {"metric": metric_name, "score": score, "loss": loss}
    ).filter(is_finite(F.col("loss")))


def best_per_study(scored_trials: DataFrame) -> DataFrame:
    """Return each study's best trial from :func:`get_scored_trials`, with the trial count ``n_scored``.

    Ties go to the earliest trial.
    """
    return first_per_group(
        scored_trials,
        STUDY_KEY,
        ["loss", "trial_number", "run_id"],
        [F.count("*").alias("n_scored")],
    )


def best_per_batch(scored_trials: DataFrame) -> DataFrame:
    """Return each batch's best trial, with the study count ``n_families``. Ties go to the first family by name."""
    return first_per_group(
        best_per_study(scored_trials),
        BATCH_KEY,
        ["loss", "family"],
        [F.count("*").alias("n_families")],
    )


def filter_latest_batches(trials: DataFrame) -> DataFrame:
    """Keep the trials in each experiment's latest batch, chosen by latest trial start, then highest batch id."""
    latest_batches = trials.groupBy("experiment").agg(
        F.max(F.struct("started_at", "batch_id"))["batch_id"].alias("batch_id")
    )
    return lookup_join(
        trials, materialize(latest_batches), ["experiment", "batch_id"], "semi"
    )


def format_params(params: Column) -> Column:
    """Format a parameter map as comma-separated ``key=value`` pairs, sorted by key."""
    keys = F.array_sort(F.map_keys(params))
    return F.array_join(
        F.transform(
            keys, lambda key: F.concat(key, F.lit("="), F.nvl(params[key], F.lit("")))
        ),
        ",",
    )
