"""Champion/challenger selection and model promotion rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.columns import column, finite_or_null, is_finite
from modelyard.operators.metrics import Metric
from modelyard.operators.selection import first_per_group

VERSION_KEY = ["model_name", "version"]

# Floating-point sums vary slightly with partitioning, so improvements below this tolerance count as ties.
TIE_MARGIN = 1e-9


def get_champions(versions: DataFrame) -> DataFrame:
    """Return the highest promoted version of each model."""
    return get_challengers(versions.filter(F.col("promoted_at").isNotNull()))


def get_challengers(versions: DataFrame) -> DataFrame:
    """Return the highest version of each model."""
    return first_per_group(versions, ["model_name"], ["version"], last=True)


def get_champions_and_challengers(versions: DataFrame) -> DataFrame:
    """Return each model's champion and challenger (a single row if there is no champion or they are the same)."""
    return (
        get_champions(versions)
        .unionByName(get_challengers(versions))
        .dropDuplicates(VERSION_KEY)
    )


def decide_promotions(scored_versions: DataFrame, metric: Metric) -> DataFrame:
    """Return one promotion decision per model.

    Expects the output of :func:`get_champions_and_challengers`, scored on the same rows. The challenger is promoted
    if there is no champion, or if it outperforms the champion by more than a relative margin.
    """
    version_score = F.struct("version", column(metric.name).alias("score"))
    pairs = scored_versions.groupBy("model_name").agg(
        F.max(version_score).alias("challenger"),
        F.max(F.when(F.col("promoted_at").isNotNull(), version_score)).alias(
            "champion"
        ),
    )
    challenger = F.col("challenger")
    champion = F.col("champion")
    margin = TIE_MARGIN * F.abs(champion["score"])
    promoted = champion.isNull() | _outperforms(
        metric.loss(challenger["score"]), metric.loss(champion["score"]), margin
    )
    return pairs.select(
        "model_name",
        challenger["version"].alias("challenger_version"),
        champion["version"].alias("champion_version"),
        F.lit(metric.name).alias("metric"),
        challenger["score"].alias("challenger_score"),
        champion["score"].alias("champion_score"),
        promoted.alias("promoted"),
        F.when(promoted, challenger["version"])
        .otherwise(champion["version"])
        .alias("new_champion"),
    )


def simulate_promotions(scored_versions: DataFrame, metric: Metric) -> DataFrame:
    """Replay the promotion rule in version order, adding ``promoted`` and ``champion_after``.

    The first version is always promoted. Later versions must outperform the current champion by more than an
    absolute margin. Each decision depends on earlier ones, so this is computed as a fold. Only a version that
    improves on all previous versions can be promoted, so the fold is limited to that small subset.
    """
    version_window = Window.partitionBy("model_name").orderBy("version")
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    loss = finite_or_null(metric.loss(column(metric.name)))
    is_new_best = (F.row_number().over(version_window) == 1) | (
        loss < F.min(loss).over(preceding_window)
    )
    candidates = F.col("_records")
    champion = F.aggregate(
        candidates,
        candidates[0],
        lambda acc, candidate: F.when(
            _outperforms(candidate["loss"], acc["loss"], F.lit(TIE_MARGIN)), candidate
        ).otherwise(acc),
    )
    return (
        scored_versions.withColumn(
            "_record", F.when(is_new_best, F.struct("version", loss.alias("loss")))
        )
        .withColumn("_records", F.collect_list("_record").over(cumulative_window))
        .withColumn("champion_after", champion["version"])
        .withColumn("promoted", F.col("champion_after") == F.col("version"))
        .drop("_record", "_records")
    )


def check_thresholds(
    scored_versions: DataFrame, thresholds: Mapping[Metric, float]
) -> DataFrame:
    """Return one row per version and metric, with ``score``, ``threshold`` and a ``passed`` flag."""
    checks = [
        F.struct(
            F.lit(metric.name).alias("metric"),
            column(metric.name).alias("score"),
            F.lit(float(threshold)).alias("threshold"),
            metric.passes(column(metric.name), threshold).alias("passed"),
        )
        for metric, threshold in thresholds.items()
    ]
    return scored_versions.select(*VERSION_KEY, F.inline(F.array(*checks)))


def flag_best_version(scored_versions: DataFrame, metric: Metric) -> DataFrame:
    """Add ``is_best``, flagging each model's version with the best finite score. Ties go to the lowest version."""
    score = column(metric.name)
    best_version = F.min_by(
        "version", F.when(is_finite(score), F.struct(metric.loss(score), "version"))
    )
    is_best = best_version.over(Window.partitionBy("model_name")).eqNullSafe(
        F.col("version")
    )
    return scored_versions.withColumn("is_best", is_best)


def _outperforms(loss: Column, baseline_loss: Column, margin: Column) -> Column:
    return is_finite(loss) & is_finite(baseline_loss) & (baseline_loss - loss > margin)
