"""Feature engineering stages. Fitting aggregates the training data into a few constants; transforming is a plain
projection that works on both batch and streaming DataFrames."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import (
    HasInputCol,
    HasInputCols,
    HasOutputCol,
    HasOutputCols,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from modelyard.functions.columns import (
    VARIABLE_START,
    column,
    deduplicate_names,
    finite_or_null,
    is_missing,
    quoted,
)
from modelyard.models.stage import Stage, param
from modelyard.operators.labels import FEATURES, LABEL, PREDICTION
from modelyard.operators.quantiles import compute_medians
from modelyard.runtime import run_concurrently

MAX_CATEGORIES = 10_000
HIGH_VALUE_FACTOR = 2
PROBABILITIES = "probabilities"
_INDICATOR = "indicator"


class Identity(Stage, Transformer):
    """No-op transformer for features that need no preprocessing."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset


class MedianImputer(Stage, Estimator, HasInputCols):
    """Computes the medians used to impute null and NaN. For an even count, the middle two values are averaged."""

    exact = param("exact", "exact medians, or approximate ones from a single pass")
    finiteOnly = param(
        "finiteOnly",
        "also replace infinities, and fill a column that has no value at all with 0",
    )
    defaults = {"exact": True, "finiteOnly": False}

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        values = {name: column(name).cast("double") for name in self["inputCols"]}
        if self["finiteOnly"]:
            medians = compute_medians(
                dataset,
                {name: finite_or_null(value) for name, value in values.items()},
                self["exact"],
            )
            return MedianImputerModel(
                medians={name: median or 0.0 for name, median in medians.items()},
                finiteOnly=True,
            )
        return MedianImputerModel(
            medians=compute_medians(dataset, values, self["exact"]), finiteOnly=False
        )


class MedianImputerModel(Stage, Model):
    """Casts the input columns to double and imputes their missing values in place."""

    medians = param("medians", "the fill value of each column")
    finiteOnly = param("finiteOnly", "whether infinities count as missing")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed = {}
        for name, median in self["medians"].items():
            value = column(name).cast("double")
            valid_value = (
                finite_or_null(value)
                if self["finiteOnly"]
                else F.when(~F.isnan(value), value)
            )
            imputed[name] = F.coalesce(valid_value, F.lit(median))
        return dataset.withColumns(imputed)


class OneHot(Stage, Estimator, HasInputCol):
    """Fits a one-hot encoder on a column's distinct values, matched exactly and sorted in ascending order."""

    maxCategories = param(
        "maxCategories",
        "the most columns to make; more categories are an error, not pooled",
    )
    defaults = {"maxCategories": MAX_CATEGORIES}

    def _fit(self, dataset: DataFrame) -> OneHotModel:
        name = self["inputCol"]
        string_df = dataset.select(column(name).cast("string").alias(name))
        categories = collect_distinct_values(string_df, name, self["maxCategories"])
        candidate_names = [
            f"{name}_{category}".replace(VARIABLE_START, "_") for category in categories
        ]
        output_cols = deduplicate_names(candidate_names, taken=dataset.columns)
        return OneHotModel(inputCol=name, categories=categories, outputCols=output_cols)


class OneHotModel(Stage, Model, HasInputCol, HasOutputCols):
    """Replaces a column with a 0/1 indicator ``<column>_<category>`` per category; null or unseen values are all zeros.

    Names that Spark would treat as duplicates or variables are changed; :func:`get_indicator_columns` returns the
    original names.
    """

    categories = param("categories", "the values that have an indicator")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        name = self["inputCol"]
        value = column(name).cast("string")
        indicators = [
            value.eqNullSafe(category)
            .cast("int")
            .alias(output_col, metadata={_INDICATOR: f"{name}_{category}"})
            for category, output_col in zip(
                self["categories"], self["outputCols"], strict=True
            )
        ]
        return dataset.select("*", *indicators).drop(name)


class HighValueFlag(Stage, Transformer, HasInputCol, HasOutputCol):
    """Adds a flag column that is 1 where the value is strictly above twice the given median, and 0 otherwise."""

    median = param("median", "the column's train median, or None if it had no value")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_high = column(self["inputCol"]) > HIGH_VALUE_FACTOR * F.lit(
            self["median"]
        ).cast("double")
        return dataset.withColumn(self["outputCol"], F.when(is_high, 1).otherwise(0))


class TabularFeatures(Stage, Estimator):
    """Imputes numeric columns with their medians, one-hot encodes categorical columns and flags high values.

    By default, every column is processed according to its data type, and the resulting features are all finite.
    """

    numericCols = param(
        "numericCols", "the columns to fill; None for all numbers and booleans"
    )
    categoryCols = param("categoryCols", "the columns to encode; None for all text")
    highValueFlags = param(
        "highValueFlags",
        "the name of each flag to add, and the filled column that it judges",
    )
    finiteOnly = param("finiteOnly", "see MedianImputer")
    maxCategories = param("maxCategories", "see OneHot")
    defaults = {
        "numericCols": None,
        "categoryCols": None,
        "highValueFlags": {},
        "finiteOnly": True,
        **OneHot.defaults,
    }

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        def resolve_columns(param_name: str, data_types: type) -> list[str]:
            inferred_cols = [
                field.name
                for field in dataset.schema
                if isinstance(field.dataType, data_types)
            ]
            return inferred_cols if self[param_name] is None else list(self[param_name])

        numeric_cols = resolve_columns("numericCols", NumericType | BooleanType)
        category_cols = resolve_columns("categoryCols", StringType)
        stages = [
            MedianImputer(inputCols=numeric_cols, finiteOnly=self["finiteOnly"]),
            *[
                OneHot(inputCol=name, maxCategories=self["maxCategories"])
                for name in category_cols
            ],
        ]
        imputer, *encoders = run_concurrently(
            dataset.sparkSession, [partial(stage.fit, dataset) for stage in stages]
        )
        flags = [
            HighValueFlag(
                inputCol=name, outputCol=flag, median=imputer["medians"][name]
            )
            for flag, name in self["highValueFlags"].items()
        ]
        return PipelineModel([imputer, *encoders, *flags])


def spend_and_plan_features(
    spend_col: str = "monthly_spend", plan_col: str = "plan_type"
) -> TabularFeatures:
    """Build the example feature stage: impute spend, one-hot encode the plan and add ``spend_is_high``."""
    return TabularFeatures(
        numericCols=[spend_col],
        categoryCols=[plan_col],
        highValueFlags={"spend_is_high": spend_col},
        finiteOnly=False,
    )


class FeatureVector(Stage, Transformer, HasInputCols):
    """Assembles numeric columns with arbitrary names into the ``features`` vector. Nulls become NaN."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        entries = ", ".join(
            f"coalesce(double({quoted(name)}), double('NaN'))"
            for name in self["inputCols"]
        )
        return dataset.withColumn(
            FEATURES, array_to_vector(F.expr(f"array({entries})"))
        )


class ClassNames(Stage, Transformer):
    """Converts predicted class indices back to labels, and the probability vector to a map keyed by label."""

    classes = param("classes", "the labels, in the order of their numbers")
    labelType = param("labelType", "the SQL type of the label column")

    @classmethod
    def of(cls, labelled: DataFrame, max_classes: int = MAX_CATEGORIES) -> ClassNames:
        """Build from the distinct values of ``label``. Raise ``ValueError`` if there are more than ``max_classes``."""
        classes = [
            str(label)
            for label in collect_distinct_values(labelled, LABEL, max_classes)
        ]
        return cls(
            classes=classes, labelType=labelled.schema[LABEL].dataType.simpleString()
        )

    def numbered(self, labelled: DataFrame) -> DataFrame:
        """Replace each label with its class index, as classifiers require."""
        class_index = F.array_position(self._labels(), F.col(LABEL)) - 1.0
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self["classes"]), 2)}
        }
        return labelled.withColumn(LABEL, class_index).withMetadata(LABEL, metadata)

    def _labels(self) -> Column:
        return F.lit(self["classes"]).cast(f"array<{self['labelType']}>")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        decoded = dataset.withColumn(
            PREDICTION, self._labels()[F.col(PREDICTION).cast("int")]
        )
        if "probability" not in dataset.columns:
            return decoded
        probabilities = F.slice(
            vector_to_array(F.col("probability")), 1, len(self["classes"])
        )
        return decoded.withColumn(
            PROBABILITIES, F.map_from_arrays(self._labels(), probabilities)
        )


def collect_distinct_values(
    df: DataFrame, name: str, max_values: int = MAX_CATEGORIES
) -> list:
    """Collect a column's sorted distinct values, except null and NaN. Raise if there are more than ``max_values``."""
    non_missing = df.filter(~is_missing(df.schema[name])).select(column(name))
    values = [
        value for (value,) in non_missing.distinct().limit(max_values + 1).collect()
    ]
    if len(values) > max_values:
        raise ValueError(
            f"Column {name} has more than {max_values} distinct values; it is no category."
        )
    return sorted(values)


def get_indicator_columns(df: DataFrame) -> dict[str, str]:
    """Map each one-hot indicator's original name to its column name, in schema order."""
    return {
        field.metadata[_INDICATOR]: field.name
        for field in df.schema
        if _INDICATOR in field.metadata
    }
