"""Brute-force reference implementations used to verify the Spark estimators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from modelyard.queries.tables import NUMERIC_FEATURES


def impute_medians(
    df: pd.DataFrame, train_df: pd.DataFrame, features: Sequence[str]
) -> np.ndarray:
    def mask_infinite_features(input_df: pd.DataFrame) -> pd.DataFrame:
        return input_df[list(features)].astype(float).replace([np.inf, -np.inf], np.nan)

    return (
        mask_infinite_features(df)
        .fillna(mask_infinite_features(train_df).median())
        .to_numpy()
    )


def fit_ridge(
    train_df: pd.DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
    alpha: float = 0.0,
    intercept: bool = True,
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit ridge regression as least squares augmented with one row per penalised weight."""

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [impute_medians(df, train_df, features), np.full(len(df), float(intercept))]
        )

    labelled_df = train_df[np.isfinite(train_df.target)]
    penalty = math.sqrt(alpha * len(labelled_df)) * np.eye(
        len(features), len(features) + 1
    )
    weights = np.linalg.lstsq(
        np.vstack([build_design_matrix(labelled_df), penalty]),
        np.append(labelled_df.target, [0] * len(features)),
    )[0]
    return lambda df: build_design_matrix(df) @ weights


def logistic(
    train_df: pd.DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit a logistic churn model with Newton's method, minimising summed log loss plus half the squared weights."""

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [impute_medians(df, train_df, features), np.ones(len(df))]
        )

    labelled_df = train_df[train_df.churned.isin([0, 1])]
    x = build_design_matrix(labelled_df)
    penalty = np.diag([1.0] * len(features) + [0.0])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x + penalty,
            x.T @ (p - labelled_df.churned) + penalty @ weights,
        )
    return lambda df: 1 / (1 + np.exp(-build_design_matrix(df) @ weights))


def regression_scores(
    predict: Callable[[pd.DataFrame], np.ndarray], df: pd.DataFrame
) -> dict[str, float]:
    labelled_df = df[np.isfinite(df.target)]
    residuals = labelled_df.target.to_numpy() - predict(labelled_df)
    mse = float(np.mean(residuals**2))
    return {
        "mae": float(np.abs(residuals).mean()),
        "rmse": math.sqrt(mse),
        "r2": 1 - mse / float(labelled_df.target.var(ddof=0)),
    }


def macro_f1(labels: pd.Series, predictions: pd.Series) -> float:
    scores = [
        2
        * ((labels == label) & (predictions == label)).sum()
        / ((labels == label).sum() + (predictions == label).sum())
        for label in {*labels, *predictions}
    ]
    return float(np.mean(scores))


def tree_predictions(x: np.ndarray, y: np.ndarray, depth: int) -> np.ndarray:
    """Return a least-squares regression tree's in-sample predictions, evaluating every split at every node."""
    split_masks = [
        x[:, feature] > threshold
        for feature in range(x.shape[1])
        for threshold in np.unique(x[:, feature])[:-1]
    ]
    if depth == 0 or not split_masks:
        return np.full(len(y), y.mean())
    right_mask = min(
        split_masks,
        key=lambda mask: y[mask].var() * mask.sum() + y[~mask].var() * (~mask).sum(),
    )
    predictions = np.empty(len(y))
    for mask in (right_mask, ~right_mask):
        predictions[mask] = tree_predictions(x[mask], y[mask], depth - 1)
    return predictions


def split_by_account(
    df: pd.DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    sorted_df = df.sort_values("account_id")
    n_holdout = math.ceil(len(df) / 4)
    n_test = math.ceil(n_holdout / 2)
    return sorted_df[:-n_holdout], sorted_df[-n_holdout:-n_test], sorted_df[-n_test:]
