"""Apply saved transformers and champion models to streaming data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from modelyard.functions.columns import sanitize_column_names
from modelyard.models.kinds import ModelKind
from modelyard.models.packaged import load_stages
from modelyard.operators.routing import route_history
from modelyard.plans.serving import INFERENCE_LOG, serve
from modelyard.sources.workspace import Workspace
from modelyard.streaming.sinks import append_to_table, for_each_batch

TRANSFORMED_ROWS_TABLE = "transformed_rows"


def start_transform_stream(
    df: DataFrame,
    workspace: Workspace,
    transformer_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Apply a saved transformer to incoming rows exactly as in training, and append them to ``transformed_rows``."""
    transformed_df = load_stages(workspace.spark, transformer_path).transform(df)
    return append_to_table(
        sanitize_column_names(transformed_df),
        workspace,
        TRANSFORMED_ROWS_TABLE,
        trigger_interval,
    )


def start_scoring_stream(
    requests: DataFrame,
    workspace: Workspace,
    read_versions: Callable[[], DataFrame],
    model_kind: ModelKind,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming request once with the champion as of its request time, and append it to the inference log.

    The registry is reloaded for every batch, so a promotion needs no restart. Requests are deduplicated against the
    log itself, no matter how late they arrive, so the stream is stateless.
    """

    def score_batch(batch_df: DataFrame, _: int) -> None:
        serve(workspace, batch_df, route_history(read_versions()), model_kind)

    return for_each_batch(
        requests, workspace, INFERENCE_LOG, score_batch, trigger_interval
    )
