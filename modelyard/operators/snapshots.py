"""Reconstruct a table snapshot as of a given commit from its row groups and commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import lookup_join


def rows_as_of(
    df: DataFrame, commits: DataFrame, commit_no: int | None = None
) -> DataFrame:
    """Return the rows of each ``group_no`` whose latest commit, up to and including ``commit_no``, is an add.

    ``commits`` has ``commit_no``, ``group_no`` and ``is_add``. Groups with no commit are excluded as aborted writes.
    """
    if commit_no is not None:
        commits = commits.filter(F.col("commit_no") <= commit_no)
    latest_actions = commits.groupBy("group_no").agg(
        F.max_by("is_add", "commit_no").alias("is_add")
    )
    return lookup_join(
        df, latest_actions.filter("is_add").select("group_no"), ["group_no"], "semi"
    ).drop("group_no")
