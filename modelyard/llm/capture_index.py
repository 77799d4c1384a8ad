"""Build an index of web archive captures ordered by URL key and time, using an external merge sort.

Each task that reads archives sorts its captures and materializes them as a sorted run. Spark range-partitions the runs
into shards of bounded size, and each shard merges its slices of the runs with a loser tree. Partition boundaries use
the full sort key, so the captures of a single URL may span many shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import settle
from modelyard.llm.loser_tree import merge_runs

# Capture groups: host, non-default port, path and query.
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?"
    r"(?::(?:80|443)|(:\d+))?(/[^?#]*?)?/?(?:\?([^#]*))?(?:#.*)?\z"
)


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL (SURT): ``https://www.Example.com/a/?y=2&x=1#top`` is ``com,example)/a?x=1&y=2``.

    Scheme, user, ``www``, a default port, a last slash and the fragment are dropped. Null gives the key of "".
    """
    lowercase_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lowercase_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")"),
        F.coalesce(F.nullif(path, F.lit("")), F.lit("/")),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )


def index_captures(captures: DataFrame, shard_rows: int = 100_000) -> DataFrame:
    """Sort captures from :func:`modelyard.llm.warc.read_archives` and add ``url_key``, ``shard`` and ``line``.

    Ordering by shard and line is equivalent to ordering by URL key, time, archive and offset, so each URL's captures
    are contiguous. Each shard is one sorted partition of about ``shard_rows`` rows and is written as one sorted file.

    ``payload`` is dropped, null timestamps sort first and duplicate captures are kept. Other columns are preserved
    unless their names collide with an output column. Empty input produces empty output.
    """
    entries = captures.drop("payload", "shard", "line").withColumn(
        "url_key", url_key(F.col("url"))
    )
    sort_key = F.struct(
        "url_key",
        F.coalesce(F.unix_micros("captured_at"), F.lit(-(2**63))).alias("time"),
        F.coalesce("archive", F.lit("")).alias("archive"),
        F.coalesce("offset", F.lit(-1)).alias("offset"),
    )
    sorted_runs = settle(
        entries.select(
            sort_key.alias("key"), F.struct("*").alias("entry")
        ).sortWithinPartitions("key")
    )
    n_shards = max(
        sorted_runs.count() // shard_rows + 1,
        sorted_runs.sparkSession.sparkContext.defaultParallelism,
    )
    schema = sorted_runs.select(
        "entry", F.lit(0).alias("shard"), F.lit(0).alias("line")
    ).schema
    return (
        sorted_runs.repartitionByRange(n_shards, "key")
        .mapInArrow(_merge_shard, schema)
        .select("entry.*", "shard", "line")
    )


def _merge_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's sorted runs. The runs arrive concatenated, so a decrease in the key marks a new run."""
    if not (input_batches := list(batches)):
        return
    shard = pa.concat_batches(input_batches)
    keys = list(
        zip(
            *(field.to_pylist() for field in shard["key"].flatten()),
            range(len(shard)),
            strict=True,
        )
    )
    run_boundaries = [
        0,
        *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]),
        len(keys),
    ]
    order = [
        key[-1]
        for key in merge_runs(
            [keys[start:end] for start, end in pairwise(run_boundaries)]
        )
    ]
    line_numbers = np.arange(len(order), dtype=np.int32)
    shard_ids = np.full_like(line_numbers, TaskContext.get().partitionId())
    yield pa.record_batch(
        {"entry": shard["entry"].take(order), "shard": shard_ids, "line": line_numbers}
    )
