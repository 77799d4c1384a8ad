"""SentencePiece encoding and decoding, with large documents parallelised across tasks by a max-plus scan.

A document is split into chunks at fixed offsets, possibly mid-word. The piece that spans a chunk boundary depends on
the text on both sides, so each chunk first produces a transfer matrix: the best score from every possible entry piece
to every possible exit piece. Max-plus products of these small matrices determine the piece at each boundary. The chunks
are then segmented independently. Single-chunk documents have no boundaries to resolve and are encoded without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.arrays import slice_by_budget
from modelyard.llm.frames import settle
from modelyard.llm.max_plus import find_best_path
from modelyard.llm.piece_model import SentencePieceModel
from modelyard.llm.texts import iter_text_blocks

_SOURCE_SCHEMA = "source struct<doc_id: long, checksum: long>"
_ENCODE_BLOCK_BYTES = 4 * 2**20
_DECODE_BLOCK_IDS = 1_000_000


def load_model(path: str) -> SentencePieceModel:
    """Load a local ``.model`` file. Its bytes are shipped to executors with their tasks."""
    return SentencePieceModel(Path(path).read_bytes())


def encode(
    docs: DataFrame,
    model: SentencePieceModel,
    chunk_chars: int = 16_384,
    verify: bool = False,
) -> DataFrame:
    """Tokenise each document and return its ``doc_id`` and ``token_ids``.

    With ``verify``, a ``round_trip`` column indicates whether the token ids decode back to the original text.

    Token ids match the SentencePiece library's output for the full text, without BOS and EOS tokens. They can differ
    only when a unigram model has tied segmentations, in which case another with the same score may be chosen.

    Null text yields null token ids and empty text yields an empty array. ``doc_id`` may be null, duplicate rows are
    preserved, other columns are ignored, and empty input yields empty output.
    """
    if chunk_chars < 2 * model.longest_piece:
        raise ValueError(
            f"A chunk must have at least {2 * model.longest_piece} characters."
        )
    text = F.col("text").cast("string")
    source = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("checksum")
    )
    keyed_docs = docs.select(source.alias("source"), text.alias("text"))
    is_large = F.coalesce(F.octet_length("text"), F.lit(0)) > chunk_chars
    schema = f"{_SOURCE_SCHEMA}, token_ids array<int>, round_trip boolean"
    encoded_small = keyed_docs.filter(~is_large).mapInArrow(
        partial(_encode_whole, model, verify), schema
    )
    round_trip = F.xxhash64(decode_tokens("token_ids", model)) == F.col(
        "source.checksum"
    )
    encoded_large = _encode_in_chunks(
        keyed_docs.filter(is_large), model, chunk_chars
    ).withColumn("round_trip", round_trip)
    return encoded_small.unionByName(encoded_large).select(
        "source.doc_id", "token_ids", *(["round_trip"] if verify else [])
    )


def decode_tokens(token_ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode an array of token ids to text.

    An empty array yields an empty string. A null array, or one containing a null or unknown id, yields null.

    Decoding is lossless if the model has byte fallback and does not normalise, except that "▁" becomes a space.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        row_slices = slice_by_budget(
            id_lists.value_lengths().fill_null(0).to_numpy(), _DECODE_BLOCK_IDS
        )
        return pa.concat_arrays(
            [model.decode(id_lists[row_slice]) for row_slice in row_slices]
        )

    return F.arrow_udf(decode, "string")(token_ids)


def _encode_in_chunks(
    docs: DataFrame, model: SentencePieceModel, chunk_chars: int
) -> DataFrame:
    def find_boundary_states(matrices: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_best_path(list(map(np.array, doc_matrices.as_py())))
                for doc_matrices in matrices
            ],
            pa.list_(pa.int32()),
        )

    def compute_transfer_matrices(
        text: pa.Array, start: pa.Array, end: pa.Array
    ) -> pa.Array:
        # Chunks of a single repeated character have the most states, but are identical, so cache the results.
        matrices = map(
            cache(model.transfer_matrix),
            text.to_pylist(),
            start.to_pylist(),
            end.to_pylist(),
        )
        return pa.array(
            [matrix.tolist() for matrix in matrices], pa.list_(pa.list_(pa.float64()))
        )

    schema = f"{_SOURCE_SCHEMA}, chunk_no long, text string, start long, end long"
    chunks = docs.mapInArrow(partial(_split_into_chunks, model, chunk_chars), schema)
    matrix = F.arrow_udf(compute_transfer_matrices, "array<array<double>>")(
        "text", "start", "end"
    )
    chunks = settle(
        chunks.repartition("source", "chunk_no").withColumn("matrix", matrix)
    )

    # Duplicate rows have identical chunks, so scan and assemble them once, then restore the duplicates.
    matrices = chunks.groupBy("source", "chunk_no", "matrix").count()
    matrices_by_doc = matrices.groupBy("source").agg(
        _collect_in_chunk_order("matrix").alias("matrices"),
        F.max("count").alias("copies"),
    )
    states = F.arrow_udf(find_boundary_states, "array<int>").asNondeterministic()(
        "matrices"
    )
    paths = matrices_by_doc.select("source", "copies", states.alias("entry"))
    transitions = F.arrays_zip(
        "entry", F.slice("entry", 2, F.size("entry")).alias("exit")
    )
    chunk_states = paths.select(
        "source", "copies", F.posexplode(transitions).alias("chunk_no", "states")
    )

    traced_chunks = chunks.drop("matrix").join(
        chunk_states.hint("shuffle_hash"), ["source", "chunk_no"]
    )
    traced_chunks = traced_chunks.dropDuplicates(["source", "chunk_no"]).mapInArrow(
        partial(_backtrace, model),
        f"{_SOURCE_SCHEMA}, chunk_no long, copies long, ids array<int>",
    )
    encoded_docs = traced_chunks.groupBy("source", "copies").agg(
        F.flatten(_collect_in_chunk_order("ids")).alias("token_ids")
    )
    return encoded_docs.withColumn(
        "copies", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    ).drop("copies")


def _collect_in_chunk_order(column_name: str) -> Column:
    """Collect a column's values for one document into an array ordered by chunk number."""
    return F.sort_array(F.collect_list(F.struct("chunk_no", column_name)))[column_name]


def _encode_whole(
    model: SentencePieceModel, verify: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_blocks(batch["text"], _ENCODE_BLOCK_BYTES):
            ids = model.segment(model.normalise(texts))
            decoded = model.decode(ids) if verify else pa.nulls(len(ids))
            round_trip = pc.equal(decoded.cast(pa.binary()), texts.to_arrow())
            ids = pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=batch["text"][row_slice].is_null()
            )
            yield pa.record_batch(
                {
                    "source": batch["source"][row_slice],
                    "token_ids": ids,
                    "round_trip": round_trip,
                }
            )


def _split_into_chunks(
    model: SentencePieceModel, chunk_chars: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Normalise and chunk each text. A chunk is ``text[start:end]``; the rest of ``text`` is overlapping context."""
    for batch in batches:
        for row_slice, texts in iter_text_blocks(batch["text"]):
            row_indices, chunks = [], []
            for row_index, normalised in enumerate(
                model.normalise(texts), row_slice.start
            ):
                for chunk_no, offset in enumerate(
                    range(0, max(len(normalised), 1), chunk_chars)
                ):
                    start = min(offset, model.longest_piece)
                    text = normalised[
                        offset - start : offset + chunk_chars + model.longest_piece
                    ]
                    end = min(start + chunk_chars, len(text))
                    row_indices.append(row_index)
                    chunks.append(
                        {"chunk_no": chunk_no, "text": text, "start": start, "end": end}
                    )
            yield pa.RecordBatch.from_pylist(chunks).add_column(
                0, "source", batch["source"].take(row_indices)
            )


def _backtrace(
    model: SentencePieceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, _ in iter_text_blocks(batch["text"], _ENCODE_BLOCK_BYTES):
            spans = []
            for chunk in (
                batch[row_slice].select(["text", "start", "end", "states"]).to_pylist()
            ):
                entry_state = model.states(chunk["text"], chunk["start"])[
                    chunk["states"]["entry"]
                ]
                exit_state = model.states(chunk["text"], chunk["end"])[
                    chunk["states"]["exit"]
                ]
                spans.append((chunk["text"], entry_state, exit_state))
            ids = model.segment_between(spans)
            yield batch[row_slice].select(
                ["source", "chunk_no", "copies"]
            ).append_column("ids", ids)
