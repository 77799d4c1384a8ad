"""Executor-side SentencePiece operations: normalise, segment, decode, and score a chunk's boundary states."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from modelyard.llm.arrays import to_list_array, lengths_to_offsets
from modelyard.llm.texts import Texts

SPACE = "▁"

# Protobuf field numbers and enum values used in the model file.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2
# Appending this to a model overrides its normaliser: no character map, no leading space, and no whitespace collapsing.
_NO_NORMALISATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])

# A state is the (start, end) span of the piece that covers the first character after a chunk boundary.
State = tuple[int, int]


class SentencePieceModel:
    """A unigram or BPE model. Only the model bytes and type are pickled; each task builds its lookup tables lazily."""

    def __init__(self, proto: bytes) -> None:
        self.proto = proto
        self.kind = _parse_protobuf_fields(
            _parse_protobuf_fields(proto).get(_TRAINER_SPEC, b"")
        ).get(_MODEL_TYPE, _UNIGRAM)
        if self.kind not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")

    def __getstate__(self) -> dict:
        return {"proto": self.proto, "kind": self.kind}

    @cached_property
    def longest_piece(self) -> int:
        """The maximum piece length in characters."""
        return max(map(len, self._ids))

    def normalise(self, texts: Texts) -> list[str]:
        """Apply the model's normaliser to each text, replacing spaces with ``SPACE``."""
        decoded = (
            text.decode(errors="replace") for text in texts.to_arrow().to_pylist()
        )
        return [self._library.normalize(text) for text in decoded]

    def segment(self, normalised: Sequence[str]) -> pa.ListArray:
        """Encode normalised chunks as token ids. If no piece spans words, each distinct word is encoded only once."""
        texts = Texts.of(pa.array(normalised, pa.string()))
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._ends_at_spaces:
            data = np.frombuffer(texts.data + bytes(3), np.uint8)
            space = SPACE.encode()
            is_boundary = (
                (data[:-2] == space[0])
                & (data[1:-1] == space[1])
                & (data[2:] == space[2])
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        pieces = self._verbatim.encode(
            words.dictionary.to_numpy(zero_copy_only=False).tolist(), num_threads=1
        )
        offsets = lengths_to_offsets(
            np.fromiter(map(len, pieces), np.int64, len(pieces))
        )
        ids = to_list_array(
            offsets, np.fromiter(chain.from_iterable(pieces), np.int32, offsets[-1])
        ).take(words.indices)
        return to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)],
            ids.values,
        )

    def segment_between(
        self, chunks: Sequence[tuple[str, State, State]]
    ) -> pa.ListArray:
        """Encode each chunk from its entry state up to its exit state.

        A run of unknown characters that crosses the exit becomes a single id, emitted by the next chunk.
        """
        bodies = self.segment(
            [text[entry[0] : exit[0]] for text, entry, exit in chunks]
        )
        next_heads = self.segment(
            [text[slice(*exit)] for text, _, exit in chunks]
        ).to_pylist()
        id_lists, unknown = [], [self._library.unk_id()]
        for body, head in zip(bodies, next_heads, strict=True):
            ids = body.values.to_numpy()
            id_lists.append(ids[:-1] if list(ids[-1:]) == head == unknown else ids)
        return pa.array(id_lists, pa.list_(pa.int32()))

    def states(self, text: str, boundary: int) -> list[State]:
        """Return the piece spans that can cover ``text[boundary]``. Each end of the text has a single empty state."""
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(max(boundary - self.longest_piece + 1, 0), boundary + 1)
            for end in range(
                boundary + 1, min(start + self.longest_piece, len(text)) + 1
            )
            if end - start == 1 or text[start:end] in self._ids
        ]

    def transfer_matrix(self, text: str, start: int, end: int) -> np.ndarray:
        """Return the best segmentation score for each pair of states at ``start`` and ``end``.

        A unigram model sums the piece scores. A piece sequence is the BPE encoding of a text if and only if every
        adjacent pair is the BPE encoding of its own text. The BPE score is therefore zero if encoding the span that
        includes both states' pieces preserves them, and negative infinity otherwise.

        Every segmentation splits between two characters that are not adjacent in any piece. The text between the first
        and last such split adds a constant to all scores, so it is skipped.
        """
        entries = self.states(text, start)
        exits = self.states(text, end)
        interior = range(start + self.longest_piece, end - self.longest_piece + 1)
        first = next(
            (
                pos
                for pos in interior
                if text[pos - 1 : pos + 1] not in self._neighbours
            ),
            None,
        )
        if first is None:
            return self._scores(text, entries, exits)
        last = next(
            pos
            for pos in reversed(interior)
            if text[pos - 1 : pos + 1] not in self._neighbours
        )
        return self._scores(text, entries, [(first, first)]) + self._scores(
            text, [(last, last)], exits
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text, or to null if the list is null or contains a null or out-of-range id."""
        vocab_size = len(self._surfaces) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        out_of_range = (ids < 0) | (ids >= vocab_size)
        valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
        valid[np.searchsorted(offsets, np.flatnonzero(out_of_range), "right") - 1] = (
            False
        )
        pieces = Texts.of(self._surfaces.take(np.where(out_of_range, vocab_size, ids)))
        joined = Texts(pieces.data, pieces.offsets[offsets]).to_arrow().to_pylist()
        rows = zip(joined, np.split(ids, offsets[1:-1]), valid, strict=True)
        return pa.array(
            [self._finish(text, row_ids) if ok else None for text, row_ids, ok in rows],
            pa.string(),
        )

    def _finish(self, joined: bytes, ids: np.ndarray) -> str:
        """Strip the normaliser's leading space. Defer to SentencePiece for an empty first piece or invalid UTF-8."""
        head = self._library.decode(ids[:1].tolist())
        if head:
            text = head + joined[len(self._surfaces[ids[0]].as_py()) :].decode(
                errors="replace"
            )
            if "\N{REPLACEMENT CHARACTER}" not in text:
                return text
        return self._library.decode(ids.tolist())

    def _scores(
        self, text: str, entries: list[State], exits: list[State]
    ) -> np.ndarray:
        encode = cache(lambda start, end: self._verbatim.encode(text[start:end]))
        score_span = cache(
            lambda start, end: sum(self._library.get_score(encode(start, end)))
        )

        def score_transition(entry: State, exit: State) -> float:
            if self.kind == _UNIGRAM:
                return score_span(entry[0], exit[0])
            ids = encode(entry[0], exit[1])
            head = encode(*entry)
            tail = encode(*exit)
            return (
                0.0
                if ids[: len(head)] == head and ids[len(ids) - len(tail) :] == tail
                else -np.inf
            )

        return np.array(
            [[score_transition(entry, exit) for exit in exits] for entry in entries],
            float,
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    @cached_property
    def _verbatim(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto + _NO_NORMALISATION)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """The piece-to-id mapping, excluding control, unknown and byte pieces."""
        model = self._library
        special_checks = (model.IsControl, model.IsUnknown, model.IsByte)
        return {
            model.IdToPiece(i): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }

    @cached_property
    def _neighbours(self) -> set[str]:
        return {
            piece[pos : pos + 2] for piece in self._ids for pos in range(len(piece) - 1)
        }

    @cached_property
    def _ends_at_spaces(self) -> bool:
        return SPACE in self._ids and not any(
            map(re.compile(f"[^{SPACE}]{SPACE}").search, self._ids)
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of each id, followed by an empty entry for out-of-range ids."""
        model = self._library
        regular = {
            i: piece.replace(SPACE, " ").encode() for piece, i in self._ids.items()
        }

        def decode_special(i: int) -> bytes:
            return (
                bytes.fromhex(model.IdToPiece(i)[3:5])
                if model.IsByte(i)
                else model.decode([i]).encode()
            )

        return pa.array(
            [*(regular.get(i) or decode_special(i) for i in range(len(model))), b""],
            pa.binary(),
        )


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message into a mapping from field number to the field's last value."""
    fields, pos = {}, 0

    def read_varint() -> int:
        nonlocal pos
        start, pos = pos, pos + 1
        while message[pos - 1] & 0x80:
            pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number], pos = message[pos : pos + size], pos + size
    return fields
