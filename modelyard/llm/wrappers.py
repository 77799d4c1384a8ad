"""Page layouts and their alignment using simple tree matching (Yang, 1991).

A layout is a tree of slots without text content. A site's wrapper is the merged layout that covers all of its page
layouts. It is built incrementally by aligning each layout with the wrapper and inserting the unmatched slots.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import accumulate, groupby
from operator import add

import xxhash

from modelyard.llm.dom import TEXT_TAG, Node

# Limits on the dynamic programming (DP) cells and cached matches kept in memory. The rest are recomputed on demand.
_HELD_CELLS = 2**20
_HELD_MATCHES = 2**16

# Matched children of two slots, as (left index, right index, subtree match size).
_Pairs = list[tuple[int, int, int]]


@dataclass(eq=False)
class Slot:
    """A node in a layout tree. For a parsed page, ``leaves`` holds the slot's text nodes.

    Consecutive text-only siblings with the same label, such as an article's paragraphs, collapse into one slot because
    their count varies. Slots are not mutated after construction.
    """

    label: str
    children: list[Slot] = field(default_factory=list)
    leaves: list[Node] = field(default_factory=list)

    @classmethod
    def of(cls, node: Node) -> Slot:
        """Build the layout tree rooted at a block node."""
        slots = []
        for (label, is_flat), siblings in groupby(
            node.children, lambda child: (child.label, _has_only_text_children(child))
        ):
            if is_flat:
                leaves = [
                    leaf
                    for sibling in siblings
                    for leaf in (sibling, *sibling.children)
                    if leaf.text
                ]
                slots.append(cls(f"{label}*", leaves=leaves))
            else:
                slots.extend(map(cls.of, siblings))
        return cls(node.label, slots)

    @classmethod
    def from_json(cls, text: str) -> Slot:
        return json.loads(text, object_pairs_hook=lambda pairs: cls(*pairs[0]))

    def to_json(self) -> str:
        return json.dumps(
            self,
            default=lambda slot: {slot.label: slot.children},
            separators=(",", ":"),
        )

    @cached_property
    def shape(self) -> bytes:
        """Structural hash of the subtree; identical layouts have the same hash."""
        parts = [
            xxhash.xxh3_128_digest(self.label.encode()),
            *(child.shape for child in self.children),
        ]
        return xxhash.xxh3_128_digest(b"".join(parts))

    @cached_property
    def positions(self) -> dict[str, list[int]]:
        """Child indices grouped by label."""
        positions = {}
        for i, child in enumerate(self.children):
            positions.setdefault(child.label, []).append(i)
        return positions

    def walk(self) -> Iterator[Slot]:
        """Yield all slots in document order (pre-order), which defines their indices."""
        yield self
        for child in self.children:
            yield from child.walk()


def match_trees(left: Slot, right: Slot) -> list[tuple[Slot, Slot]]:
    """Return a maximum matching of slots that preserves labels, parent-child relations and sibling order."""
    if left.label != right.label:
        return []
    pairs, cache = [(left, right)], {}
    for a, b in pairs:
        pairs += [
            (a.children[i], b.children[j])
            for i, j, _ in _match_subtrees(a, b, cache)[1]
        ]
    return pairs


def merge_layouts(layouts: Iterable[str]) -> str:
    """Merge JSON layouts or wrappers into a single JSON wrapper, loading one input at a time."""
    wrapper = Slot("html")
    for layout in map(Slot.from_json, layouts):
        wrapper = _extend_wrapper(
            layout,
            {slot: wrapper_slot for wrapper_slot, slot in match_trees(wrapper, layout)},
        )
    return wrapper.to_json()


def make_aligner(wrapper_json: str) -> Callable[[str], list[int]]:
    """Return a function that maps each slot of a JSON layout to the index of its matching wrapper slot, or -1.

    The wrapper is parsed once, and a layout is compared only against wrapper slots whose labels it contains.
    """
    wrapper = Slot.from_json(wrapper_json)
    slot_indices = {slot: index for index, slot in enumerate(wrapper.walk())}

    def align(layout_json: str) -> list[int]:
        layout = Slot.from_json(layout_json)
        matched = {
            slot: slot_indices[wrapper_slot]
            for wrapper_slot, slot in match_trees(wrapper, layout)
        }
        return [matched.get(slot, -1) for slot in layout.walk()]

    return align


def _extend_wrapper(own: Slot, matches: dict[Slot, Slot]) -> Slot:
    """Return the wrapper slot matched to the layout slot ``own``, extended with ``own``'s unmatched descendants."""
    wrapper_slot = matches[own]
    leading, replacements = [], {}
    segment = leading
    for child in own.children:
        if child in matches:
            segment = replacements[matches[child]] = [_extend_wrapper(child, matches)]
        else:
            segment.append(child)
    children = leading + [
        new for old in wrapper_slot.children for new in replacements.get(old, (old,))
    ]
    return (
        wrapper_slot
        if children == wrapper_slot.children
        else Slot(wrapper_slot.label, children)
    )


def _match_subtrees(
    left: Slot, right: Slot, cache: dict[bytes, tuple[int, _Pairs]]
) -> tuple[int, _Pairs]:
    """Return the maximum matching size and the matched child pairs for two slots with the same label."""
    if not (left.children and right.children):
        return 1, []
    if cached := cache.get(key := left.shape + right.shape):
        return cached
    rows = sorted(i for label in right.positions for i in left.positions.get(label, ()))
    pairs = []
    # Matching a common prefix of identical children is always optimal.
    for j, (i, child) in enumerate(zip(rows, right.children, strict=False)):
        if left.children[i].shape != child.shape:
            break
        pairs.append((i, j, _match_subtrees(child, child, cache)[0]))
    n_prefix = len(pairs)
    columns = right.children[len(pairs) :]
    by_shape = {child.shape: child for child in columns}

    def next_row(prev_row: list[int], i: int) -> list[int]:
        slot = left.children[i]
        sizes = {
            shape: _match_subtrees(slot, other, cache)[0]
            for shape, other in by_shape.items()
            if other.label == slot.label
        }
        diagonal_scores = map(
            add, prev_row, [sizes.get(child.shape, 0) for child in columns]
        )
        return list(accumulate(map(max, prev_row[1:], diagonal_scores), max, initial=0))

    if columns:
        pairs += [
            (i, n_prefix + j, n)
            for i, j, n in _backtrace(
                rows[n_prefix:], [0] * (len(columns) + 1), next_row
            )
        ]
    size = 1 + sum(n for _, _, n in pairs)
    if len(cache) >= _HELD_MATCHES:
        cache.clear()
    cache[key] = size, pairs
    return size, pairs


def _backtrace(
    rows: list[int],
    prev_row: list[int],
    next_row: Callable[[list[int], int], list[int]],
) -> _Pairs:
    """Return the pairs on the optimal path through the DP table, recursively halving large tables to limit memory."""
    end = len(prev_row) - 1
    if len(rows) > 1 and len(rows) * end > _HELD_CELLS:
        upper = rows[: len(rows) // 2]
        lower = rows[len(rows) // 2 :]
        lower_pairs = _backtrace(lower, reduce(next_row, upper, prev_row), next_row)
        return (
            _backtrace(
                upper,
                prev_row[: lower_pairs[0][1] + 1] if lower_pairs else prev_row,
                next_row,
            )
            + lower_pairs
        )
    scores, pairs = [prev_row], []
    for row in rows:
        scores.append(next_row(scores[-1], row))
    for i in reversed(range(len(rows))):
        if scores[i + 1][end] > scores[i][end]:
            end = scores[i + 1].index(scores[i + 1][end]) - 1
            pairs.append((rows[i], end, scores[i + 1][end + 1] - scores[i][end]))
    return pairs[::-1]


def _has_only_text_children(node: Node) -> bool:
    return all(child.tag == TEXT_TAG for child in node.children)
