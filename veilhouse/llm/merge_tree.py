"""BPE merging using a segment tree over the ranks of adjacent pairs.

Each leaf encodes (rank, position) for the pair starting at that position, and each internal node stores
the minimum of its children. The root therefore identifies the leftmost pair with the lowest rank. A merge
updates three leaves and their ancestors, so a piece of n symbols takes O(n log n) time.

Pieces of similar length are merged in vectorized batches, with one tree per matrix row.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from veilhouse.llm.batches import sizes_to_offsets

# Minimum number of pieces for vectorized merging. Smaller batches are faster to merge one piece at a time.
MIN_LOCKSTEP = 16
_LEAVES_PER_BATCH = 1 << 16


class MergeRules:
    """BPE merge rules for token pairs, ranked in list order with the lowest rank first."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        # Sentinel ID for symbols removed by a merge and for padding beyond either end of a piece. It matches no rule.
        self._gap = max(vocabulary.values()) + 1
        self._no_rank = len(merges)
        self._ranks = {
            self._pair(vocabulary[a], vocabulary[b]): rank
            for rank, (a, b) in enumerate(merges)
        }
        self._merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._pairs = pd.Index(list(self._ranks), dtype=np.int64)
        self._rank_at = np.array([*self._ranks.values(), self._no_rank])

    def apply(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within concatenated pieces of the given ``sizes``, returning the new symbols and sizes."""
        result = symbols.astype(np.int64)
        offsets = sizes_to_offsets(sizes)
        depths = np.frexp(sizes)[1]
        for depth in np.unique(depths[sizes > 1]).tolist():
            piece_indices, batch_size = np.flatnonzero(depths == depth), max(
                MIN_LOCKSTEP, _LEAVES_PER_BATCH >> depth
            )
            for batch in (
                piece_indices[i : i + batch_size]
                for i in range(0, len(piece_indices), batch_size)
            ):
                is_symbol = np.arange(1 << depth) < sizes[batch, None]
                positions = (offsets[batch, None] + np.arange(1 << depth))[is_symbol]
                rows = np.full(is_symbol.shape, self._gap)
                rows[is_symbol] = result[positions]
                is_small_batch = len(rows) < MIN_LOCKSTEP
                rows = (
                    np.array(list(map(self._merge_one, rows.tolist())))
                    if is_small_batch
                    else self._merge_many(rows)
                )
                result[positions] = rows[is_symbol]
        keep_mask = result != self._gap
        return result[keep_mask], np.diff(sizes_to_offsets(keep_mask)[offsets])

    def _pair[T](self, left: T, right: T) -> T:
        return left * (self._gap + 1) + right

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge a single piece, tracking adjacent symbols in a circular doubly linked list.

        The piece must be padded to a power-of-two length with at least one sentinel.
        """
        width = len(symbols)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def encode_leaf(pos: int) -> int:
            return (
                self._ranks.get(
                    self._pair(symbols[pos], symbols[next_pos[pos]]), self._no_rank
                )
                * width
                + pos
            )

        tree = [0] * width + list(map(encode_leaf, range(width)))
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._no_rank * width:
            rank, pos = divmod(tree[1], width)
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = int(self._merged[rank]), self._gap
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (prev_pos[pos], pos, removed_pos):
                node = width + changed_pos
                min_value = encode_leaf(changed_pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols

    def _merge_many(self, rows: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_one``. Each iteration applies one merge to every row that still has a mergeable pair."""
        num_rows, width = rows.shape
        symbols = rows.ravel()
        positions = np.arange(rows.size).reshape(rows.shape)
        next_pos, prev_pos = (
            np.roll(positions, shift, axis=1).ravel() for shift in (-1, 1)
        )

        def encode_leaves(pos: np.ndarray) -> np.ndarray:
            ranks = self._rank_at[
                self._pairs.get_indexer(
                    self._pair(symbols[pos], symbols[next_pos[pos]])
                )
            ]
            return ranks * width + (pos & (width - 1))

        trees = np.zeros((num_rows, 2 * width), np.int64)
        trees[:, width:] = encode_leaves(positions.ravel()).reshape(rows.shape)
        for level_start in (width >> height for height in range(1, width.bit_length())):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        flat_trees = trees.ravel()
        row_offsets = positions[:, 0]
        while len(
            row_offsets := row_offsets[
                flat_trees[2 * row_offsets + 1] < self._no_rank * width
            ]
        ):
            ranks, pos = np.divmod(flat_trees[2 * row_offsets + 1], width)
            pos += row_offsets
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos] = self._merged[ranks], self._gap
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            changed_pos = np.concatenate([prev_pos[pos], pos, removed_pos])
            tree_offsets = 2 * (changed_pos & -width)
            nodes = width + (changed_pos & (width - 1))
            flat_trees[tree_offsets + nodes] = min_values = encode_leaves(changed_pos)
            for _ in range(1, width.bit_length()):
                min_values = np.minimum(
                    min_values, flat_trees[tree_offsets + (nodes ^ 1)]
                )
                nodes >>= 1
                flat_trees[tree_offsets + nodes] = min_values
        return rows
