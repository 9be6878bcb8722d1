"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is the BPE of its text if and only if every token encodes as itself and every
adjacent pair encodes as that pair. A cheap candidate encoding can therefore be verified pair by
pair, and only words that fail verification fall back to the exact merge algorithm.
"""

import heapq

import numpy as np
import pandas as pd

from rankloom.llm.tasks import sizes_to_offsets

NO_MERGE = np.iinfo(np.int64).max


class MergeTable:
    """A vocabulary's BPE merges, as rows of ``(left id, right id, merged id)`` in rank order."""

    def __init__(self, merges: np.ndarray, n_ids: int):
        left, right, merged = merges.T
        ranks = np.arange(len(merges))
        self._n_ids = n_ids
        self._pairs = pd.Index(left * n_ids + right)
        self._merge_of = {
            (a, b): (rank, c) for rank, (a, b, c) in enumerate(merges.tolist())
        }
        self._rank, self._left, self._right = np.full((3, n_ids), -1)
        self._rank[merged], self._left[merged], self._right[merged] = ranks, left, right
        is_ordered = np.maximum(self._rank[left], self._rank[right]) < ranks
        if not (is_ordered & (self._rank[merged] == ranks)).all():
            raise ValueError(
                "each token must come from one merge, listed after those of its parts"
            )
        self._build_trie(merges[self.compatible(left, right, before=ranks)])

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words of base symbols. Return the tokens and word offsets into them."""
        tokens, word_ids = self.propose(symbols, offsets)
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]] = (
            True
        )
        spans = zip(offsets[:-1][failed].tolist(), offsets[1:][failed].tolist())
        reencoded = [self.merge(symbols[start:end].tolist()) for start, end in spans]
        sizes = np.bincount(word_ids, minlength=len(failed))
        sizes[failed] = list(map(len, reencoded))
        result = np.empty(sizes.sum(), np.int64)
        is_reencoded = np.repeat(failed, sizes)
        result[~is_reencoded] = tokens[~failed[word_ids]]
        result[is_reencoded] = [token for merged in reencoded for token in merged]
        return result, sizes_to_offsets(sizes)

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate tokens from a greedy longest match, and the word index of each."""
        word_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        word_end = offsets[1:][word_ids]
        longest_match, match_end = np.empty((2, len(symbols)), np.int64)
        start = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        length = 0
        while len(start):
            node = (
                self._edges.get_indexer(node * self._n_ids + symbols[start + length])
                + 1
            )
            length += 1
            token = self._token_at[node]
            matched = start[token >= 0]
            longest_match[matched], match_end[matched] = (
                token[token >= 0],
                matched + length,
            )
            is_active = (node > 0) & (start + length < word_end[start])
            start, node = start[is_active], node[is_active]
        is_token_start = np.zeros(len(symbols), bool)
        start = offsets[:-1]
        while len(start):
            is_token_start[start] = True
            start = match_end[start[match_end[start] < word_end[start]]]
        return longest_match[is_token_start], word_ids[is_token_start]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | int = NO_MERGE
    ) -> np.ndarray:
        """Return, per token pair, whether no merge crosses their boundary before the given rank.

        The merges that built the two tokens are undone in reverse order. At each step, a merge of
        the two parts at the boundary must not outrank the merge that came next. Among merges of
        equal rank, the leftmost is applied first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        while len(pair_ids):
            boundary_rank = self._pairs.get_indexer(left * self._n_ids + right)
            is_compatible[pair_ids[(boundary_rank >= 0) & (boundary_rank < before)]] = (
                False
            )
            undecided = is_compatible[pair_ids] & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pair_ids = pair_ids[undecided]
            left = left[undecided]
            right = right[undecided]
            undo_left = self._rank[left] > self._rank[right]
            before = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply exact BPE to one word in O(n log n). Mutates ``tokens``."""
        merge_by_pair, size = self._merge_of, len(tokens)
        pairs = enumerate(zip(tokens, tokens[1:]))
        queue = [
            (merge_by_pair[pair], pos) for pos, pair in pairs if pair in merge_by_pair
        ]
        heapq.heapify(queue)
        # A single trailing sentinel follows the last token and, as index -1, precedes the first.
        tokens.append(None)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        while queue:
            entry, pos = heapq.heappop(queue)
            right_pos = next_pos[pos]
            if merge_by_pair.get((tokens[pos], tokens[right_pos])) is not entry:
                continue
            tokens[pos], tokens[right_pos] = entry[1], None
            next_pos[pos] = successor = next_pos[right_pos]
            prev_pos[successor] = pos
            for first, second in ((prev_pos[pos], pos), (pos, successor)):
                if entry := merge_by_pair.get((tokens[first], tokens[second])):
                    heapq.heappush(queue, (entry, first))
        return [token for token in tokens if token is not None]

    def _build_trie(self, merges: np.ndarray) -> None:
        """Index the tokens that encode as themselves. Edge ``k`` leads to node ``k + 1``."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank < 0).tolist()
        }
        for left, right, merged in merges.tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        edges: dict[int, int] = {}
        terminal_nodes = []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * self._n_ids + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(list(edges))
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[terminal_nodes] = list(token_symbols)
