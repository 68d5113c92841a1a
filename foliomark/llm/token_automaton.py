"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts from one state that accepts every sequence of single symbols, and applies one gadget per merge.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np

START_STATE = 0
_NO_TOKEN = -1

# The transition table grows by this many states or columns at a time.
_GROWTH = 8192
# A trie node's children are stored in pages of this many symbols. Only pages in use are allocated.
_PAGE_SIZE = 32
# Below this many unfinished words, the overhead of vectorization outweighs its benefit.
_FEW_WORDS = 24


class _AutomatonBuilder:
    """Builds the automaton incrementally, one merge at a time.

    All transitions on a token lead to one state, ``target[token]``. Tokens with the same source states share a
    column. Bit ``column[token]`` of row ``closed[state]`` is set if the state has no transition on the token.
    """

    def __init__(self, symbols: Sequence[int]) -> None:
        self.target = dict.fromkeys(symbols, START_STATE)
        self.column = dict.fromkeys(symbols, 0)
        self.closed = np.zeros((_GROWTH, _GROWTH // 8), np.uint8)
        # The start of a word holds an extra reference to the start state, so that state is never modified.
        self.state_users = Counter({START_STATE: len(symbols) + 1})
        self.column_users = Counter({0: len(symbols)})

    def apply_gadget(self, left: int, right: int, merged: int) -> None:
        """Accept ``merged`` wherever ``left`` followed by ``right`` was accepted, and reject the unmerged pair."""
        if left not in self.target or right not in self.target:
            return
        byte, bit = divmod(self.column[right], 8)
        if self.closed[self.target[left], byte] >> bit & 1:
            return
        self._separate_column(right)
        self.column[merged], self.target[merged] = self.column[left], self.target[right]
        self.column_users[self.column[merged]] += 1
        self.state_users[self.target[merged]] += 1
        self._separate_state(left)
        # If left == right, this also removes the transition on merged, so repeated tokens merge left to right.
        byte, bit = divmod(self.column[right], 8)
        self.closed[self.target[left], byte] |= 1 << bit

    def _separate_column(self, token: int) -> None:
        old = self.column[token]
        new = len(self.column_users)
        if self.column_users[old] > 1:
            if new % _GROWTH == 0:
                self.closed = np.pad(self.closed, [(0, 0), (0, _GROWTH // 8)])
            states = self.closed[: len(self.state_users)]
            states[np.flatnonzero(states[:, old // 8] & (1 << old % 8)), new // 8] |= (
                1 << new % 8
            )
            self.column_users.update({old: -1, new: 1})
            self.column[token] = new

    def _separate_state(self, token: int) -> None:
        old = self.target[token]
        new = len(self.state_users)
        if self.state_users[old] > 1:
            if new % _GROWTH == 0:
                self.closed = np.pad(self.closed, [(0, _GROWTH), (0, 0)])
            self.closed[new] = self.closed[old]
            self.state_users.update({old: -1, new: 1})
            self.target[token] = new


class TokenAutomaton:
    """A compiled BPE automaton. Its table size depends only on the merges: about 35 MB for 50,000."""

    def __init__(
        self, symbols: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        """Compile ``(left, right, merged)`` token ids in merge order. ``symbols[n]`` is the token id of symbol n."""
        builder = _AutomatonBuilder(symbols)
        token_symbols = {token: (symbol,) for symbol, token in enumerate(symbols)}
        for left, right, merged in merges:
            if (
                left not in token_symbols
                or right not in token_symbols
                or merged in token_symbols
            ):
                raise ValueError(
                    f"token {merged} must be made by one merge, from tokens that were made before"
                )
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
            builder.apply_gadget(left, right, merged)
        # Reserve a trailing sentinel entry for lookups with _NO_TOKEN.
        tokens = range(max(token_symbols) + 2)
        row_bytes = len(builder.column_users) // 8 + 1
        self._end_of_word = len(symbols)
        self._closed = builder.closed[: len(builder.state_users), :row_bytes].flatten()
        # Each state is stored as the bit offset of its row.
        self._target = (
            8
            * row_bytes
            * np.array([builder.target.get(token, START_STATE) for token in tokens])
        )
        self._column = np.array([builder.column.get(token, 0) for token in tokens])
        self._length = np.array([len(token_symbols.get(token, ())) for token in tokens])
        self._index_labels({token: token_symbols[token] for token in builder.target})

    def _index_labels(self, labels: Mapping[int, tuple[int, ...]]) -> None:
        """Build a longest-prefix-match trie of transition labels, and map each label to its next shorter match."""
        children: dict[int, int] = {}
        longest, self._shorter = [_NO_TOKEN], np.full_like(self._length, _NO_TOKEN)
        for token in sorted(labels, key=self._length.__getitem__):
            node = 0
            for symbol in labels[token]:
                parent = node
                node = children.setdefault(
                    node * self._end_of_word + symbol, len(longest)
                )
                if node == len(longest):
                    longest.append(longest[parent])
            self._shorter[token], longest[node] = longest[node], token
        parents, symbols = np.divmod(list(children), self._end_of_word)
        self._longest = np.array(longest)
        self._page = np.zeros(
            (len(longest), self._end_of_word // _PAGE_SIZE + 1), np.int32
        )
        self._page[parents, symbols // _PAGE_SIZE] = 1
        self._page *= self._page.cumsum(dtype=np.int32).reshape(self._page.shape)
        self._child = np.zeros((self._page.max() + 1, _PAGE_SIZE), np.int32)
        self._child[
            self._page[parents, symbols // _PAGE_SIZE], symbols % _PAGE_SIZE
        ] = list(children.values())

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words ``symbols[offsets[n]:offsets[n + 1]]``, returning token ids and per-word token offsets.

        A word's tokens label the unique path from the start state that matches it. The search tries longer labels
        first and backtracks when none is valid. Only one path leads to each position in a word, so no position is
        entered twice and the running time is linear. Steps are vectorized across words.
        """
        symbols = np.insert(symbols, offsets[1:], self._end_of_word)
        word_starts = offsets + np.arange(len(offsets))
        token_ending_at = np.full(len(symbols), _NO_TOKEN, np.int32)
        position = word_starts[:-1][np.diff(offsets) > 0]
        token = self._longest_labels(symbols, position)
        while len(position) >= _FEW_WORDS:
            prev_token = token_ending_at[position]
            backtrack = token == _NO_TOKEN
            advance = ~backtrack & self._has_arc(prev_token, token)
            token_ending_at[position[backtrack]] = _NO_TOKEN
            position = (
                position
                + self._length[token] * advance
                - self._length[prev_token] * backtrack
            )
            token_ending_at[position[advance]] = token[advance]
            token = self._shorter[np.where(backtrack, prev_token, token)]
            token[advance] = self._longest_labels(symbols, position[advance])
            unfinished = symbols[position] != self._end_of_word
            position = position[unfinished]
            token = token[unfinished]
        for word_state in zip(position, token, strict=True):
            self._finish(symbols, token_ending_at, *word_state)
        token_ends = np.flatnonzero(token_ending_at != _NO_TOKEN)
        return token_ending_at[token_ends], np.searchsorted(token_ends, word_starts)

    def _has_arc(self, prev_token: np.ndarray, token: np.ndarray) -> np.ndarray:
        bit = self._target[prev_token] + self._column[token]
        return self._closed[bit >> 3] >> (bit & 7) & 1 == 0

    def _descend(self, node: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        return self._child[self._page[node, symbol // _PAGE_SIZE], symbol % _PAGE_SIZE]

    def _longest_labels(self, symbols: np.ndarray, position: np.ndarray) -> np.ndarray:
        deepest = np.zeros(len(position), np.int32)
        active = np.arange(len(position))
        node = deepest.copy()
        while len(active):
            node = self._descend(node, symbols[position])
            matched = np.flatnonzero(node)
            active = active[matched]
            node = node[matched]
            position = position[matched] + 1
            deepest[active] = node
        return self._longest[deepest]

    def _finish(
        self,
        symbols: np.ndarray,
        token_ending_at: np.ndarray,
        position: int,
        token: int,
    ) -> None:
        """Finish encoding a single word with a scalar loop."""
        while symbols[position] != self._end_of_word:
            prev_token = token_ending_at[position]
            if token == _NO_TOKEN:
                token_ending_at[position] = _NO_TOKEN
                position = position - self._length[prev_token]
                token = self._shorter[prev_token]
            elif not self._has_arc(prev_token, token):
                token = self._shorter[token]
            else:
                position += self._length[token]
                token_ending_at[position], node, lookahead = token, 0, position
                while child := self._descend(node, symbols[lookahead]):
                    node, lookahead = child, lookahead + 1
                token = self._longest[node]
