"""Left-to-right byte-pair encoding that never applies merges to the input text.

SentencePiece repeatedly merges the adjacent pair that forms the highest-scoring piece, leftmost
first. No merge crosses a token boundary in the result, so any contiguous run of its tokens is itself the
encoding of that run's text. Conversely, a token sequence is a valid encoding if every adjacent pair is
*compatible*: their concatenated text encodes as exactly those two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Each prefix of a text thus has one possible last token: the piece
that ends there and is compatible with the last token of the preceding prefix.
"""

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache

from ahocorasick import Automaton

_PAIR_CACHE_SIZE = 1 << 17

# A token's merge history: each merge's score, with the first and last symbols before that merge.
_History = list[tuple[float, str, str]]


class PrefixTable:
    """BPE encoder over a vocabulary that maps each piece to its id and score.

    Out-of-vocabulary characters fall back to the ids of their UTF-8 bytes.
    """

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], byte_ids: Sequence[int]
    ):
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._byte_ids = byte_ids
        self._automaton = Automaton()
        self._histories: list[_History] = []
        self._backward_steps: list[tuple[int, list[int]]] = []
        for text in sorted({*pieces, *"".join(pieces)}):
            # Skip unreachable pieces: if a piece's own text doesn't merge into it, no encoding contains it.
            if history := self._history(text):
                self._automaton.add_word(text, (len(self._histories), len(text)))
                self._histories.append(history)
                ids = (
                    [pieces[text][0]] if text in pieces else self._bytes_backwards(text)
                )
                self._backward_steps.append((len(text), ids))
        self._automaton.make_automaton()
        self._follows = lru_cache(_PAIR_CACHE_SIZE)(self._are_compatible)

    def encode(self, text: str) -> list[int]:
        """Return the text's token ids by backtracking through the table of last tokens."""
        last_tokens = self._last_tokens(text)
        ids = []
        end = len(text) - 1
        while end >= 0:
            token = last_tokens[end]
            if token is None:
                length = 1
                token_ids = self._bytes_backwards(text[end])
            else:
                length, token_ids = self._backward_steps[token]
            ids += token_ids
            end -= length
        return ids[::-1]

    def _last_tokens(self, text: str) -> list[int | None]:
        """Return each prefix's last token, or ``None`` if no piece contains its final character."""
        # The extra entry, at index -1, is a sentinel for the empty prefix.
        table: list[int | None] = [None] * (len(text) + 1)
        are_compatible = self._follows
        for end, (token, length) in self._automaton.iter(text):
            if table[end] is None:
                previous_token = table[end - length]
                if previous_token is None or are_compatible(previous_token, token):
                    table[end] = token
        return table

    def _are_compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges and check that no merge across their boundary takes priority."""
        left_merges = iter(self._histories[left])
        right_merges = iter(self._histories[right])
        (left_score, _, tail), (right_score, head, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_score = self._scores.get(tail + head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, tail = next(left_merges)
            else:
                right_score, head, _ = next(right_merges)

    def _history(self, piece: str) -> _History | None:
        symbols, history = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -math.inf:
                return None
            history.append((best_score, symbols[0], symbols[-1]))
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return [*history, (-math.inf, piece, piece)]

    def _bytes_backwards(self, character: str) -> list[int]:
        return [self._byte_ids[byte] for byte in reversed(character.encode())]
