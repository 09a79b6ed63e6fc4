"""A double-array trie of word sequences that takes all places of a text one word further at a time.

Words are numbers here. Each is taken as two digits, so that a node has at
most ``DIGITS`` children and nodes pack tightly. A child lies at its parent's
base plus the digit, and names its parent there.
"""

from __future__ import annotations

import numpy as np

#: Values of a digit; words are numbered below its square.
DIGITS = 2048
#: Places tried for the children of a node before it gets new room.
TRIES = 8


def _nodes(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes of digit sequences (-1 after their ends): each one's parent and digit, and each sequence's last node.

    Node 0 is the root. Nodes of one parent follow each other.
    """
    at, parents, own, size = np.zeros(len(digits), dtype=np.int64), [np.array([-1])], [np.array([0])], 1
    for column in digits.T:
        on = np.flatnonzero(column >= 0)
        keys, which = np.unique(at[on] * DIGITS + column[on], return_inverse=True)
        at[on] = size + which
        parents.append(keys // DIGITS)
        own.append(keys % DIGITS)
        size += len(keys)
    return np.concatenate(parents), np.concatenate(own), at


class WordTrie:
    """Sequences of word numbers (rows, with -1 after their ends) as arrays ``base`` and ``check``.

    ``ends`` has the state in which each sequence ends; state 0 is the start.
    """

    def __init__(self, sequences: np.ndarray) -> None:
        two = np.stack([sequences // DIGITS, sequences % DIGITS], axis=2).reshape(len(sequences), -1)
        parents, digits, last = _nodes(np.where(np.repeat(sequences, 2, axis=1) < 0, -1, two))
        children = np.bincount(parents[1:], minlength=len(parents))
        first = 1 + np.concatenate([[0], np.cumsum(children)[:-1]])
        bases, used = self._placed(children, first, digits)
        states = np.zeros(len(parents), dtype=np.int32)
        states[1:] = bases[parents[1:]] + digits[1:]
        size = used + DIGITS
        self.base, self.check = np.zeros(size, dtype=np.int32), np.full(size, -1, dtype=np.int32)
        self.base[states] = bases
        self.check[states[1:]] = states[parents[1:]]
        self.ends = states[last]

    @staticmethod
    def _placed(children: np.ndarray, first: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, int]:
        """A base for each node such that no two children share a place, and the end of the places used.

        The largest families choose first; only children fill the gaps. The
        first ``DIGITS`` places stay empty, for nodes without children.
        """
        bases, taken, end = np.zeros(len(children), dtype=np.int64), np.zeros(4 * DIGITS, dtype=bool), DIGITS
        random = np.random.default_rng(0)
        families = np.flatnonzero(children > 1)
        for node in families[np.argsort(-children[families], kind="stable")].tolist():
            own = digits[first[node]:first[node] + children[node]]
            for base in random.integers(DIGITS, end, TRIES).tolist() if end > DIGITS else ():
                if not taken[base + own].any():
                    break
            else:
                base = end - int(own[0])
            end = max(end, base + int(own[-1]) + 1)
            if end + 2 * DIGITS > len(taken):
                taken = np.concatenate([taken, np.zeros(len(taken), dtype=bool)])
            taken[base + own] = True
            bases[node] = base
        single = np.flatnonzero(children == 1)
        gaps = DIGITS + np.flatnonzero(~taken[DIGITS:end])
        places = np.concatenate([gaps, np.arange(end, end + max(0, len(single) - len(gaps)))])[:len(single)]
        bases[single] = places - digits[first[single]]
        return bases, max(end, int(places.max(initial=0)) + 1)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word each; -1 where no sequence goes on so. Words must be numbered, states not -1."""
        middle = self.base[states] + words // DIGITS
        known = self.check[middle] == states
        middle = np.where(known, middle, 0)
        after = self.base[middle] + words % DIGITS
        return np.where(known & (self.check[after] == middle), after, -1)
