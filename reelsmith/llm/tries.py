"""Double-array tries over phrases of numbered words, walked for all positions of a text at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Digits that a word is split into, so that a state has few children.
DIGITS = 4
#: Stands for no word, no phrase or no state.
NONE = -1


@dataclass(frozen=True)
class Trie:
    """A child of ``state`` by ``digit`` is slot ``base[state] + digit``, if ``check`` of that slot is ``state``.

    ``words`` holds all words of the phrases in ascending order; the place of a
    word there is written with ``DIGITS`` digits below ``radix``.  ``phrase`` is
    the number of the phrase that ends in a state.
    """

    phrases: np.ndarray
    words: np.ndarray
    radix: int
    root: int
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    def count(self, text: np.ndarray, dictionary: np.ndarray) -> np.ndarray:
        """How often each phrase occurs in ``dictionary[text]``, overlaps included; ``NONE`` ends phrases.

        All positions start at the root together.  Each step takes those that
        are still in the trie one digit on.
        """
        known = np.minimum(np.searchsorted(self.words, dictionary), len(self.words) - 1)
        places = np.where(self.words[known] == dictionary, known, NONE).astype(np.int32)
        longest = self.phrases.shape[1]
        text = np.append(places[text], np.full(longest, NONE, np.int32))
        found = np.zeros(len(self.phrases), np.int64)
        at = np.arange(len(text) - longest, dtype=np.int32)
        state = np.full(len(at), self.root, np.int32)
        for word in range(longest):
            place = text[at + word]
            going = place != NONE
            for power in range(DIGITS - 1, -1, -1):
                at, state, place = at[going], state[going], place[going]
                child = self.base[state] + place // self.radix**power % self.radix
                going, state = self.check[child] == state, child
            at, state = at[going], state[going]
            ended = self.phrase[state]
            found += np.bincount(ended[ended != NONE], minlength=len(found))
        return found


def build(phrases: np.ndarray) -> Trie:
    """The trie of different ``phrases``, one a row, each at least one word long and filled up with ``NONE``."""
    words = np.unique(phrases[phrases != NONE])
    places = np.searchsorted(words, phrases)
    radix = 2
    while radix**DIGITS < len(words):
        radix += 1
    lengths = (phrases != NONE).sum(axis=1)
    # Nodes are numbered by depth, then parent, then digit; 0 is the root.
    node, nodes, parents, digits = np.zeros(len(phrases), np.int64), 1, [], []
    for word in range(phrases.shape[1]):
        longer = np.flatnonzero(lengths > word)
        for power in range(DIGITS - 1, -1, -1):
            key, own = np.unique(node[longer] * radix + places[longer, word] // radix**power % radix, return_inverse=True)
            parents.append(key // radix)
            digits.append(key % radix)
            node[longer] = nodes + own
            nodes += len(key)
    parent, digit = np.concatenate(parents), np.concatenate(digits)

    # Several children share a window of slots as wide as their digits are apart; an only child takes any slot left.
    first = np.flatnonzero(np.diff(parent, prepend=NONE))
    children = np.diff(first, append=len(parent))
    several = children > 1
    width = np.where(several, digit[first + children - 1] - digit[first] + 1, 0)
    size = max(width.sum(), len(parent))
    base = np.cumsum(width) - width - digit[first]
    slot = np.repeat(base, children) + digit
    alone = np.repeat(~several, children)
    free = np.ones(size, bool)
    free[slot[~alone]] = False
    slot[alone] = np.flatnonzero(free)[: alone.sum()]
    base[~several] = slot[alone] - digit[alone]

    # With a margin at both ends every digit of every state leads to some slot.
    slot = np.append(radix + size, slot + radix)
    base += radix
    trie = {name: np.full(size + 2 * radix + 1, fill, np.int32) for name, fill in (("base", 0), ("check", NONE), ("phrase", NONE))}
    trie["base"][slot[parent[first]]] = base
    trie["check"][slot[1:]] = slot[parent]
    trie["phrase"][slot[node]] = np.arange(len(phrases))
    return Trie(phrases, words, radix, int(slot[0]), **trie)
