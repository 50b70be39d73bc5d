"""Trees written as balanced parentheses: one opens and one closes every node."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """A forest in depth-first order; ``opens`` has the place of each node's opening sign.

    The excess is the number of nodes open after a sign.  Its least value per
    block lets a search skip blocks in which a node cannot close.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.opens = np.flatnonzero(bits)
        self.excess = np.cumsum(2 * bits.astype(np.int64) - 1)
        self.least = np.minimum.reduceat(self.excess, np.arange(0, len(bits), BLOCK)) if len(bits) else self.excess
        leaf = np.zeros(len(bits), np.int64)
        leaf[:-1] = (bits[:-1] == 1) & (bits[1:] == 0)
        self._leaves = np.cumsum(leaf)

    def closes(self) -> np.ndarray:
        """The place where each node closes: the first after its opening with a lower excess."""
        places, before = self.opens + 1, self.excess[self.opens]

        def search(waiting: np.ndarray) -> np.ndarray:
            """Goes sign by sign to the end of the block; returns the nodes still open there."""
            while len(waiting):
                waiting = waiting[self.excess[places[waiting]] >= before[waiting]]
                places[waiting] += 1
                at_end = places[waiting] % BLOCK == 0
                if at_end.any():
                    open_.append(waiting[at_end])
                    waiting = waiting[~at_end]
            return np.concatenate(open_)

        # A node whose sign ends a block starts its search in the next one.
        starts = places % BLOCK == 0
        open_ = [np.flatnonzero(starts)]
        skipping = search(np.flatnonzero(~starts))
        blocks = places // BLOCK
        found = [skipping[:0]]
        while len(skipping):
            here = self.least[blocks[skipping]] < before[skipping]
            found.append(skipping[here])
            skipping = skipping[~here]
            blocks[skipping] += 1
        last = np.concatenate(found)
        places[last] = blocks[last] * BLOCK
        open_ = [last[:0]]
        search(last)
        return places

    def leaves(self, closes: np.ndarray) -> np.ndarray:
        """How many nodes without children each node's subtree has."""
        return self._leaves[closes] - self._leaves[self.opens] + (self.bits[self.opens + 1] == 0)

    def sums(self, values: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """The sum of ``values``, one per node, over each subtree."""
        placed = np.zeros(len(self.bits), np.int64)
        placed[self.opens] = values
        upto = np.cumsum(placed)
        return upto[closes] - upto[self.opens] + values
