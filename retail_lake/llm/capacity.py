"""A balanced tree of bins, ordered by the room that they have left."""

from __future__ import annotations


class CapacityTree:
    """Bins by remaining room from 0 to ``most``; finds the tightest one that still fits a size.

    The leaves of a complete binary tree are the possible amounts of room, and each
    inner node counts the bins below it, so every operation takes one path.
    """

    def __init__(self, most: int) -> None:
        self.leaves = 1 << max(most, 1).bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = {}

    def _add(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, bin_id: int, room: int) -> None:
        self.bins.setdefault(room, []).append(bin_id)
        self._add(room, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (bin, room) with the least room of ``size`` or more."""
        node = size + self.leaves
        if not self.counts[node]:
            # Up to the first right neighbour that holds a bin, then down its leftmost path.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        bin_id = self.bins[room].pop()
        self._add(room, -1)
        return bin_id, room
