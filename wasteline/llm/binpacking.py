"""Best-fit-decreasing bin packing by whole lengths, and lower bounds on the number of bins."""

from __future__ import annotations

import numpy as np


class Capacities:
    """Segment tree over free room 0..capacity: finds the open bin that a piece fills best."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, bin_no: int) -> None:
        self.bins[room].append(bin_no)
        node = self.size + room
        while node and not self.open[node]:
            self.open[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (room, bin) of the least room that holds `length`."""
        tree, node = self.open, self.size + length
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.size
        bin_no = self.bins[room].pop()
        if not self.bins[room]:
            tree[node] = 0
            while node > 1 and not tree[node ^ 1]:
                node >>= 1
                tree[node] = 0
        return room, bin_no


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length (0..capacity), and how full each bin is. Equal lengths keep their order."""
    free = Capacities(capacity)
    bins, offsets, filled = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, bin_no = free.take(length) or (capacity, len(filled))
        if bin_no == len(filled):
            filled.append(0)
        bins[i], offsets[i] = bin_no, capacity - room
        filled[bin_no] += length
        if room > length:
            free.add(room - length, bin_no)
    return bins, offsets, np.array(filled, np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below.

    Dual-feasible functions map lengths so that whatever fits one bin sums to one bin at most;
    the sum over all lengths is then a lower bound. Two families are tried: dropping pieces below
    a threshold while pieces above its complement count as whole bins, and rounding to k-ths.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    below = np.concatenate([[0], np.cumsum(count * size)])
    number = np.concatenate([[0], np.cumsum(count)])
    least = np.arange(capacity // 2 + 1)
    between = below[capacity - least + 1] - below[least]
    large = number[-1] - number[capacity - least + 1]
    best = int(np.max(large + -(-between // capacity)))
    for k in range(1, 33):
        parts = (k + 1) * size
        exact = parts % capacity == 0
        scaled = np.where(exact, k * size, parts // capacity * capacity)
        best = max(best, -(-int((count * scaled).sum()) // (k * capacity)))
    return best
