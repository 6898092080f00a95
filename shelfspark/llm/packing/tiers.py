"""Bin packing of one block of documents into windows of several sizes, using only their lengths.

Tiers are processed from longest to shortest. Each tier packs the pieces that are too long for any
shorter tier, longest first. The remaining gaps are filled with pieces from the shorter tiers,
splitting a piece only when no whole piece fits. Leftover pieces carry over to the next tier.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import NamedTuple


class Piece(NamedTuple):
    """A contiguous range of one document's token ids, at offset ``start`` within the block."""

    start: int
    length: int

    def cut(self, size: int) -> Iterator["Piece"]:
        """Split into pieces of ``size`` tokens. The last piece may be shorter."""
        end = self.start + self.length
        return (
            Piece(start, min(size, end - start))
            for start in range(self.start, end, size)
        )


class PiecePool:
    """Unassigned pieces, indexed by length for constant-time lookup."""

    def __init__(self) -> None:
        self._pieces = defaultdict(list)
        self._length_bits = 0

    def __bool__(self) -> bool:
        return bool(self._length_bits)

    def __iter__(self) -> Iterator[Piece]:
        return (piece for pieces in self._pieces.values() for piece in pieces)

    def add(self, pieces: Iterable[Piece]) -> None:
        """Add pieces to the pool."""
        for piece in pieces:
            self._pieces[piece.length].append(piece)
            self._length_bits |= 1 << piece.length

    def take_fitting(self, capacity: int) -> Iterator[Piece]:
        """Repeatedly remove and yield the longest piece that fits the remaining capacity."""
        while length := self._longest(capacity):
            capacity -= length
            yield self._take(length)

    def take_one(self, capacity: int) -> list[Piece]:
        """Remove and return a piece of exactly ``capacity`` tokens, if one exists."""
        return [self._take(capacity)] if self._pieces[capacity] else []

    def take_two(self, capacity: int) -> list[Piece]:
        """Remove and return two pieces whose lengths sum to ``capacity``, if such a pair exists."""
        length = self._longest(capacity)
        while length and 2 * length >= capacity:
            if len(self._pieces[capacity - length]) > (2 * length == capacity):
                return [self._take(length), self._take(capacity - length)]
            length = self._longest(length - 1)
        return []

    def take_by_cutting(self, capacity: int) -> list[Piece]:
        """Take up to ``capacity`` leading tokens of the shortest piece; the rest stays in the pool."""
        start, length = self._take(
            (self._length_bits & -self._length_bits).bit_length() - 1
        )
        if length > capacity:
            self.add([Piece(start + capacity, length - capacity)])
        return [Piece(start, min(length, capacity))]

    def _longest(self, capacity: int) -> int:
        return (self._length_bits & (2 << capacity) - 1 | 1).bit_length() - 1

    def _take(self, length: int) -> Piece:
        if len(self._pieces[length]) == 1:
            self._length_bits ^= 1 << length
        return self._pieces[length].pop()


@dataclass
class Window:
    """A sequence being packed, with a capacity of ``size`` tokens."""

    size: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    @property
    def gap(self) -> int:
        """The remaining capacity, in tokens."""
        return self.size - self.used

    def add(self, pieces: Iterable[Piece]) -> None:
        """Append pieces. The caller must ensure that they fit."""
        for piece in pieces:
            self.pieces.append(piece)
            self.used += piece.length


def pack_windows(lengths: Sequence[int], tiers: Sequence[int]) -> Iterator[Window]:
    """Pack documents of the given lengths into windows that cover every token exactly once.

    All windows are full, except for at most one of the shortest tier.
    """
    pending = list(map(Piece, accumulate(lengths, initial=0), lengths))
    for size, shorter_size in pairwise([*sorted(tiers, reverse=True), 0]):
        parts = [part for piece in pending for part in piece.cut(size)]
        tier_pool, shorter_pool = PiecePool(), PiecePool()
        tier_pool.add(part for part in parts if part.length > shorter_size)
        shorter_pool.add(part for part in parts if part.length <= shorter_size)

        windows = []
        while tier_pool:
            windows.append(Window(size))
            windows[-1].add(tier_pool.take_fitting(size))
        for window in _fill_gaps(windows, shorter_pool):
            if window.gap and shorter_size:
                shorter_pool.add(window.pieces)
            else:
                yield window
        pending = list(shorter_pool)
    if pending:
        yield Window(min(tiers), pending, sum(piece.length for piece in pending))


def _fill_gaps(windows: list[Window], pool: PiecePool) -> Iterator[Window]:
    """Fill all windows but the last. When the pool is empty, refill it from the emptiest window."""
    for take_exact_fit in (pool.take_one, pool.take_two):
        for window in windows:
            window.add(take_exact_fit(window.gap))
    fullest_first = deque(sorted(windows, key=lambda window: window.gap))
    while fullest_first:
        window = fullest_first.popleft()
        while window.gap and (pool or fullest_first):
            if not pool:
                pool.add(fullest_first.pop().pieces)
            window.add(
                list(pool.take_fitting(window.gap)) or pool.take_by_cutting(window.gap)
            )
        yield window
