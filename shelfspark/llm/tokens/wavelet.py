"""A wavelet matrix: an integer sequence stored as bit planes that can be queried without decoding.

Based on Claude, Navarro and Ordóñez, "The wavelet matrix" (2015). The first plane holds the most
significant bit of every symbol. The symbols are then stably sorted by that bit, and the next plane
holds their next bit in the new order. Rank maps a position from one plane to the next and select
maps it back, so access, counting and finding occurrences each take one step per plane.
"""

from collections.abc import Mapping

import numpy as np

from shelfspark.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 8


class BitVector:
    """A bit vector packed into 64-bit ``words``, with rank and select support.

    ``ranks`` holds the number of set bits before each 512-bit block.
    """

    def __init__(self, words: np.ndarray, ranks: np.ndarray):
        self.words, self.ranks = words, ranks

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitVector":
        """Pack a boolean array. Padding allows a rank query just past the last bit."""
        blocks = np.zeros((len(bits) // (64 * _BLOCK_WORDS) + 1, _BLOCK_WORDS), "<u8")
        packed = np.packbits(bits, bitorder="little")
        blocks.reshape(-1).view(np.uint8)[: len(packed)] = packed
        ranks = lengths_to_offsets(np.bitwise_count(blocks).sum(axis=1))
        return cls(blocks.reshape(-1), ranks.astype("<u4"))

    def unpack(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as booleans."""
        return np.unpackbits(
            self.words.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.words[positions // 64] >> (positions % 64).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, word = np.divmod(positions // 64, _BLOCK_WORDS)
        is_preceding_word = np.arange(_BLOCK_WORDS) < word[:, None]
        word_counts = (
            np.bitwise_count(self.words.reshape(-1, _BLOCK_WORDS)[block])
            * is_preceding_word
        )
        low_mask = (np.uint64(1) << (positions % 64).astype(np.uint64)) - np.uint64(1)
        partial_counts = np.bitwise_count(self.words[positions // 64] & low_mask)
        return (
            self.ranks[block] + word_counts.sum(axis=1, dtype=np.int64) + partial_counts
        )

    def select(self, bit: bool, target_ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``target_ranks``."""
        block_ranks = self.ranks.astype(np.int64)
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * 64 * _BLOCK_WORDS - block_ranks
        block = np.searchsorted(block_ranks, target_ranks, side="right") - 1
        remaining = target_ranks - block_ranks[block]
        word = block * _BLOCK_WORDS
        flip_mask = np.uint64(0 if bit else 2**64 - 1)
        for _ in range(_BLOCK_WORDS - 1):
            popcount = np.bitwise_count(self.words[word] ^ flip_mask)
            advance = popcount <= remaining
            remaining = remaining - popcount * advance
            word = word + advance
        word_bits = self.words[word] ^ flip_mask
        positions = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(word_bits & (1 << width) - 1)
            advance = popcount <= remaining
            remaining = remaining - popcount * advance
            positions = positions + width * advance
            word_bits = np.where(advance, word_bits >> width, word_bits)
        return positions


class WaveletMatrix:
    """A sequence of ``length`` token ids.

    The planes store each id's index in ``alphabet``, which lists the distinct ids by descending
    frequency. This needs fewer planes and makes the first ones sparse enough to compress well.
    """

    def __init__(self, length: int, alphabet: np.ndarray, planes: list[BitVector]):
        self.length = length
        self._alphabet = alphabet
        self._planes = planes

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix from a sequence of non-negative token ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol.take(ids), []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = symbols & 1 << shift != 0
            planes.append(BitVector.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(len(ids), alphabet.astype("<u4"), planes)

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "WaveletMatrix":
        """Deserialize a matrix from the output of ``to_arrays``."""
        length, depth = arrays["shape"]
        words, ranks = (arrays[name].reshape(depth, -1) for name in ("planes", "ranks"))
        return cls(int(length), arrays["alphabet"], list(map(BitVector, words, ranks)))

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialize the matrix to flat arrays for storage."""
        return {
            "shape": np.array([self.length, len(self._planes)], "<i8"),
            "alphabet": self._alphabet,
            "planes": np.concatenate([plane.words for plane in self._planes]),
            "ranks": np.concatenate([plane.ranks for plane in self._planes]),
        }

    def decode(self) -> np.ndarray:
        """Decode the full sequence. Inverting the sorts is much faster than per-position access."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.unpack(self.length)
            num_zeros = self._zeros(plane)
            merged = np.empty_like(symbols)
            merged[np.flatnonzero(~bits)] = symbols[:num_zeros]
            merged[np.flatnonzero(bits)] = symbols[num_zeros:] | 1 << shift
            symbols = merged
        return self._alphabet.take(symbols)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            symbols = symbols * 2 + bits
            positions = self._descend(plane, positions, bits)
        return self._alphabet[symbols]

    def count(self, token: int) -> int:
        """Return the number of occurrences of a token id."""
        return len(self._final_range(token))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        final_range = self._final_range(token)
        positions = np.arange(final_range.start, final_range.stop)
        for plane, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - self._zeros(plane) * bit)
        return positions

    def _path(self, token: int) -> list[tuple[BitVector, bool]]:
        """Return the token's ``(plane, bit)`` pairs, or an empty list if it does not occur."""
        shifts = range(len(self._planes) - 1, -1, -1)
        return [
            (plane, bool(symbol >> shift & 1))
            for symbol in np.flatnonzero(self._alphabet == token)
            for plane, shift in zip(self._planes, shifts, strict=True)
        ]

    def _final_range(self, token: int) -> range:
        """Return the contiguous range that the token occupies after the last sort."""
        path = self._path(token)
        bounds = np.array([0, self.length if path else 0])
        for plane, bit in path:
            bounds = self._descend(plane, bounds, bit)
        return range(*bounds)

    def _descend(
        self, plane: BitVector, positions: np.ndarray, bits: np.ndarray | bool
    ) -> np.ndarray:
        ones_before = plane.rank(positions)
        return np.where(bits, self._zeros(plane) + ones_before, positions - ones_before)

    def _zeros(self, plane: BitVector) -> int:
        return self.length - int(plane.ranks[-1])
