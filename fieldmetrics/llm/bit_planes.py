"""Bit-sliced Hamming distances between 64-bit fingerprints, computed 64 at a time.

Fingerprints are stored as bit planes: plane ``b`` of a block is one word that holds bit ``b`` of 64
fingerprints, one per lane. A single XOR compares one query bit against the whole block, and the 64
distances are accumulated in bit-sliced counters.
"""

from collections.abc import Iterator

import numpy as np

from fieldmetrics.llm.tasks import split_by_weight, expand_ranges

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
# Number of query-block comparisons per vectorized batch.
_COMPARISON_BATCH_SIZE = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64 planes, each with one word per block."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % _LANES))
    bits = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` with Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )
    for start, end in split_by_weight(block_counts, _COMPARISON_BATCH_SIZE):
        queries = np.repeat(np.arange(start, end), block_counts[start:end])
        blocks = expand_ranges(starts[start:end] // _LANES, block_counts[start:end])
        first_lane = np.maximum(starts[queries] - blocks * _LANES, 0).astype(np.uint64)
        excess_lanes = np.maximum((blocks + 1) * _LANES - ends[queries], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES_MASK << first_lane) & (_ALL_LANES_MASK >> excess_lanes)
        matched, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        rows, lane = np.nonzero(_unpack_bits(lane_masks))
        yield queries[matched[rows]], blocks[matched[rows]] * _LANES + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the comparisons with lanes within the radius.

    The counters are biased to overflow exactly when a distance exceeds the radius, which clears the
    lane from the mask. Blocks with no active lanes are pruned early.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(blocks), _ALL_LANES_MASK * (bias >> digit & 1))
        for digit in range(counter_bits)
    ]
    indices = np.arange(len(blocks))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(queries >> bit & 1) for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the least significant bit and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (partial_sum & counters[0])
        counters[0] ^= partial_sum
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, queries, blocks, lane_masks = (
                indices[active],
                queries[active],
                blocks[active],
                lane_masks[active],
            )
            counters = [counter[active] for counter in counters]
            if not len(indices):
                break
    return indices, lane_masks


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
