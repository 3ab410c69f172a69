"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 comparisons per machine word.

Fingerprints are transposed into bit planes: plane ``b`` holds bit ``b`` of every fingerprint, so
one word of a plane covers a block of 64 fingerprints. Distances from a query to a block are
accumulated in the same layout, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from earshot.llm.batches import concat_ranges, find_run_starts

_ALL_LANES = np.uint64(2**64 - 1)
_LOWEST_LANES = np.array([2**n - 1 for n in range(65)], np.uint64)
_BLOCKS_PER_BATCH = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to shape ``(64, n_blocks)``, with row i in lane ``i % 64`` of block ``i // 64``."""
    padded = np.pad(fingerprints.astype("<u8"), (0, -len(fingerprints) % 64))
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 64)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs ``i < j < stops[i]`` that differ in at most ``radius`` bits."""
    planes = to_bit_planes(fingerprints)
    query_rows = np.flatnonzero(np.arange(len(stops)) + 1 < stops)
    first_block = (query_rows + 1) // 64
    n_blocks = (stops[query_rows] - 1) // 64 - first_block + 1
    batch_starts = find_run_starts(np.cumsum(n_blocks) // _BLOCKS_PER_BATCH)
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        rows = np.repeat(query_rows[batch], n_blocks[batch])
        blocks = concat_ranges(first_block[batch], n_blocks[batch])
        before_mask = _LOWEST_LANES[np.clip(rows + 1 - 64 * blocks, 0, 64)]
        after_mask = ~_LOWEST_LANES[np.clip(stops[rows] - 64 * blocks, 0, 64)]
        matched, lane_masks = _match_within_radius(
            planes, fingerprints[rows], blocks, before_mask | after_mask, radius
        )
        bits = np.unpackbits(lane_masks.astype("<u8").view(np.uint8), bitorder="little")
        match_idx, lanes = np.divmod(np.flatnonzero(bits), 64)
        yield rows[matched[match_idx]], 64 * blocks[matched[match_idx]] + lanes


def _match_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    reject_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and lane masks of the (query, block) pairs with a match within ``radius``.

    The counters are biased to overflow into ``reject_mask`` once the distance exceeds the radius.
    """
    n_counter_bits = max(radius.bit_length(), 1)
    bias = 2**n_counter_bits - 1 - radius
    counter_bits = [
        np.full(len(blocks), _ALL_LANES * (bias >> i & 1))
        for i in range(n_counter_bits)
    ]
    active = np.arange(len(blocks))
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[b][blocks] ^ (queries >> b & 1) * _ALL_LANES for b in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit and propagates a single carry.
        half_sum = diff_a ^ diff_b
        carry, counter_bits[0] = (
            diff_a & diff_b | counter_bits[0] & half_sum,
            counter_bits[0] ^ half_sum,
        )
        for i in range(1, n_counter_bits):
            carry, counter_bits[i] = counter_bits[i] & carry, counter_bits[i] ^ carry
        reject_mask = reject_mask | carry
        remaining = np.flatnonzero(reject_mask != _ALL_LANES)
        if len(remaining) < len(active):
            state = (active, queries, blocks, reject_mask, *counter_bits)
            active, queries, blocks, reject_mask, *counter_bits = (
                values[remaining] for values in state
            )
        if not len(active):
            break
    return active, ~reject_mask
