"""Elias-Fano encoding of a sorted sequence, using about ``2 + log2(range / count)`` bits per value.

The low bits of each value are stored verbatim. The high bits are stored in a bit vector, where the
value at index ``i`` sets the bit at ``high + i``. A lookup selects the i-th set bit, scanning from
the nearest preceding sampled position.
"""

import struct

import numpy as np

# Header fields: value count, minimum value, low-bit width, and bit vector size in bytes.
_HEADER = "<IqBI"
_SAMPLE_INTERVAL = 256


class EliasFano:
    """A read-only view of an encoded sequence of up to 2**30 signed 64-bit values."""

    def __init__(self, encoded: bytes) -> None:
        header = struct.unpack_from(_HEADER, encoded)
        self._count, self._least, self._low_width, n_high_bytes = header
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
        n_sample_bytes = 4 * -(-self._count // _SAMPLE_INTERVAL)
        samples, self._high, self._low = np.split(
            body, [n_sample_bytes, n_sample_bytes + n_high_bytes]
        )
        self._samples = samples.view("<u4")

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode values sorted in ascending order. Duplicates and empty input are allowed."""
        values = np.asarray(values, np.int64)
        if not len(values):
            return struct.pack(_HEADER, 0, 0, 0, 0)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not descend")
        relative_values = (values - values[0]).view(np.uint64)
        low_width = max((int(relative_values[-1]) // len(values)).bit_length() - 1, 0)
        bit_positions = (relative_values >> low_width).astype(np.int64) + np.arange(
            len(values)
        )
        is_set = np.zeros(bit_positions[-1] + 1, bool)
        is_set[bit_positions] = True
        high = np.packbits(is_set, bitorder="little")
        value_bytes = relative_values.astype("<u8").view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_width]
        samples = bit_positions[::_SAMPLE_INTERVAL].astype("<u4")
        sections = samples, high, np.packbits(low_bits, bitorder="little")
        header = struct.pack(_HEADER, len(values), values[0], low_width, len(high))
        return header + b"".join(section.tobytes() for section in sections)

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, decoding only the surrounding bits."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start}:{stop} lies outside {self._count} values")
        if start == stop:
            return np.empty(0, np.int64)
        high = self._set_places(start, stop) - np.arange(start, stop)
        relative_values = high.astype(np.uint64) << self._low_width | self._low_parts(
            start, stop
        )
        return relative_values.view(np.int64) + self._least

    def _set_places(self, start: int, stop: int) -> np.ndarray:
        start_sample, n_skipped = divmod(start, _SAMPLE_INTERVAL)
        end_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self._samples[start_sample])
        is_last = end_sample == len(self._samples)
        end_bit = 8 * len(self._high) if is_last else int(self._samples[end_sample])
        return (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self._high, start_bit, end_bit))[
                n_skipped:
            ][: stop - start]
        )

    def _low_parts(self, start: int, stop: int) -> np.ndarray:
        width = self._low_width
        bits = _unpack_bit_range(self._low, start * width, stop * width).reshape(
            stop - start, width
        )
        return np.packbits(
            np.pad(bits, [(0, 0), (0, 64 - width)]), bitorder="little"
        ).view("<u8")


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    byte_aligned_bits = np.unpackbits(
        packed[start // 8 : -(-stop // 8)], bitorder="little"
    )
    return byte_aligned_bits[start % 8 :][: stop - start]
