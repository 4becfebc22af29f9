"""Vectorized CRC-32C for batches of byte strings. The standard library has no CRC-32C.

The checksum is linear, so all strings are split into fixed-size lanes that are processed in
parallel. Each lane's state is then shifted by the number of bytes that follow it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from boardpulse.llm.batches import lengths_to_offsets

# The Castagnoli polynomial, bit-reversed.
POLYNOMIAL = 0x82F63B78
ALL_ONES = 0xFFFFFFFF
LANE_BYTES = 128


def _apply_linear_map(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Apply a linear map to 32-bit states, using one lookup table per byte position."""
    octets = states.astype("<u4", copy=False).view(np.uint8).reshape(*states.shape, 4)
    low = table[0].take(octets[..., 0]) ^ table[1].take(octets[..., 1])
    return low ^ table[2].take(octets[..., 2]) ^ table[3].take(octets[..., 3])


def _build_shift_tables() -> list[np.ndarray]:
    """Build lookup tables that advance a CRC state by 1, 2, 4, 8, ... zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * np.uint32(POLYNOMIAL))
    tables = [table]
    while len(tables) < 32:
        tables.append(_apply_linear_map(tables[-1], tables[-1]))
    return tables


_SHIFT_TABLES = _build_shift_tables()


def _carry(states: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Advance each CRC state by the corresponding number of zero bytes in ``shifts``."""
    for bit in range(int(shifts.max(initial=0)).bit_length()):
        states = np.where(
            shifts >> bit & 1, _apply_linear_map(_SHIFT_TABLES[bit], states), states
        )
    return states


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return the unsigned CRC-32C checksum of each message."""
    lengths = np.array([len(message) for message in messages], np.int64)
    lane_counts = lengths // LANE_BYTES + 1
    lane_offsets = lengths_to_offsets(lane_counts)
    # Leading zeros leave a zero state unchanged, so the initial state is XORed in separately.
    widths = (lane_counts * LANE_BYTES).tolist()
    padded = b"".join(
        message.rjust(width, b"\0") for message, width in zip(messages, widths)
    )
    states = np.zeros(lane_offsets[-1], np.uint32)
    for words in np.frombuffer(padded, "<u4").reshape(-1, LANE_BYTES // 4).T:
        states = _apply_linear_map(_SHIFT_TABLES[2], states ^ words)
    lanes_after = np.repeat(lane_offsets[1:], lane_counts) - np.arange(len(states)) - 1
    checksums = np.bitwise_xor.reduceat(
        _carry(states, lanes_after * LANE_BYTES), lane_offsets[:-1]
    )
    initial_states = _carry(np.full(len(messages), ALL_ONES, np.uint32), lengths)
    return checksums ^ initial_states ^ np.uint32(ALL_ONES)
