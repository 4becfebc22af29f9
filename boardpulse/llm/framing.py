"""Encode and decode length-delimited records using TFRecord framing.

A frame consists of an 8-byte payload length, a checksum of that length, the payload, and a checksum
of the payload. Integers are little-endian. Checksums are masked CRC-32C values (rotated and
offset), because a plain CRC is weak on data that contains embedded CRCs.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

from boardpulse.llm.crc32c import crc32c

# The constant that TFRecord adds to a rotated checksum.
MASK_DELTA = 0xA282EAD8
FRAME_OVERHEAD = 16


def masked_checksums(messages: Sequence[bytes]) -> list[int]:
    checksums = crc32c(messages)
    return (((checksums >> 15) | (checksums << 17)) + np.uint32(MASK_DELTA)).tolist()


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord frame."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    fields = zip(
        lengths, masked_checksums(lengths), payloads, masked_checksums(payloads)
    )
    return [
        b"".join(
            [
                length,
                struct.pack("<I", length_crc),
                payload,
                struct.pack("<I", payload_crc),
            ]
        )
        for length, length_crc, payload, payload_crc in fields
    ]


def decode_frames(frames: Sequence[bytes], source: str) -> list[bytes]:
    """Return the payloads. Raise ``ValueError`` naming ``source`` on a bad length or checksum."""
    payloads = [frame[12:-4] for frame in frames]
    if encode_frames(payloads) != list(frames):
        raise ValueError(f"{source} holds a damaged record")
    return payloads
