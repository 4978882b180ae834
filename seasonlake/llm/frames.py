"""Length-delimited binary records with masked checksums.

The framing is that of TFRecord files: length (8 bytes), masked CRC-32C of the
length, data, masked CRC-32C of the data; all numbers are little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

#: CRC-32C in its reflected form, and the constant that masks stored checksums.
POLYNOMIAL = 0x82F63B78
MASK = 0xA282EAD8
BLOCK = 256


def _after_zeros(values: np.ndarray, table: np.ndarray, n: int) -> np.ndarray:
    for _ in range(n):
        values = (values >> 8) ^ table[values & 0xFF]
    return values


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to the checksum from each place of a block, and what a checksum becomes after a whole block."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1).astype(np.uint32)
    places = np.empty((BLOCK, 256), np.uint32)
    places[BLOCK - 1] = table
    for k in range(BLOCK - 2, -1, -1):
        places[k] = _after_zeros(places[k + 1], table, 1)
    shifts = np.stack([_after_zeros(np.arange(256, dtype=np.uint32) << (8 * k), table, BLOCK) for k in range(4)])
    return places, shifts


@cache
def _steps() -> list[int]:
    return _tables()[0][BLOCK - 1].tolist()


def short_crc(data: bytes) -> int:
    """CRC-32C of a few bytes."""
    crc, steps = 0xFFFFFFFF, _steps()
    for byte in data:
        crc = (crc >> 8) ^ steps[(crc ^ byte) & 0xFF]
    return crc ^ 0xFFFFFFFF


def _past_block(crc: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    return shifts[0][crc & 0xFF] ^ shifts[1][(crc >> 8) & 0xFF] ^ shifts[2][(crc >> 16) & 0xFF] ^ shifts[3][crc >> 24]


def crc32c(chunks: Sequence[bytes]) -> np.ndarray:
    """CRC-32C of each chunk, many at a time.

    The checksum is linear, so each byte's part can be looked up by its place
    in a block and combined by XOR. Chunks are padded with zeros in front,
    which leaves that sum alone; the usual start value is XORed into the
    first four bytes (shorter chunks go the plain way).
    """
    places, shifts = _tables()
    out = np.zeros(len(chunks), np.uint32)
    for i, chunk in enumerate(chunks):
        if len(chunk) < 4:
            out[i] = short_crc(chunk)
    rest = np.array([i for i, c in enumerate(chunks) if len(c) >= 4], int)
    if not len(rest):
        return out
    sizes = np.array([len(chunks[i]) for i in rest])
    n_blocks = -(-sizes // BLOCK)
    ends = np.cumsum(n_blocks * BLOCK)
    data = np.zeros(ends[-1], np.uint8)
    for i, size, end in zip(rest.tolist(), sizes.tolist(), ends.tolist()):
        data[end - size : end] = np.frombuffer(chunks[i], np.uint8)
    for k in range(4):
        data[ends - sizes + k] ^= 0xFF
    first = np.concatenate(([0], np.cumsum(n_blocks)[:-1]))
    blocks = np.zeros(len(data) // BLOCK, np.uint32)
    grid, offsets, flat = data.reshape(-1, BLOCK), np.arange(BLOCK, dtype=np.int32) * 256, places.ravel()
    for at in range(0, len(grid), 4096):
        blocks[at : at + 4096] = np.bitwise_xor.reduce(flat[grid[at : at + 4096] + offsets], axis=1)
    crc, order = np.zeros(len(rest), np.uint32), np.argsort(-n_blocks, kind="stable")
    longest_first, starts = n_blocks[order], first[order]
    for k in range(int(longest_first[0])):
        n = np.searchsorted(-longest_first, -k, "left")  # chunks with more than k blocks
        crc[:n] = _past_block(crc[:n], shifts) ^ blocks[starts[:n] + k]
    out[rest[order]] = crc ^ np.uint32(0xFFFFFFFF)
    return out


def masked(crc: np.ndarray) -> np.ndarray:
    """The form in which checksums are stored."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(MASK)


def framed_length(n: int) -> bytes:
    length = n.to_bytes(8, "little")
    crc = short_crc(length)
    return length + ((((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF).to_bytes(4, "little")


def framed(payloads: Sequence[bytes]) -> list[bytes]:
    """Each payload as a record of the file."""
    tails = masked(crc32c(payloads)).astype("<u4")
    return [b"".join((framed_length(len(p)), p, t.tobytes())) for p, t in zip(payloads, tails)]


def unframed(file, at_once: int = 8 << 20) -> Iterator[list[bytes]]:
    """The payloads of a file, in groups of about ``at_once`` bytes; a damaged record is an error."""
    more = True
    while more:
        payloads, tails, size = [], [], 0
        while size < at_once:
            head = file.read(12)
            if not head:
                more = False
                break
            n = int.from_bytes(head[:8], "little")
            if head != framed_length(n):
                raise ValueError("damaged record length")
            data = file.read(n + 4)
            if len(data) < n + 4:
                raise ValueError("the last record is cut short")
            payloads.append(data[:n])
            tails.append(data[n:])
            size += n
        if payloads and not np.array_equal(masked(crc32c(payloads)).astype("<u4"), np.frombuffer(b"".join(tails), "<u4")):
            raise ValueError("damaged record data")
        yield payloads
