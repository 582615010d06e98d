"""A range coder for token ids that mixes predictions of three orders.

A sequence of ids is cut into blocks. Each starts afresh, has its own checksum and can be
decoded alone. For the next id a block has an order-0 prediction (the frequencies of ids in
the whole sequence, kept beside the blocks), an order-1 and an order-2 prediction (the id that
last followed the same one or two ids). The coder gives each id the weighted sum of what the
three say, and the weights follow how often each order was right of late.

All blocks advance together, one id at a time: a step is a few array operations over all of
them, so plain numpy codes millions of ids a second.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
#: Frequencies add up to 2**18; weights to 64 times as much.
LEVELS, WEIGHTS = 18, 6
TOTAL = LEVELS + WEIGHTS
DIGIT = 24  # bits written at a time
FLOOR = np.uint64(1 << 32)
SLOTS = 7, 8  # bits of the tables of order 1 and 2


class _Mixer:
    """The state of all blocks' predictions."""

    def __init__(self, blocks: int, frequencies: np.ndarray):
        self.below = np.concatenate([[0], np.cumsum(frequencies)]).astype(np.int64)
        self.tables = [np.zeros(blocks << bits, dtype=np.uint16) for bits in SLOTS]
        self.bases = [np.arange(blocks, dtype=np.int64) << bits for bits in SLOTS]
        self.at = [base.copy() for base in self.bases]
        self.right = [np.zeros(blocks, dtype=np.int64) for _ in SLOTS]
        self.last = np.zeros(blocks, dtype=np.int64)
        self.predict()

    def predict(self) -> None:
        self.said = [table[at].astype(np.int64) for table, at in zip(self.tables, self.at, strict=True)]
        units = [1 + (right * 30 >> 15) for right in self.right]
        self.rest = (1 << WEIGHTS) - units[0] - units[1]
        self.mass = [u << LEVELS for u in units]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the share of ``ids`` starts, and its size."""
        low = self.below[ids]
        size = (self.below[ids + 1] - low) * self.rest
        low = low * self.rest
        for said, mass in zip(self.said, self.mass, strict=True):
            low += mass * (said < ids)
            size += mass * (said == ids)
        return low, size

    def learn(self, ids: np.ndarray) -> None:
        for i, said in enumerate(self.said):
            self.right[i] += (((said == ids).astype(np.int64) << 15) - self.right[i]) >> 4
            self.tables[i][self.at[i]] = ids
        mixed = ids * 40503
        self.at = [self.bases[0] + (mixed >> 5 & (1 << SLOTS[0]) - 1),
                   self.bases[1] + ((mixed + self.last * 30011) >> 5 & (1 << SLOTS[1]) - 1)]
        self.last = ids
        self.predict()


def _frequencies(ids: np.ndarray) -> np.ndarray:
    count = np.bincount(ids, minlength=1 << 16).astype(np.int64)
    seen = count > 0
    share = seen + count * ((1 << LEVELS) - int(seen.sum())) // max(1, len(ids))
    share[share.argmax()] += (1 << LEVELS) - share.sum()
    return share


def encode(ids: np.ndarray) -> dict[str, bytes]:
    """Code 16-bit ``ids``; returns the parts that :func:`decode` needs."""
    if not len(ids):
        return {"frequencies": b"", "sizes": b"", "checksums": b"", "payload": b""}
    blocks = -(-len(ids) // BLOCK)
    frequencies = _frequencies(ids)
    # The last block is filled up with an id that occurs.
    table = np.full(blocks * BLOCK, ids[0], dtype=np.int64)
    table[: len(ids)] = ids
    steps = np.ascontiguousarray(table.reshape(blocks, BLOCK).T)
    mixer = _Mixer(blocks, frequencies)
    low, width = np.zeros(blocks, dtype=np.uint64), np.full(blocks, (1 << 56) - 1, dtype=np.uint64)
    out = np.zeros((blocks, BLOCK + 4), dtype=np.uint32)
    flat, at = out.reshape(-1), np.arange(blocks, dtype=np.int64) * (BLOCK + 4)
    begin = at.copy()
    for step in steps:
        start, size = mixer.interval(step)
        unit = width >> np.uint64(TOTAL)
        low += unit * start.view(np.uint64)
        width = unit * size.view(np.uint64)
        full = np.flatnonzero(width < FLOOR)
        flat[at[full]] = low[full] >> np.uint64(32)  # one bit more than a digit: a carry, added below
        low[full] = (low[full] & (FLOOR - np.uint64(1))) << np.uint64(DIGIT)
        width[full] <<= np.uint64(DIGIT)
        at[full] += 1
        mixer.learn(step)
    for _ in range(3):
        flat[at] = low >> np.uint64(32)
        low = (low & (FLOOR - np.uint64(1))) << np.uint64(DIGIT)
        at += 1
    for i in range(BLOCK + 3, 0, -1):
        out[:, i - 1] += out[:, i] >> DIGIT
    sizes = (at - begin).astype(np.uint32)
    digits = (out & (1 << DIGIT) - 1)[np.arange(BLOCK + 4) < sizes[:, None]]
    checksums = [zlib.crc32(ids[i : i + BLOCK].astype("<u2")) for i in range(0, len(ids), BLOCK)]
    return {"frequencies": zlib.compress(frequencies.astype("<u4").tobytes(), 1), "sizes": sizes.astype("<u4").tobytes(),
            "checksums": np.array(checksums, dtype="<u4").tobytes(),
            "payload": digits.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()}


def decode(length: int, frequencies: bytes, sizes: bytes, checksums: bytes, payload: bytes) -> np.ndarray:
    """The ``length`` ids of :func:`encode`. A block that fails its checksum raises ``ValueError``."""
    if not length:
        return np.empty(0, dtype=np.uint16)
    shares = np.frombuffer(zlib.decompress(frequencies), dtype="<u4").astype(np.int64)
    mixer = _Mixer(len(sizes) // 4, shares)
    id_at = np.repeat(np.arange(len(shares), dtype=np.int64), shares)
    sizes = np.frombuffer(sizes, dtype="<u4").astype(np.int64)
    blocks = len(sizes)
    digits = np.zeros((len(payload) // 3, 4), dtype=np.uint8)
    digits[:, 1:] = np.frombuffer(payload, dtype=np.uint8).reshape(-1, 3)
    code = np.zeros((blocks, int(sizes.max()) + 4), dtype=np.uint64)
    code[np.arange(code.shape[1]) < sizes[:, None]] = digits.view(">u4").ravel()
    value = (code[:, 0] << np.uint64(32)) | (code[:, 1] << np.uint64(8)) | (code[:, 2] >> np.uint64(16))
    # The register holds two digits and a third of the next, so later digits are read across their borders.
    later = ((code[:, 2:-1] & np.uint64(0xFFFF)) << np.uint64(8)) | (code[:, 3:] >> np.uint64(16))
    flat, at = later.reshape(-1), np.arange(blocks, dtype=np.int64) * later.shape[1]
    width = np.full(blocks, (1 << 56) - 1, dtype=np.uint64)
    steps = np.empty((BLOCK, blocks), dtype=np.uint16)
    for step in steps:
        unit = width >> np.uint64(TOTAL)
        target = np.minimum(value // unit, np.uint64((1 << TOTAL) - 1)).view(np.int64)
        rest, hits = target.copy(), []
        for said, mass in zip(mixer.said, mixer.mass, strict=True):
            start, size = mixer.interval(said)
            rest -= mass * (target >= start + size)
            hits.append((target >= start) & (target < start + size))
        ids = id_at[np.clip(rest // mixer.rest, 0, len(id_at) - 1)]
        for said, hit in zip(mixer.said, hits, strict=True):
            ids = np.where(hit, said, ids)
        start, size = mixer.interval(ids)
        value -= unit * start.view(np.uint64)
        width = unit * size.view(np.uint64)
        full = np.flatnonzero(width < FLOOR)
        value[full] = (value[full] << np.uint64(DIGIT)) | flat[at[full]]
        width[full] <<= np.uint64(DIGIT)
        at[full] += 1
        step[:] = ids
        mixer.learn(ids)
    ids = steps.T.reshape(-1)[:length]
    for i, expected in enumerate(np.frombuffer(checksums, dtype="<u4")):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK].astype("<u2")) != expected:
            raise ValueError(f"block {i} is damaged")
    return ids
