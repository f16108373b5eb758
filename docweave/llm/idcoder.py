"""Lossless coding of token ids in independent blocks: adaptive predictions drive a range coder.

Each id is predicted in three ways: as the id that last followed the same two ids (order 2), as the id
that last followed the previous one (order 1), and from how often each id has come in the block (order 0).
One adaptive table per block weighs the three by how well each has done so far; where orders 1 and 2 agree,
their shares add up. An id that is new to the block is coded by its class, a range of ids, and its place there.
All blocks of a batch advance together, one id per step, so each step is a few numpy operations over all of them.

Order 0 counts ids anew whenever the block has doubled in length. The counts are kept as the sorted ids read so
far: an id that came five times has five places there, and so a share of five.

A block is ``MAGIC``, number of ids, number of payload bytes and CRC-32 of the ids (little-endian, 32 bits
each), then the payload. It starts with an empty model, so it can be read without any other block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID2"
BLOCK_IDS = 4096
#: Order 0 starts after this many ids; a power of two, like every later length at which it counts.
FIRST_COUNT = 64
_HEADER = struct.Struct("<4sIII")
_SLOTS = 2048
_HALF_GAIN = 2
_16, _32 = np.uint64(16), np.uint64(32)
_LEAST = np.uint64(1 << 32)
#: Bits of each class, with room for 2 ** 18 ids in all.
_BITS = np.array([10] * 8 + [12] * 14 + [16] * 3, np.uint64)
_BASE = np.concatenate([[0], np.cumsum(1 << _BITS.astype(np.int64))])
LARGEST_ID = int(_BASE[-1]) - 1
_CLASSES = len(_BITS)
_CLASS_OF = np.repeat(np.arange(_CLASSES, dtype=np.int8), (1 << _BITS.astype(np.int64)) >> 10)
_ORDER0, _ORDER1, _ORDER2, _BOTH = range(_CLASSES, _CLASSES + 4)
_WIDTH = _CLASSES + 4
_ROWS = np.arange(1, _WIDTH, dtype=np.int8)[:, None]
_FIRST = np.concatenate([np.arange(_CLASSES + 3), [_ORDER1]]).astype(np.int8)
_LAST = np.concatenate([np.arange(_CLASSES + 3), [_ORDER2]]).astype(np.int8)


class _Model:
    """Predictions and weights of all blocks of a batch."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.row = self.lane * _SLOTS
        self.after1 = np.zeros(lanes * _SLOTS, np.int32)
        self.after2 = np.zeros(lanes * _SLOTS, np.int32)
        #: Running totals of the table, one column per block; they stay under 2 ** 15 for a whole block.
        self.totals = np.repeat(np.arange(_WIDTH, dtype=np.uint16)[:, None], lanes, 1)
        self.last = self.older = np.zeros(lanes, np.int32)
        self.total = _WIDTH - 1
        #: Bits that tell apart what an outcome covers: ids of a class, or places among the counted ids.
        self.bits = np.concatenate([_BITS, np.zeros(4, np.uint64)])
        self.sorted = None

    def count(self, seen: np.ndarray) -> None:
        """Take order 0 from the ids read so far, one row per step."""
        steps = len(seen)
        self.bits[_ORDER0] = steps.bit_length() - 1
        self.sorted = np.array(seen.T, order="C")
        self.sorted.sort(axis=1)
        new = np.ones(self.sorted.shape, bool)
        new[:, 1:] = self.sorted[:, 1:] != self.sorted[:, :-1]
        starts = np.flatnonzero(new)
        times = np.diff(starts, append=new.size)
        #: For each place, the first place of the same id and how many there are.
        self.start = np.repeat(starts % steps, times).astype(np.uint64)
        self.times = np.repeat(times, times).astype(np.uint64)
        self.counted = self.lane * steps

    def plain(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How the ids of the coming steps are coded if no earlier id predicts them: outcome, place in it, and share."""
        outcome = _CLASS_OF[ids >> 10]
        inside, share = (ids - _BASE[outcome]).astype(np.uint64), np.ones(ids.shape, np.uint64)
        if self.sorted is not None:
            steps = self.sorted.shape[1]
            places = np.stack([np.searchsorted(own, now) for own, now in zip(self.sorted, np.ascontiguousarray(ids.T))], 1)
            flat = np.minimum(places, steps - 1) + self.counted
            known = self.sorted.reshape(-1)[flat] == ids
            outcome[known], inside[known], share[known] = _ORDER0, places[known], self.times[flat[known]]
        return outcome, inside, share

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        key = self.last * np.int32(40503)
        self.slot1 = self.row + ((key >> 4) & (_SLOTS - 1))
        self.slot2 = self.row + ((key + self.older * np.int32(60493) >> 5) & (_SLOTS - 1))
        return self.after1[self.slot1], self.after2[self.slot2]

    def share(self, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.first, self.end = _FIRST[outcome], _LAST[outcome]
        low = self.totals[self.first, self.lane]
        return low.astype(np.uint64), (self.totals[self.end + 1, self.lane] - low).astype(np.uint64)

    def learn(self, ids: np.ndarray) -> None:
        """Raise what was right; where two predictions agreed, each gets half of the gain."""
        gain = (_ROWS > self.first).view(np.uint8) + (_ROWS > self.end).view(np.uint8)
        self.totals[1:] += gain * np.uint8(_HALF_GAIN)
        self.total += 2 * _HALF_GAIN
        self.after1[self.slot1] = ids
        self.after2[self.slot2] = ids
        self.older, self.last = self.last, ids


def encode(ids: np.ndarray) -> list[bytes]:
    """Blocks of ``BLOCK_IDS`` ids each, the last one possibly shorter."""
    ids = np.ascontiguousarray(ids, np.int64)
    if not len(ids):
        return []
    if ids.min() < 0 or ids.max() > LARGEST_ID:
        raise ValueError(f"ids must lie in 0 to {LARGEST_ID}")
    lanes, steps = -(-len(ids) // BLOCK_IDS), min(len(ids), BLOCK_IDS)
    grid = np.zeros(lanes * steps, np.int32)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(lanes)
    # Words of 32 bits; a carry is added to the word before and settled at the end.
    most = steps + 4
    words = np.zeros(lanes * most, np.uint64)
    place = np.arange(lanes) * most + 1
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    since, until = 0, FIRST_COUNT
    outcomes, places, shares = model.plain(grid[:until])
    for step, now in enumerate(grid):
        if step == until:
            model.count(grid[:step])
            since, until = step, 2 * step
            outcomes, places, shares = model.plain(grid[since:until])
        first, second = model.predict()
        outcome, inside, times = outcomes[step - since], places[step - since], shares[step - since]
        hit1, hit2 = now == first, now == second
        hit = np.flatnonzero(hit1 | hit2)
        outcome[hit] = _ORDER1 + hit2[hit] + (hit1 & hit2)[hit]
        inside[hit], times[hit] = 0, 1
        start, size = model.share(outcome)
        size <<= _16 - model.bits[outcome]
        share = span // np.uint64(model.total << 16)
        added = share * ((start << _16) + inside * size)
        low = low + added
        words[place - 1] += low < added
        span = share * size * times
        words[place] = low >> _32
        short = span < _LEAST
        shift = short * _32
        low <<= shift
        span <<= shift
        place = place + short
        model.learn(now)
    for part in (low >> _32, low & np.uint64(0xFFFFFFFF)):
        words[place] = part
        place = place + 1
    words = words.reshape(lanes, most)
    while (over := words >> _32).any():
        words &= np.uint64(0xFFFFFFFF)
        words[:, :-1] += over[:, 1:]
    out = []
    for lane, end in enumerate(place - np.arange(lanes) * most):
        own = ids[lane * BLOCK_IDS : (lane + 1) * BLOCK_IDS]
        payload = words[lane, 1:end].astype("<u4").tobytes()
        out.append(_HEADER.pack(MAGIC, len(own), len(payload), zlib.crc32(own.astype("<u4").tobytes())) + payload)
    return out


def decode(data: bytes) -> np.ndarray:
    """The ids of consecutive blocks; a block that is cut short or altered raises ValueError."""
    heads, at = [], 0
    while at < len(data):
        if len(data) - at < _HEADER.size or data[at : at + 4] != MAGIC:
            raise ValueError(f"no block at byte {at}")
        _, n, size, check = _HEADER.unpack_from(data, at)
        at += _HEADER.size
        if at + size > len(data) or not 0 < n <= BLOCK_IDS:
            raise ValueError(f"the block before byte {at} is cut short")
        heads.append((at, n, size, check))
        at += size
    if not heads:
        return np.zeros(0, np.int64)
    lanes, steps = len(heads), max(n for _, n, _, _ in heads)
    most = max(size for _, _, size, _ in heads) // 4 + steps + 4
    words = np.zeros((lanes, most), np.uint32)
    for lane, (start, _, size, _) in enumerate(heads):
        words[lane, : size // 4] = np.frombuffer(data, "<u4", size // 4, start)
    words = words.reshape(-1)
    place = np.arange(lanes) * most + 2
    code = (words[place - 2].astype(np.uint64) << _32) | words[place - 1]
    span = np.full(lanes, (1 << 64) - 1, np.uint64)
    model = _Model(lanes)
    grid = np.zeros((steps, lanes), np.int32)
    for step in range(steps):
        if step >= FIRST_COUNT and step & (step - 1) == 0:
            model.count(grid[:step])
        first, second = model.predict()
        share = span // np.uint64(model.total << 16)
        value = np.minimum(code // share, np.uint64((model.total << 16) - 1))
        outcome = (model.totals[1:] <= (value >> _16).astype(np.uint16)).sum(0, dtype=np.uint8)
        outcome[(outcome >= _ORDER1) & (first == second)] = _BOTH
        start, size = model.share(outcome)
        size <<= _16 - model.bits[outcome]
        start <<= _16
        inside = (value - start) // size
        now = np.where(outcome == _ORDER2, second, first)
        plain = outcome < _CLASSES
        now[plain] = _BASE[outcome[plain]] + inside[plain].astype(np.int32)
        span = share * size
        old = np.flatnonzero(outcome == _ORDER0)
        if step >= FIRST_COUNT and len(old):
            at = model.counted[old] + inside[old].astype(np.int64)
            now[old] = model.sorted.reshape(-1)[at]
            inside[old] = model.start[at]
            span[old] *= model.times[at]
        code -= share * (start + inside * size)
        short = span < _LEAST
        shift = short * _32
        code = (code << shift) | words[place] * short
        span <<= shift
        place = place + short
        model.learn(now)
        grid[step] = now
    grid = np.ascontiguousarray(grid.T)
    out = []
    for lane, (start, n, _, check) in enumerate(heads):
        own = grid[lane, :n]
        if zlib.crc32(own.astype("<u4").tobytes()) != check:
            raise ValueError(f"the block at byte {start - _HEADER.size} fails its checksum")
        out.append(own)
    return np.concatenate(out)
