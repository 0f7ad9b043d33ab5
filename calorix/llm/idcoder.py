"""Adaptive context-mixing range coder for arrays of token ids.

One call codes one self-contained block. Its ids are split into lanes of equal length that advance
together, so each step codes one id of every lane as NumPy vectors. All lanes share three adaptive
predictors: order 2 and order 1 remember the id last seen after the two (one) ids before it, order 0
counts ids. A step first codes which predictor is right, with odds learnt for each pair of their
confidences, then, if neither of the two is, the id itself by its order-0 share.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
#: Precision of order-0 shares: at least this, and one bit more than it takes to number a block's different ids.
SHARE_BITS = 18
MOST_SHARE_BITS = 23
EVENT_BITS = 12
DIGIT_BITS = 24
CONTEXT_BITS = 18
TOP_CONFIDENCE = 3
NEXT_CONFIDENCE = np.array([1, 2, 3, 3], np.int32)
#: Steps between two refreshes of the order-0 shares, once the first few steps are past.
REFRESH = 16

EVENT_SHIFT = np.uint64(EVENT_BITS)
LOW_MASK = np.uint64((1 << 2 * DIGIT_BITS) - 1)
DIGIT = np.uint64(DIGIT_BITS)
LEAST_RANGE = np.uint64(1 << DIGIT_BITS)


class Predictors:
    """The model that coder and decoder keep in step; both update it with the same ids.

    ``memory`` holds, for each hashed context of order 2 and 1, the id last seen there times four plus
    the confidence in it.
    """

    def __init__(self, symbols: int, lanes: int):
        self.symbols = symbols
        self.share_bits = share_bits(symbols)
        self.counts = np.ones(symbols, np.int64)
        self.memory = [np.zeros(1 << CONTEXT_BITS, np.int32) for _ in range(2)]
        self.events = np.ones(((TOP_CONFIDENCE + 1) ** 2, 3), np.int64)
        self.before = [np.zeros(lanes, np.int32) for _ in range(2)]
        self.step = 0
        self.refreshed = False

    def predict(self) -> None:
        """Set the two predicted ids of each lane, the event odds and, now and then, the order-0 shares."""
        one, two = self.before
        mask = (1 << CONTEXT_BITS) - 1
        self.at = ((one * 7919 + two * 104729 + 1) & mask, one & mask)
        known = [memory.take(at) for memory, at in zip(self.memory, self.at)]
        self.guess = [k >> 2 for k in known]
        self.trust = [k & 3 for k in known]
        self.mix = (self.trust[0] * (TOP_CONFIDENCE + 1) + self.trust[1]) * 3
        edges = shares(self.events, EVENT_BITS)
        self.event_low, self.event_high = edges[:, :-1].ravel().astype(np.uint64), edges[:, 1:].ravel().astype(np.uint64)
        self.refreshed = self.step & (self.step - 1) == 0 or self.step % REFRESH == 0
        if self.refreshed:
            edges = shares(self.counts[None, :], self.share_bits)[0].astype(np.uint64)
            self.low, self.width = edges[:-1], np.diff(edges)

    def learn(self, ids: np.ndarray, event: np.ndarray) -> None:
        self.events += np.bincount(self.mix + event, minlength=self.events.size).reshape(-1, 3)
        self.counts += np.bincount(ids, minlength=self.symbols) * 32
        for memory, at, guess, trust in zip(self.memory, self.at, self.guess, self.trust):
            memory[at] = ids << 2 | np.where(guess == ids, NEXT_CONFIDENCE.take(trust), 0)
        self.before = [ids, self.before[0]]
        self.step += 1


def shares(counts: np.ndarray, bits: int) -> np.ndarray:
    """Interval edges from 0 to ``2**bits`` for each row of counts; every entry gets at least one unit."""
    total = counts.sum(axis=1, keepdims=True)
    units = 1 + counts * ((1 << bits) - counts.shape[1]) // total
    edges = np.zeros((counts.shape[0], counts.shape[1] + 1), np.int64)
    np.cumsum(units, axis=1, out=edges[:, 1:])
    edges[:, -1] = 1 << bits
    return edges


def share_bits(symbols: int) -> int:
    return max(SHARE_BITS, (symbols - 1).bit_length() + 1)


def encode_ids(ids: np.ndarray) -> bytes:
    """Code a block of unsigned ids; ``decode_ids`` restores them from the bytes and their number."""
    if not len(ids):
        return b""
    present = np.zeros(int(ids.max()) + 1, bool)
    present[ids] = True
    alphabet = np.flatnonzero(present)
    if share_bits(len(alphabet)) > MOST_SHARE_BITS:
        raise ValueError(f"a block can hold at most {1 << MOST_SHARE_BITS - 1} different ids")
    dense = (np.cumsum(present) - 1)[ids]
    lanes = lane_count(len(ids))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int32)
    grid[: len(ids)] = dense
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)

    model = Predictors(len(alphabet), lanes)
    share_shift = np.uint64(model.share_bits)
    whole = np.uint64(1 << model.share_bits)
    low = np.zeros(lanes, np.uint64)
    span = np.full(lanes, LOW_MASK, np.uint64)
    digits = np.zeros((lanes, 2 * steps + 2), np.uint32)
    used = np.zeros(lanes, np.int64)

    def narrow(start: np.ndarray, width: np.ndarray, bits: np.uint64) -> None:
        nonlocal low, span
        unit = span >> bits
        low += unit * start
        span = unit * width
        carried = np.flatnonzero(low > LOW_MASK)
        if len(carried):
            digits[carried, used[carried] - 1] += 1
            low &= LOW_MASK
        ready = np.flatnonzero(span < LEAST_RANGE)
        if len(ready):
            top = low[ready]
            digits[ready, used[ready]] = top >> DIGIT
            used[ready] += 1
            low[ready] = (top << DIGIT) & LOW_MASK
            span[ready] <<= DIGIT

    for row in grid:
        model.predict()
        event = np.where(model.guess[0] == row, 0, np.where(model.guess[1] == row, 1, 2))
        start = model.event_low.take(model.mix + event)
        narrow(start, model.event_high.take(model.mix + event) - start, EVENT_SHIFT)
        known = event < 2
        start, width = model.low.take(row), model.width.take(row)
        start[known] = 0
        width[known] = whole
        narrow(start, width, share_shift)
        model.learn(row, event)

    # One more digit names a number inside the final interval; digits after it count as zero.
    final = low + LEAST_RANGE - np.uint64(1)
    carried = np.flatnonzero(final > LOW_MASK)
    digits[carried, used[carried] - 1] += 1
    digits[np.arange(lanes), used] = (final & LOW_MASK) >> DIGIT
    used += 1
    for column in range(int(used.max()) - 1, 0, -1):
        digits[:, column - 1] += digits[:, column] >> DIGIT_BITS
    digits &= (1 << DIGIT_BITS) - 1

    flat = digits[np.arange(digits.shape[1]) < used[:, None]]
    packed = flat.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    head = np.array([len(alphabet), lanes], "<u4").tobytes()
    return head + alphabet.astype("<u4").tobytes() + used.astype("<u4").tobytes() + packed


def decode_ids(coded: bytes, n_ids: int) -> np.ndarray:
    """The ``n_ids`` ids of a block coded by ``encode_ids``."""
    if not n_ids:
        return np.zeros(0, np.uint32)
    symbols, lanes = (int(x) for x in np.frombuffer(coded, "<u4", 2))
    alphabet = np.frombuffer(coded, "<u4", symbols, 8)
    used = np.frombuffer(coded, "<u4", lanes, 8 + 4 * symbols).astype(np.int64)
    packed = np.frombuffer(coded, np.uint8, offset=8 + 4 * (symbols + lanes)).reshape(-1, 3).astype(np.uint64)
    digits = np.concatenate([packed[:, 0] | packed[:, 1] << np.uint64(8) | packed[:, 2] << np.uint64(16), [np.uint64(0)]])
    nothing = len(digits) - 1
    end = np.cumsum(used)
    at = end - used
    steps = -(-n_ids // lanes)

    def take(who: np.ndarray) -> np.ndarray:
        found = digits[np.where(at[who] < end[who], at[who], nothing)]
        at[who] += 1
        return found

    everyone = np.arange(lanes)
    inside = take(everyone) << DIGIT
    inside |= take(everyone)
    span = np.full(lanes, LOW_MASK, np.uint64)

    def slot(shift: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        unit = span >> shift
        return unit, np.minimum(inside // unit, (np.uint64(1) << shift) - np.uint64(1))

    def narrow(unit: np.ndarray, start: np.ndarray, width: np.ndarray) -> None:
        nonlocal inside, span
        inside -= unit * start
        span = unit * width
        ready = np.flatnonzero(span < LEAST_RANGE)
        if len(ready):
            inside[ready] = inside[ready] << DIGIT | take(ready)
            span[ready] <<= DIGIT

    model = Predictors(symbols, lanes)
    share_shift = np.uint64(model.share_bits)
    whole = np.uint64(1 << model.share_bits)
    grid = np.zeros((steps, lanes), np.int32)
    for row in grid:
        model.predict()
        if model.refreshed:
            owner = np.repeat(np.arange(symbols, dtype=np.int32), model.width.astype(np.int64))
        unit, found = slot(EVENT_SHIFT)
        event = (found >= model.event_high.take(model.mix)).astype(np.int32)
        event += found >= model.event_high.take(model.mix + 1)
        start = model.event_low.take(model.mix + event)
        narrow(unit, start, model.event_high.take(model.mix + event) - start)
        unit, found = slot(share_shift)
        ids = owner.take(found.astype(np.int64))
        known = event < 2
        start, width = model.low.take(ids), model.width.take(ids)
        start[known] = 0
        width[known] = whole
        narrow(unit, start, width)
        row[:] = np.where(known, np.where(event == 0, *model.guess), ids)
        model.learn(row, event)
    return alphabet[grid.T.reshape(-1)[:n_ids]]


def lane_count(n_ids: int) -> int:
    """Lanes for a block: few enough that each codes some 64 ids, to learn from earlier steps."""
    return max(1, min(LANES, n_ids // 64))
