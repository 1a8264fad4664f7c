"""An adaptive context-mixing range coder for token ids.

The ids of a block are split into lanes of consecutive ids. Each lane has its own arithmetic coder, and all
lanes advance in lockstep, one id per step, so a step is a few vectorised operations. The lanes share one model,
which is reset for each block and updated after each step. The decoder applies the same updates, and all
arithmetic is integer, so it always reproduces the encoder's probabilities exactly.
"""

import numpy as np

from termloom.llm.tasks import lengths_to_offsets

LANE_IDS = 512

# A coder's range lies between 2**30 and 2**62, and is renormalised by one 32-bit digit whenever it falls below.
_DIGIT_BITS = 32
_FLOOR_BITS = 30
_DIGIT_MASK = (1 << _DIGIT_BITS) - 1
_FLOOR = 1 << _FLOOR_BITS

_ORDER0_MASS = 1 << 19
_MAX_WEIGHT = 1 << 25
_REFINEMENTS = 8
_ORDER2_SLOTS = 1 << 18
_ORDER2_MULTIPLIER = 40503

# A prediction is stored as id * 4 + confidence. The mixer context is both confidences plus whether the ids agree.
_N_MIXER_CONTEXTS = 32


class ContextMixer:
    """Model the probability of each lane's next id as a weighted sum of three predictions.

    Order 0 is the frequency distribution of the ids seen so far. Orders 1 and 2 each put all their weight on one
    id, chosen by a running majority vote among the successors of the previous one or two ids. Their weights
    are learnt from their hit rates in each mixer context.
    """

    def __init__(self, n_ids: int, n_lanes: int):
        self._counts = np.zeros(n_ids, np.int64)
        self._outcomes = np.zeros(4 * _N_MIXER_CONTEXTS, np.int64)
        self._tables = np.zeros(n_ids, np.int32), np.zeros(_ORDER2_SLOTS, np.int32)
        self._contexts = np.zeros(n_lanes, np.intp), np.zeros(n_lanes, np.intp)
        self._steps = 0
        self._reweigh()
        self._predict()

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval within ``total``."""
        start = self._starts.take(ids)
        width = self._widths.take(ids)
        ids = ids.astype(np.int32)
        for prediction, weight in zip(self._guesses, self._weights):
            start += weight * (ids > prediction)
            width += weight * (ids == prediction)
        return start, width

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``points``.

        Subtracting the order-1 and order-2 weights reduces this to an order-0 lookup.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._widths), dtype=np.int32), self._widths
            )
        (prediction1, prediction2), (weight1, weight2) = self._guesses, self._weights
        points = points.astype(np.int32)
        offset1 = (
            points
            - self._starts.take(prediction1)
            - weight2 * (prediction1 > prediction2)
        )
        offset2 = (
            points
            - self._starts.take(prediction2)
            - weight1 * (prediction1 <= prediction2)
        )
        points -= np.minimum(np.maximum(offset1, 0), weight1) + np.minimum(
            np.maximum(offset2, 0), weight2
        )
        return self._id_at.take(points).astype(np.intp)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's actual id. If lanes share a context, the last lane's update is kept."""
        ids_int32 = ids.astype(np.int32)
        hits = [ids_int32 == prediction for prediction in self._guesses]
        for table, context, entry, hit in zip(
            self._tables, self._contexts, self._entries, hits
        ):
            confidence = entry & 3
            updated = entry + (hit & (confidence < 3)) - ~hit
            table[context] = updated + (4 * ids_int32 - updated) * (
                ~hit & (confidence == 0)
            )
        self._contexts = ids, (self._contexts[0] * _ORDER2_MULTIPLIER + ids) & (
            _ORDER2_SLOTS - 1
        )
        self._steps += 1
        # Weights are last recomputed halfway through a lane, so later counts would never be used.
        if 2 * self._steps <= LANE_IDS:
            np.add.at(self._counts, ids, 1)
            outcome = hits[0].view(np.uint8) + 2 * hits[1].view(np.uint8)
            self._outcomes += np.bincount(
                4 * self._situation + outcome, minlength=len(self._outcomes)
            )
            if self._steps.bit_count() == 1:
                self._reweigh()
        self._predict()

    def _predict(self) -> None:
        self._entries = entry1, entry2 = [
            table.take(context) for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = prediction1, prediction2 = entry1 >> 2, entry2 >> 2
        self._situation = (
            8 * (entry1 & 3) + 2 * (entry2 & 3) + (prediction1 == prediction2)
        ).astype(np.intp)
        self._weights = [
            weights.take(self._situation) for weights in self._weights_by_situation
        ]
        self.total = self._weights[0] + self._weights[1] + self._mass

    def _reweigh(self) -> None:
        """Recompute the order-0 intervals and mixing weights from the counts. Runs whenever the step count doubles."""
        self._widths = (
            1 + self._counts * _ORDER0_MASS // max(self._counts.sum(), 1)
        ).astype(np.int32)
        self._starts = lengths_to_offsets(self._widths).astype(np.int32)
        self._mass = int(self._starts[-1])
        self._id_at = None
        neither, only1, only2, both = self._outcomes.reshape(_N_MIXER_CONTEXTS, 4).T
        hits = np.array([only1, only2 + both])
        n_seen = neither + only1 + only2 + both
        # Some ids explained by order 0 match a prediction by chance, so exclude those hits from its weight.
        chance_mass = (self._widths.astype(np.int64) ** 2).sum() // self._mass
        n_order0 = n_seen
        for _ in range(_REFINEMENTS):
            adjusted_hits = np.maximum(hits - n_order0 * chance_mass // self._mass, 0)
            n_order0 = n_seen - adjusted_hits.sum(axis=0)
        self._weights_by_situation = np.minimum(
            self._mass * adjusted_hits // (n_order0 + 1), _MAX_WEIGHT
        ).astype(np.int32)


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    n_lanes = max(-(-n_tokens // LANE_IDS), 1)
    return n_lanes, -(-n_tokens // n_lanes)


def encode(ids: np.ndarray, n_ids: int) -> bytes:
    """Compress ids below ``n_ids``. The output is each lane's digit count, followed by the digits in lane order."""
    n_lanes, n_steps = _lane_shape(len(ids))
    steps = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    model = ContextMixer(n_ids, n_lanes)
    low, range_size = np.zeros(n_lanes, np.int64), np.full(
        n_lanes, _FLOOR << _DIGIT_BITS
    )
    digits = np.zeros((n_steps + 2) * n_lanes, np.int64)
    cursor = np.arange(n_lanes)

    def emit_digit(lanes: np.ndarray) -> None:
        positions = cursor.take(lanes)
        value = low.take(lanes)
        digits[positions] = value >> _FLOOR_BITS
        low[lanes] = (value & (_FLOOR - 1)) << _DIGIT_BITS
        cursor[lanes] = positions + n_lanes

    for step in steps:
        step = step.astype(np.intp)
        unit = range_size // model.total
        start, width = model.interval(step)
        low += unit * start
        range_size = unit * width
        emit_digit(renorm_lanes := np.flatnonzero(range_size < _FLOOR))
        range_size[renorm_lanes] <<= _DIGIT_BITS
        model.learn(step)
    for _ in range(2):
        emit_digit(np.arange(n_lanes))

    # Propagate carries: each digit was stored together with its carry into the previous digit.
    n_digits = cursor // n_lanes
    rows = digits.reshape(-1, n_lanes)[: n_digits.max()]
    for i in range(len(rows) - 1, 0, -1):
        rows[i - 1] += rows[i] >> _DIGIT_BITS
    is_written = np.arange(len(rows)) < n_digits[:, None]
    return (
        n_digits.astype("<u2").tobytes()
        + (rows & _DIGIT_MASK).astype("<u4").T[is_written].tobytes()
    )


def decode(payload: bytes, n_tokens: int, n_ids: int) -> np.ndarray:
    """Decompress ``n_tokens`` ids from a ``payload`` produced by :func:`encode`."""
    n_lanes, n_steps = _lane_shape(n_tokens)
    cursor = lengths_to_offsets(np.frombuffer(payload, "<u2", n_lanes))[:-1]
    stored_digits = np.frombuffer(payload, "<u4", offset=2 * n_lanes).astype(np.int64)

    # The coder's window is two bits short of two digits, so each later read straddles two stored digits.
    spare_bits = _DIGIT_BITS - _FLOOR_BITS
    windows = stored_digits[:-1] << _FLOOR_BITS | stored_digits[1:] >> spare_bits
    code = windows[cursor]
    digits = windows & _DIGIT_MASK
    range_size = np.full(n_lanes, _FLOOR << _DIGIT_BITS)

    model = ContextMixer(n_ids, n_lanes)
    steps = np.empty((n_steps, n_lanes), np.uint32)
    for step in steps:
        unit = range_size // model.total
        step[:] = ids = model.locate(code // unit)
        start, width = model.interval(ids)
        code -= unit * start
        range_size = unit * width
        renorm_lanes = np.flatnonzero(range_size < _FLOOR)
        cursor[renorm_lanes] = positions = cursor.take(renorm_lanes) + 1
        code[renorm_lanes] = code.take(renorm_lanes) << _DIGIT_BITS | digits.take(
            positions
        )
        range_size[renorm_lanes] <<= _DIGIT_BITS
        model.learn(ids)
    return steps.T.ravel()[:n_tokens]
