"""Adaptive range coder for token ids, using a context-mixing model of orders 0 to 2.

Each block of ids is split into equal-length lanes. Every lane has its own range coder, but all
lanes share one model and advance in lockstep, so each step is a few vectorised operations. The
model is reset for each block and uses only exact arithmetic, so the decoder can reproduce it.
"""

import numpy as np

from quakelake.llm.workers import lengths_to_offsets

# Exclusive upper bound on ids, so that each gets a nonzero frequency with mass left to distribute.
ID_LIMIT = 1 << 19

_IDS_PER_LANE = 1_024
# Frequencies sum to 2 ** _FREQUENCY_BITS, and the weights of the three orders to _WEIGHT_TOTAL.
_FREQUENCY_BITS = 20
_WEIGHT_TOTAL = 1 << 8
_TOTAL_BITS = _FREQUENCY_BITS + 8
# Hash width for order-2 contexts (pairs of ids).
_PAIR_BITS = 17
# A prediction's confidence rises by _TRUST_GAIN on a hit, up to the cap, and drops by 1 on a miss.
_TRUST_GAIN, _TRUST_BITS = 5, 4
_MAX_CONFIDENCE = (1 << _TRUST_BITS) - 1
# Number of steps between weight refreshes and between frequency refreshes, after warm-up.
_WEIGHT_PERIOD, _FREQUENCY_PERIOD = 32, 256

_WORD_BITS = 32
_WORD_RANGE = 1 << _WORD_BITS


class ContextMixingModel:
    """Models the distribution of each lane's next id as a weighted sum of three predictions.

    Order 0 uses the id frequencies seen so far. Orders 1 and 2 each predict the id that recently
    followed the previous one or two ids, and track a confidence in that prediction. The weights
    are selected by a mixer context: both confidences and whether the predictions agree. They
    adapt to each order's contribution to the probability of the ids observed in that context.
    """

    def __init__(self, n_lanes: int, vocab_size: int) -> None:
        self._steps = 0
        self._counts = np.zeros(vocab_size, np.int64)
        # One table packs the prediction and confidence for each id, then for each hashed pair.
        self._memory = np.zeros(vocab_size + (1 << _PAIR_BITS), np.int32)
        self._contexts = np.repeat([[0], [vocab_size]], n_lanes, axis=1)
        self._credit = np.full((3, 2 << 2 * _TRUST_BITS), _WEIGHT_TOTAL, np.int64)
        self._refresh_frequencies()
        self._refresh_weights()
        self._predict()

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain the targets."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        # Subtracting the order-1 and order-2 mass below a target reduces it to an order-0 lookup.
        pred_starts = self._starts.take(self._guesses) * self._base
        is_order1_first = self._guesses[0] <= self._guesses[1]
        pred_starts[0] += self._masses[1] * ~is_order1_first
        pred_starts[1] += self._masses[0] * is_order1_first
        mass_below = np.minimum(
            np.maximum(targets, pred_starts) - pred_starts, self._masses
        )
        slots = (targets - mass_below[0] - mass_below[1]) / self._base
        return self._id_at.take(slots.astype(np.intp), mode="clip")

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each id's interval, then update the model with the ids."""
        index = ids.astype(np.intp)
        is_hit = self._guesses == ids
        mass_below = self._masses * (self._guesses < ids)
        hit_mass = self._masses * is_hit
        order0_mass = self._frequencies.take(index) * self._base
        start = self._starts.take(index) * self._base + mass_below[0] + mass_below[1]
        size = order0_mass + hit_mass[0] + hit_mass[1]

        self._steps += 1
        np.add.at(self._counts, index, 1)
        if self._is_due(_FREQUENCY_PERIOD):
            self._refresh_frequencies()
        if self._is_due(_WEIGHT_PERIOD):
            self._credit -= self._credit >> 1
            for scores, mass in zip(self._credit, (order0_mass, *hit_mass)):
                np.add.at(
                    scores,
                    self._situations,
                    mass.astype(np.int64) * _WEIGHT_TOTAL // size,
                )
            self._refresh_weights()
        self._remember(ids, index, is_hit)
        self._predict()
        return start.astype(np.uint64), size.astype(np.uint64)

    def _predict(self) -> None:
        entries = self._memory.take(self._contexts)
        self._guesses, self._trust = entries >> _TRUST_BITS, entries & _MAX_CONFIDENCE
        packed_confidences = self._trust[0] << _TRUST_BITS | self._trust[1]
        self._situations = packed_confidences << 1 | (
            self._guesses[0] == self._guesses[1]
        )
        self._masses = self._guess_masses.take(self._situations, axis=1)
        self._base = _WEIGHT_TOTAL - (
            self._masses[0] + self._masses[1] >> _FREQUENCY_BITS
        )

    def _remember(self, ids: np.ndarray, index: np.ndarray, is_hit: np.ndarray) -> None:
        """Update confidences, replace predictions that miss at zero, and advance the contexts."""
        confidence = self._trust + is_hit * np.int32(_TRUST_GAIN + 1) - 1
        evict_mask = confidence >> 31
        predictions = self._guesses ^ (self._guesses ^ ids) & evict_mask
        entries = predictions << _TRUST_BITS | np.minimum(
            confidence - evict_mask, _MAX_CONFIDENCE
        )
        # When several lanes share a context, the last write wins.
        self._memory[self._contexts.ravel()] = entries.ravel()
        hashes = (self._contexts[0] * ID_LIMIT + index) * 0x2545F4914F6CDD1D
        self._contexts[1] = (hashes >> 64 - _PAIR_BITS) + (
            len(self._counts) + (1 << _PAIR_BITS - 1)
        )
        self._contexts[0] = index

    def _is_due(self, period: int) -> bool:
        return self._steps % period == 0 or self._steps.bit_count() == 1

    def _refresh_frequencies(self) -> None:
        self._frequencies = _quantise_shares(
            self._counts * 16 + 1, 1 << _FREQUENCY_BITS
        )
        self._starts = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._id_at = None

    def _refresh_weights(self) -> None:
        self._guess_masses = (
            _quantise_shares(self._credit, _WEIGHT_TOTAL)[1:] << _FREQUENCY_BITS
        )


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode one or more ids below `vocab_size` as per-lane word counts, then the 32-bit words."""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= ID_LIMIT:
        raise ValueError(
            f"Ids must be from 0 to below the alphabet's size, at most {ID_LIMIT}"
        )
    n_lanes, n_steps = _lane_shape(len(ids))
    ids_by_step = np.pad(
        ids.astype(np.int32, copy=False), (0, n_lanes * n_steps - len(ids))
    )
    ids_by_step = np.ascontiguousarray(ids_by_step.reshape(n_lanes, n_steps).T)
    model = ContextMixingModel(n_lanes, vocab_size)
    low, width = np.zeros(n_lanes, np.uint64), np.full(n_lanes, 2**64 - 1, np.uint64)
    carries = np.zeros(n_lanes, bool)
    # Row k holds each lane's k-th word. Bit 32 stores the carry into the previous word.
    words, cursors = np.empty((n_steps + 2) * n_lanes, np.uint64), np.arange(n_lanes)

    def emit_words(lanes: np.ndarray) -> None:
        pos, value = cursors[lanes], low[lanes]
        words[pos] = (
            value >> _WORD_BITS | carries[lanes].astype(np.uint64) << _WORD_BITS
        )
        low[lanes], carries[lanes], cursors[lanes] = (
            value << _WORD_BITS,
            False,
            pos + n_lanes,
        )
        width[lanes] <<= _WORD_BITS

    for step_ids in ids_by_step:
        start, size = model.advance(step_ids)
        width >>= _TOTAL_BITS
        start *= width
        low += start
        carries |= low < start
        width *= size
        emit_words((width < _WORD_RANGE).nonzero()[0])
    for _ in range(2):
        emit_words(np.arange(n_lanes))

    lengths = cursors // n_lanes
    words_by_lane = words.reshape(-1, n_lanes)[: lengths.max()].T
    words = words_by_lane[np.arange(lengths.max()) < lengths[:, None]]
    while len(overflows := np.flatnonzero(words >= _WORD_RANGE)):
        words[overflows] -= _WORD_RANGE
        words[overflows - 1] += 1
    return lengths.astype("<u2").tobytes() + words.astype("<u4").tobytes()


def decode(encoded: bytes, n_ids: int, vocab_size: int) -> np.ndarray:
    """Decode the output of `encode` back into the original `n_ids` ids."""
    n_lanes, n_steps = _lane_shape(n_ids)
    cursors = lengths_to_offsets(np.frombuffer(encoded, "<u2", n_lanes))[:-1] + 2
    words = np.frombuffer(encoded, "<u4", offset=2 * n_lanes).astype(np.uint64)
    model = ContextMixingModel(n_lanes, vocab_size)
    residual = words[cursors - 2] << _WORD_BITS | words[cursors - 1]
    width = np.full(n_lanes, 2**64 - 1, np.uint64)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in ids_by_step:
        width >>= _TOTAL_BITS
        step_ids[:] = model.find((residual // width).astype(np.int32))
        start, size = model.advance(step_ids)
        residual -= start * width
        width *= size
        to_refill = (width < _WORD_RANGE).nonzero()[0]
        pos = cursors[to_refill]
        residual[to_refill], cursors[to_refill] = (
            residual[to_refill] << _WORD_BITS | words[pos],
            pos + 1,
        )
        width[to_refill] <<= _WORD_BITS
    return ids_by_step.T.ravel()[:n_ids]


def _lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and the number of ids per lane for `n_ids` ids."""
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _quantise_shares(shares: np.ndarray, total: int) -> np.ndarray:
    """Scale the shares proportionally to positive integers that sum to `total` along axis 0."""
    quantised = shares * (total - len(shares)) // shares.sum(axis=0) + 1
    quantised[0] += total - quantised.sum(axis=0)
    return quantised.astype(np.int32)
