"""An adaptive context-mixing range coder for token ids.

The distinct ids in a block are mapped to consecutive *symbols*. The block is split into lanes that are coded in
lockstep, one symbol per lane per step, so that every operation is vectorized. Each lane has its own range;
all lanes update one shared model, which is reset for every block. All arithmetic is exact, so decoding is
deterministic across machines.
"""

import struct
import zlib

import numpy as np

MAX_VOCABULARY = 2**19

_STEPS = 512
_MAX_BASE_BITS = 20
_WEIGHT_BITS = 10
_DIGIT_BITS = 32
_MAX_CONFIDENCE = 3
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Number of ids, their CRC-32 as little-endian 32-bit integers, size of the compressed id presence bitmap.
_HEADER = "<III"
_HEADER_BYTES = struct.calcsize(_HEADER)


class _Mixer:
    """Models the distribution of each lane's next symbol as a weighted sum of three predictions.

    Order 0 distributes its weight by observed frequency. Orders 1 and 2 each put theirs on the symbol that recently
    followed the last one or two symbols. The weights are the predictions' hit rates, tracked separately by each
    prediction's confidence and by whether the two agree. The total mass is 2 ** `total_bits`.
    """

    def __init__(self, num_lanes: int, num_symbols: int):
        self._symbols = num_symbols
        self._base_bits = min(max(num_symbols.bit_length() + 4, 12), _MAX_BASE_BITS)
        self.total_bits = self._base_bits + _WEIGHT_BITS
        self._counts = np.zeros(num_symbols, np.int64)
        self._unlearned: list[np.ndarray] = []
        self._steps = 0
        # Each entry packs a prediction above two confidence bits, keyed by the last symbol, then a hash of the last two.
        # The upper 32 bits are a sequence number, so the last lane wins when several update one context in a step.
        self._guesses = np.zeros(num_symbols + 2 ** (self._base_bits + 1), np.int64)
        self._stamps = np.arange(num_lanes, dtype=np.int64) << 32
        self._successes = np.ones((3, 2 * (_MAX_CONFIDENCE + 1) ** 2), np.int64)
        self._slots = np.zeros((2, num_lanes), np.intp) + [[0], [num_symbols]]
        self._scrambled_last = np.zeros(num_lanes, np.uint32)
        self._refresh_frequencies()
        self._predict()

    def _refresh_frequencies(self) -> None:
        weights = self._counts if self._steps else np.ones(self._symbols, np.int64)
        self._widths = (
            1 + weights * (2**self._base_bits - self._symbols) // weights.sum()
        ).astype(np.int32)
        self._widths[weights.argmax()] += 2**self._base_bits - self._widths.sum()
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._owners = None

    def _predict(self) -> None:
        self._entries = self._guesses.take(self._slots).astype(np.int32)
        self._guess, self._trust = self._entries >> 2, self._entries & 3
        self._situation = (
            self._trust[0] << 3
            | self._trust[1] << 1
            | (self._guess[0] == self._guess[1])
        )
        weight_table = (
            self._successes[1:] * (2**_WEIGHT_BITS - 1) // self._successes.sum(axis=0)
        )
        weights = weight_table.astype(np.int32).take(self._situation, axis=1)
        self._base_weight = 2**_WEIGHT_BITS - weights[0] - weights[1]
        self._mass = weights << self._base_bits

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative frequency interval contains each lane's target."""
        if self._owners is None:
            self._owners = np.arange(self._symbols, dtype=np.int32).repeat(self._widths)
        offsets = targets - self._base_weight * self._starts.take(self._guess)
        in_order = self._guess[0] <= self._guess[1]
        offsets[1] -= self._mass[0] * in_order
        offsets[0] -= self._mass[1] * ~in_order
        predicted_mass = np.minimum(offsets & ~(offsets >> 31), self._mass)
        base_targets = (
            targets - predicted_mass[0] - predicted_mass[1]
        ) / self._base_weight
        return self._owners.take(base_targets.astype(np.intp), mode="clip")

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each lane's symbol in the cumulative distribution, then update the model."""
        index = symbols.astype(np.intp)
        is_hit = self._guess == symbols
        mass_below = self._mass & (self._guess - symbols >> 31)
        hit_mass = self._mass * is_hit
        start = (
            self._base_weight * self._starts.take(index) + mass_below[0] + mass_below[1]
        )
        width = self._base_weight * self._widths.take(index) + hit_mass[0] + hit_mass[1]

        hits = is_hit.view(np.int8)
        outcomes = (
            self._situation
            + np.maximum(hits[0], hits[1] + hits[1]) * self._successes.shape[1]
        )
        self._successes += np.bincount(
            outcomes, minlength=self._successes.size
        ).reshape(3, -1)
        entries = self._entries + (
            (is_hit & (self._trust < _MAX_CONFIDENCE)).view(np.int8) + hits - 1
        )
        entries += ((symbols << 2) - entries) * (~is_hit & (self._trust == 0))
        self._stamps += len(symbols) << 32
        np.maximum.at(
            self._guesses, self._slots.ravel(), (self._stamps + entries).ravel()
        )
        pair_hash = (self._scrambled_last + symbols.view(np.uint32)) * _GOLDEN_RATIO
        self._slots[0], self._slots[1] = index, self._symbols + (
            pair_hash >> 31 - self._base_bits
        )
        self._scrambled_last = symbols.view(np.uint32) * _GOLDEN_RATIO

        self._unlearned.append(index)
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < _STEPS:
            self._counts += np.bincount(
                np.concatenate(self._unlearned), minlength=self._symbols
            )
            self._unlearned = []
            self._refresh_frequencies()
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)


def _lane_shape(count: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for `count` ids."""
    num_lanes = max(1, -(-count // _STEPS))
    return num_lanes, -(-count // num_lanes)


def encode(ids: np.ndarray) -> bytes:
    """Encode token ids as one independently decodable block."""
    if ids.max(initial=0) >= MAX_VOCABULARY:
        raise ValueError(f"ids must be below {MAX_VOCABULARY}")
    num_lanes, num_steps = _lane_shape(len(ids))
    padded = np.pad(ids, (0, num_lanes * num_steps - len(ids))).astype(np.intp)
    is_present = np.bincount(padded, minlength=1) > 0
    is_present[0] = True
    symbols_by_step = (
        (np.cumsum(is_present, dtype=np.int32) - 1)
        .take(padded)
        .reshape(num_lanes, num_steps)
        .T.copy()
    )

    model = _Mixer(num_lanes, int(is_present.sum()))
    low = np.zeros(num_lanes, np.uint64)
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    digits = np.zeros((num_steps + 1, num_lanes), "<u4")
    carries = np.zeros((num_steps + 1, num_lanes), bool)
    emitted = np.ones((num_steps + 1, num_lanes), bool)
    for step, symbols in enumerate(symbols_by_step):
        start, width = model.advance(symbols)
        span >>= model.total_bits
        start *= span
        low += start
        carries[step] = low < start
        span *= width
        digits[step], emitted[step] = low >> _DIGIT_BITS, span < 2**_DIGIT_BITS
        shift = emitted[step] * np.uint64(_DIGIT_BITS)
        low <<= shift
        span <<= shift

    # The range is at least one digit wide, so its lower bound stays in range when rounded up to a whole digit.
    end = low + np.uint64(2**_DIGIT_BITS - 1)
    digits[num_steps], carries[num_steps] = end >> _DIGIT_BITS, end < low
    carry = np.zeros(num_lanes, bool)
    for step in reversed(range(num_steps + 1)):
        digits[step] += carry
        carry = carry & (~emitted[step] | (digits[step] == 0)) | carries[step]

    bitmap = zlib.compress(np.packbits(is_present))
    header = struct.pack(
        _HEADER, len(ids), zlib.crc32(ids.astype("<u4", copy=False)), len(bitmap)
    )
    lane, step = np.nonzero(emitted.T.copy())
    return (
        header
        + bitmap
        + np.bincount(lane).astype("<u2").tobytes()
        + digits[step, lane].tobytes()
    )


def _exact_quotients(dividends: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Compute small integer quotients exactly: underestimate slightly in floating point for speed, then correct."""
    estimates = (dividends / divisors.view(np.int64) * (1 - 2**-40)).astype(np.int64)
    return estimates.astype(np.int32) + (
        dividends - estimates.view(np.uint64) * divisors >= divisors
    )


def decode(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ValueError on a checksum mismatch."""
    count, checksum, bitmap_bytes = struct.unpack_from(_HEADER, block)
    bitmap, payload = np.split(
        np.frombuffer(block, np.uint8, offset=_HEADER_BYTES), [bitmap_bytes]
    )
    symbol_to_id = np.flatnonzero(
        np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
    ).astype("<u4")
    num_lanes, num_steps = _lane_shape(count)
    lengths = payload[: 2 * num_lanes].view("<u2").astype(np.int64)
    digits = payload[2 * num_lanes :].view("<u4")
    # Pad each lane with a zero in place of the digit that the encoder rounded away.
    digits = np.insert(digits.astype(np.uint64), np.cumsum(lengths), 0)
    cursor = np.cumsum(lengths + 1) - lengths

    model = _Mixer(num_lanes, len(symbol_to_id))
    code_offset = digits[cursor - 1] << _DIGIT_BITS | digits[cursor]
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    symbols_by_step = np.zeros((num_steps, num_lanes), np.int32)
    for step in range(num_steps):
        span >>= model.total_bits
        symbols_by_step[step] = symbols = model.find(
            _exact_quotients(code_offset, span)
        )
        start, width = model.advance(symbols)
        code_offset -= start * span
        span *= width
        refill_lanes = np.flatnonzero(span < 2**_DIGIT_BITS)
        cursor[refill_lanes] += 1
        code_offset[refill_lanes] = code_offset[
            refill_lanes
        ] << _DIGIT_BITS | digits.take(cursor[refill_lanes], mode="clip")
        span[refill_lanes] <<= _DIGIT_BITS

    ids = symbol_to_id.take(symbols_by_step.T.ravel()[:count])
    if zlib.crc32(ids) != checksum:
        raise ValueError("the decoded ids do not match their checksum")
    return ids
