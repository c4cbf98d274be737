"""A locality-sensitive hashing (LSH) index that finds candidate fuzzy matches of items in a text.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each
step emits the current symbol, and a random bit keyed by step and symbol decides whether to advance.
Two walks offset by an edit tend to resynchronize, so a small edit distance becomes a small Hamming
distance, which can be hashed with bit sampling.

The random bits repeat every ``PERIOD`` steps. At each period boundary, a single walk over the text
therefore yields the embedding of the window starting at its current position, so windows need not
be embedded separately. Items are embedded from every offset so that they align with those windows.

Each repetition samples windows as wide as the items, rounded down to a power of two, as well as
half- and quarter-width windows. Distortion grows quadratically with edit distance, so the narrower
windows are the ones that still collide when a long item is edited throughout.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import itemgetter

import numpy as np

from opstally.llm.texts import code_points

PERIOD = 16
WINDOW_CHARS = (32, 64, 128, 256, 512)
MIN_ITEM_CHARS = 64
SAMPLED_SYMBOLS = 11
MAX_REPETITIONS = 64

# On average, a walk advances once every two steps.
_STEPS_PER_CHAR = 2
# A text is split into lanes of this many characters, and the walk is vectorized across lanes.
_LANE_CHARS = 1_999
_OFFSETS_PER_BATCH = 2**14
_TRIALS, _TRIAL_CHARS = 2_000, 1_024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _to_symbols(text: str) -> np.ndarray:
    return code_points(text).astype(np.uint8)


def sample_advance_bits(rng: np.random.Generator) -> np.ndarray:
    """Sample an advance bit per (step, symbol). Each symbol advances on half a period's steps."""
    return rng.permuted(np.tile(np.arange(PERIOD)[:, None] % 2, 256), axis=0)


def iter_embeddings(
    symbols: np.ndarray, positions: np.ndarray, advance_bits: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield embeddings from all ``positions`` one period at a time, advancing them in place."""
    while True:
        block = np.empty((PERIOD, len(positions)), np.uint8)
        for step_symbols, step_bits in zip(block, advance_bits):
            symbols.take(positions, out=step_symbols, mode="clip")
            positions += step_bits.take(step_symbols, mode="clip")
        yield block


def _count_periods(window_chars: int) -> int:
    return window_chars * _STEPS_PER_CHAR // PERIOD


def _hash_windows(embedding: np.ndarray, steps: np.ndarray, windows: int) -> np.ndarray:
    """Hash the sampled ``steps`` in each of the first ``windows`` windows of every walk."""
    hashes = np.zeros((windows, embedding.shape[-1]), np.uint32)
    for period, step in zip(*np.divmod(steps, PERIOD)):
        hashes += embedding[period : period + windows, step]
        hashes *= _HASH_MULTIPLIER
    return hashes.ravel()


class _LshTable:
    """Maps hashes of sampled steps to items, with a bitmap prefilter that rejects most misses."""

    def __init__(self, steps: np.ndarray, hashes: np.ndarray, item_ids: np.ndarray):
        entries = np.unique(hashes.astype(np.uint64) << 32 | item_ids.astype(np.uint64))
        self.steps = steps
        self.hashes = (entries >> 32).astype(np.uint32)
        self.items = entries.astype(np.uint32)
        self.shift = 32 - (len(entries).bit_length() + 2)
        self.bitmap = np.zeros(2 ** (32 - self.shift), np.uint8)
        np.bitwise_or.at(self.bitmap, *self._byte_and_bit(self.hashes))

    def _byte_and_bit(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> self.shift, 1 << (
            (hashes >> (self.shift - 3)).astype(np.uint8) & 7
        )

    def look_up(
        self, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return (start, item indices) for each window with a matching hash, sorted by start."""
        byte_indices, bit_masks = self._byte_and_bit(hashes)
        hits = np.flatnonzero(
            (self.bitmap.take(byte_indices, mode="clip") & bit_masks) != 0
        )
        stored_hashes = self.hashes.take(
            self.hashes.searchsorted(hashes[hits]), mode="clip"
        )
        hits = hits[stored_hashes == hashes[hits]]
        hits = hits[starts[hits].argsort()]
        lower, upper = (
            self.hashes.searchsorted(hashes[hits], side) for side in ("left", "right")
        )
        return (
            (int(start), self.items[lo:hi])
            for start, lo, hi in zip(starts[hits], lower, upper)
        )


@dataclass(frozen=True)
class _Repetition:
    """One random CGK embedding, with an LSH table for each window width."""

    coins: np.ndarray
    tables: list[_LshTable]
    periods: int

    @classmethod
    def draw(cls, items: Sequence[str], rng: np.random.Generator) -> "_Repetition":
        advance_bits = sample_advance_bits(rng)
        symbols = _to_symbols("".join(items))
        lengths = np.array([len(item) for item in items])
        item_ids = np.repeat(np.arange(len(items)), lengths)
        remaining_chars = lengths.cumsum()[item_ids] - np.arange(len(symbols))
        widths = [width for width in WINDOW_CHARS if width <= lengths.max()]
        tables = []
        for width in widths:
            strata = np.array_split(np.arange(width * _STEPS_PER_CHAR), SAMPLED_SYMBOLS)
            steps = np.array([rng.choice(stratum) for stratum in strata])
            offsets = np.flatnonzero(remaining_chars >= width)
            hashes = []
            for batch in np.array_split(
                offsets, len(offsets) // _OFFSETS_PER_BATCH + 1
            ):
                embedding = list(
                    islice(
                        iter_embeddings(symbols, batch.copy(), advance_bits),
                        _count_periods(width),
                    )
                )
                hashes.append(_hash_windows(np.stack(embedding), steps, windows=1))
            tables.append(_LshTable(steps, np.concatenate(hashes), item_ids[offsets]))
        return cls(advance_bits, tables, _count_periods(widths[-1]))

    def collisions(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        positions = np.arange(0, len(symbols), _LANE_CHARS)
        lane_ends = np.minimum(positions + _LANE_CHARS, len(symbols))
        block_iter = iter_embeddings(symbols, positions, self.coins)
        starts, blocks = [], []
        while (positions < lane_ends).any():
            starts.append(positions.astype(np.uint32))
            blocks.append(next(block_iter))
        embedding = np.stack([*blocks, *islice(block_iter, self.periods)])
        window_starts = np.concatenate(starts).clip(max=len(symbols) - 1)
        matches = [
            table.look_up(
                _hash_windows(embedding, table.steps, len(starts)), window_starts
            )
            for table in self.tables
        ]
        return heapq.merge(*matches, key=itemgetter(0))


def _apply_random_edits(item: str, edit_rate: float, rng: np.random.Generator) -> str:
    """Apply the maximum allowed number of edits at random positions, the worst case for recall."""
    chars = list(item)
    for position in rng.choice(len(item), int(edit_rate * len(item)), replace=False):
        random_char = item[rng.integers(len(item))]
        chars[position] = ("", random_char, random_char + item[position])[
            rng.integers(3)
        ]
    return "".join(chars)


class CgkIndex:
    """An LSH index of items with at least ``MIN_ITEM_CHARS`` characters, tuned to a target recall.

    Repetitions are added until recall on randomly edited copies of the items reaches
    ``target_recall``. Each copy uses the full ``edit_rate``; closer matches are more likely to be
    found. ``recall`` holds the measured recall.
    """

    def __init__(
        self, items: Sequence[str], edit_rate: float, target_recall: float, seed: int
    ):
        rng = np.random.default_rng(seed)
        source_ids = rng.integers(len(items), size=_TRIALS)
        trial_texts = [
            _apply_random_edits(items[i][:_TRIAL_CHARS], edit_rate, rng)
            for i in source_ids
        ]
        trial_symbols = _to_symbols("".join(trial_texts))
        trial_by_offset = np.repeat(
            np.arange(_TRIALS), [len(text) for text in trial_texts]
        )
        is_matched = np.zeros(_TRIALS, bool)

        self.repetitions: list[_Repetition] = []
        while is_matched.mean() < target_recall:
            if len(self.repetitions) == MAX_REPETITIONS:
                raise ValueError(
                    f"recall stays at {is_matched.mean():.3f}; allow fewer edits"
                )
            self.repetitions.append(_Repetition.draw(items, rng))
            for start, candidate_ids in self.repetitions[-1].collisions(trial_symbols):
                trial = trial_by_offset[start]
                is_matched[trial] = (
                    is_matched[trial] or source_ids[trial] in candidate_ids
                )
        self.recall = float(is_matched.mean())

    def collisions(self, text: str) -> Iterator[tuple[int, np.ndarray]]:
        """Return (start, item indices) for each window with a hash collision, sorted by start."""
        if not text:
            return iter(())
        symbols = _to_symbols(text)
        matches = [repetition.collisions(symbols) for repetition in self.repetitions]
        return heapq.merge(*matches, key=itemgetter(0))
