"""A compressed full-text index over word numbers, searched backwards for many patterns at once."""

import numpy as np


def _ranks(order_key: np.ndarray) -> np.ndarray:
    order = np.argsort(order_key, kind="stable")
    ordered = order_key[order]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
    return ranks


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts in the order of their first ``depth`` words, by doubling the compared length."""
    ranks, length = text.astype(np.int64), 1
    while length < depth:
        step = min(length, depth - length)
        after = np.concatenate((ranks[step:] + 1, np.zeros(min(step, len(ranks)), np.int64)))[:len(ranks)]
        ranks, length = _ranks(ranks << 32 | after), length + step
    return np.argsort(ranks, kind="stable")


class WaveletMatrix:
    """Rank queries over a sequence of numbers, in one bit vector for every bit of them."""

    def __init__(self, values: np.ndarray, largest: int):
        self.bits = max(int(largest).bit_length(), 1)
        self.levels = []
        for bit in reversed(range(self.bits)):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.concatenate((packed, np.zeros(16 - len(packed) % 8, np.uint8))).view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int32)[:-1])).astype(np.int32)
            self.levels.append((bit, words, before, int(len(values) - ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where each position falls after sorting by the bits of its symbol; differences are counts of the symbol."""
        for bit, words, before, zeros in self.levels:
            block = positions >> 6
            inside = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(words[block] & inside)
            positions = np.where(symbols >> bit & 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Counts occurrences of patterns of up to ``depth`` words, extending them one word to the left at a time."""

    def __init__(self, text: np.ndarray, depth: int):
        largest = int(text.max(initial=0))
        suffixes = sorted_suffixes(text, depth)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=largest + 1))))
        self.matrix = WaveletMatrix(text[suffixes - 1], largest)
        symbols = np.arange(largest + 1)
        self.base = self.first[:-1] - self.matrix.descend(symbols, np.zeros(largest + 1, np.int64))

    def start(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.first[words], self.first[words + 1]

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = self.matrix.descend(np.concatenate((words, words)), np.concatenate((low, high)))
        base = self.base[words]
        return base + both[:len(words)], base + both[len(words):]


def repeated_spans(index: FMIndex, text: np.ndarray, begins: np.ndarray, ends: np.ndarray, least: np.ndarray,
                   window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the passages ``text[begins:ends]`` made of windows that the index holds ``least`` times or more.

    Returns passage numbers with start and stop in ``text``. Each passage is
    matched backwards from the end of a window. Where the match breaks off, no
    window over the broken stretch can occur often enough, so the search goes
    on behind it. After a hit, the furthest later window that still touches it
    is sought first, as everything between is then covered.
    """
    lane = np.flatnonzero(ends - begins >= window)
    end = begins[lane] + window  # of the window under test
    at = end - 1  # first word matched so far
    low, high = index.start(text[at])
    hit = np.full(len(lane), -1)  # end of the last hit window while later ones that touch it are tried
    resume = np.zeros(len(lane), np.int64)  # least end to go on with once those have failed
    found = []
    while len(lane):
        enough = high - low >= least[lane]
        full = enough & (end - at == window)
        if full.any():
            found.append((lane[full], at[full], end[full]))
        failed = ~enough
        last = ends[lane]
        # Broken at ``at``: windows starting at or before it fail as long as they reach ``end``.
        behind = at + window + 1
        trying = failed & (hit >= 0)
        resume[trying] = np.maximum(resume[trying], np.where(end[trying] == np.minimum(hit[trying] + window, last[trying]),
                                                             behind[trying], 0))
        lower = trying & (end - 1 > hit)
        given_up = trying & ~lower
        following = np.where(failed & (hit < 0), behind, end)
        following[lower] = end[lower] - 1
        following[given_up] = np.maximum(resume, hit + window + 1)[given_up]
        hit[given_up] = -1
        hit[full] = end[full]
        resume[full] = 0
        following[full] = np.minimum(end + window, last)[full]
        done = (following > last) | (full & (end == last))
        fresh = (failed | full) & ~done
        going = ~failed & ~full
        at = np.where(going, at - 1, following - 1)
        end = following
        keep = ~done
        lane, end, at, hit, resume, low, high, fresh = (x[keep] for x in (lane, end, at, hit, resume, low, high, fresh))
        words = text[at]
        new_low, new_high = index.start(words)
        more = np.flatnonzero(~fresh)
        if len(more):
            new_low[more], new_high[more] = index.extend(words[more], low[more], high[more])
        low, high = new_low, new_high
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(map(np.concatenate, zip(*found)))
