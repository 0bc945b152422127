"""Sort the suffixes of a text by external induced sorting, with common-prefix lengths.

Suffixes are told apart only by their first ``limit`` bytes. The sorter

1. picks the suffixes at local minima of the text (each smaller than the one
   before it and the one after), about a third of all;
2. sorts these few by naming the stretches between them and then repeatedly
   naming pairs of names, the reduced problem of half the length each time;
3. induces the order of all others: scanning suffixes in order, the suffix one
   byte further left goes to the end of the queue of its first byte. One scan
   upwards places the suffixes larger than their successor, one scan downwards
   the rest.

Queues hold tuples of position and common-prefix length with the suffix before.
The length of a new tuple is one more than the least length scanned since the last
one in its queue. Queues beyond ``MEMORY_TUPLES`` go to an unnamed scratch file of
the task, which the system frees with the task, as Spark does with its own spills.
All steps work on whole blocks with numpy.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Ends each segment; no UTF-8 text holds this byte.
END = 0xFF
MEMORY_TUPLES, BLOCK = 1 << 24, 1 << 18
TUPLE = np.dtype([("at", np.int64), ("common", np.int16)])


class Queues:
    """First-in first-out queues of tuples, one per first byte, spilled to disk when they grow."""

    def __init__(self) -> None:
        self.parts: list[list[np.ndarray | tuple[int, int]]] = [[] for _ in range(258)]
        self.held, self.file = 0, None

    def push(self, queue: int, at: np.ndarray, common: np.ndarray) -> None:
        part = np.empty(len(at), TUPLE)
        part["at"], part["common"] = at, common
        self.parts[queue].append(part)
        self.held += len(part)
        if self.held > MEMORY_TUPLES:
            self.file = self.file or tempfile.TemporaryFile()
            for parts in self.parts:
                for i, held in enumerate(parts):
                    if isinstance(held, np.ndarray):
                        parts[i] = (self.file.seek(0, 2), len(held))
                        self.file.write(held.tobytes())
            self.held = 0

    def read(self, queue: int, start: int, end: int | None = None) -> np.ndarray:
        """The queue's parts from number ``start`` on, joined."""
        out = []
        for part in self.parts[queue][start:end]:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(part[1] * TUPLE.itemsize), TUPLE)
            out.append(part)
        return np.concatenate(out) if out else np.empty(0, TUPLE)


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end.

    The numbers overlap in memory, so they take no more of it than the text.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text), ">u8", padded, strides=(1,))


def common_prefix(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """Common-prefix lengths of suffix pairs, up to ``limit``."""
    out, open_ = np.zeros(len(a), np.int16), np.arange(len(a))
    for done in range(0, limit, 8):
        x, y = a[open_] + done, b[open_] + done
        inside = (x < len(words)) & (y < len(words))
        open_, x, y = open_[inside], x[inside], y[inside]
        differ = (words[x] ^ words[y]).astype(np.uint64)
        ended = differ != 0
        _, bits = np.frexp(differ[ended].astype(np.float64))
        # Rounding up to the next power of two can only hide the topmost byte border; check it.
        same = (64 - bits) // 8
        same += (differ[ended] >> (np.uint64(56) - (np.minimum(same, 7) * 8).astype(np.uint64))) == 0
        out[open_[ended]] = done + same
        out[open_[~ended]] = done + 8
        open_ = open_[~ended]
        if not len(open_):
            break
    return np.minimum(out, limit)


def shared_with_previous(words: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Common-prefix lengths, up to ``limit``, of suffixes in order with the one before each; 0 for the first.

    Where two neighbours agree for long, so do mostly the neighbours that start a few
    bytes further on, by just as much less. Only the last of such a row is compared in full.
    """
    near = 16
    out = np.zeros(len(order), np.int16)
    out[1:] = common_prefix(words, order[1:], order[:-1], near)
    long = np.flatnonzero(out == near)
    long = long[np.argsort(order[long])]
    at, other = order[long], order[long - 1]
    ahead = np.diff(at)
    last = np.flatnonzero(np.append((ahead > near) | (ahead != np.diff(other)), True)[: len(at)])
    row = np.repeat(np.arange(len(last)), np.diff(last, prepend=-1))
    full = common_prefix(words, at[last], other[last], limit)
    out[long] = np.minimum(full[row] + at[last][row] - at, limit)
    return np.minimum(out, limit)


def _refine(names: np.ndarray, tied: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Order the ``tied`` items, which share their names with others, by ``minor`` too; return those still tied.

    A name is the rank of the first item that has it. ``names`` is changed in place.
    """
    major = names[tied]
    if minor.max() >= 1 << 32:
        order = np.argsort(minor)
        if major.any():
            ranks = np.concatenate([[0], np.cumsum(minor[order][1:] != minor[order][:-1])])
            minor = np.empty(len(order), np.int64)
            minor[order] = ranks
            order = np.argsort((major << 32) | minor)
    else:
        order = np.argsort((major << 32) | minor.astype(np.int64))
    major, minor, place = major[order], minor[order], np.arange(len(order))
    opens = np.concatenate([[True], major[1:] != major[:-1]])
    parts = opens | np.concatenate([[True], minor[1:] != minor[:-1]])
    names[tied[order]] = major + np.maximum.accumulate(np.where(parts, place, 0)) - np.maximum.accumulate(np.where(opens, place, 0))
    still = np.empty(len(tied), bool)
    still[order] = ~(parts & np.append(parts[1:], True))
    return tied[still]


def _sort_minima(text: np.ndarray, rising: np.ndarray, minima: np.ndarray, limit: int) -> np.ndarray:
    """The local minima in the order of their suffixes."""
    symbols = (text.astype(np.uint16) + 1) * 2 + rising
    ends = np.append(minima[1:], len(text) - 1)
    names, tied = np.zeros(len(minima), np.int64), np.arange(len(minima))
    for done in range(0, limit, 6):  # six symbols of ten bits at a time
        going = np.flatnonzero(minima[tied] + done <= ends[tied])
        if not len(going):
            break
        word = np.zeros(len(tied), np.uint64)
        for start in range(0, len(going), BLOCK):
            some = going[start : start + BLOCK]
            first, end = minima[tied[some]] + done, ends[tied[some]]
            for i in range(6):
                at = first + i
                symbol = np.where(at <= end, symbols[np.minimum(at, len(symbols) - 1)], np.uint16(0))
                word[some] = (word[some] << np.uint64(10)) | symbol.astype(np.uint64)
        del going
        tied = _refine(names, tied, word)
    step = 1
    while step < limit:
        covered = ends[np.minimum(tied + step, len(minima)) - 1] - minima[tied]
        tied = tied[covered < limit]  # the others agree as far as it matters
        if not len(tied):
            break
        following = np.zeros(len(tied), np.int64)
        inside = tied + step < len(names)
        following[inside] = names[tied[inside] + step] + 1
        tied = _refine(names, tied, following)
        step *= 2
    return minima[np.argsort(names, kind="stable")]


class _Scan:
    """One scan over the suffixes in order, pushing their left neighbours of one kind."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, queues: Queues, limit: int):
        self.text, self.wanted, self.queues, self.limit = text, wanted, queues, limit
        self.least = np.zeros(256, np.int16)  # since the last push to each queue

    def over(self, at: np.ndarray, common: np.ndarray) -> None:
        for start in range(0, len(at), BLOCK):
            left, shared = at[start : start + BLOCK] - 1, common[start : start + BLOCK]
            good = np.flatnonzero((left >= 0) & self.wanted[left])
            byte = self.text[left[good]]
            order = np.argsort(byte, kind="stable")
            cuts = np.flatnonzero(np.diff(byte[order])) + 1
            padded = np.append(shared, self.limit).astype(np.int16)
            rest = np.minimum(self.least, shared.min())
            for group in np.split(order, cuts) if len(order) else []:
                places = good[group]
                lows = np.minimum.reduceat(padded, np.concatenate([[0], places + 1]))
                queue = int(byte[group[0]])
                lows[0] = min(lows[0], self.least[queue])
                self.queues.push(queue, left[places], np.minimum(lows[:-1] + 1, self.limit))
                rest[queue] = lows[-1]
            self.least = rest


def repeated_starts(text: np.ndarray, limit: int) -> np.ndarray:
    """For each position whether the ``limit`` bytes from there on also start elsewhere in ``text``.

    ``text`` is made of segments that each end with ``END``. Strings that would run
    over the end of their segment never count.
    """
    n, found = len(text), np.zeros(len(text), bool)
    if n <= limit:
        return found
    differ = np.append(np.diff(text.astype(np.int16)), -1)  # the end of the text is smaller than any byte
    # Equal bytes rise or fall with the first different one behind them.
    changes = np.append(np.flatnonzero(differ[:-1]), n - 1)
    rising = np.repeat(differ[changes] > 0, np.diff(changes, prepend=-1))
    del differ, changes
    minima = np.flatnonzero(rising & ~np.concatenate([[True], rising[:-1]]))
    words = _words(text)
    minima = _sort_minima(text, rising, minima, limit) if len(minima) else minima
    shared = shared_with_previous(words, minima, limit)
    borders = np.searchsorted(text[minima], np.arange(257))

    def mark(at: np.ndarray, common: np.ndarray, before: int | None) -> None:
        same = common >= limit
        found[at[same]] = True
        found[at[:-1][same[1:]]] = True
        if before is not None and len(at) and same[0]:
            found[before] = True

    def touching(a: int | None, b: np.ndarray) -> int:
        return 0 if a is None or not len(b) else int(common_prefix(words, np.array([a]), b[:1], limit)[0])

    falling, rest = Queues(), Queues()
    scan = _Scan(text, ~rising, falling, limit)
    falling.push(int(text[-1]), np.array([n - 1]), np.array([0]))
    for byte in range(256):
        done, last = 0, None
        while done < len(falling.parts[byte]):
            end = len(falling.parts[byte])
            some = falling.read(byte, done, end)
            common = some["common"].copy()
            common[0] = 0 if last is None else common[0]
            mark(some["at"], common, last)
            scan.over(some["at"], common)
            done, last = end, int(some["at"][-1])
        own, common = minima[borders[byte] : borders[byte + 1]], shared[borders[byte] : borders[byte + 1]].copy()
        if len(own):
            common[0] = touching(last, own)
            scan.over(own, common)
    scan = _Scan(text, rising, rest, limit)
    for byte in range(255, -1, -1):
        done, last = 0, None
        while done < len(rest.parts[byte]):
            end = len(rest.parts[byte])
            some = rest.read(byte, done, end)
            common = some["common"].copy()
            common[0] = 0 if last is None else common[0]
            mark(some["at"], common, last)
            scan.over(some["at"], common)
            done, last = end, int(some["at"][-1])
        down = falling.read(byte, 0)[::-1]
        if len(down):
            common = np.append(np.int16(touching(last, down["at"])), down["common"][:-1])
            mark(down["at"][:1], common[:1], last)
            scan.over(down["at"], common)
    ends, at = np.flatnonzero(text == END), np.flatnonzero(found)
    room = ends[np.minimum(np.searchsorted(ends, at), len(ends) - 1)] - at
    found[at[room < limit]] = False
    return found
