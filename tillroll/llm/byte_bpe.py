"""Byte-level BPE encoding and decoding of whole texts by a rank file.

The text is first split into pre-tokens: contractions ('s 't 're 've 'm 'll 'd), runs of
letters, of numbers or of other characters, each with one space before it if there is
one, and runs of white space. No regular expression runs. Each character is mapped to a
class, each class stands for a transition function over a few scanner states, and since
composing functions is associative, a blocked prefix scan in numpy yields the scanner's
state at every character of many documents at once. A pre-token starts where class and
state say so.

Pre-tokens are then merged pair by pair, lowest rank first. Merges are cached, as most
pre-tokens recur. Every document keeps the byte offset of each token, by which decoding
puts the tokens' bytes back in place.

Null and empty texts have no tokens. Rows are independent: repeated rows and keys are
encoded each time, and an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.arrow import chunks, gather, lists, small_batches, text_bytes

# Character classes. White space is divided by what follows it, an apostrophe by whether
# it begins a contraction of one or two letters.
LETTER, NUMBER, OTHER, APOSTROPHE_1, APOSTROPHE_2, LAST_SPACE, LAST_WHITE, WHITE = range(8)
# Scanner states: after a closed pre-token; after a space that joins what follows; inside
# white space, letters, numbers or other characters; one or two letters before the end of
# a contraction.
CLOSED, JOINING, IN_WHITE, IN_LETTERS, IN_NUMBERS, IN_OTHER, ONE_MORE, TWO_MORE = range(8)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(kind: int, state: int) -> tuple[int, bool]:
    """The state after a character of this class, and whether a pre-token starts at it."""
    if kind == LETTER and state in (ONE_MORE, TWO_MORE):
        return (CLOSED if state == ONE_MORE else ONE_MORE), False
    if kind in (LETTER, NUMBER):
        inside = IN_LETTERS if kind == LETTER else IN_NUMBERS
        return inside, state not in (JOINING, inside)
    if kind in (OTHER, APOSTROPHE_1, APOSTROPHE_2):
        if kind == OTHER or state in (JOINING, IN_OTHER):
            return IN_OTHER, state not in (JOINING, IN_OTHER)
        return (ONE_MORE if kind == APOSTROPHE_1 else TWO_MORE), True
    if kind == WHITE:
        return IN_WHITE, state != IN_WHITE
    return (JOINING if kind == LAST_SPACE else CLOSED), True


@lru_cache(1)
def _scanner() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The transition functions closed under composition: the index of each class's
    function (then of each class at a document's first character), the composition table,
    each function's value for a closed pre-token, and the starts by class and state."""
    steps = [[_step(kind, state) for state in range(8)] for kind in range(8)]
    own = [tuple(after for after, _ in row) for row in steps]
    own += [(row[CLOSED],) * 8 for row in own]
    functions = list(dict.fromkeys([tuple(range(8)), *own]))
    place = {f: i for i, f in enumerate(functions)}
    for f in functions:  # the list grows while it is read, until no composition is new
        for g in own:
            both = tuple(g[s] for s in f)
            if both not in place:
                place[both] = len(functions)
                functions.append(both)
    composed = np.array([[place.get(tuple(g[s] for s in f), 0) for g in functions] for f in functions], np.uint8)
    starts = np.array([[start for _, start in row] for row in steps])
    return np.array([place[f] for f in own], np.uint8), composed, np.array([f[CLOSED] for f in functions], np.uint8), starts


def _scan(functions: np.ndarray, composed: np.ndarray, block: int = 64) -> np.ndarray:
    """Element i is the composition of functions 0 to i: within blocks side by side, then
    over the blocks' totals by the same scan."""
    n, k = len(functions), np.uint16(len(composed))
    rows = np.zeros((-(-n // block), block), np.uint8)
    rows.reshape(-1)[:n] = functions
    columns = rows.T.copy()
    for i in range(1, block):
        columns[i] = composed.take(columns[i - 1] * k + columns[i])
    if len(rows) > 1:
        before = _scan(columns[-1], composed, block)[:-1]
        columns[:, 1:] = composed.take(before * k + columns[:, 1:])
    return columns.T.reshape(-1)[:n]


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every code point, before its neighbours are looked at."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = WHITE
    return table


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions in ``data`` at which pre-tokens start. data and offsets are UTF-8
    texts as ``text_bytes`` gives them."""
    if not len(data):
        return np.empty(0, np.int64)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(places)
    points = np.zeros(n + 2, np.uint32)
    points[:n] = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.ones(n + 2, bool)  # of a document, or past the end
    first[:n] = False
    first[np.searchsorted(places, offsets[:-1][np.diff(offsets) > 0])] = True
    kinds = _classes().take(points)
    ends_run = np.flatnonzero((kinds[:n] == WHITE) & (kinds[1:-1] != WHITE) & ~first[1:-1])
    kinds[ends_run] = np.where(points[ends_run] == ord(" "), LAST_SPACE, LAST_WHITE)
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[~first[quotes + 1]]
    after, second = points[quotes + 1], np.where(first[quotes + 2], 0, points[quotes + 2])
    kinds[quotes[np.isin(after, [ord(c) for c in "stmd"])]] = APOSTROPHE_1
    pairs = [(after == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")]
    kinds[quotes[np.logical_or.reduce(pairs)]] = APOSTROPHE_2
    own, composed, values, starts = _scanner()
    kinds, first = kinds[:n], np.flatnonzero(first[:n])
    functions = own.take(kinds)
    functions[first] = own[kinds[first] + 8]
    before = np.zeros(n, np.uint8)
    before[1:] = values.take(_scan(functions, composed)[:-1])
    before[first] = CLOSED
    return places[starts.take(kinds * np.uint8(8) + before)]


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token: the adjacent pair whose joint bytes rank lowest is
    joined first, the leftmost of equals, until no pair is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    ends, left = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapify(heap)
    while heap:
        _, i, end = heappop(heap)
        right = ends[i]
        if right < 0 or right >= n or ends[right] != end:
            continue  # one of the two has been joined with another since
        ends[i], ends[right] = end, -1
        if end < n:
            left[end] = i
            if (rank := ranks.get(piece[i : ends[end]])) is not None:
                heappush(heap, (rank, i, ends[end]))
        if (j := left[i]) >= 0 and (rank := ranks.get(piece[j:end])) is not None:
            heappush(heap, (rank, j, end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return ids


class Merged(dict):
    """Pre-token -> its number in ``starts`` and ``lengths``, which point into ``ids``."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.ids, self.starts, self.lengths = ranks, array("i"), array("q"), array("q")

    def __missing__(self, piece: bytes) -> int:
        ids = merge(piece, self.ranks)
        self[piece] = number = len(self.starts)
        self.starts.append(len(self.ids))
        self.lengths.append(len(ids))
        self.ids.extend(ids)
        return number


class Codec:
    """One rank file's vocabulary with its cache of merged pre-tokens. A cache beyond
    ``most`` pre-tokens is begun anew, which bounds memory and changes no result."""

    def __init__(self, path: str, most: int = 300_000):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.most, self.cache = most, Merged(self.ranks)
        tokens = dict(zip(self.ranks.values(), self.ranks))
        sizes = [len(tokens.get(i, b"")) for i in range(max(tokens) + 1)]
        self.sizes = np.array(sizes, np.int64)
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all tokens, the byte offset of each in its document, and the offsets
        that divide both by document."""
        if len(self.cache) > self.most:
            self.cache = Merged(self.ranks)
        starts, raw = pretoken_starts(data, offsets), data.tobytes()
        edges = [*starts.tolist(), len(raw)]
        pieces = map(raw.__getitem__, map(slice, edges, edges[1:]))
        found = np.fromiter(map(self.cache.__getitem__, pieces), np.int64, len(starts))
        lengths = np.frombuffer(self.cache.lengths, np.int64)[found] if len(found) else found
        begins = np.frombuffer(self.cache.starts, np.int64)[found] if len(found) else found
        ids = gather(np.frombuffer(self.cache.ids, np.int32), begins, lengths) if len(found) else found.astype(np.int32)
        sizes = self.sizes[ids]
        places = np.cumsum(sizes) - sizes
        divided = np.append(np.searchsorted(places, offsets[:-1]), len(ids))
        return ids, (places - np.repeat(offsets[:-1], np.diff(divided))).astype(np.int32), divided

    def decode(self, ids: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
        """``size`` bytes with each token's bytes at its place."""
        out, sizes = np.zeros(size, np.uint8), self.sizes[ids]
        out[gather(np.arange(size), places, sizes)] = gather(self.bytes, self.places[ids], sizes)
        return out


@lru_cache(2)
def codec(path: str) -> Codec:
    """One per process, so that its cache outlives a task."""
    return Codec(path)


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """From ``row`` and ``text`` to ``row``, ``ids`` and ``offsets``, about a megabyte of text at a time."""
    for batch in chunks(batches, "text"):
        ids, places, divided = codec(path).encode(*text_bytes(batch["text"]))
        yield pa.RecordBatch.from_arrays([batch["row"], lists(ids, divided), lists(places, divided)], ["row", "ids", "offsets"])


def decode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """From ``row``, ``ids`` and ``offsets`` to ``row`` and ``decoded``."""
    for whole in batches:
        for first in range(0, whole.num_rows, 256):
            batch, own = whole.slice(first, 256), codec(path)
            ids = batch["ids"].flatten().to_numpy(zero_copy_only=False)
            places = batch["offsets"].flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            counts = np.diff(batch["ids"].offsets.to_numpy())
            last = np.cumsum(counts)[counts > 0] - 1
            sizes = np.zeros(len(counts), np.int64)
            sizes[counts > 0] = places[last] + own.sizes[ids[last]]
            ends = np.cumsum(sizes)
            data = own.decode(ids, places + np.repeat(ends - sizes, counts), int(sizes.sum()))
            offsets = pa.array(np.append(0, ends), pa.int32())
            texts = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, offsets.buffers()[1], pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([batch["row"], texts], ["row", "decoded"])


def encode(df: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """``df`` with the columns ``ids`` and ``offsets`` (both array<int>) in place of
    ``text``: the token ids and the byte of the UTF-8 text at which each token begins.
    Columns of ``df`` that already have these names are replaced. ``path`` names a rank
    file that every executor can read."""
    path = path or rank_file()
    small_batches(df.sparkSession)
    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in (text.lower(), "ids", "offsets")]
    taken = df.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), F.col(f"`{text}`").cast("string").alias("text"))

    kind = T.StructType([taken.schema["row"]]).add("ids", T.ArrayType(T.IntegerType())).add("offsets", T.ArrayType(T.IntegerType()))
    return taken.mapInArrow(lambda batches: encode_batches(batches, path), kind).select("row.*", "ids", "offsets").drop("_")


def decode(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` with the column ``decoded`` (binary) in place of ``ids`` and ``offsets``:
    the bytes that ``encode`` read. Null ids decode to no bytes."""
    path = path or rank_file()
    small_batches(df.sparkSession)
    rest = [F.col(f"`{c}`") for c in df.columns if c.lower() not in ("ids", "offsets", "decoded")]
    none = F.array().cast("array<int>")
    taken = df.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), F.coalesce("ids", none).alias("ids"), F.coalesce("offsets", none).alias("offsets"))

    kind = T.StructType([taken.schema["row"]]).add("decoded", T.BinaryType())
    return taken.mapInArrow(lambda batches: decode_batches(batches, path), kind).select("row.*", "decoded").drop("_")
