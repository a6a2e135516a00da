"""License notices in texts, also those with typing errors.

A notice of few words may stand in a text with some edits (a letter added, left out or
changed). Cut into one piece more than edits are allowed, at least one piece is there
unchanged, so a plain search for the pieces finds every candidate; fuzzy matching then
verifies the few characters around it and counts the edits.

Texts are compared word by word: A-Z count as a-z, and whatever stands between words
(ASCII characters that are neither letters nor digits) as one space. A match starts and
ends at the edges of words. Of overlapping matches of one notice, the one with the fewest
edits stays, then the first. Edits are counted in UTF-8 bytes. A null or empty text has no
words and no notices.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import small_batches

#: The names of common licenses, and the label of each.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further names, and phrases by which a license is known without its name.
PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "reserved",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "free and unencumbered software released into the public domain": "unlicense",
}
#: One edit is allowed for so many characters of a notice.
CHARACTERS_PER_EDIT = 10

LETTERS = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
PLAIN = bytes(b if b in LETTERS else 32 for b in bytes(range(256)).lower())
SPACES = re.compile(rb"  +")
FOUND = "struct<n_words: bigint, notices: array<struct<label: string, notice: string, edits: int, first_word: bigint, words: int, start: bigint, length: bigint>>>"
FIELDS = {"label": pa.string(), "notice": pa.string(), "edits": pa.int32(), "first_word": pa.int64(), "words": pa.int32(), "start": pa.int64(), "length": pa.int64()}


class Search:
    """Finds one notice in texts whose words are divided by single spaces."""

    def __init__(self, notice: str):
        self.phrase = f" {notice} ".encode()
        self.edits = len(notice) // CHARACTERS_PER_EDIT
        cuts = np.linspace(0, len(self.phrase), self.edits + 2).astype(int).tolist()
        self.pieces = [(first, self.phrase[first:end]) for first, end in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?b) (?:%b){e<=%d} " % (regex.escape(notice.encode(), literal_spaces=True), self.edits))

    def candidates(self, line: bytes) -> set[int]:
        """Where the notice would begin if the piece found there were in its place."""
        found = set()
        for offset, piece in self.pieces:
            at = line.find(piece)
            while at >= 0:
                found.add(at - offset)
                at = line.find(piece, at + 1)
        return found

    def matches(self, line: bytes) -> list[tuple[int, int, int]]:
        """(start, end, edits) of every match, in order."""
        verified = set()
        for begin in self.candidates(line):
            first = max(begin - self.edits, 0)
            match = self.pattern.search(line[first : begin + len(self.phrase) + self.edits])
            if match:
                verified.add((sum(match.fuzzy_counts), first + match.start() + 1, first + match.end() - 1))
        chosen: list[tuple[int, int, int]] = []
        for edits, start, end in sorted(verified):
            at = bisect(chosen, (start,))
            if (not at or chosen[at - 1][1] <= start) and (at == len(chosen) or chosen[at][0] >= end):
                chosen.insert(at, (start, end, edits))
        return chosen


@lru_cache(maxsize=8)
def _searches(notices: tuple[tuple[str, str], ...]) -> list[tuple[str, str, Search]]:
    return [(label, notice, Search(notice)) for notice, label in notices]


def scan(text: bytes, notices: tuple[tuple[str, str], ...]) -> tuple[int, list[tuple]]:
    """The number of words, and (label, notice, edits, first_word, words, start, length) of
    all notices in the order of the text; start and length count characters."""
    plain = text.translate(PLAIN)
    line = SPACES.sub(b" ", b" %b " % plain)
    found = [(start, end, edits, label, notice) for label, notice, search in _searches(notices) for start, end, edits in search.matches(line)]
    if not found:
        return line.count(b" ") - 1, []
    gaps = np.frombuffer(b" %b " % plain, np.uint8) == 32
    starts, ends = np.flatnonzero(gaps[:-1] & ~gaps[1:]), np.flatnonzero(~gaps[:-1] & gaps[1:])
    places, word, counted, chars, measured = [], 0, 1, 0, 0
    for start, end, edits, label, notice in sorted(found):
        word, counted = word + line.count(b" ", counted, start), start
        words = line.count(b" ", start, end) + 1
        first, last = int(starts[word]), int(ends[word + words - 1])
        chars, measured = chars + len(text[measured:first].decode()), first
        places.append((label, notice, edits, word, words, chars, len(text[first:last].decode())))
    return len(starts), places


def find_notices(df: DataFrame, text: str = "text", notices: Mapping[str, str] = NAMES | PHRASES) -> DataFrame:
    """``df`` with ``n_words`` and ``notices``, an array with the label, the notice, its
    edits, its place in words and its span in characters. Columns of these names are
    replaced, all others stay."""
    small_batches(df.sparkSession)
    wanted = tuple(notices.items())
    kind = pa.struct({"n_words": pa.int64(), "notices": pa.list_(pa.struct(FIELDS))})

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [scan(value.as_buffer().to_pybytes() if value.is_valid else b"", wanted) for value in batch]
            yield pa.array([{"n_words": n, "notices": [dict(zip(FIELDS, one)) for one in places]} for n, places in found], kind)

    scanned = df.withColumn("n_words", F.arrow_udf(run, FOUND)(F.col(f"`{text}`").cast("string")))
    return scanned.withColumns({"notices": F.col("n_words.notices"), "n_words": F.col("n_words.n_words")})
