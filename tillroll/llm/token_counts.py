"""Token counts under a unigram model, by dynamic programming shared in a trie.

A word splits into those pieces of the vocabulary whose log-probabilities have the largest
sum. The best sum for a prefix does not depend on what follows it. So words are inserted
in a trie whose nodes hold the best sum and its number of pieces: a prefix that several
words share is worked out once, and only a word's new characters cost anything. The count
at a word's last node is kept for the word itself, since most words recur.

Words are runs of anything but ASCII white space, each with the vocabulary's word mark in
front. A character that no piece covers counts one token for each of its UTF-8 bytes. Of
equal sums the one with fewer pieces wins. Null and empty texts have no tokens; repeated
rows are counted each time, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.arrow import chunks, small_batches

MARK = "▁"
UNKNOWN_BYTE = -25.0


def vocabulary(path: str) -> dict[str, float]:
    """Pieces and log-probabilities of a SentencePiece file. A BPE file has ranks in their
    place; a piece's probability is then taken to fall with its rank (Zipf's law)."""
    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in ids]
    if all(score == int(score) for score in scores):
        total = math.log(sum(1 / (1 - score) for score in scores))
        scores = [-math.log(1 - score) - total for score in scores]  # all below 0
    return dict(zip(map(model.id_to_piece, ids), scores))


class Trie:
    """Prefixes of words with their best sum and its number of pieces. Nodes and words
    beyond ``most`` are begun anew, which bounds memory and changes no count."""

    def __init__(self, pieces: dict[str, float], most: int = 300_000):
        self.most, self.words = most, {}
        # Every ending of a piece, so that looking back from a character stops early.
        self.endings = {piece[i:]: None for piece in pieces for i in range(len(piece))} | pieces
        self._clear()

    def _clear(self) -> None:
        self.children, self.sums, self.counts = {}, [0.0], [0]

    def insert(self, word: str) -> int:
        """The number of tokens of a word."""
        if len(self.sums) > self.most:
            self._clear()
        children, sums, counts, endings = self.children, self.sums, self.counts, self.endings
        path, node = [0], 0
        for end, char in enumerate(word, 1):
            step = (node, char)
            if (node := children.get(step)) is None:
                size = len(char.encode("utf-8", "surrogatepass"))
                before = path[-1]
                best, fewest = sums[before] + UNKNOWN_BYTE * size, counts[before] + size
                for start in range(end - 1, -1, -1):
                    score = endings.get(word[start:end], 0)
                    if score == 0:
                        break
                    if score is not None:
                        before = path[start]
                        total = sums[before] + score
                        if total > best or total == best and counts[before] + 1 < fewest:
                            best, fewest = total, counts[before] + 1
                node = children[step] = len(sums)
                sums.append(best)
                counts.append(fewest)
            path.append(node)
        return counts[node]

    def count(self, words: list[str]) -> int:
        known = self.words
        if len(known) > self.most:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.insert(MARK + word)
        return sum(map(known.__getitem__, words))


@lru_cache(2)
def trie(path: str) -> Trie:
    """One per process, so that it outlives a task."""
    return Trie(vocabulary(path))


def piece_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(df: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None) -> DataFrame:
    """(key, n_words, n_tokens) of each row. ``path`` names a vocabulary file that every
    executor can read."""
    path = path or piece_file()
    small_batches(df.sparkSession)
    docs = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = [[w.decode() for w in (text or "").encode().split()] for text in batch["text"].to_pylist()]
            counts = [trie(path).count(own) for own in words]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(map(len, words), pa.int64()), pa.array(counts, pa.int64())], ["key", "n_words", "n_tokens"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, n_words long, n_tokens long").withColumnRenamed("key", key)
