"""Counting the tokens of texts by byte-pair merging, without producing identifiers."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Distinct words that a Python worker keeps; when full the memory starts afresh, which only costs time.
REMEMBERED = 1_000_000
#: Longer words, such as whole texts without spaces, are counted each time and not kept.
LONGEST = 64
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_counters: dict[str, Counter] = {}


def read_ranks(path: str) -> dict[str, int]:
    """Merge ranks of a sentencepiece BPE ``.model`` file: the piece that merges first has the lowest rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    return {model.id_to_piece(i): 1 - round(model.get_score(i)) for i in range(model.vocab_size()) if not special(i)}


class Counter(dict):
    """Token counts of words that follow a space, each computed once by merging its characters.

    The symbols form a linked list and the adjacent pairs that merge into a
    known piece wait in a heap: the pair of lowest rank, leftmost first, is merged until
    none is left.  The count is the number of initial symbols minus the number
    of merges; a character that is no piece counts as its UTF-8 bytes.  A word
    is first cut between neighbours that are together in no piece, so that its parts are
    found again in other words.
    """

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks
        self.parts: dict[str, int] = {}
        self.letters = {piece for piece in ranks if len(piece) == 1}
        self.together = {piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)}

    def __missing__(self, word: str) -> int:
        if len(self) + len(self.parts) >= REMEMBERED:
            self.clear()
            self.parts.clear()
        marked = SPACE + word
        pairs = list(map(add, marked, word))
        if self.together.issuperset(pairs):
            count = self.count(marked, pairs)
        else:
            count = 0
            cuts = [i for i, pair in enumerate(pairs, 1) if pair not in self.together]
            for a, b in zip([0, *cuts], [*cuts, len(marked)]):
                part = marked[a:b]
                known = self.parts.get(part)
                if known is None:
                    known = self.count(part, pairs[a : b - 1])
                    if len(part) <= LONGEST:
                        self.parts[part] = known
                count += known
        if len(word) <= LONGEST:
            self[word] = count
        return count

    def text(self, text: str) -> int:
        """Tokens of a whole text; the model reads it with a space in front."""
        if not text:
            return 0
        text = f"{SPACE}{text.replace(' ', SPACE)}"
        if SPACE + SPACE in text:
            return sum(map(self.__getitem__, [w[1:] for w in _WORDS.findall(text)]))
        return sum(map(self.__getitem__, text.split(SPACE)[1:]))

    def count(self, word: str, pairs: list[str]) -> int:
        rank_of, n = self.ranks.get, len(word)
        total = n if self.letters.issuperset(word) else sum(1 if c in self.letters else len(c.encode()) for c in word)
        symbols: list[str] = list(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        waiting = [rank * n + i for i, pair in enumerate(pairs) if (rank := rank_of(pair))]
        heapify(waiting)
        while waiting:
            rank, left = divmod(heappop(waiting), n)
            right = after[left]
            if right >= n or not symbols[left] or rank_of(piece := symbols[left] + symbols[right]) != rank:
                continue  # one of the two has merged with another symbol meanwhile
            total -= 1
            symbols[left], symbols[right] = piece, ""
            after[left] = following = after[right]
            previous = before[left]
            if following < n:
                before[following] = left
                if joined := rank_of(piece + symbols[following]):
                    heappush(waiting, joined * n + left)
            if previous >= 0 and (joined := rank_of(symbols[previous] + piece)):
                heappush(waiting, joined * n + previous)
        return total


def counter(name: str, ranks: dict[str, int]) -> Counter:
    """The counter of model ``name``, kept by the Python worker from task to task."""
    return _counters.setdefault(name, Counter(ranks))


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    Counts are those of the sentencepiece library for the whole text, without
    begin or end tokens, for BPE models with identity normalisation whose
    pieces have spaces only in front: no merge then crosses from a letter to a
    space, and each word with its leading spaces is counted by itself.  A null
    text counts as empty and has 0 tokens.
    """
    path = os.fspath(model_path)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = counter(path, ranks.value)
        for texts in batches:
            yield pd.Series([counts.text(t) for t in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    n_tokens = F.pandas_udf(count, "bigint")(text)
    counted = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), n_tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
