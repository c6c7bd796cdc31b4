"""Token counts of whole texts under a byte-pair vocabulary with byte fallback.

Only counts are needed, so no token identifiers are made. Each word starts as a list of
characters. The adjacent pair with the lowest rank is merged again and again; every merge
takes one symbol away, so the count is the number of characters minus the merges. A
character that the vocabulary lacks counts as its UTF-8 bytes.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprice.llm.common import python_stage
from railprice.llm.words import utf8

# Counts of words seen before, per worker process. Dropped and begun anew when full.
REMEMBERED_WORDS = 1_500_000
LONGEST_REMEMBERED = 40
MARK = "▁"


class KnownWords(dict):
    """Token counts by word; a word asked for the first time is counted then."""

    def __init__(self, count):
        super().__init__()
        self.count = count

    def __missing__(self, word: str) -> int:
        tokens = self.count(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = tokens
        return tokens


class PairMerger:
    """Counts the tokens of texts for one vocabulary file."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.ranks = {}
        for i in range(model.get_piece_size()):
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ranks[model.id_to_piece(i).replace(MARK, " ")] = int(-model.get_score(i))
        self.characters = {piece for piece in self.ranks if len(piece) == 1}
        if any(re.search(r"[^ ] ", piece) for piece in self.ranks):
            raise ValueError("pieces of this vocabulary cross word borders")
        # No piece holds a line break, so no merge crosses one either.
        self.words = re.compile(r" *[^ ]+| +" if any("\n" in p for p in self.ranks) else r" *[^ \n]+| +|\n")
        self.known = KnownWords(self.count_word)

    def count_word(self, word: str) -> int:
        """Tokens of one word with the spaces before it.

        A symbol is the characters from its start to ``stops[start]``; ``before`` links it
        to the start of the previous one. A merge extends the left symbol and unlinks the
        right one. A queue entry is one integer: rank, start, middle and end of the pair,
        so equal ranks merge from the left.
        """
        rank_of, size = self.ranks.get, len(word)
        bits = size.bit_length()
        mask, left_at, rank_at = (1 << bits) - 1, 2 * bits, 3 * bits
        step = (1 << left_at) + (1 << bits) + 1
        stops, before = list(range(1, size + 1)), list(range(-1, size))
        queue = [(rank << rank_at) + i * step + (1 << bits) + 2 for i in range(size - 1)
                 if (rank := rank_of(word[i:i + 2])) is not None]
        heapify(queue)
        merges = 0
        while queue:
            entry = heappop(queue)
            left, middle, stop = entry >> left_at & mask, entry >> bits & mask, entry & mask
            # An entry is stale when one of its two symbols has been merged since.
            if stops[left] != middle or stops[middle] != stop:
                continue
            merges += 1
            stops[left], stops[middle], before[stop] = stop, 0, left
            if stop < size and (rank := rank_of(word[left:stops[stop]])) is not None:
                heappush(queue, (rank << rank_at) + (left << left_at) + (stop << bits) + stops[stop])
            previous = before[left]
            if previous >= 0 and (rank := rank_of(word[previous:stop])) is not None:
                heappush(queue, (rank << rank_at) + (previous << left_at) + (left << bits) + stop)
        if self.characters.issuperset(word):
            return size - merges
        unknown = (word[i] for i in range(size) if stops[i] == i + 1 and word[i] not in self.characters)
        return size - merges + sum(len(c.encode("utf-8")) - 1 for c in unknown)

    def count(self, text: str | None) -> int:
        """Tokens of a text; 0 for a null or empty one."""
        if not text:
            return 0
        return sum(map(self.known.__getitem__, self.words.findall(" " + text.replace(MARK, " "))))


_mergers: dict[str, PairMerger] = {}


def _merger(name: str) -> PairMerger:
    if name not in _mergers:
        _mergers[name] = PairMerger(SparkFiles.get(name))
    return _mergers[name]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document.

    ``model_file`` is a SentencePiece byte-pair model; Spark sends it to the executors.
    No begin, end or other special tokens are added, and their names inside a text are
    ordinary text. Null texts count as empty (0 bytes, 0 tokens). Rows map one to one,
    so null or repeated ids are kept, and other columns are not read.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]

    def counts(batches):
        merger = _merger(name)
        for batch in batches:
            sizes, tokens = [], []
            for raw in utf8(batch.column("text")):
                sizes.append(len(raw or b""))
                tokens.append(merger.count(raw.decode("utf-8", "replace") if raw else None))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    counted = python_stage(docs.select(F.col("doc_id").cast("long"), "text"), counts,
                           "doc_id LONG, n_bytes LONG, n_tokens LONG")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
