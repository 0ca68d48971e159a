"""Pack tokenised documents into fixed-length training sequences.

Only the number of pieces of each length matters for a packing, and there are
at most ``capacity`` lengths.  So Spark counts the lengths, a bin-completion search over
that small table lays out *patterns* (which lengths share a sequence, and how
many sequences repeat it), and Spark then gives every piece its place by its
rank among the pieces of its length.

Bin completion: take the largest length left, look for the fillings of the room
beside it by branch and bound, and keep the best.  A filling is dominated if
a larger length could replace one of its parts, so larger parts are tried first;
a branch ends when even a perfect end could not beat the least waste so far.
The first incumbent is the best-fit filling.
"""

from __future__ import annotations

import os
import string
import unicodedata
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache
from operator import neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.functions.ids import number_rows
from gridbook.llm.tables import as_bytes, read
from gridbook.session import stored

END_ID = 0
CACHED_WORDS = 1_200_000
RANK_BUCKETS = 1024
# Branches looked at for one pattern before the best filling so far is taken.
SEARCH_NODES = 3000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokenizer:
    """Token ids of texts as little-endian 32-bit bytes, remembering the ids of words.

    The tokenizer drops white space, never joins tokens across it or between
    letters and punctuation, and marks the last token of each run of letters.
    So the ids of a text are those of its words in order, and many new words go through the
    tokenizer as one text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self._full = Tokenizer.from_str(definition)
        # For words of letters alone the split patterns change nothing, so they are left out.
        self._letters = Tokenizer.from_str(definition)
        self._letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._full.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._known: dict[bytes, bytes] = {}

    def ids(self, text: bytes) -> bytes:
        if b"<|" in text:  # may hold a special token, which counts only in lower case
            return np.asarray(self._full.encode(text.decode(), add_special_tokens=False).ids, dtype="<u4").tobytes()
        words = text.lower().split()
        if new := set(words).difference(self._known):
            if len(self._known) > CACHED_WORDS:
                self._known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))

    def _learn(self, words: set[bytes]) -> None:
        parts = {}
        for word in words:
            text = word.decode()
            core = text.rstrip(string.punctuation)
            parts[word] = (core, text[len(core):]) if _letters_only(core) else (text,)
        pieces = {p for part in parts.values() for p in part if p}
        letters = [p for p in pieces if _letters_only(p)]
        found = {}
        if letters:
            ids = np.asarray(self._letters.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, dtype="<u4")
            data, start = ids.tobytes(), 0
            for piece, end in zip(letters, (4 * (np.flatnonzero(self._ends_word[ids]) + 1)).tolist(), strict=True):
                found[piece] = data[start:end]
                start = end
        others = list(pieces.difference(letters))
        for piece, out in zip(others, self._full.encode_batch_fast(others, add_special_tokens=False), strict=True):
            found[piece] = np.asarray(out.ids, dtype="<u4").tobytes()
        for word, part in parts.items():
            self._known[word] = b"".join(found[p] for p in part if p)


def _letters_only(word: str) -> bool:
    """Whether a word is letters alone, also in its normal form (some letters become a letter and a mark)."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


@cache
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """The pieces of each document (doc_id, text): its ids and an end id, cut every ``capacity`` tokens."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        end = np.asarray([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                ids = tokenizer.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_filling(lengths: list[int], left: dict[int, int], room: int) -> list[int]:
    """Lengths (largest first, repeats allowed as far as ``left`` has them) that fill ``room`` with the least waste.

    ``lengths`` are the available ones in falling order.
    """
    best: list[int] = []
    least = room
    nodes = 0

    def descend(at: int, free: int, chosen: list[int]) -> None:
        """Extend ``chosen`` by lengths from ``at`` on; each is taken as often as it fits first, so the depth stays small."""
        nonlocal best, least, nodes
        nodes += 1
        if free < least:
            best, least = chosen, free
        at = max(at, bisect_left(lengths, -free, key=neg))
        while at < len(lengths) and least and nodes < SEARCH_NODES:
            size = lengths[at]
            at += 1
            for times in range(min(left[size], free // size), 0, -1):
                descend(at, free - times * size, [*chosen, *[size] * times])
                if not least or nodes >= SEARCH_NODES:
                    break

    descend(0, room, [])
    return best


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Lay out ``counts[length]`` pieces of each length in sequences of at most ``capacity`` tokens.

    Returns ranges (length, first rank, how many, first sequence, offset): the
    pieces of that length with those ranks (from 0) go to consecutive sequences, each at that offset.
    """
    left = {size: n for size, n in counts.items() if n > 0}
    if any(not 0 < size <= capacity for size in left):
        raise ValueError("a piece must have 1 to capacity tokens")
    lengths = sorted(left, reverse=True)
    used: Counter[int] = Counter()
    ranges, sequence = [], 0
    while lengths:
        top = lengths[0]
        left[top] -= 1
        open_lengths = lengths if left[top] else lengths[1:]
        pattern = Counter([top, *best_filling(open_lengths, left, capacity - top)])
        left[top] += 1
        times = min(left[size] // n for size, n in pattern.items())
        offset = 0
        for size, n in sorted(pattern.items(), reverse=True):
            for _ in range(n):
                ranges.append((size, used[size], times, sequence, offset))
                used[size] += times
                offset += size
            left[size] -= n * times
        sequence += times
        lengths = [size for size in lengths if left[size]]
    return ranges


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` (and ``doc_id`` and ``piece`` to order them)."""
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranges = np.asarray(sorted(pack_lengths(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    # Ranks of all lengths on one line, so that a single search finds the range of a piece.
    base = np.zeros(capacity + 2, dtype=np.int64)
    for size, n in counts.items():
        base[size + 1] = n
    base = np.cumsum(base)
    starts = base[ranges[:, 0]] + ranges[:, 1]
    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS))
    ranked = number_rows(pieces, ["length"], [spread], ["doc_id", "piece"], "_rank")
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_rank").to_numpy(zero_copy_only=False) - 1
            at = np.searchsorted(starts, base[size] + rank, side="right") - 1
            sequence = ranges[at, 3] + rank - ranges[at, 1]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(sequence), pa.array(ranges[at, 4])],
                                             [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, "_rank").mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048) -> DataFrame:
    """Every piece of every document (doc_id, text) with its place in a training sequence.

    A NULL or empty text is one piece with just the end id; rows that share an id
    are packed as separate documents.  Other columns are ignored.
    """
    return place_pieces(stored(token_pieces(docs, tokenizer_json, capacity), "pieces"), capacity)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition of a public tokenizer, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_corpus(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return pack_documents(read(spark, snapshot_dir, "documents"), read_tokenizer())
