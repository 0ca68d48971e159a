"""Packing: token ids equal the tokenizer's, every piece has one place, few sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from gridbook.llm.packing import WordTokenizer, pack_corpus, pack_documents, pack_lengths, read_tokenizer
from tests.llm.conftest import texts_of


def encode(tokenizer, text):
    return np.asarray([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")


def test_words_give_the_ids_of_the_text():
    definition = read_tokenizer()
    plain, ours = Tokenizer.from_str(definition), WordTokenizer(definition)
    # Made-up strings: composed and decomposed accents, odd spaces, contractions, digits, special tokens.
    for text in ["", " ", "It's THE end. (Really?!) ... 12,5%", "été ÉTÉ İstanbul ΣΟΦΟΣ", "a b　c\x1cd e", "x<|endoftext|>y <|ENDOFTEXT|>",
                 "naïve—dash, 東京 🙂!", "'s 'll o'clock's", "…foo..., bar!)", "Ångstrom"]:
        assert ours.ids(text.encode()) == encode(plain, text)[:-1].tobytes(), text


def filled(ranges, counts, capacity):
    sequences, ranks = defaultdict(list), defaultdict(list)
    for size, rank, times, sequence, offset in ranges:
        for k in range(times):
            sequences[sequence + k].append((offset, size))
            ranks[size].append(rank + k)
    assert {s: sorted(r) for s, r in ranks.items()} == {s: list(range(n)) for s, n in counts.items() if n}
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= capacity
    return len(sequences)


def fewest(sizes, capacity):
    """Exact number of bins for a few pieces, by trying every bin for each of them."""
    best = len(sizes)

    def place(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(sizes):
            best = len(bins)
            return
        for i in {b: i for i, b in enumerate(bins)}.values():
            if bins[i] + sizes[at] <= capacity:
                place(at + 1, [*bins[:i], bins[i] + sizes[at], *bins[i + 1:]])
        place(at + 1, [*bins, sizes[at]])

    place(0, [])
    return best


def test_patterns_are_complete_and_close_to_the_optimum():
    rng = random.Random(5)
    over = 0
    for _ in range(60):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(0, 9))), reverse=True)
        over += filled(pack_lengths(Counter(sizes), 20), Counter(sizes), 20) - fewest(sizes, 20)
    assert over <= 1
    many = {n: rng.randint(0, 400) for n in range(1, 2049)}
    filled(pack_lengths({1: 9000, 2000: 3}, 2048), {1: 9000, 2000: 3}, 2048)
    total = sum(n * k for n, k in many.items())
    assert filled(pack_lengths(many, 2048), many, 2048) <= 1.01 * total / 2048 + 1


def check(rows, texts, capacity):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in texts:
        ids, at = encode(tokenizer, text), 0
        for n, r in enumerate(sorted(pieces.pop(doc_id), key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at: at + r.length].tobytes()))
            assert r.length == min(capacity, len(ids) - at)
            at += r.length
        assert at == len(ids)
    assert not pieces
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity


def test_documents(spark, small):
    check(pack_corpus(spark, small).collect(), texts_of(spark, small), 2048)


def test_odd_rows(spark):
    rows = [(1, "", "a"), (2, None, "b"), (3, "word " * 100, None), (4, "word", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string")
    check(pack_documents(df, read_tokenizer(), 16).collect(), [(i, t or "") for i, t, _ in rows], 16)
    assert pack_documents(df.unionByName(df), read_tokenizer(), 16).count() == 2 * (1 + 1 + 7 + 1)
    assert pack_documents(df.limit(0), read_tokenizer(), 16).count() == 0
