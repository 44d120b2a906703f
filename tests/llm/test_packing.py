"""Packed sequences hold every piece once, without gaps, in few sequences."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillroll.llm.packing import pack_documents, plan_sequences
from tillroll.llm.tokens import word_ids


def check_plan(lengths, capacity):
    values, counts = np.unique(lengths, return_counts=True)
    plan = plan_sequences(dict(zip(values.tolist(), counts.tolist())), capacity)
    length = np.sort(lengths)
    number = np.arange(len(length)) - np.searchsorted(length, length)
    sequence, offset = plan.places(length, number)
    order = np.lexsort((offset, sequence))
    sequence, offset, end = sequence[order], offset[order], (offset + length)[order]
    first = np.append(True, sequence[1:] != sequence[:-1])
    assert (offset == np.where(first, 0, np.roll(end, 1))).all() and end.max() <= capacity
    assert len(np.unique(sequence)) == plan.n_sequences
    return plan.n_sequences


def test_plans_are_tight():
    draw = np.random.default_rng(3)
    mixed = np.clip(draw.lognormal(4.5, 1, 20_000).astype(int), 1, 512)
    assert check_plan(mixed, 512) <= 1.002 * mixed.sum() / 512 + 1
    # Large lengths only: three of a kind fill a sequence.
    thirds = np.repeat([100, 170, 242], 1000)
    assert check_plan(thirds, 512) == 1000
    for lengths in ([512], [1], [512] * 5 + [1], [257] * 9, [171] * 10):
        assert check_plan(np.array(lengths), 512) >= -(-sum(lengths) // 512)


def letters(text: bytes) -> bytes:
    """A made-up tokenizer: each byte is an id, the letter z one that needs four bytes."""
    ids = np.frombuffer(text, np.uint8).astype("<u4")
    return np.where(ids == ord("z"), 70_000, ids).astype("<u4").tobytes()


def test_documents_come_back_whole(spark):
    draw = random.Random(1)
    texts = ["ab" * draw.randrange(60) for _ in range(300)] + ["same text"] * 400 + [None, "", "xyz" * 1000, "a" * 63, "a" * 64]
    rows = [(None if i == 7 else i // 2, text, "x", "y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string, ids string")
    packed = pack_documents(docs, lambda: letters, 64).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for row in packed:
        assert len(row.ids) == 4 * row.length
        sequences[row.sequence_id].append((row.offset, row.length))
        found[row.doc_id].append((row.piece, row.start, bytes(row.ids)))
    for places in sequences.values():
        ends = [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    whole = b"".join(ids for _, _, ids in sorted(found[texts.index("xyz" * 1000) // 2]) if b"\x70\x11\x01" in ids)
    assert whole.startswith(letters(b"xyz" * 20)) and sum(r.length for r in packed) == sum(len(t or "") + 1 for t in texts)
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 64 + 1
    assert pack_documents(docs.limit(0), lambda: letters, 64).count() == 0


def test_word_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, own = Tokenizer.from_file(path), word_ids(path)
    # Made-up texts with marks, signs, scripts and control strings where words could be cut wrongly.
    texts = [
        "", " \n\t", "It's fine, isn't it? (Yes.) ... 12,345.67 rock'n'roll 'Tis", "é, É é ÀÇ! naïve ß ẞ İ Σσ ΑΣ. ½² ª",
        "中文，日本語 한글 हिन्दी 😀👩‍👧", "<|endoftext|> <|ENDOFTEXT|> a</w>b", "a\x1cb\x85c\xa0d　e", "x" * 3000, "×÷. ÿ? á.",
    ]
    for text in texts:
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text
