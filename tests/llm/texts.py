"""Synthetic texts and helpers for the corpus tests."""

import random

import numpy as np
import pyarrow as pa

from hazeline.llm.arrays import RaggedArray

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "It's THEIR'S, isn't it?! 12,5 a.b, c., 'S",
    "Café J̌ x J̌ ΟΔΟΣ İstanbul ǅ ﬁn ́alone",
    "no break em\u0085next\x1cseparator​zero",
    "漢字かな 😀👍🏽 עברית � \U0010ffff",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "nul \0 and\0inside",
    "a" * 3000,
    "ab " * 700,
]


def generate_random_text(seed, n_words):
    """Generate reproducible random text with few duplicate words."""
    rng = random.Random(seed)
    syllables = [first + second for first in "bdfgklmnprst" for second in "aeiouéñ"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def to_ragged(texts):
    return RaggedArray.from_arrow(pa.array(texts, pa.binary()))


def unpack_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()
