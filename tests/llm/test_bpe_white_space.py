"""Token ids around white space of every kind equal the tokenizers library's. All
texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from parcelflow.llm import bpe

SPACES = [chr(c) for c in (*range(9, 14), *range(28, 32), 32, 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200D), 0x2028, 0x2029, 0x202F, 0x205F, 0x2060, 0x3000, 0xFEFF)]


def test_white_space_equals_the_tokenizers_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, known, pick = bpe.Encoder(bpe.read_vocabulary(path)), Tokenizer.from_file(path), random.Random(8)
    texts = ["Home \xa0 \xa0 \xa0 About", *("".join(pick.choice([" ", " ", pick.choice(SPACES), pick.choice("ab1.'s"), "é"]) for _ in range(pick.randrange(1, 14)))
                                            for _ in range(60_000))]
    for begin in range(0, len(texts), 5_000):
        some = texts[begin:begin + 5_000]
        expected = [e.ids for e in known.encode_batch(some, add_special_tokens=False)]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(some)] == expected
