"""Token ids of random strings against the tokenizers library."""

import os
import random

import pyarrow as pa
import pytest

from hackney.llm import pieces


@pytest.mark.parametrize("make,name", [(pieces.word_encoder, "word_bpe_49k.json"), (pieces.byte_encoder, "byte_bpe_50k.json")])
def test_random_strings(tokenizers, monkeypatch, make, name):
    monkeypatch.setattr(pieces, "_KEPT", 500)
    with open(os.path.join(tokenizers, name), encoding="utf-8") as file:
        encoder = make(file.read())
    rng = random.Random(1)
    parts = [*map(chr, range(0x250)), *"ΣςσẞÅﬁ漢か😀́̀ 　​ "]
    parts += ["<|endoftext|>", "<|startoftext|>", "'s", "'LL", " ", " ", "12", "ab", "AB"] * 20
    for _ in range(8):
        texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(2000)]
        ids, counts = encoder.encode(pa.array([None, *texts]))
        expected = [encoder.library.encode(text, add_special_tokens=False).ids for text in texts]
        assert counts.tolist() == [0, *map(len, expected)]
        assert ids.tolist() == [i for own in expected for i in own]
    assert encoder.encode(pa.array([], pa.string()))[0].tolist() == []
