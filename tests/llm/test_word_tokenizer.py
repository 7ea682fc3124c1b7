import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ludex.llm import packing

FILE = "word_bpe_49k.json"


@pytest.fixture
def own():
    return packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], FILE))


def test_marks_behind_words_change_no_id(own):
    rng = random.Random(3)
    letters = ["the", "straße", "Élan", "don't", "x", "ключ", "éa", "a1", "<|endoftext|>", "[pad]", "日本", "ß", ""]
    marks = [*packing.PUNCTUATION, "'", "|", ">", "<", "...", "###", "“", ""]
    texts = [" ".join("".join(rng.choice(letters) + "".join(rng.choices(marks, k=rng.randrange(4))) for _ in range(rng.choice((1, 1, 2))))
                      for _ in range(20)) for _ in range(400)]
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    plain.no_truncation()
    plain.no_padding()
    for at in range(0, len(texts), 50):
        part = texts[at:at + 50]
        for text, ids in zip(part, own.encode_batch(part)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_letters_seen_before_are_not_encoded_again(own, monkeypatch):
    own.encode_batch(["unusual words"])
    encoded = []
    letters, others = own.encode_letters, own.encode_any
    monkeypatch.setattr(own, "encode_letters", lambda w: encoded.extend(w) or letters(w))
    monkeypatch.setattr(own, "encode_any", lambda w: encoded.extend(w) or others(w))
    own.encode_batch(["unusual, words### unusual*** new%%%"])
    assert encoded == ["new"]
