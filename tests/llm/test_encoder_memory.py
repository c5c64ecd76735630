"""What an encoder remembers of the texts it has seen, and how it merges new words."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa

from larkspur.llm.bpe import PairEncoder, read_vocabulary
from larkspur.llm.queries import VOCABULARY_FILE


def test_many_different_words_are_not_all_remembered():
    encoder = PairEncoder(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))
    letters = str.maketrans("0123456789", "abcdefghij")
    text = " ".join(str(k).translate(letters) for k in range(100_000, 400_000))
    ids = np.frombuffer(encoder.encode(text), dtype="<i4").tolist()
    assert len(encoder) <= 200_000
    assert encoder.decode(ids).decode() == text


def test_new_words_are_merged_together(monkeypatch):
    encoder, alone = PairEncoder(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))), []
    monkeypatch.setattr(encoder, "merge", lambda data, merge=encoder.merge: alone.append(data) or merge(data))
    letters = str.maketrans("0123456789", "aeioubcdéñ")
    # Made-up words.
    words = [" " + str(k * 7919).translate(letters) for k in range(1000, 6000)]
    packed = encoder.encode_all(["".join(words[:2500]), "", "".join(words[2500:])])
    assert len(alone) < 50
    one_by_one = [[encoder.ranks[data]] if (data := word.encode()) in encoder.ranks else encoder.merge(data) for word in words]
    expected = [[rank for ids in part for rank in ids] for part in (one_by_one[:2500], [], one_by_one[2500:])]
    assert [np.frombuffer(ids, dtype="<i4").tolist() for ids in packed] == expected


def test_reading_ids_takes_no_longer_than_decoding_them():
    encoder = PairEncoder(read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)))
    ids = np.random.default_rng(2).integers(0, 50_000, 1_000_000).tolist()
    column = pa.array([ids, None, []], pa.list_(pa.int32()))

    def seconds(run) -> float:
        start = time.process_time()
        run()
        return time.process_time() - start

    assert list(encoder.decode_column(column)) == [encoder.decode(ids), b"", b""]
    decoding = min(seconds(lambda: encoder.decode(ids)) for _ in range(5))
    assert min(seconds(lambda: list(encoder.decode_column(column))) for _ in range(5)) < 4 * decoding
