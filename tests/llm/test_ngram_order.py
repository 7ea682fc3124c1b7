import numpy as np
import pyarrow as pa
import pytest

from ludex.llm import ngram_lm
from ludex.llm.storage import mapped_arrays, save_arrays


@pytest.mark.parametrize("largest", [3, 1 << 20, 1 << 30, (1 << 63) - 1])
@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_ngrams_are_sorted_and_summed_like_a_plain_count(largest, order):
    rng = np.random.default_rng(order)
    choice = np.unique(rng.integers(0, largest, 6, endpoint=True))
    words = [rng.choice(choice, 2000) for _ in range(order)]
    counts = {}
    for gram in zip(*(w.tolist() for w in words)):
        counts[gram] = counts.get(gram, 0) + 1
    found, (sums,) = ngram_lm.summed(words, np.ones((1, 2000), np.int64))
    assert list(zip(zip(*(w.tolist() for w in found)), sums.tolist())) == sorted(counts.items())


def test_short_blocks_of_tokens_are_scored_together():
    rows = pa.RecordBatch.from_pydict({"text": ["a b", "c"]})
    block = rows, np.array([1, 2, 0, 3, 0], np.uint64), np.array([0, 3])
    (table, tokens, starts), = ngram_lm.larger_blocks(iter([block, block]))
    assert table.num_rows == 4
    assert tokens.tolist() == [1, 2, 0, 3, 0] * 2
    assert starts.tolist() == [0, 3, 5, 8]


def test_arrays_of_one_file_are_read_back(tmp_path):
    arrays = np.arange(10).reshape(2, 5), np.arange(3, dtype=np.uint32), np.empty(0, np.uint32), np.arange(7, dtype=np.uint8)
    save_arrays(str(tmp_path), "x", *arrays)
    for old, new in zip(arrays, mapped_arrays(f"{tmp_path}/x.npy"), strict=True):
        assert old.dtype == new.dtype and np.array_equal(old, new)
