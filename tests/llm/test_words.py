"""Tests for the per-word result cache. All words are synthetic."""

import random

import pyarrow as pa
import pytest

from phenoloom.llm.words import WordCache


def reversed_words(words):
    return [word[::-1] for word in words]


@pytest.mark.parametrize("capacity_bytes", [0, 300, 5000, 1 << 20])
def test_results_are_independent_of_cache_state(capacity_bytes):
    cache = WordCache(reversed_words, pa.large_binary(), capacity_bytes)
    rng = random.Random(0)
    for batch_size in [0, *rng.choices([0, 1, 3, 40, 200], k=200)]:
        words = [b"w%d" % i for i in rng.sample(range(500), batch_size)]
        assert cache(pa.array(words, pa.large_binary())).to_pylist() == reversed_words(
            words
        )


def test_peak_memory_stays_near_cache_capacity():
    capacity_bytes = 4 << 20
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    cache = WordCache(reversed_words, pa.large_binary(), capacity_bytes)
    try:
        for batch_index in range(100):
            cache(
                pa.array(
                    [b"%020d" % (1000 * batch_index + i) for i in range(2000)],
                    pa.large_binary(),
                )
            )
    finally:
        del cache
        pa.set_memory_pool(default_pool)
    assert capacity_bytes < tracking_pool.max_memory() < 1.3 * capacity_bytes
