"""Memory that hashing the words of texts takes."""

import tracemalloc

import pyarrow as pa

from tablepulse.llm.words import shingle_sets


def test_shingles_of_many_texts_are_made_in_little_memory():
    texts = pa.array([f"{i} words made up for this test " * 30 for i in range(4000)])  # about 4 MB
    tracemalloc.start()
    try:
        assert sum(1 for _ in shingle_sets(texts)) == 4000
        assert tracemalloc.get_traced_memory()[1] < 32e6
    finally:
        tracemalloc.stop()
