import numpy as np
import xxhash

from kerbside.llm.hashing import hash_ranges


def test_hash_ranges_matches_xxhash_for_all_lengths():
    rng = np.random.default_rng(1)
    data = rng.bytes(400)
    starts, ends = np.sort(rng.integers(0, 401, (2, 40_000)), axis=0)

    expected = [
        xxhash.xxh64_intdigest(data[start:end], 42)
        for start, end in zip(starts, ends, strict=True)
    ]

    assert hash_ranges(data, starts, ends).tolist() == expected
    assert hash_ranges(b"", starts[:0], ends[:0]).tolist() == []
