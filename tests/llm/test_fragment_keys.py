"""Sets that overlap enough must share a fragment key; otherwise the join would miss their link."""

import numpy as np
import pytest

from quotelake.llm.jaccard import fragment_keys


@pytest.mark.parametrize("percent", [50, 80, 85, 95, 100])
def test_linked_sets_share_a_fragment(percent):
    random = np.random.default_rng(percent)
    for _ in range(2000):
        size = int(2 ** random.uniform(0, 9))
        both = random.integers(0, 2**64, size, dtype=np.uint64)
        apart = random.integers(0, 2**64, size * (100 - percent) // percent, dtype=np.uint64)
        cut = int(random.integers(0, len(apart) + 1))
        a, b = np.union1d(both, apart[:cut]), np.union1d(both, apart[cut:])
        assert len(np.intersect1d(fragment_keys(a, percent), fragment_keys(b, percent)))


def test_crowded_sets_share_an_empty_fragment():
    # All hashes lie in one narrow range, so that nearly every fragment is empty.
    both = np.arange(1, 101, dtype=np.uint64)
    a, b = np.append(both, np.uint64(200)), np.append(both, np.uint64(201))
    assert len(np.intersect1d(fragment_keys(a, 85), fragment_keys(b, 85)))


def test_a_shared_passage_alone_makes_no_candidate():
    random = np.random.default_rng(7)
    passage, rest = random.integers(0, 2**64, 100, dtype=np.uint64), random.integers(0, 2**64, (2, 400), dtype=np.uint64)
    keys = [fragment_keys(np.union1d(passage, r), 85) for r in rest]
    assert len(np.intersect1d(*keys)) == 0


def test_an_empty_set_has_no_keys():
    assert len(fragment_keys(np.zeros(0, np.uint64), 85)) == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_unlike_sets_of_one_size_have_no_key_in_common(percent):
    # Small fragments are often empty, which must not bring unlike sets together.
    random = np.random.default_rng(percent)
    keys = [np.unique(fragment_keys(np.sort(random.integers(0, 2**64, 240, dtype=np.uint64)), percent)) for _ in range(500)]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))
