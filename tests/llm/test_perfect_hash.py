from __future__ import annotations

from unittest.mock import patch

import numpy as np
import pytest

from tillworks.llm import perfect_hash
from tillworks.llm.perfect_hash import PerfectHash

KEY_SETS = {
    "none": np.empty(0, np.uint64),
    "one": np.zeros(1, np.uint64),
    "extremes": np.array([0, 1, 1 << 63, (1 << 64) - 1], np.uint64),
    "one more than a signed byte counts": np.arange(129, dtype=np.uint64),
    "high bits only": np.arange(1 << 15, dtype=np.uint64) << 49,
    "random": np.unique(
        np.random.default_rng(1).integers(0, 1 << 64, 200_000, np.uint64)
    ),
}


@pytest.mark.parametrize("keys", KEY_SETS.values(), ids=KEY_SETS)
def test_finds_all_keys_in_about_one_probe_on_average(keys):
    index = PerfectHash.of(keys)
    query_positions = np.random.default_rng(2).permutation(
        np.repeat(np.arange(len(keys)), 2)
    )
    with patch.object(
        perfect_hash, "slots_of", wraps=perfect_hash.slots_of
    ) as slots_spy:
        assert np.array_equal(index.positions(keys[query_positions]), query_positions)
    assert sum(len(call.args[0]) for call in slots_spy.call_args_list) <= 1.3 * len(
        query_positions
    )


def test_resolves_keys_that_all_collide_on_first_slot():
    keys = np.sort(
        np.arange(1000, dtype=np.uint64)
        * np.uint64(pow(int(perfect_hash.GOLDEN_RATIO_64), -1, 1 << 64))
    )
    assert not perfect_hash.slots_of(keys, 1 << 20).any()
    assert PerfectHash.of(keys).positions(keys).tolist() == list(range(1000))


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.array([1, 2, 2], np.uint64))
