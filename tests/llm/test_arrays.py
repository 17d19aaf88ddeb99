import numpy as np
import pytest

from shelfwatch.llm.arrays import distinct_keys, stable_argsort


@pytest.mark.parametrize("size", [0, 1, 2, 1024, 5000])
@pytest.mark.parametrize(
    "least, most", [(0, 0), (0, 99), (0, 2**64 - 1), (2**64 - 99, 2**64 - 1)]
)
def test_stable_argsort_and_distinct_keys_match_numpy(size, least, most):
    keys = np.random.default_rng(size).integers(
        least, most, size, np.uint64, endpoint=True
    )
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()
    for actual, expected in zip(
        distinct_keys(keys), np.unique(keys, return_inverse=True)
    ):
        assert actual.tolist() == expected.tolist()
