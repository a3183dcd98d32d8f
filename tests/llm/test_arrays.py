"""NumPy equivalence and round-trip tests for the array helpers."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pollhouse.llm import arrays


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_unique_with_inverse_distinguishes_hashes_differing_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    assert all(
        map(
            np.array_equal,
            arrays.unique_with_inverse(hashes),
            np.unique(hashes, return_inverse=True),
        )
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    encoded, offsets = arrays.encode_varints(np.array(values, np.int64))
    assert [column.tolist() for column in arrays.decode_varints(encoded)] == [
        values,
        offsets.tolist(),
    ]


def test_varints_use_leb128_encoding():
    assert (
        arrays.encode_varints(np.array([0, 127, 128, 624485]))[0].hex()
        == "007f8001e58e26"
    )
