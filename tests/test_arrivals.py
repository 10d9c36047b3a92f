"""The ranges of published offsets hold exactly what was added, in as few entries as there are gaps."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from xmlflux.streaming.arrivals import joined


@given(st.lists(st.sets(st.integers(0, 40)), max_size=5))
def test_ranges_grow_with_gaps(batches):
    first = last = np.zeros(0, np.int64)
    held = set()
    for batch in batches:
        new = sorted(batch - held)
        first, last = joined(first, last, np.array(new, np.int64))
        held |= batch
        assert [o for a, b in zip(first, last, strict=True) for o in range(a, b + 1)] == sorted(held)
        assert len(first) == sum(o - 1 not in held for o in held)
