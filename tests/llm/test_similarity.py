"""Links between near copies."""

from itertools import combinations

import numpy as np
import pyarrow as pa

from ledgerline.llm import similarity


def test_a_group_of_near_copies_is_tied_together_by_few_links():
    shared = np.arange(1, 101, dtype=np.uint64)
    sets = {k: np.r_[shared, np.uint64(1000 + k)] for k in range(12)} | {99: np.arange(5000, 5100, dtype=np.uint64)}
    pairs = list(combinations(sets, 2))
    table = pa.table({"a": [a for a, _ in pairs], "b": [b for _, b in pairs]})
    found = similarity._linked(table, pa.table({"signature": [*sets], "shingles": [similarity._packed(x) for x in sets.values()]})).to_pylist()
    reached = {0}
    for _ in found:
        reached |= {x for link in found if reached & {*link.values()} for x in link.values()}
    assert reached == set(range(12))
    assert len(found) == 11
