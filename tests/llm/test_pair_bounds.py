"""The bit maps of shingle sets never rule out a pair that is similar enough."""

import numpy as np
import pyarrow as pa

from basingrid.llm.near_duplicates import marks, pairs_in_bound, similar


def test_bound_keeps_every_similar_pair():
    random = np.random.default_rng(5)
    base = random.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[random.random(300) > edited], random.integers(0, 1 << 63, int(300 * edited), dtype=np.uint64)]))
            for edited in np.linspace(0.0, 0.5, 60)]
    sizes = np.array([len(x) for x in sets])
    maps = marks(np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])).view(np.int64)
    ids = np.arange(len(sets))
    block = pa.concat_tables(pa.table({
        "doc_id": ids, "part": ids, "size": sizes, "outer": np.full(len(ids), outer),
        "marks": pa.array(maps.tolist(), pa.list_(pa.int64()))}) for outer in (True, False))
    found = pairs_in_bound(block)
    found = set(zip(found["a"].to_pylist(), found["b"].to_pylist()))
    linked = {(a, b) for a in ids.tolist() for b in range(a + 1, len(ids))
              if similar(len(np.intersect1d(sets[a], sets[b])), sizes[a] + sizes[b])}
    assert linked and linked <= found
    assert len(found) < len(ids) * (len(ids) - 1) / 4
