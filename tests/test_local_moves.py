"""Test local-move optimization of community labels within a single block."""

from itertools import permutations

import pyarrow as pa

from vaultloom.graph.local_moves import optimize_block_labels


def test_optimizes_block_labels_regardless_of_row_order():
    vertices = [
        {"vertex": n, "degree": degree, "label": n, "volume": degree}
        for n, degree in enumerate([2, 2, 2, 9])
    ]
    triangle = [
        {"vertex": a, "dst": b, "weight": 1} for a, b in permutations(range(3), 2)
    ]
    rows = [*vertices, *triangle, {"vertex": 3, "label": 70, "volume": 20, "weight": 9}]
    columns = "vertex", "degree", "label", "volume", "dst", "weight"
    schema = pa.schema(dict.fromkeys(columns, pa.int64()))
    result, reversed_result = (
        optimize_block_labels(
            pa.Table.from_pylist(ordered_rows, schema), 100.0, 0
        ).to_pydict()
        for ordered_rows in (rows, rows[::-1])
    )
    assert result == reversed_result
    assert len(set(result["label"][:3])) == 1 and result["label"][3] == 70
    assert result["inside"] == [0] * 4 and result["volume"] == [2, 2, 2, 9]
