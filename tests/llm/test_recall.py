"""Nearest embeddings found, as a share of those that comparing all gives."""

import numpy as np
import pytest

from data_location import data_root
from stationwise.llm.queries import nearest_embeddings, table


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_nine_in_ten_are_found(spark, scale):
    tables = str(data_root() / scale)
    rows = {r.vec_id: r.embedding for r in table(spark, tables, "embeddings").collect()}
    rows = {i: np.array(v, float) for i, v in rows.items() if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    found = {}
    for r in nearest_embeddings(spark, tables).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
        assert r.score == pytest.approx(float(rows[r.query_id] @ rows[r.vec_id]), abs=1e-12)
    hits = total = 0
    for i in (i for i in rows if i % 20 == 0):
        scores = sorted((-float(rows[i] @ v), j) for j, v in rows.items() if j != i and len(v) == len(rows[i]))[:20]
        hits += len({j for _, j in scores} & {j for j, _ in found[i]})
        total += len(scores)
    assert found.keys() == {i for i in rows if i % 20 == 0}
    assert hits >= 0.9 * total
