"""Similar-cohort search on small built indexes, checked against comparing all pairs."""

from __future__ import annotations

import random

from carelake.operators import similarity


def test_encounters_of_one_text_are_searched_once_and_leave_themselves_out(spark):
    rng = random.Random(5)
    keys = [key for key, _ in similarity.INDEX_FIELDS]
    texts = [[f"{key}={rng.randint(0, 2)}" for key in keys] for _ in range(12)]
    rows = {i: (texts[rng.randrange(12)], rng.randint(0, 1)) for i in range(150)}
    index = spark.createDataFrame([(i, " | ".join(parts), y) for i, (parts, y) in rows.items()],
                                  "encounter_id bigint, text string, readmit_30d int")
    assert similarity.nearest(None, index, 4).count() == len({tuple(parts) for parts, _ in rows.values()})
    found = {r.encounter_id: r for r in similarity.similar_cohort_all(index, 3).collect()}
    assert found.keys() == rows.keys()
    for i, (parts, _) in rows.items():
        alike = {j: sum(a == b for a, b in zip(parts, other)) for j, (other, _) in rows.items() if j != i}
        want = sorted(alike, key=lambda j: (-alike[j], j))[:3]
        assert found[i].neighbours == want and found[i]["count"] == 3
        assert abs(found[i].outcome_rate - sum(rows[j][1] for j in want) / 3) < 1e-9
        assert abs(found[i].mean_similarity - sum(alike[j] for j in want) / 3) < 1e-9
