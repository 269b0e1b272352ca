"""Assignment and the jobs that learn from labelled pairs, against brute force and their own laws."""

from __future__ import annotations

import math
import random
import re

import pytest

from matchwright.operators.assignment import one_to_one
from matchwright.plans import jobs
from matchwright.sources.store import Workspace


@pytest.mark.parametrize("batch", [7, 1000])
def test_assignment_equals_taking_pairs_in_order(spark, batch):
    rng = random.Random(3)
    made_up = {(rng.randrange(-5, 9), rng.randrange(12)): rng.choice([0.8, 0.9, 0.95]) for _ in range(70)}
    rows = [(left, right, s) for (left, right), s in made_up.items()]
    expected, used = [], set()
    for left, right, s in sorted(rows, key=lambda r: (-r[2], r[0], r[1])):
        if not {("L", left), ("R", right)} & used:
            used |= {("L", left), ("R", right)}
            expected.append((left, right, s))
    pairs = spark.createDataFrame(rows, "left_id bigint, right_id bigint, similarity double")
    assert sorted(map(tuple, one_to_one(pairs, Workspace(spark), batch=batch).collect())) == sorted(expected)
    assert one_to_one(pairs.where("false"), Workspace(spark)).count() == 0
