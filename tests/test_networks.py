"""Part pairs and people's influence against direct recounts on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sparkprep.plans import baskets, influence


@pytest.mark.parametrize("large", [3, 100])
def test_every_pair_of_several_orders_is_found(spark, large):
    rng = random.Random(8)
    rows = [(rng.randrange(60), rng.randrange(25)) for _ in range(200)] + [(1, None), (1, None)]
    rows += [(order, part) for order in (70, 71, 72) for part in range(0, 40, order - 69)]
    rows += rows[:9]
    orders = {}
    for order, part in rows:
        if part is not None:
            orders.setdefault(order, set()).add(part)
    counts = Counter(pair for parts in orders.values() for pair in combinations(sorted(parts), 2))
    got = baskets.bought_together(spark, spark.createDataFrame(rows, "l_orderkey long, l_partkey long"), large=large).collect()
    assert sorted(map(tuple, got)) == sorted((*pair, n) for pair, n in counts.items() if n > 1)


def test_influence_solves_its_equation(spark):
    rng = random.Random(6)
    rows = [(f"t{rng.randrange(40)}", f"n{int(rng.paretovariate(0.6)) % 50}") for _ in range(150)]
    rows += [("t90", "n90"), ("t91", "n91"), ("t91", "n92"), (None, "n93"), ("t91", None)]
    films, people = (sorted({r[i] for r in rows if None not in r}) for i in (0, 1))
    shared = np.zeros((len(films), len(people)))
    for film, person in rows:
        if film and person:
            shared[films.index(film), people.index(person)] = 1
    passed = (shared / shared.sum(axis=1, keepdims=True)).T @ (shared / shared.sum(axis=0))
    want = np.linalg.solve(np.eye(len(people)) - 0.85 * passed, np.full(len(people), 0.15 / len(people)))
    credits = spark.createDataFrame(rows, "id_title string, imdb_name_id string")
    got = {r.name_id: r.score for r in influence.influence(spark, credits).collect()}
    assert got == pytest.approx(dict(zip(people, want)), rel=2e-5)
    assert sum(got.values()) == pytest.approx(1, rel=1e-5)
    assert influence.influence(spark, credits.limit(0)).count() == 0
