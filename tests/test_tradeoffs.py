import random

import pytest

from forkcast.operators.tradeoffs import undominated


def unbeaten(rows, signs):
    """Rows (group, id, values) that no other of their group beats."""
    def better(a, b):
        pairs = [(x * sign, y * sign) for x, y, sign in zip(a, b, signs)]
        return all(x >= y for x, y in pairs) and any(x > y for x, y in pairs)
    full = [r for r in rows if None not in r[2]]
    return {(g, i) for g, i, v in full if not any(other == g and better(w, v) for other, _, w in full)}


@pytest.mark.parametrize("count", [1, 2, 3, 4, 5])
def test_equals_comparing_all_options(spark, count):
    rnd = random.Random(count)
    rows = [(f"g{rnd.randrange(3)}", i, tuple(None if rnd.random() < 0.02 else rnd.choice([rnd.randrange(9), round(rnd.gauss(0, 3), 2)])
                                              for _ in range(count))) for i in range(300)]
    rows += [("g0", 1000 + i, rows[i][2]) for i in range(20)] + [("one", 2000, (0,) * count)]
    goals = {f"v{i}": "low" if i % 2 else "high" for i in range(count)}
    df = spark.createDataFrame([(g, i, *map(lambda v: None if v is None else float(v), values)) for g, i, values in rows],
                               "g string, id long, " + ", ".join(f"{c} double" for c in goals))
    got = [(r.g, r.id) for r in undominated(df, ["g"], goals).collect()]
    expected = unbeaten(rows, [-1 if i % 2 else 1 for i in range(count)])
    assert set(got) == expected and len(got) == len(expected)
