import random
from bisect import bisect_right
from collections import Counter

from shelfwise.operators.drift import feature_drift
from shelfwise.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def _rows(rng, n, shift):
    """Made-up feature rows: repeated and missing values, region without any value in one set."""
    numbers = [[None if rng.random() < 0.1 else float(rng.randint(0, 30) + shift * (i % 3)) for i in range(18)] for _ in range(n)]
    texts = [[rng.choice(["a", "A", "b ", None]) if i or shift else None for i in range(6)] for _ in range(n)]
    return [tuple(a + b) for a, b in zip(numbers, texts)]


def _distance(a, b, numeric):
    a, b = ([v for v in side if v is not None] for side in (a, b))
    if not a or not b:
        return None
    if numeric:
        a, b = sorted(a), sorted(b)
        return max(abs(bisect_right(a, v) / len(a) - bisect_right(b, v) / len(b)) for v in a + b)
    left, right = Counter(a), Counter(b)
    return sum(abs(left[v] / len(a) - right[v] / len(b)) for v in left | right) / 2


def test_distances_equal_brute_force(spark):
    rng = random.Random(3)
    schema = ", ".join([f"{c} double" for c in NUMERIC_FEATURES] + [f"{c} string" for c in CATEGORICAL_FEATURES])
    before, after = _rows(rng, 150, 0), _rows(rng, 220, 4)
    result = feature_drift(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    found = {r["feature"]: r for r in result}
    assert len(result) == 24
    for i, name in enumerate(NUMERIC_FEATURES + CATEGORICAL_FEATURES):
        a, b = [r[i] for r in before], [r[i] for r in after]
        expected = _distance(a, b, i < 18)
        distance = found[name]["distance"]
        assert distance is None if expected is None else abs(distance - expected) < 1e-9
        assert abs(found[name]["baseline_nulls"] - a.count(None) / len(a)) < 1e-9
        assert abs(found[name]["current_nulls"] - b.count(None) / len(b)) < 1e-9
