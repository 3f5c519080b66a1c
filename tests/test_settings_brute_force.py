"""Settings edits against a sequential simulation on random edit logs."""

import datetime as dt
import random

import pytest

from tickmart.operators import settings as S

KEYS = ["symbols", "interval_minutes", "object_storage", " object_storage", "Interval_Minutes", "jar_path"]
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _case(seed):
    rng = random.Random(seed)
    base = {k: f"v{rng.randint(0, 3)}" for k in rng.sample(KEYS, rng.randint(0, len(KEYS)))}
    edits = []
    for change_id in rng.sample(range(1, 100), rng.randint(0, 12)):
        at = T0 + dt.timedelta(hours=rng.randint(0, 5))
        value = None if rng.random() < 0.3 else f"e{rng.randint(0, 9)}"
        edits.append((change_id, at, rng.choice(KEYS), value))
    return base, edits


def _simulate(base, edits, until=None):
    state = dict(base)
    for change_id, at, key, value in sorted(edits, key=lambda e: (e[1], e[0])):
        if until is not None and at > until:
            continue
        if value is None:
            state.pop(key, None)
        else:
            state[key] = value
    return state


@pytest.mark.parametrize("seed", range(6))
def test_apply_changes_matches_sequential_edits(spark, seed):
    base, edits = _case(seed)
    base_df = spark.createDataFrame(sorted(base.items()) + sorted(base.items()), "key string, value string")
    edits_df = spark.createDataFrame(edits, "change_id long, changed_at timestamp, key string, value string")
    until = T0 + dt.timedelta(hours=2)
    final = dict(tuple(r) for r in S.apply_changes(S.single_valued(base_df), edits_df).collect())
    at_two = dict(tuple(r) for r in S.apply_changes(S.single_valued(base_df), edits_df, until=until).collect())
    assert final == _simulate(base, edits)
    assert at_two == _simulate(base, edits, until)
