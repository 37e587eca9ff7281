"""What each search task adds, where tasks share many phones, against picking them one by one."""

import random

import pytest

from leadlake.operators import task_ranking as R


def picked_one_by_one(phones):
    left, reached, out = set(phones), set(), {}
    while left:
        task = min(left, key=lambda t: (-len(phones[t] - reached), t))
        out[task] = len(phones[task] - reached)
        reached |= phones[task]
        left.remove(task)
    return out


@pytest.mark.parametrize("limits", [(60, 16, 1 << 16), (8, 3, 8)])
def test_tasks_that_share_phones_are_settled_together(spark, monkeypatch, limits):
    """Made-up tasks and phones; with the lower limits, combinations are too many for all candidates at once."""
    for name, value in zip(("CANDIDATES", "FEWER_CANDIDATES", "MOST_SHARES"), limits):
        monkeypatch.setattr(R, name, value)
    rounds, settle = [], R.settled_gains
    monkeypatch.setattr(R, "settled_gains", lambda *a: rounds.append(settle(*a)) or rounds[-1])
    rng = random.Random(5)
    phones = {f"task{t:02d}": {rng.randrange(400) for _ in range(5 + 4 * t)} for t in range(24)}
    reached = spark.createDataFrame([(t, str(p)) for t, found in phones.items() for p in found], "task_key string, phone string")
    added = dict(map(tuple, R.added_phones(reached).collect()))
    assert {t: added.get(t, 0) for t in phones} == picked_one_by_one(phones)
    assert len(rounds) < len(phones)
