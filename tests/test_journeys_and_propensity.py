"""Channel contributions against chains with each channel taken out, and propensity scores against what came after."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.operators import dedup, journeys, propensity
from clickmart.plans import runs

TOUCHES = "user_id string, at timestamp, session_id long, channel string"


def chance_of_sale(steps: Counter, without: str | None = None) -> float:
    """Probability of reaching 'sold' from the start, by following all journeys for a long time."""
    totals = Counter()
    for (source, _), n in steps.items():
        totals[source] += n
    here, sold = {("start",): 1.0}, 0.0
    for _ in range(3000):
        ahead = defaultdict(float)
        for (source, target), n in steps.items():
            if source in here:
                ahead[target] += here[source] * n / totals[source]
        sold += ahead.pop(("sold",), 0.0)
        ahead.pop(("lost",), None)
        ahead.pop(without, None)
        here = ahead
    return sold


def contributions(touches: list, purchases: list) -> dict:
    """The same figures from plain journeys, each channel taken out of the chain in turn."""
    users = defaultdict(list)
    for user, at, session, channel in touches:
        users[user].append((at, 0, session, channel))
    for user, at in purchases:
        users[user].append((at, 1, 0, None))
    steps, with_channel = Counter(), Counter()
    for rows in users.values():
        path = []
        for _, bought, _, channel in [*sorted(rows, key=lambda r: r[:3]), (None, 2, None, None)]:
            if not bought:
                path.append(channel)
            elif path:
                places = [("start",), *path, ("sold",) if bought == 1 else ("lost",)]
                steps.update(zip(places, places[1:]))
                with_channel.update(set(path))
                path = []
    whole = chance_of_sale(steps)
    if not whole:
        return {c: (n, None, None) for c, n in with_channel.items()}
    effects = {c: 1 - chance_of_sale(steps, c) / whole for c in with_channel}
    return {c: (n, effects[c], effects[c] / sum(effects.values())) for c, n in with_channel.items()}


@pytest.mark.parametrize("n_purchases", [150, 0])
def test_contributions_match_chains_without_each_channel(spark, n_purchases):
    # Made-up touches and purchases, many at equal times; one channel is called like an end of journeys.
    rng = random.Random(7)
    time = lambda: dt.datetime(2026, 8, rng.randrange(1, 9), 12)
    touches = [(str(rng.randrange(60)), time(), i, rng.choice(["ads", "mail", "sold", "push", "push"])) for i in range(300)]
    purchases = [(str(rng.randrange(70)), time()) for _ in range(n_purchases)]
    steps = journeys.journey_steps(
        spark.createDataFrame(touches, TOUCHES), spark.createDataFrame(purchases, "user_id string, at timestamp")
    )
    found = {r.channel: tuple(r)[1:] for r in journeys.removal_effects(steps).collect()}
    expected = contributions(touches, purchases)
    assert found.keys() == expected.keys()
    for channel, row in expected.items():
        assert found[channel] == (pytest.approx(row) if n_purchases else row)


def test_contributions_without_any_touch(spark):
    touches = spark.createDataFrame([], TOUCHES)
    purchases = spark.createDataFrame([("1", dt.datetime(2026, 8, 1))], "user_id string, at timestamp")
    assert journeys.removal_effects(journeys.journey_steps(touches, purchases)).count() == 0


def concordance(scores: list[float], truth: list[bool]) -> float:
    """Share of all pairs of a buyer who ordered and one who did not in which the first scores higher; ties count half."""
    scores, truth = np.array(scores, float), np.array(truth)
    others = np.sort(scores[~truth])
    below, up_to = np.searchsorted(others, scores[truth]), np.searchsorted(others, scores[truth], "right")
    return float((below + up_to).mean() / 2 / len(others))


def test_propensity_matches_the_orders_that_followed(spark):
    from tables import table_dir

    data_dir, cutoff = table_dir("sf0.1"), runs.PROPENSITY_CUTOFF
    states = dedup.order_current_state(runs.accepted_orders(spark, data_dir))
    after = F.col("created_at").between(cutoff, cutoff + dt.timedelta(days=30, microseconds=-1))
    ordered = {r.user_id for r in states.where(after).select("user_id").collect()}
    rows = runs.run_order_propensity(spark, data_dir).collect()
    truth = [r.user_id in ordered for r in rows]
    assert len(rows) == len({r.user_id for r in rows}) > 2000 and all(0 <= r.score <= 1 for r in rows)
    assert abs(np.mean([r.score for r in rows]) - np.mean(truth)) < 0.1
    assert concordance([r.score for r in rows], truth) > concordance([r.orders_before for r in rows], truth) - 0.02


def test_propensity_without_earlier_buyers_or_any(spark, odd_dir):
    assert {r.score for r in runs.run_order_propensity(spark, odd_dir, "2026-06-10").collect()} == {propensity.UNKNOWN}
    assert runs.run_order_propensity(spark, odd_dir, "2020-01-01").count() == 0
