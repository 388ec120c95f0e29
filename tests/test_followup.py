"""Follow-up reports against plain-Python versions, on hand-made rows and the small tables."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import duck_rows
from thermaudit import jobs
from thermaudit.operators.ordering import last_known
from thermaudit.plans import followup
from thermaudit.plans.params import bind_sql
from thermaudit.sources.tables import scan_tables


def best_segments(values, penalty):
    """(cost, number of segments) over all ways to cut a series."""
    def cost(part):
        return sum((x - sum(part) / len(part)) ** 2 for x in part) + penalty

    ways = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, len(values)), k) for k in range(len(values))):
        parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, len(values)))]
        if len(parts) == 1 or min(map(len, parts)) >= 2:
            ways.append((sum(map(cost, parts)), len(parts)))
    least = min(c for c, _ in ways)
    return least, min(n for c, n in ways if c <= least + 1e-6)


@pytest.mark.parametrize("penalty", [0.0, 30.0, 400.0])
def test_segments_cost_the_least_of_all(penalty):
    rng = random.Random(int(penalty))
    series = [[rng.choice([0, 5, 20, 21, 60]) + rng.choice([0, 0.25]) for _ in range(rng.randrange(1, 11))] for _ in range(150)]
    for values in [*series, [0, 0, 20, 20], [7.0] * 9]:
        starts = followup.segment_starts(np.array(values, float), penalty)
        bounds = [*starts, len(values)]
        parts = [values[a:b] for a, b in zip(bounds, bounds[1:])]
        total = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts)
        least, number = best_segments(values, penalty)
        assert starts[0] == 0 and abs(total - least) < 1e-6 and len(parts) == number


def test_a_lasting_shift_is_reported_and_an_odd_reading_is_not(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    lasting, odd = [10, 11, 10, 60, 61, 59], [10, 11, 10, 45, 11, 10]
    rows = [(1, k, day(k + 1), float(x)) for k, x in enumerate(lasting)] + [(2, 10 + k, day(k + 1), float(x)) for k, x in enumerate(odd)]
    rows += [(3, 50, day(1), 10.0), (3, 51, None, 99.0), (3, 52, day(2), None)]
    frame = spark.createDataFrame(rows, "defect_id long, step_id long, started_at timestamp_ntz, t_observed_excess double")
    got = [tuple(r) for r in followup.rise_change_points(frame.repartition(3)).collect()]
    assert [(*r[:4], round(r[4], 3), round(r[5], 3)) for r in got] == [(1, 3, day(4), 3, 10.333, 60.0)]
    assert followup.rise_change_points(frame.limit(0)).count() == 0


@pytest.mark.parametrize("points", [40, 200])
def test_plan_is_close_to_the_best_and_leaves_no_room(spark, small_dir, small_duck, points):
    plan = {r.equipment_id: tuple(r) for r in followup.inspection_plan(scan_tables(spark, small_dir), jobs.OPEN_AS_OF, points).collect()}
    sql = bind_sql(followup.PLAN_CANDIDATES_SQL, as_of=dt.date.fromisoformat(jobs.OPEN_AS_OF), points=points)
    plants = {}
    for row in duck_rows(small_duck, sql):
        plants.setdefault(row[1], []).append(row)
    assert plants and set(plan) <= {r[0] for rows in plants.values() for r in rows}
    for rows in plants.values():
        best = [0] * (points + 1)  # most open defects for each number of points
        for _, _, size, defects in rows:
            for used in range(points, int(size) - 1, -1):
                best[used] = max(best[used], best[used - int(size)] + int(defects))
        taken = [r for r in rows if r[0] in plan]
        assert all(plan[r[0]] == r for r in taken)
        used = sum(r[2] for r in taken)
        assert taken and used <= points
        assert best[points] - sum(r[3] for r in taken) < max(r[3] for r in rows)
        assert all(used + r[2] > points for r in rows if r[0] not in plan)


def test_changes_lead_from_one_state_to_the_next(spark, small_dir):
    tables = scan_tables(spark, small_dir)
    assert followup.register_changes(tables, "2025-03-01", "2025-03-01").count() == 0
    changes = followup.register_changes(tables, *jobs.CHANGED_BETWEEN)
    assert {"added", "changed"} <= {r[0] for r in changes.select("change").distinct().collect()}


def test_last_known_values_cross_partitions(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", None]), k, rng.choice([None, None, None, k])) for k in range(400)]
    frame = spark.createDataFrame(rows, "g string, k long, v long").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.k: r.last_known for r in last_known(frame, "v", [F.col("k")], ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    last, expected = {}, {}
    for g, k, v in rows:
        last[g] = v if v is not None else last.get(g)
        expected[k] = last[g]
    assert got == expected
