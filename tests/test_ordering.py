"""Row numbering and previous-row lookup against a plain-Python sort."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from thermaudit.operators import ordering

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "é", "Я"]), st.integers(-3, 3) | st.none(), st.integers(0, 10**6)),
    min_size=0,
    max_size=60,
    unique_by=lambda r: r[2],
)


def _key(v):
    return (v is None, v if v is not None else 0)


def _expected_numbers(rows):
    out = {}
    groups = {}
    for g, k, i in rows:
        groups.setdefault(g, []).append((k, i))
    for g, items in groups.items():
        items.sort(key=lambda x: (_key(x[0]), x[1]))
        for n, (_, i) in enumerate(items, start=1):
            out[i] = n
    return out


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy)
def test_numbers_restart_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, k int, i long").repartition(3)
    numbered = ordering.number_rows(df, ["k", "i"], ["g"])
    got = {r["i"]: r["row_no"] for r in numbered.collect()}
    assert got == _expected_numbers(rows)


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy)
def test_previous_row_is_the_preceding_one_in_its_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, k int, i long")
    order = [F.col("k").asc_nulls_last(), F.col("i").asc()]
    out = ordering.with_previous(df, ["g"], order, ["i"])
    got = {r["i"]: r["prev_i"] for r in out.collect()}
    groups = {}
    for g, k, i in rows:
        groups.setdefault(g, []).append((k, i))
    expected = {}
    for items in groups.values():
        items.sort(key=lambda x: (_key(x[0]), x[1]))
        prev = None
        for _, i in items:
            expected[i] = prev
            prev = i
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy)
def test_running_sum_matches_prefix_sums(spark, rows):
    df = spark.createDataFrame(rows, "g string, k int, i long").withColumn("v", F.col("i") % 3)
    out = ordering.running_sum(df, "v", ["k", "i"], ["g"], "s")
    got = {r["i"]: r["s"] for r in out.collect()}
    groups = {}
    for g, k, i in rows:
        groups.setdefault(g, []).append((k, i))
    expected = {}
    for items in groups.values():
        items.sort(key=lambda x: (_key(x[0]), x[1]))
        total = 0
        for _, i in items:
            total += i % 3
            expected[i] = total
    assert got == expected


def test_groups_too_large_for_a_task_are_ordered_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "GROUP_ROWS", 5)
    rows = [(g, i // 3, i, i if i % 4 else None) for g, n in (("a", 40), (None, 30), ("b", 4)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, k int, i long, v long").repartition(3)
    order = [F.col("k").asc(), F.col("i").asc()]
    previous = {(r["g"], r["i"]): r["prev_i"] for r in ordering.with_previous(df, ["g"], order, ["i"]).collect()}
    assert previous == {(g, i): i - 1 if i else None for g, _, i, _ in rows}
    sums = {(r["g"], r["i"]): r["s"] for r in ordering.running_sum(df, "i", order, ["g"], "s").collect()}
    assert sums == {(g, i): i * (i + 1) // 2 for g, _, i, _ in rows}
    known = {(r["g"], r["i"]): r["last_known"] for r in ordering.last_known(df, "v", order, ["g"]).collect()}
    assert known == {(g, i): v if v is not None else (i - 1 if i else None) for g, _, i, v in rows}


def _exchanges(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_numbered_and_summed_rows_move_once(spark):
    df = spark.range(2000).selectExpr("id % 7 as g", "id as i", "repeat('x', 20) as text")
    numbered = ordering.number_rows(df, ["i"], ["g"])
    assert "hashpartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert _exchanges(ordering.running_sum(df, "i", ["i"], ["g"])) == 1


def test_one_sort_numbers_several_selections(spark):
    df = spark.range(2000).selectExpr("id", "id % 3 AS g", "id % 5 = 0 AS kept").repartition(7)
    rows = ordering.sorted_rows(df, [F.col("id").desc()], ["g"])
    for chosen in (rows, rows.filter("kept"), rows.filter("NOT kept")):
        got = {r["id"]: (r["g"], r["row_no"]) for r in ordering.number_sorted(chosen, ["g"]).collect()}
        for g in range(3):
            ids = sorted((i for i, (group, _) in got.items() if group == g), reverse=True)
            assert [got[i][1] for i in ids] == list(range(1, len(ids) + 1))
