"""Exact positions do not depend on partitioning: property checks on random small tables."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from threadlens.operators.ranking import top_per_group, with_global_position, with_group_position

rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-3, 3) | st.none()),
                         min_size=0, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_group_positions_are_1_to_n(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v int").repartition(parts)
    out = with_group_position(df, ["g"], [F.col("v").asc_nulls_last()], name="pos", partitions=parts).collect()
    assert len(out) == len(rows)
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.pos, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        values = [v for _, v in items]
        assert values == sorted(values, key=lambda v: (v is None, v if v is not None else 0))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_global_positions_cover_all_rows(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v int").repartition(parts)
    out = with_global_position(df, [F.col("v").asc_nulls_first(), F.col("g").asc_nulls_first()],
                               name="pos", partitions=parts).collect()
    assert sorted(r.pos for r in out) == list(range(len(rows)))
    ordered = [r for r in sorted(out, key=lambda r: r.pos)]
    keys = [(r.v is not None, r.v or 0, r.g is not None, r.g or "") for r in ordered]
    assert keys == sorted(keys)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, k=st.integers(1, 4))
def test_top_per_group_never_exceeds_k(spark, rows, k):
    df = spark.createDataFrame(rows, "g string, v int")
    out = top_per_group(df, ["g"], [F.col("v").desc_nulls_last()], k, name="rank").collect()
    sizes = {}
    for r in out:
        sizes[r.g] = sizes.get(r.g, 0) + 1
    for g in {r[0] for r in rows}:
        assert sizes.get(g, 0) == min(k, sum(1 for x in rows if x[0] == g))
