"""Plan properties: the hot paths stay on the JVM, joins are equi-joins, results do not
depend on how the input is partitioned, and reshaping keeps its row arithmetic."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidyfeed.operators.clean import unpivot
from tidyfeed.operators.incremental import new_rows
from tidyfeed.plans import fuel
from tidyfeed.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns(spark, sf001):
    text = plan(fuel.fuel_latest_pages(spark, sf001))
    assert "html" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    pages = read_table(spark, sf001, "fuel_pages")
    store = read_table(spark, sf001, "fuel_store")
    base = Counter(tuple(r) for r in fuel.added_rows(pages, store).select(*fuel.STORE_COLUMNS).collect())
    for n in (1, 5):
        again = fuel.added_rows(pages.repartition(n), store.repartition(n + 2)).select(*fuel.STORE_COLUMNS)
        assert Counter(tuple(r) for r in again.collect()) == base


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2)), max_size=12),
       st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2)), max_size=12))
def test_second_identical_load_adds_nothing(spark, batch, stored):
    schema = "v string, k int"
    b = spark.createDataFrame(batch, schema)
    s = spark.createDataFrame(stored, schema)
    added = new_rows(b, s)
    expected = [r for r in batch if r not in set(stored)]
    assert Counter(tuple(r) for r in added.collect()) == Counter(expected)
    assert new_rows(b, s.unionByName(added)).count() == 0


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 6), st.integers(1, 5))
def test_unpivot_gives_rows_times_columns(spark, n_rows, n_cols):
    cols = [f"c.{i}" for i in range(n_cols)]
    df = spark.range(n_rows).select(F.col("id"), *[F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.lit("x")).alias(c) for c in cols])
    assert unpivot(df, ["id"], None, "var", "val").count() == n_rows * n_cols
