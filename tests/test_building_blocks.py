"""Tests for salted joins, distributed ranking, order statistics, cached block passes and connected components."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from gapscope.execution import create_small_dataframe
from gapscope.operators import passes
from gapscope.operators.components import connected_components
from gapscope.operators.joins import join_lookup
from gapscope.operators.ranking import compute_order_statistic, with_row_index
from tests.support import local, evict_cached_blocks

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_unsalted_join(spark, how):
    df = spark.range(500).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 40 END AS key"
    )
    lookup_df = spark.range(30).selectExpr("id AS key", "id * id AS square")
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    assert (
        salted_df.sort("id").collect()
        == df.join(lookup_df, "key", how).sort("id").collect()
    )
    result = local(salted_df.withColumn("task", spark_partition_id()))
    assert result.task[result.key == 7].nunique() > 1


def test_salts_all_hot_keys_when_too_many_to_broadcast(spark):
    df = spark.range(1200).selectExpr("id", "id % 6 AS key")
    lookup_df = spark.range(6).selectExpr("id AS key", "-id AS x")
    result = local(
        join_lookup(df, lookup_df, ["key"]).withColumn("task", spark_partition_id()),
        "id",
    )
    assert result.id.tolist() == list(range(1200)) and (result.x == -result.key).all()
    assert result.groupby("key").task.nunique().min() > 1


def test_row_index_follows_code_point_order(spark):
    codes = ["b", "B", "a", "", "\U0001f600", "\uffee", *(f"n{i}" for i in range(200))]
    df = create_small_dataframe(spark, zip(codes), "code string").repartition(5)
    indexed = local(with_row_index(df, ["code"], "row_no"), "row_no")
    assert indexed.code.tolist() == sorted(codes)
    assert indexed.row_no.tolist() == list(range(len(codes)))


def test_row_index_restarts_per_group_across_partitions(spark):
    df = spark.range(300).selectExpr("id", "IF(id % 10 = 0, id % 3, 1) AS band")
    indexed = local(with_row_index(df, ["id"], "row_no", within=["band"]), "id")
    assert indexed.row_no.tolist() == indexed.groupby("band").cumcount().tolist()


def test_order_statistic_handles_ties_and_clustered_values(spark):
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(size=500),
        "tied": np.append(np.full(300, 0.25), rng.random(20)),
        "clumped": np.append(1 + rng.random(300) * 1e-9, [-1e3, 1e3]),
        "single": np.array([4.0]),
    }
    rows = [
        (name, float(value), key)
        for name, values in groups.items()
        for key, value in enumerate(values)
    ]
    df = create_small_dataframe(
        spark, rows, "name string, value double, key int"
    ).repartition(3)
    medians_df = compute_order_statistic(
        df, ["name"], ["value", "key"], expr("n_rows div 2 + 1"), sortable_rows=10
    )
    expected = {
        name: sorted(zip(values, range(len(values))))[len(values) // 2]
        for name, values in groups.items()
    }
    assert dict(medians_df.collect()) == expected


def test_tree_aggregation_reflects_updates_and_survives_cache_eviction(
    spark, monkeypatch
):
    monkeypatch.setattr(passes, "FAN_IN", 3)
    monkeypatch.setattr(passes, "CHECKPOINT_EVERY", 2)
    with passes.CachedBlocks(
        spark.range(0, 1000, 1, 11), lambda batch: batch["id"].to_numpy(), block_rows=40
    ) as blocks:
        assert blocks.fold(lambda ids: {"sum": ids.sum(), "rows": len(ids)}) == {
            "sum": 499_500,
            "rows": 1000,
        }
        blocks.update(lambda ids: ids * 2)
        assert blocks.fold(np.max, max) == 1998
        evict_cached_blocks(spark)
        assert blocks.fold(np.sum) == 999_000
        blocks.update(lambda ids: ids + 1)
        assert blocks.fold(np.sum) == 1_000_000
        evict_cached_blocks(spark)
        assert blocks.fold(np.sum) == 1_000_000


@pytest.mark.parametrize("final_edges", [40, 10_000])
def test_connected_components_of_long_chain_star_and_pair(spark, final_edges):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in range(1000, 1100)),
        (2001, 2000),
        (2000, 2001),
        (7, 7),
    ]
    labels = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint"), final_edges
    ).collect()
    vertices = [*range(300), *range(1000, 1101), 2000, 2001]
    assert sorted(labels) == [(vertex, vertex // 1000 * 1000) for vertex in vertices]
