"""Tests for the general-purpose operators that other operators rely on for parallelism."""

from __future__ import annotations

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from spokework.operators import lookup
from spokework.operators.lookup import Lookup
from spokework.operators.ordering import GlobalWindow, expand_range
from spokework.operators.quantiles import exact_quantiles
from tests.builders import make_df
from tests.compare import assert_rows_equal, get_physical_plan


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def _largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("count", [0, 3, 200])
def test_global_window_spans_range_partitions(spark, count):
    keys = sorted(random.Random(6).sample(range(-1000, 1000), count))
    window = GlobalWindow(
        make_df(spark, "key long", [(key,) for key in reversed(keys)]), "key"
    )
    result_df = window.rows.select(
        "key", window.row_number(), window.running_total("key"), window.following("key")
    )
    assert_rows_equal(
        result_df, zip(keys, range(1, count + 1), accumulate(keys), [*keys[1:], None])
    )


def test_expand_range_distributes_long_range_across_partitions(spark):
    expanded_df = expand_range(
        make_df(spark, "a long, b long", [(-5, 9994)]), "a", "b", "n", piece=64
    )
    assert_rows_equal(expanded_df.select("n"), [(n,) for n in range(-5, 9995)])
    assert _largest_partition_share(expanded_df) < 0.25


def test_lookup_is_broadcast_only_within_row_and_size_limits(
    spark, configure, monkeypatch
):
    df = spark.range(100)
    assert Lookup.of(df).is_small
    with monkeypatch.context() as patch:
        patch.setattr(lookup, "MAX_BROADCAST_ROWS", 99)
        assert not Lookup.of(df).is_small
    configure("spark.sql.autoBroadcastJoinThreshold", "10")
    assert not Lookup.of(df).is_small


@pytest.mark.usefixtures("many_partitions", "without_broadcast")
def test_hot_key_is_salted_in_a_shuffle_join(spark):
    facts_df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 7, id) AS key")
    labels_df = spark.range(20_000).selectExpr("int(id) AS key", "-id AS label")
    joined_df = Lookup.of(labels_df).attach_to(facts_df, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert _largest_partition_share(joined_df) < 0.2
    assert_rows_equal(
        joined_df, facts_df.join(labels_df, "key", "left").select("id", "key", "label")
    )


@pytest.mark.parametrize("bin_width", [0.5, 40])
def test_quantiles_match_numpy(spark, bin_width):
    rng = random.Random(7)
    groups = {
        n: [rng.randint(-200, 200) / 4 for _ in range(n)] for n in (1, 2, 11, 3000)
    }
    df = make_df(
        spark, "key int, x double", [(k, x) for k, xs in groups.items() for x in xs]
    )
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.9, "most": 1.0}
    assert_rows_equal(
        exact_quantiles(df, ["key"], "x", probabilities, bin_width),
        [
            (k, k, *np.quantile(xs, list(probabilities.values())).tolist())
            for k, xs in groups.items()
        ],
    )
