"""Tests for source mixing, using a Python reference and the expected inclusion probabilities."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from spokework.llm import queries
from spokework.llm.frames import with_running_totals
from spokework.llm.mixing import MixConfig, count_copies, mix_sources, named_weights
from spokework.llm.words import word_count
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_random_text,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, source string, amount long"


def compute_capped_targets(sizes, weights, volume, max_copies):
    capped = set()
    while True:
        remaining = volume * sum(sizes.values()) - sum(
            max_copies * sizes[name] for name in capped
        )
        shares = {name: weights[name] for name in sizes if name not in capped}
        targets = {
            name: remaining * share / sum(shares.values())
            for name, share in shares.items()
        }
        over_cap = {
            name for name in targets if targets[name] > max_copies * sizes[name]
        }
        if not over_cap:
            return targets | {name: max_copies * sizes[name] for name in capped}
        capped |= over_cap


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    names = sorted(by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in by_source[name]) for name in names}
    targets = compute_capped_targets(
        sizes, {name: [3, 1, 2][n % 3] for n, name in enumerate(names)}, 1.5, 2
    )
    for name, source_rows in by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[name]}
        assert all(row.target == pytest.approx(targets[name]) for row in source_rows)
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - targets[name])
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_every_source_approximates_its_redistributed_target(spark):
    rng = random.Random(4)
    names = ["hot"] * 6 + ["Zed", "a", "", "～", "🙂", None]
    rows = [
        (n, rng.choice(names), int(rng.lognormvariate(4, 1.2))) for n in range(3000)
    ]
    rows += [
        (3000, "tiny", 3),
        (3001, "blank", 0),
        (3002, "blank", None),
        (None, "a", 40),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    actual, repartitioned = (
        count_copies(df, queries.TRAINING_MIX, col("amount")).collect()
        for df in (docs, docs.repartition(5))
    )
    assert len(actual) == len(rows) and Counter(actual) == Counter(repartitioned)
    assert_meets_targets(actual)


def test_duplicate_and_null_id_rows_are_sampled_individually(spark):
    rows = [(7, "a", 10, "same")] * 1000 + [
        (None, "b", 10, f"own {n}") for n in range(1000)
    ]
    rows += [(n, "abc"[n % 3], 1 + n % 19, "other") for n in range(10, 1010)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, text string")
    actual, repartitioned = (
        count_copies(df, queries.TRAINING_MIX, col("amount")).collect()
        for df in (docs, docs.repartition(5))
    )
    assert Counter(row[:4] for row in actual) == Counter(rows) and Counter(
        actual
    ) == Counter(repartitioned)
    assert_meets_targets(actual)


def test_weighted_sample_has_fixed_size_and_expected_inclusion_probabilities(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "'web' AS source",
        "element_at(array(1, 4, 64), int(id % 3) + 1) AS grade",
    )
    config = MixConfig(named_weights({"web": 1}), volume=1.5)
    copies_df = count_copies(docs, config, lit(1), lambda _: col("grade"))
    grades = sorted(
        copies_df.groupBy("grade", "inclusion")
        .agg(F.sum("copies").alias("n"))
        .collect()
    )
    assert sum(row.n for row in grades) == 45_000
    assert [row.inclusion for row in grades] == pytest.approx([0.1, 0.4, 1.0])
    assert [row.n for row in grades] == pytest.approx([11_000, 14_000, 20_000], abs=120)
    assert grades[2].n == 20_000


def test_edge_case_rows_are_copied_unchanged(spark, without_broadcast):
    texts = [*EDGE_CASE_TEXTS, make_random_text(0, 200_000)]
    rows = [(n, "wanted", text) for n, text in enumerate(texts)] * 2 + [
        (99, None, "not wanted")
    ]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    docs = with_conflicting_columns(docs, "size", "copies", "key", "rate", "col")
    mixed_df = mix_sources(
        docs,
        MixConfig(named_weights({"wanted": 1}), 9, max_copies=3),
        word_count("text"),
    )
    assert mixed_df.columns == docs.columns
    actual = mixed_df.select("doc_id", word_count("text"), "copies").collect()
    assert Counter(actual) == {
        (n, len(words(text)), "mine"): 6 for n, text in enumerate(texts)
    }


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert count_copies(docs, queries.TRAINING_MIX, col("amount")).collect() == []


def test_running_totals_cross_range_partition_boundaries(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).selectExpr("id", "if(id % 10 < 7, NULL, id % 10) AS kind")
    totals_df = with_running_totals(df, col("kind"), ["id"], total=col("id"))
    expected_totals = Counter()
    for row in totals_df.orderBy("id").collect():
        expected_totals[row.kind] += row.id
        assert row.total == expected_totals[row.kind]


def test_query_meets_its_targets(spark, data_dir):
    sources_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source"
    )
    rows = queries.source_mix(spark, data_dir).join(sources_df, "doc_id").collect()
    assert len(rows) == sources_df.count() and all(
        row.taken == row.size * row.copies for row in rows
    )
    assert_meets_targets(rows)
