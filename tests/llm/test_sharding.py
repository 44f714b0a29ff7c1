"""Tests for sharding: size balance, contiguous slots and co-location of duplicate texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, octet_length

from spokework.llm import queries, sharding
from spokework.llm.sharding import assign_shards, write_shards
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
)


def get_shard_sizes(rows):
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@pytest.mark.parametrize("samples", [sharding.SAMPLES_PER_RANGE, 1])
def test_shards_are_balanced_despite_skew_from_duplicate_texts(
    spark, monkeypatch, samples
):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", samples)
    rng = random.Random(2)
    texts = [
        make_random_text(n, 1 + int(rng.lognormvariate(2, 1))) for n in range(6000)
    ]
    hot_text = make_random_text(-1, 12) + " flood"
    rare_text = make_random_text(-2, 12) + " few"
    docs = documents(spark, texts + [hot_text] * 3000 + [rare_text] * 30)
    sharded_df = assign_shards(docs, 6, octet_length("text"))
    rows = sharded_df.collect()
    sizes = get_shard_sizes(rows)
    assert sorted(row.doc_id for row in rows) == list(range(9030))
    assert len(sizes) == 6 and max(sizes) < 1.1 * min(sizes)
    assert len({row.shard for row in rows if row.text == rare_text}) == 1
    assert len({row.shard for row in rows if row.text == hot_text}) > 1
    assert "Python" not in get_physical_plan(sharded_df)


def test_shards_are_balanced_despite_skew_from_duplicate_rows(spark):
    rows = [(n, make_random_text(n, 12)) for n in range(4000)] + [
        (None, make_random_text(-1, 12) + " flood")
    ] * 2000
    sharded_df, repartitioned_df = (
        assign_shards(make_documents_df(spark, rows, n), 6, octet_length("text"))
        for n in (2, 5)
    )
    actual = sharded_df.collect()
    sizes = get_shard_sizes(actual)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert len(sizes) == 6 and max(sizes) < 1.05 * min(sizes)
    assert set(actual) == set(repartitioned_df.collect())
    assert "Python" not in get_physical_plan(sharded_df)


def test_result_does_not_depend_on_the_partitioning(spark):
    texts = [make_random_text(n, n % 17) for n in range(2000)]
    actual, repartitioned = (
        sorted(assign_shards(documents(spark, texts, n), 2, length("text")).collect())
        for n in (1, 7)
    )
    assert actual == repartitioned


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "no id"),
        (50, "x" * 2_000_000),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "key", "range", "Shard"
    )
    write_shards(
        assign_shards(docs, 24, octet_length("text")), str(tmp_path / "shards")
    )
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written) == Counter(rows)
    assert {(row.key, row.range) for row in written} == {("mine", "mine")}
    assert max(get_shard_sizes(written)) == 2_000_000
    for shard in {row.shard for row in written}:
        slots = [row.slot for row in written if row.shard == shard]
        assert slots == sorted(slots)


def test_accepts_empty_table_and_rejects_zero_shards(spark):
    assert (
        assign_shards(make_documents_df(spark, []), 4, length("text")).collect() == []
    )
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents_df(spark, []), 0, length("text"))


def test_query_produces_balanced_shards(spark, data_dir):
    rows = queries.balanced_shards(spark, data_dir).collect()
    input_rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc.doc_id: len(doc.text.encode()) + 8 for doc in input_rows
    }
    sizes = get_shard_sizes(rows)
    assert len(sizes) == 24 and max(sizes) <= sum(sizes) / 24 + max(
        row.size for row in rows
    )
