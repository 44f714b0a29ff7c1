"""Tests for SimHash clustering, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from spokework.llm import components, queries, simhash
from spokework.llm.components import connected_components
from spokework.llm.frames import map_batches
from spokework.llm.simhash import (
    drop_near_duplicates,
    find_links_within_radius,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_random_text,
    with_conflicting_columns,
    make_documents_df,
    words,
)

UINT64_MODULUS = 2**64


def fingerprint(text):
    tokens = words(ascii_lower(text))
    starts = range(max(len(tokens) - 3, 1) if tokens else 0)
    hashes = [
        f"{xxh64_intdigest(' '.join(tokens[n : n + 4]).encode(), 42):064b}"
        for n in starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def label_connected_components(nodes, links):
    component = {node: {node} for node in nodes}
    for left, right in links:
        if component[left] is not component[right]:
            component[left] |= component[right]
            component.update(dict.fromkeys(component[right], component[left]))
    return {node: min(members) for node, members in component.items()}


def is_within_hamming_radius(left, right, radius):
    return ((left ^ right) % UINT64_MODULUS).bit_count() <= radius


def brute_force_clusters(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    links = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if is_within_hamming_radius(fingerprints[a], fingerprints[b], 4)
    ]
    return sorted(
        (doc_id, fingerprints[doc_id], label)
        for doc_id, label in label_connected_components(fingerprints, links).items()
    )


def make_fingerprints():
    """Generate random walks with step sizes near the Hamming radius, plus one dense cluster."""
    rng, fingerprints = random.Random(3), set()

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(value := flip_bits(value, rng.randint(1, 6)))
    fingerprints.update(flip_bits(0, rng.randint(0, 5)) for _ in range(250))
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize(
    ("radius", "most"), [(0, 10**6), (3, 10**6), (4, 10**6), (4, 3000), (2, 10)]
)
def test_links_yield_same_components_as_brute_force(spark, monkeypatch, radius, most):
    monkeypatch.setattr(simhash, "MAX_CELL_VARIANTS", most)
    values = make_fingerprints()
    links = find_links_within_radius(
        spark.createDataFrame(zip(values), "fingerprint long"), radius
    ).collect()
    pairs = [
        pair
        for pair in combinations(values, 2)
        if is_within_hamming_radius(*pair, radius)
    ]
    assert label_connected_components(values, links) == label_connected_components(
        values, pairs
    )


@pytest.mark.parametrize(
    ("radius", "at_once"), [(3, 2**18), (4, 2**18), (4, 150), (5, 2**18)]
)
def test_finds_pairs_within_radius_at_any_bit_positions(
    spark, monkeypatch, radius, at_once
):
    monkeypatch.setattr(simhash, "CELL_VARIANTS", at_once)
    rng = random.Random(5)
    block_bits = 64 // (radius + 1)
    boundary_bits = {
        0,
        *(
            63 - n * block_bits - bit
            for n in range(radius + 1)
            for bit in (0, block_bits - 1)
        ),
    }
    flip_positions = [
        *combinations(boundary_bits, radius),
        *(rng.sample(range(64), radius) for _ in range(9000)),
    ]
    pairs = []
    for bits in flip_positions:
        value = rng.getrandbits(64)
        pairs.append((value - 2**63, (value ^ sum(1 << bit for bit in bits)) - 2**63))
    df = spark.createDataFrame(
        [(v,) for pair in pairs for v in pair], "fingerprint long"
    )
    assert set(map(frozenset, find_links_within_radius(df, radius).collect())) == set(
        map(frozenset, pairs)
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the DataFrames that `find_links_within_radius` passes to `map_batches`."""
    captured_dfs = []

    def spy_map_batches(df, *args):
        captured_dfs.append(df)
        return map_batches(df, *args)

    monkeypatch.setattr(simhash, "map_batches", spy_map_batches)
    return captured_dfs


@pytest.mark.parametrize("count", [500, 50_000])
def test_rows_shuffled_per_fingerprint_do_not_grow_with_the_corpus(
    spark, shuffled, count
):
    find_links_within_radius(
        spark.range(count).selectExpr("xxhash64(id) AS fingerprint")
    )
    assert [df.count() for df in shuffled] == [5 * count]


def test_cell_size_is_capped_regardless_of_skew_threshold(spark, monkeypatch, shuffled):
    monkeypatch.setattr(simhash, "MAX_CELL_VARIANTS", 3000)
    monkeypatch.setattr(simhash, "_CROWDING", 10**6)
    find_links_within_radius(
        spark.createDataFrame(zip(make_fingerprints()), "fingerprint long")
    )
    sizes = (
        shuffled[0].filter("variant = fingerprint").groupBy("cell").count().collect()
    )
    # There are 37 ways to flip up to two of the next eight bits.
    assert 37 * max(size for _, size in sizes) <= 3000


def test_connected_components_span_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 150)
    links = [(n, n + 1) for n in range(600) if n % 200] + [
        (-1, n) for n in range(1000, 1300)
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(links, "node long, other long")
        ).collect()
    )
    assert label_connected_components(
        labels, labels.items()
    ) == label_connected_components(labels, links)
    assert len(set(labels.values())) == 4


def test_groups_of_edge_case_texts_match_brute_force(spark, without_broadcast):
    long_text = make_random_text(1, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "A\tB  c\nD",
        "a b c d e",
        long_text,
        f"{long_text} more",
        "ÄÖÜ",
        "äöü",
    ]
    actual = find_near_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    assert sorted(
        (doc_id, value % UINT64_MODULUS, label) for doc_id, value, label in actual
    ) == brute_force_clusters(enumerate(texts))
    assert {row.doc_id for row in actual if row.doc_id != row.component_id} == {
        1,
        2,
        11,
        14,
    }


def test_assigns_groups_to_null_and_duplicate_rows(spark, without_broadcast):
    text_a, text_b, text_c = (make_random_text(n, 3000) for n in range(3))
    groups = {
        2: [(5, text_a), (2, f"{text_a} end"), (2, f"{text_a} end"), (None, text_a)],
        5: [(5, text_b)],
        7: [(7, None), (8, ""), (None, " ")],
        None: [(None, text_c), (None, text_c)],
    }
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, [r for rows in groups.values() for r in rows])
    )
    assert Counter(
        (doc_id, value % UINT64_MODULUS, label)
        for doc_id, value, label in result_df.collect()
    ) == Counter(
        (doc_id, fingerprint(text), label)
        for label, rows in groups.items()
        for doc_id, text in rows
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    text_a, text_b, text_c = (make_random_text(n, 3000) for n in range(3))
    rows = [
        (5, text_a),
        (2, f"{text_a} end"),
        (2, f"{text_a} end"),
        (None, text_a),
        (2, text_b),
        (None, text_c),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (7, None), (8, "")]), "member", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    actual = [
        (row.doc_id, row.text)
        for row in deduplicated_df.collect()
        if row.member == "mine"
    ]
    assert len(actual) == 4 and set(actual) == {
        (2, f"{text_a} end"),
        (2, text_b),
        (None, text_c),
        (7, None),
    }


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", label)
        for doc_id, value, label in brute_force_clusters(rows)
    ]
    assert sorted(queries.simhash_groups(spark, data_dir).collect()) == expected
