"""Near-duplicate detection with SimHash (Charikar 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance `radius` if and only if some value lies within half
that radius of both. Each distinct fingerprint therefore emits its variants within half the radius,
and equal variants are grouped. The shuffle key is the variant's prefix (leading bits). Variants of
one fingerprint that share a prefix are shuffled as a single row, which the receiving task expands.
A cell (prefix bucket) that would receive too many variants is first split on a longer prefix.

Every bit flip in the prefix would need its own row. To avoid this, the fingerprint is rotated so
that each of `radius + 1` blocks of bits comes first once, and a variant is only emitted for the
rotations that put its flips in later blocks (see `_max_flips`). This gives one row per fingerprint
and rotation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from spokework.llm.arrays import (
    byte_lengths,
    run_start_mask,
    duplicate_indices,
    concat_ranges,
    segment_offsets,
    slice_by_size,
    record_batch,
    segment_ids,
    group_sorted_batches,
)
from spokework.llm.components import LINKS, connected_components, stars
from spokework.llm.frames import (
    nest_rows,
    constant_array,
    map_batches,
    settle,
    get_shuffle_partitions,
    unnest_rows,
)
from spokework.llm.words import split_words
from spokework.operators.lookup import Lookup

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Target number of variants for a task to expand at once, and the upper limit for a single cell.
CELL_VARIANTS = 1 << 18
MAX_CELL_VARIANTS = 1 << 21

_BITS = 64
# Skew factor: a large cell with this multiple of the average load would cause a straggler task.
_CROWDING = 4
_FURTHER_BITS = 12
# Number of bits a task expands per step.
_STEP_BITS = 8
_ROWS_PER_TASK = 1 << 19
_PORTION_BYTES = 1 << 18


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of a text as a long.

    Words are lowercased (ASCII only) and grouped into overlapping shingles; a text with too few
    words forms a single shingle. A bit is set if it is set in more than half of the shingles' XXH64
    hashes. Texts with no words return 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(texts) + 256, _PORTION_BYTES)
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(texts[chunk], shingle_words) for chunk in chunks]
            )
        )

    return fingerprint(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Fingerprints within Hamming distance `radius` are linked, and `component_id` is the smallest id
    in the connected component. Null and empty texts have fingerprint 0 and are linked as usual;
    long texts are not truncated. Duplicate rows are preserved. A row with a null id is linked but
    does not supply a component id. Empty input returns no rows, and other columns are ignored.
    """
    return _assign_components(docs, shingle_words, radius).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `find_near_duplicate_groups` group.

    Ties on id are broken by the lowest text hash, and only one copy of that row is kept.
    """
    grouped = _assign_components(docs, shingle_words, radius)
    duplicates = settle(
        grouped.groupBy("member", expr("member = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1"),
        "surplus",
    )
    rows = nest_rows(docs, member=_member_key())
    deduplicated = rows.join(duplicates, "member", "anti")
    tied_leaders = duplicates.filter("leads")
    if not tied_leaders.isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(tied_leaders, "member", "semi").dropDuplicates(["member"])
        )
    return unnest_rows(deduplicated)


def find_links_within_radius(
    fingerprints: DataFrame, radius: int = RADIUS
) -> DataFrame:
    """Return enough (`node`, `other`) edges to connect distinct fingerprints within `radius`."""
    n_fingerprints = fingerprints.count()
    max_flips = _max_flips(0, radius)
    block_bits = _block_bits(radius)
    rotations = [i * block_bits for i in range(radius + 1)]
    free_bits = _BITS - block_bits
    # Extend the prefix up front only if one block has too few values for the cells needed.
    n_cells = max(n_fingerprints / _max_rows_per_step(radius), 1 << block_bits)
    extra_bits = math.ceil(math.log2(n_cells)) - block_bits
    n_rows = (
        n_fingerprints
        * len(rotations)
        * _hamming_ball_size(extra_bits, _max_flips(free_bits - extra_bits, radius))
    )
    n_partitions = max(
        get_shuffle_partitions(fingerprints.sparkSession), n_rows // _ROWS_PER_TASK
    )
    max_load = max(
        MAX_CELL_VARIANTS,
        _CROWDING * n_fingerprints * _hamming_ball_size(_BITS, max_flips) / n_cells,
    )

    pending = _explode_rotations(fingerprints, rotations)
    ready = []
    while True:
        pending = _expand_variants(
            pending, range(max(free_bits - extra_bits, 0), free_bits), radius
        )
        free_bits = max(free_bits - extra_bits, 0)
        extra_bits = _FURTHER_BITS
        cell_loads = pending.groupBy("cell").agg(
            F.sum(_branch_count(free_bits, max_flips)).alias("load"),
            F.sum(_branch_count(min(free_bits, _STEP_BITS), max_flips)).alias(
                "at_once"
            ),
        )
        is_skewed = (col("load") > max_load) | (col("at_once") > MAX_CELL_VARIANTS)
        skewed_cells = Lookup.of(cell_loads.filter(is_skewed).drop("at_once"))
        # With no free bits left, a cell is one variant, so its Hamming ball bounds its size.
        if not (free_bits and skewed_cells.row_count):
            break
        flagged = skewed_cells.attach_to(pending, ["cell"])
        ready.append(flagged.filter("load IS NULL").drop("load"))
        pending = settle(flagged.filter("load IS NOT NULL").drop("load"), "crowded")

    partitioned = reduce(DataFrame.unionByName, ready, pending).repartition(
        n_partitions, "cell"
    )
    ordered = partitioned.sortWithinPartitions("turn", "free", "cell")
    return map_batches(ordered, LINKS, _link_collisions, radius).distinct()


def _member_key() -> Column:
    """Build a key that identifies a row and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text")
    )


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    members = settle(
        docs.select(_member_key().alias("member"), fingerprint), "fingerprints"
    )
    fingerprint_stats = members.groupBy("fingerprint").agg(
        F.min("member").alias("first"), count("*").alias("n")
    )
    fingerprint_stats = settle(fingerprint_stats, "distinct")

    components = connected_components(
        find_links_within_radius(fingerprint_stats, radius)
    ).toDF("fingerprint", "component")
    duplicates = settle(
        fingerprint_stats.join(components, "fingerprint", "left")
        .filter("n > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint")),
        "shared",
    )
    leader_by_component = Lookup.of(
        duplicates.groupBy("component").agg(F.min("first").alias("leader"))
    )
    leader_by_fingerprint = Lookup.of(
        leader_by_component.attach_to(duplicates, ["component"]).select(
            "fingerprint", "leader"
        )
    )
    return (
        leader_by_fingerprint.attach_to(members, ["fingerprint"])
        .withColumn("leader", coalesce("leader", "member"))
        .selectExpr("*", "member.doc_id", "leader.doc_id AS component_id")
    )


def _hamming_ball_size(bits: int, max_flips: int) -> int:
    return sum(math.comb(bits, n) for n in range(max_flips + 1))


def _count_flip_choices(bits: int, max_flips: int) -> list[int]:
    """Count the flip patterns over `bits` more bits within `max_flips`, indexed by flips used."""
    return [
        _hamming_ball_size(bits, max_flips - flips_used)
        for flips_used in range(max_flips + 1)
    ]


def _block_bits(radius: int) -> int:
    return _BITS // (radius + 1)


def _max_flips(free_bits: int, radius: int) -> int:
    """Return the maximum flips a variant needs above its lowest `free_bits`, up to half the radius.

    Near-duplicate fingerprints differ in fewer bits than there are blocks. By the cycle lemma, some
    rotation has no differing bits in the first block, at most one in the first two, and so on. In
    that rotation they reach a common variant by flipping the differing bits alternately, so each
    makes half of the flips.
    """
    n_blocks = math.ceil((_BITS - free_bits) / _block_bits(radius))
    return min(n_blocks, radius + 1) // 2


def _max_rows_per_step(radius: int) -> int:
    """Return how many rows can be expanded in one step without exceeding `CELL_VARIANTS`."""
    return max(
        CELL_VARIANTS // _hamming_ball_size(_STEP_BITS, _max_flips(0, radius)), 1
    )


@cache
def _flip_masks(bits: range, most: int) -> tuple[int, ...]:
    """Return all signed XOR masks that flip up to `most` of `bits`, fewest flips first."""
    bit_masks = [1 << bit if bit < _BITS - 1 else -(1 << bit) for bit in bits]
    return tuple(
        sum(subset) for n in range(most + 1) for subset in combinations(bit_masks, n)
    )


def _explode_rotations(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    """Emit one row per fingerprint and left rotation, with the rotated value as its `variant`.

    Rotation preserves Hamming distances. The `turn` column holds the rotation in bits.
    """
    rotate_expr = f"shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, {_BITS} - turn)"
    return (
        fingerprints.select(
            "fingerprint", explode(constant_array(rotations, "int")).alias("turn")
        )
        .withColumn("fingerprint", expr(rotate_expr))
        .withColumn("variant", col("fingerprint"))
    )


def _rotate_right(fingerprints: np.ndarray, rotation: int) -> np.ndarray:
    bits = fingerprints.view(np.uint64)
    return (bits >> rotation | bits << (_BITS - rotation)).view(np.int64)


def _branch_count(bits: int, max_flips: int) -> Column:
    """Count the variants produced by expanding a row's `variant` over `bits` more bits."""
    flips_used = bit_count(col("variant").bitwiseXOR(col("fingerprint")))
    return constant_array(_count_flip_choices(bits, max_flips), "long")[flips_used]


def _expand_variants(variants: DataFrame, bits: range, radius: int) -> DataFrame:
    """Explode each variant over all allowed flips in `bits`. The lower bits stay `free`."""
    max_flips = _max_flips(bits.start, radius)
    n_masks = _branch_count(len(bits), max_flips).cast("int")
    masks = F.slice(constant_array(_flip_masks(bits, max_flips), "long"), 1, n_masks)
    prefix = shiftrightunsigned("variant", bits.start)
    return (
        variants.withColumn("mask", explode(masks))
        .selectExpr(
            "turn", "fingerprint", "variant ^ mask AS variant", f"{bits.start} AS free"
        )
        .withColumn("cell", xxhash64("turn", "free", prefix))
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_counts = split_words(pc.ascii_lower(texts))
    all_words = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
    joined_text = pc.binary_join(all_words, b" ")[0].as_py()
    word_starts = segment_offsets(byte_lengths(words) + 1)

    width = np.minimum(word_counts, shingle_words)
    shingle_counts = word_counts - width + (word_counts > 0)
    first_word = concat_ranges(segment_offsets(word_counts)[:-1], shingle_counts)
    spans = zip(
        word_starts[first_word].data,
        (word_starts[first_word + np.repeat(width, shingle_counts)] - 1).data,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(joined_text[a:b], HASH_SEED) for a, b in spans),
        "<u8",
        len(first_word),
    )

    # A histogram of each hash byte's values gives the set-bit counts for its eight bits.
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    bin_offsets = 256 * segment_ids(shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ bit_table
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view("<i8")


def _link_collisions(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Expand each cell's variants and link the fingerprints that share a variant.

    Each is linked to the fingerprint nearest the variant, which gives the same connectivity as
    linking all pairs. Verified links are reduced to one per fingerprint within each batch of cells.
    """
    for cells in _batch_cells(batches, _max_rows_per_step(radius)):
        fingerprints, partial_variants = (
            cells[name].to_numpy() for name in ("fingerprint", "variant")
        )
        rotation, free_bits = (cells[name][0].as_py() for name in ("turn", "free"))
        links = stars(fingerprints[:0], fingerprints[:0])
        for sources, variants in _find_shared_variants(
            fingerprints, partial_variants, free_bits, radius
        ):
            group_ids = np.cumsum(run_start_mask(variants))
            distance = _hamming_distance(variants, sources)
            nearest = np.zeros(len(sources) + 1, np.int64)
            for flips in np.unique(distance)[::-1]:
                nearest[group_ids[distance == flips]] = sources[distance == flips]
            targets = nearest[group_ids]
            is_match = (sources != targets) & (
                _hamming_distance(sources, targets) <= radius
            )
            links = stars(
                np.append(links["node"], _rotate_right(sources[is_match], rotation)),
                np.append(links["other"], _rotate_right(targets[is_match], rotation)),
            )
        is_leaf = links["node"] != links["other"]
        yield record_batch(
            LINKS, node=links["node"][is_leaf], other=links["other"][is_leaf]
        )


def _batch_cells(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Batch whole cells with the same `turn` and `free`, flushing once a batch has `rows` rows."""
    for rotation_batches in group_sorted_batches(batches, "turn"):
        for group_batches in group_sorted_batches(rotation_batches, "free"):
            buffer, buffered_rows = [], 0
            for cell in group_sorted_batches(group_batches, "cell"):
                buffer.append(pa.concat_batches(list(cell)))
                buffered_rows += len(buffer[-1])
                if buffered_rows >= rows:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
            if buffer:
                yield pa.concat_batches(buffer)


def _find_shared_variants(
    fingerprints: np.ndarray, variants: np.ndarray, free_bits: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand the free bits and yield collisions as (fingerprints, variants), sorted by variant.

    Bits are expanded a few at a time. A variant whose prefix is unique after a step cannot collide
    and is pruned. The rest are processed in chunks to keep the arrays small.
    """
    remaining_bits = max(free_bits - _STEP_BITS, 0)
    fingerprints, variants = _expand_stems(
        fingerprints, variants, range(remaining_bits, free_bits), radius
    )
    if not len(variants):
        return
    if not remaining_bits:
        yield fingerprints, variants
        return
    bounds = np.append(
        np.flatnonzero(run_start_mask(variants >> remaining_bits)), len(variants)
    )
    for groups in slice_by_size(np.diff(bounds), _max_rows_per_step(radius)):
        chunk = slice(bounds[groups.start], bounds[groups.stop])
        yield from _find_shared_variants(
            fingerprints[chunk], variants[chunk], remaining_bits, radius
        )


def _expand_stems(
    fingerprints: np.ndarray, variants: np.ndarray, bits: range, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """NumPy version of `_expand_variants` that returns only variants sharing a prefix, sorted."""
    max_flips = _max_flips(bits.start, radius)
    n_masks = np.array(_count_flip_choices(len(bits), max_flips))[
        _hamming_distance(fingerprints, variants)
    ]
    masks = np.array(_flip_masks(bits, max_flips))[
        concat_ranges(np.zeros_like(n_masks), n_masks)
    ]
    variants = np.repeat(variants, n_masks) ^ masks
    order = np.argsort(variants)
    colliding = order[duplicate_indices(run_start_mask(variants[order] >> bits.start))]
    return np.repeat(fingerprints, n_masks)[colliding], variants[colliding]


def _hamming_distance(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((values ^ other).view(np.uint64))
