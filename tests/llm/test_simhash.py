import random

import numpy as np
import pytest
import xxhash

from cinelake.llm import reports
from cinelake.llm.gray_index import GrayIndex, gray_rank
from cinelake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read_table_column
from tests.support import create_frame, sort_rows, get_executed_plan, collect_sorted


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def components_by_brute_force(fingerprints, max_distance):
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1)
    ).tolist() != labels.tolist():
        labels = new_labels
    return labels.tolist()


def generate_clustered_fingerprints(count):
    """Generate a dense cluster, chains, and pairs on either side of the Hamming threshold."""
    rng = random.Random(count)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        base_value = rng.choice([values[2], values[-1], rng.getrandbits(64)])
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        values.append(base_value ^ sum(1 << bit for bit in flipped_bits))
    return np.unique(np.array(values, np.uint64))


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << np.uint64(54)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


@pytest.mark.parametrize("count, distance", [(3, 4), (700, 0), (700, 4), (1500, 9)])
def test_gray_index_matches_brute_force(count, distance):
    values = generate_clustered_fingerprints(count)
    values = values[np.argsort(gray_rank(values))]
    index = GrayIndex(values)
    ends = np.full(len(values), len(values))
    actual_pairs = sorted(
        pair for pairs in index.close_pairs(ends, distance) for pair in pairs.T.tolist()
    )
    adjacency = np.triu(np.bitwise_count(values[:, None] ^ values) <= distance, 1)
    assert actual_pairs == np.argwhere(adjacency).tolist()
    assert index.roots(ends, distance).tolist() == components_by_brute_force(
        values, distance
    )


@pytest.mark.parametrize("bucket_limit", [20_000, 120])
def test_splitting_oversized_buckets_preserves_components(
    shuffling_spark, bucket_limit
):
    values = np.sort(generate_clustered_fingerprints(1500).view(np.int64))
    labels = components_by_brute_force(values.view(np.uint64), 4)
    fingerprints_df = create_frame(
        shuffling_spark, "fingerprint bigint", zip(values.tolist())
    )
    assert dict(
        link_fingerprints(fingerprints_df, bucket_limit=bucket_limit).collect()
    ) == {
        value: values[label]
        for value, label in zip(values, labels)
        if labels.count(label) > 1
    }


def test_report_matches_brute_force(spark, small_lake):
    words = prose("base", 600)
    near_duplicates = [
        " ".join([*words[:i], "edit", *words[i + 1 :]]) for i in range(0, 600, 30)
    ]
    texts = [
        *read_table_column(small_lake, "documents", "text"),
        *EDGE_CASE_TEXTS,
        *near_duplicates,
    ]
    texts += [
        "a b c",
        "A  b\nC",
        "É b c",
        "é b c",
        "a b c d e",
        " ".join(prose("long", 20_000)),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    labels = components_by_brute_force(fingerprints, 4)
    result_df = reports.simhash_near_dedup(
        spark, {"documents": documents(spark, texts)}
    )
    assert sorted(result_df.collect()) == [
        (doc_id, f"{value:016x}", labels[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(shuffling_spark):
    rows = [
        (5, "same"),
        (5, "same"),
        (None, "SAME"),
        (5, "namesake"),
        (None, "nameless"),
    ] * 2
    rows += [(8, None), (7, " "), *((doc_id, "hot text") for doc_id in range(10, 6000))]
    ids, texts = zip(*rows)
    docs_df = documents(shuffling_spark, texts, ids)
    expected = [
        (5, "same"),
        (5, "namesake"),
        (None, "nameless"),
        (7, " "),
        (10, "hot text"),
    ]
    result_df = drop_near_duplicates(docs_df)
    assert "Exchange" not in get_executed_plan(result_df).partition("LeftAnti")[0]
    assert "row_number(), 1, Partial" in get_executed_plan(result_df)
    assert collect_sorted(result_df) == sort_rows(expected)
    group_sizes_df = near_duplicate_groups(docs_df).groupBy("component_id").count()
    assert dict(group_sizes_df.collect()) == {5: 8, None: 2, 7: 2, 10: 5990}
