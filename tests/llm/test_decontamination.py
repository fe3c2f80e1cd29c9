import random

import pytest

from cinelake.llm import reports
from cinelake.llm.decontamination import (
    OverlapCriteria,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    prose,
    read_table_column,
)
from tests.support import create_frame, get_executed_plan, collect_sorted


def benchmark(spark, texts):
    return create_frame(spark, "item_id bigint, text string", enumerate(texts))


def overlap_by_brute_force(doc, item):
    """Return the matched token count and document span across all alignments and windows."""
    matched_pairs = set()
    doc_words = dict(enumerate(doc))
    for shift in {
        doc_pos - item_pos
        for doc_pos, a in enumerate(doc)
        for item_pos, b in enumerate(item)
        if a == b
    }:
        matches = [
            item_pos
            for item_pos, word in enumerate(item)
            if doc_words.get(item_pos + shift) == word
        ]
        for start in matches:
            window_matches = [
                item_pos for item_pos in matches if start <= item_pos < start + 16
            ]
            if len(item) >= 8 and len(window_matches) >= min(13, len(item)):
                matched_pairs.update(
                    (item_pos, item_pos + shift) for item_pos in window_matches
                )
    doc_positions = [doc_pos for _, doc_pos in matched_pairs]
    return matched_pairs and (
        len({item_pos for item_pos, _ in matched_pairs}),
        min(doc_positions),
        max(doc_positions) + 1,
    )


@pytest.mark.parametrize("block_chunks", [1000, 6])
def test_find_overlaps_matches_brute_force(shuffling_spark, block_chunks):
    rng = random.Random(2)
    items = [
        prose(f"item{size}", size) for size in (5, 8, 12, 13, 16, 17, 40, 63, 64, 150)
    ]
    docs = []
    for seed in range(150):
        item, noise_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.35])
        excerpt = item[rng.choice([0, 0, len(item) // 3]) :]
        noisy_excerpt = [
            "other" if rng.random() < noise_rate else word for word in excerpt
        ]
        prefix_len = rng.choice([0, 3, 815, 833])
        suffix_len = rng.choice([0, 20])
        docs.append(prose(seed, prefix_len) + noisy_excerpt + prose(-seed, suffix_len))

    overlaps_df = find_overlaps(
        documents(shuffling_spark, [" ".join(words) for words in docs]),
        benchmark(shuffling_spark, [" ".join(words) for words in items]),
        block_chunks=block_chunks,
    )
    expected = [
        (doc_id, item_id, len(item), *overlap)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if not set(doc).isdisjoint(item)
        and (overlap := overlap_by_brute_force(doc, item))
    ]
    assert sorted(overlaps_df.collect()) == expected and len(expected) > 40
    assert "Python" not in get_executed_plan(
        overlaps_df
    ) and "Arrow" not in get_executed_plan(overlaps_df)


def test_drop_contaminated_handles_casing_punctuation_and_edge_cases(spark):
    item = prose("item", 20)
    reworded = [word if i % 6 else "changed" for i, word in enumerate(item)]
    leaks = [
        "!!\n".join(item).upper(),
        " ".join(prose(1, 100_000) + reworded),
        "一二三四五六七八九十",
    ]
    texts = [*EDGE_CASE_TEXTS, " ".join(item[:12]), *leaks, leaks[0], leaks[0], "clean"]
    ids = [*range(len(texts) - 3), None, None, None]
    benchmark_df = benchmark(
        spark, [" ".join(item), " ".join(item), None, "", "one", "一二三四 五六七八"]
    )
    clean_df = drop_contaminated(documents(spark, texts, ids), benchmark_df)
    assert collect_sorted(clean_df) == collect_sorted(
        documents(spark, [*texts[:10], "clean"], [*range(10), None])
    )
    assert drop_contaminated(
        documents(spark, texts, ids), benchmark_df.limit(0)
    ).count() == len(texts)


def test_find_overlaps_scales_to_highly_repetitive_inputs(spark):
    docs_df = documents(spark, ["a " + "0 " * 300_000])
    benchmark_df = benchmark(spark, ["0 " * 50_000] * 2)
    assert collect_sorted(find_overlaps(docs_df, benchmark_df)) == [
        (0, item_id, 50_000, 50_000, 1, 300_001) for item_id in (0, 1)
    ]


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        OverlapCriteria(masks=("111111",))


def test_report_flags_documents_containing_benchmark_items(spark, lake):
    items = read_table_column(lake, "benchmark", "text")
    texts = read_table_column(lake, "documents", "text")
    flags = collect_ordered_by_id(reports.decontamination(spark, lake), "contaminated")
    exact_matches = [any(item in text for item in items) for text in texts]
    assert all(flag for flag, has_match in zip(flags, exact_matches) if has_match)
    assert 0 < sum(exact_matches) <= sum(flags) <= 1.3 * sum(exact_matches)
