import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import reports
from cinelake.llm.batches import lengths_to_offsets
from cinelake.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    viterbi,
)
from cinelake.llm.tables import load
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_ordered_by_id,
    documents,
    generate_text,
    read_table_column,
)
from tests.support import create_frame


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(1, 9)
    ]
    rows += [
        (None, "soft"),
        ("123", "digits"),
        (generate_text("hard", 900), None),
        ("la", "und"),
    ]
    return fit_language_model(create_frame(spark, "text string, lang string", rows))


@pytest.mark.parametrize("stretch", [1, 2, 3, 256])
def test_viterbi_finds_optimal_path(monkeypatch, stretch):
    monkeypatch.setattr("cinelake.llm.language_id.STRETCH_WORDS", stretch)
    offsets = lengths_to_offsets([3, 0, 1, 7, 6, 2, 5, 0] * 4)
    scores = np.random.default_rng(stretch).normal(size=(offsets[-1], 3))
    scores[::4, 1] = -np.inf

    def score_path(start, path):
        num_switches = sum(prev != curr for prev, curr in itertools.pairwise(path))
        return (
            sum(scores[start + i, label] for i, label in enumerate(path))
            - 0.8 * num_switches
        )

    labels = viterbi(scores, offsets, 0.8)
    for start, end in itertools.pairwise(offsets):
        best_score = max(
            score_path(start, path)
            for path in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(start, labels[start:end]) == pytest.approx(best_score)


def test_spans_split_on_language_changes_and_ignore_isolated_syllables(spark, model):
    segments = [
        ("soft", f"{generate_text('soft', 30).upper()} zt {generate_text('soft', 30)}"),
        ("hard", generate_text("hard", 12)),
        ("east", generate_text("east", 1)),
        ("south", generate_text("south", 5)),
    ]
    text = "😀 " + ". ".join(words for _, words in segments)
    [row] = identify_languages(documents(spark, [text]), model).collect()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == segments
    letter_fraction = sum(map(str.isalpha, segments[0][1])) / sum(
        map(str.isalpha, text)
    )
    assert (row.lang_pred, row.score) == ("soft", pytest.approx(letter_fraction))


def test_handles_non_alphabetic_text_and_unknown_scripts(spark, model):
    assert model.languages == sorted(SYLLABLES)
    texts = [*EDGE_CASE_TEXTS, "中文字", generate_text("hard", 40_000)]
    rows = sorted(identify_languages(documents(spark, texts), model).collect())
    for row, text in zip(rows, texts):
        assert (
            (row.lang_pred != "und")
            == any(map(str.isalpha, text or ""))
            == bool(row.spans)
        )
        assert 0 <= row.score <= 1
    assert [(row.lang_pred, row.score) for row in rows[-2:]] == [
        ("east", 0.0),
        ("hard", 1.0),
    ]
    identified_texts = collect_ordered_by_id(
        drop_unidentified(documents(spark, texts), model), "text"
    )
    assert texts[-1] in identified_texts and not {None, "", "12 34 !?", "中文字"} & set(
        identified_texts
    )


def test_model_without_labels_predicts_und_and_drops_only_non_alphabetic_text(spark):
    docs_df = documents(spark, ["words", "1", None]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    model = fit_language_model(docs_df)
    assert (
        collect_ordered_by_id(identify_languages(docs_df, model), "lang_pred")
        == ["und"] * 3
    )
    assert collect_ordered_by_id(drop_unidentified(docs_df, model), "text") == ["words"]


def test_mislabelled_duplicates_do_not_bias_model(spark):
    rows = [
        (generate_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(1, 9)
    ]
    rows += [(generate_text("hard", 60, "mislabelled"), "soft")]
    baseline_model, model_with_duplicates = (
        fit_language_model(
            create_frame(
                spark, "text string, lang string", rows + rows[-1:] * num_duplicates
            )
        )
        for num_duplicates in (0, 2000)
    )
    assert np.array_equal(baseline_model.weights, model_with_duplicates.weights)
    predictions_df = identify_languages(
        documents(spark, [rows[-1][0]]), model_with_duplicates
    )
    assert collect_ordered_by_id(predictions_df, "lang_pred") == ["hard"]


def test_held_out_predictions_are_accurate_without_label_leakage(spark, lake):
    labels = read_table_column(lake, "documents", "lang")
    rows = sorted(reports.language_id(spark, lake).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )

    is_held_out = F.col("doc_id").isin([row.doc_id for row in held_out])
    corrupted_label = F.when(is_held_out, "xx").otherwise(F.col("lang"))
    relabelled_df = load(spark, lake, "documents").withColumn("lang", corrupted_label)
    assert (
        sorted(reports.language_id(spark, {"documents": relabelled_df}).collect())
        == rows
    )


def test_duplicates_do_not_dominate_training_sample(spark):
    rows = [
        (generate_text(lang, 30, seed), lang)
        for lang in ("soft", "hard")
        for seed in range(10)
    ]
    duplicates_df = spark.range(100_000).selectExpr("'404' AS text", "'hard' AS lang")
    train_df = create_frame(spark, "text string, lang string", rows).union(
        duplicates_df
    )
    model = fit_language_model(train_df, docs_per_language=10)
    test_df = documents(
        spark, [generate_text("soft", 30, "new"), generate_text("hard", 30, "new")]
    )
    assert collect_ordered_by_id(identify_languages(test_df, model), "lang_pred") == [
        "soft",
        "hard",
    ]
