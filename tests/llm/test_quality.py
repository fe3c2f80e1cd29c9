import pytest

from cinelake.llm import reports
from cinelake.llm.quality import (
    RULES,
    TextMetrics,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from cinelake.llm.tables import load
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_report_matches_sql,
    collect_ordered_by_id,
    documents,
)

CLEAN_TEXT = (
    "The ferry left at dawn, and by noon the coast had sunk behind a low grey haze.\n"
    "Nobody on deck spoke much until the island's single lighthouse came into view."
)


@pytest.mark.parametrize(
    "text, failures",
    [
        (CLEAN_TEXT, []),
        # Each remaining case deliberately violates exactly one rule.
        (CLEAN_TEXT[:60], ["too_short"]),
        (f"{CLEAN_TEXT} {CLEAN_TEXT[:70]}", ["repeated_phrases"]),
        (" ".join(sorted(CLEAN_TEXT.split() * 2)), ["repeated_words"]),
        (CLEAN_TEXT + "\nMenu" * 5, ["repeated_lines"]),
        (CLEAN_TEXT.replace(" the ", " | ").replace(" a", " #a"), ["symbols"]),
        (" ".join(CLEAN_TEXT), ["word_length"]),
        (CLEAN_TEXT.replace(" ", "12345 "), ["few_letters"]),
        (CLEAN_TEXT.upper(), ["capitals"]),
        (CLEAN_TEXT.replace(".", "..."), ["teasers"]),
    ],
)
def test_text_fails_only_expected_rules(text, failures):
    assert [name for name, rule in RULES.items() if rule(TextMetrics(text))] == failures


def test_computes_metrics_for_short_text():
    metrics = TextMetrics("é <b>\n\n \né <b>\né <b> \n" + "x " * 9)
    actual = (
        metrics.n_words,
        metrics.word_chars,
        metrics.n_symbols,
        metrics.n_dup_lines,
        metrics.n_repeat_words,
    )
    assert actual == (15, 21, 6, 1, 9)


def test_rejection_rate_is_conditional_on_passing_earlier_rules():
    costs = {"dear": 10.0, "cheap": 1.0, "twin": 1.1, "other": 2.0}
    outcome_counts = {
        frozenset(): 40,
        frozenset({"cheap", "twin", "dear"}): 30,
        frozenset({"dear"}): 20,
        frozenset({"other"}): 10,
    }
    assert [
        (step.rule, step.rejection) for step in order_rules(costs, outcome_counts)
    ] == [
        ("cheap", 30 / 100),
        ("other", 10 / 70),
        ("dear", 20 / 60),
        ("twin", 0.0),
    ]


def test_cheap_rule_runs_first_and_short_circuits_expensive_rule(spark):
    call_count = spark.sparkContext.accumulator(0)

    def expensive_rule(metrics):
        call_count.add(1)
        return sum(range(100_000)) and metrics.n_words < 2

    rules = {"dear": expensive_rule, "cheap": lambda metrics: metrics.n_words < 2}
    docs_df = documents(spark, ["one", "one", "one", "two words"] * 50)
    assert [step.rule for step in plan_cascade(docs_df, rules, 60)] == ["cheap", "dear"]
    result_df = apply_quality_rules(docs_df, rules, sample_size=60)
    call_count.value = 0
    assert (
        collect_ordered_by_id(result_df, "rejected_by")
        == ["cheap", "cheap", "cheap", None] * 50
    )
    assert call_count.value == 50


def test_report_handles_edge_cases_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "la " * 300_000]
    result_df = reports.quality_rules(spark, {"documents": documents(spark, texts)})
    rows = sorted(result_df.collect())
    assert rows[0][1:] == rows[1][1:] == rows[2][1:] == (0, 0, 0, 0, 0, True, False)
    assert rows[-1][1:] == (300_000, 600_000, 0, 0, 300_000, True, False)
    assert [row.n_words for row in rows[3:-1]] == [1, 3, 5, 1, 1, 8]


def test_report_matches_reference_sql(spark, small_lake):
    assert_report_matches_sql(reports.quality_rules, spark, small_lake)


def test_filter_results_agree_with_quality_labels(spark, lake):
    labelled_df = reports.quality_rules(spark, lake).join(
        load(spark, lake, "labels"), "doc_id"
    )
    rows = labelled_df.filter("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) >= 0.95 * len(rows)
