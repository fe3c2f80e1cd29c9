"""Test all operators and stages with empty tables, edge-case rows and column name conflicts."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinelake.concurrency import parallel_map
from cinelake.llm import reports
from cinelake.llm.decontamination import drop_contaminated, flag_contamination
from cinelake.llm.simhash import drop_near_duplicates
from cinelake.llm.substring_dedup import remove_duplicate_substrings
from cinelake.llm.tables import SCHEMAS
from cinelake.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import create_frame, collect_sorted

REPORTS = [
    reports.substring_dedup,
    reports.secret_scan,
    reports.html_extraction,
    reports.token_counts,
    reports.sequence_packing,
    reports.quality_rules,
    reports.decontamination,
    reports.simhash_near_dedup,
    reports.warc_round_trip,
    reports.language_id,
]

# Output and intermediate column names, plus names that need quoting.
CONFLICTING_COLUMNS = """
    row row_key kept Score spans secrets redacted fingerprint component count length start offset
    ids sequence_id n_tokens n_words contaminated held_out copy_number page a.b `c`
""".split()


def build_lake(spark, texts, ids):
    languages = ["en", None] * len(texts)
    doc_rows = [(*row, None, None) for row in zip(ids, texts, languages)]
    return {
        "documents": create_frame(spark, SCHEMAS["documents"], doc_rows).coalesce(1),
        "pages": create_frame(
            spark, SCHEMAS["pages"], zip(ids, languages, texts)
        ).coalesce(1),
        "benchmark": create_frame(spark, SCHEMAS["benchmark"], zip(ids, texts[:3])),
    }


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.fixture(scope="module")
def odd_lake(spark):
    duplicate_text = " ".join(prose("twice", 40))
    return build_lake(
        spark,
        [*EDGE_CASE_TEXTS, "no id", duplicate_text, duplicate_text],
        [*range(9), None, 50, 50],
    )


def test_reports_handle_empty_tables_and_ignore_extra_columns(spark, odd_lake):
    conflicting_tables = {
        name: with_conflicting_columns(df) for name, df in odd_lake.items()
    }
    empty_tables = build_lake(spark, [], [])

    def check_report(report):
        baseline_df = report(spark, odd_lake)
        rows = collect_sorted(baseline_df)
        assert (
            len(rows) == 12
            and collect_sorted(report(spark, conflicting_tables)) == rows
        ), report
        empty_df = report(spark, empty_tables)
        assert empty_df.dtypes == baseline_df.dtypes and not empty_df.collect(), report

    parallel_map(spark, check_report, REPORTS)


def test_stages_handle_empty_tables_and_preserve_extra_columns(spark, odd_lake):
    docs_df = with_conflicting_columns(odd_lake["documents"])

    def check_stage(stage):
        name, transform = stage
        result_df = transform(spark, docs_df, odd_lake)
        assert not transform(spark, docs_df.limit(0), odd_lake).collect(), name
        if name != "packing":
            assert result_df.dtypes == docs_df.dtypes, name
            assert {value for row in result_df.collect() for value in row[5:]} == {
                "mine"
            }, name
        return result_df.count()

    assert parallel_map(spark, check_stage, corpus_pipeline.STAGES) == [
        7,
        9,
        12,
        12,
        12,
    ]


def test_output_column_overwrites_input_column_with_same_name(spark, odd_lake):
    docs_df = with_conflicting_columns(documents(spark, ["two words"]))
    [count_row] = count_tokens(docs_df).collect()
    [flag_row] = flag_contamination(docs_df, odd_lake["benchmark"]).collect()
    assert (count_row.n_tokens, count_row["a.b"], len(count_row)) == (
        2,
        "mine",
        len(docs_df.columns),
    )
    assert (flag_row.contaminated, flag_row.row_key, flag_row["`c`"]) == (
        False,
        "mine",
        "mine",
    )


def test_distinguishes_texts_with_null_ids_and_colliding_hashes(spark):
    word_cols = [F.concat(F.lit(letter), "id") for letter in "abcdefghij"]
    candidates_df = spark.range(400_000).select(
        F.concat_ws(" ", *word_cols).alias("text")
    )
    hash_groups_df = candidates_df.groupBy(F.hash("text")).agg(
        F.collect_list("text").alias("texts")
    )
    leaked_text, clean_text = sorted(
        hash_groups_df.filter(F.size("texts") == 2).first().texts
    )
    docs_df = documents(spark, [leaked_text, leaked_text, clean_text], [None] * 3)
    benchmark_df = create_frame(spark, SCHEMAS["benchmark"], [(1, leaked_text)])
    assert collect_sorted(drop_contaminated(docs_df, benchmark_df)) == [
        (None, clean_text)
    ]
    assert sorted(row.text for row in drop_near_duplicates(docs_df).collect()) == [
        leaked_text,
        clean_text,
    ]
    assert sorted(
        row.text for row in remove_duplicate_substrings(docs_df, window=5).collect()
    ) == ["", "", clean_text]
