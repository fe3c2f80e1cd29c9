"""Suggest SQL for new questions from labeled questions that follow the same pattern.

Users repeat a few question patterns with different names and numbers. A SQL template is learned
for each pattern and matched to new questions with an equi-join, without using a language model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.sql_text import LITERAL_PATTERN
from cinelake.functions.text import is_non_empty, trim
from cinelake.learning.features import is_held_out
from cinelake.operators.joins import skew_join
from cinelake.operators.ranking import latest_per_key
from cinelake.sources.tables import Lake, load, create_small_frame
from cinelake.sources.workspace import materialize

# Terms are the variable parts of a question pattern: quoted text, numbers and capitalised words.
NUMBER_PATTERN = r"\d+(?:\.\d+)?"
TERM_PATTERN = rf'"[^"]*"|{NUMBER_PATTERN}|\p{{Lu}}[\p{{L}}\p{{M}}\'’-]*'

# Minimum number of distinct questions needed to keep a pattern's most common template.
MIN_SUPPORT = 2


class SqlTemplates:
    """A materialized lookup table with at most one SQL template per question pattern."""

    def __init__(self, train_df: DataFrame, min_support: int = MIN_SUPPORT):
        """Learn templates from a DataFrame with `question` and `gold_sql` columns."""
        examples_df = (
            train_df.select(
                trim("question").alias("question"), trim("gold_sql").alias("sql")
            )
            .filter(is_non_empty("question") & is_non_empty("sql"))
            .distinct()
        )
        candidates_df = (
            _with_terms(examples_df)
            .withColumn("_parts", _parse_template(F.col("sql")))
            .groupBy("_wording", "_parts", _unused_terms().alias("_fixed"))
            .agg(F.count("*").alias("support"))
            .filter(F.col("support") >= min_support)
        )
        self._templates = materialize(
            latest_per_key(candidates_df, ["_wording"], ["support"])
        )

    def suggest(self, questions_df: DataFrame) -> DataFrame:
        """Add `suggested_sql` for each `question`, or null if no template matches.

        A template matches if the question pattern and all terms it does not use are identical.
        """
        parsed_df = materialize(_with_terms(questions_df.select("question").distinct()))
        matched_df = skew_join(parsed_df, self._templates, "_wording")
        sql = F.when(_unused_terms() == F.col("_fixed"), _render_template())
        suggestions_df = matched_df.select("question", sql.alias("suggested_sql"))
        joined_df = skew_join(questions_df, suggestions_df, "question", "left")
        return joined_df.select(*questions_df.columns, "suggested_sql")

    def suggest_one(self, question: str) -> str | None:
        """Return the suggested SQL for a single question, or None if no template matches."""
        spark = self._templates.sparkSession
        question_df = create_small_frame(
            spark, [{"question": question}], "question string"
        )
        return self.suggest(question_df).collect()[0].suggested_sql


def _with_terms(questions_df: DataFrame) -> DataFrame:
    """Add the question pattern (`_wording`), its `_terms` and the candidate slot `_values`.

    A value is a single term with its quotes stripped, or a bigram of terms such as Fairy Tale.
    """
    question = trim("question")
    terms = F.col("_terms")
    unigrams = F.transform(terms, lambda term: F.btrim(term, F.lit('"')))
    bigrams = F.transform(
        terms, lambda term, i: F.concat(term, F.lit(" "), F.get(terms, i + 1))
    )
    return (
        questions_df.withColumn(
            "_wording", F.regexp_replace(question, TERM_PATTERN, "_")
        )
        .withColumn("_terms", F.regexp_extract_all(question, F.lit(TERM_PATTERN), 0))
        .withColumn("_values", F.concat(unigrams, bigrams))
    )


def _parse_template(sql: Column) -> Column:
    """Parse SQL into `(before, slot, after)` parts. Slot n binds the nth value; 0 binds none."""

    def parse_part(text: Column, literal: Column) -> Column:
        prefix = F.regexp_extract(literal, r"\A'%?", 0)
        suffix = F.regexp_extract(literal, r"%?'\z", 0)
        escaped_value = F.regexp_replace(literal, r"\A'%?|%?'\z", "")
        value = F.regexp_replace(escaped_value, r"\\(.)|'(')", "$1$2")
        slot = F.array_position("_values", value).cast("int")
        variable_part = _make_template_part(F.concat(text, prefix), slot, suffix)
        constant_part = _make_template_part(
            F.concat_ws("", text, literal), F.lit(0), F.lit("")
        )
        return F.when(slot > 0, variable_part).otherwise(constant_part)

    return F.zip_with(
        F.split(sql, LITERAL_PATTERN),
        F.regexp_extract_all(sql, F.lit(LITERAL_PATTERN), 0),
        parse_part,
    )


def _make_template_part(before: Column, slot: Column, after: Column) -> Column:
    return F.struct(before.alias("before"), slot.alias("slot"), after.alias("after"))


def _unused_terms() -> Column:
    """Return the terms not bound to any slot in `_parts`, either alone or as part of a bigram."""
    term_count = F.size("_terms")

    def is_unused(_term: Column, i: Column) -> Column:
        term_slots = F.array(
            i + 1, term_count + i + 1, term_count + F.greatest(i, F.lit(1))
        )
        return ~F.arrays_overlap(term_slots, F.col("_parts.slot"))

    return F.filter("_terms", is_unused)


def _render_template() -> Column:
    """Render the SQL. To prevent injection, text is escaped and only numbers may be unquoted."""

    def append_part(sql: Column, part: Column) -> Column:
        value = F.get("_values", part["slot"] - 1)
        sanitized_value = (
            F.when(part["slot"] == 0, "")
            .when(part["after"] != "", F.regexp_replace(value, r"['\\]", r"\\$0"))
            .when(value.rlike(rf"\A{NUMBER_PATTERN}\z"), value)
        )
        return F.concat(sql, part["before"], sanitized_value, part["after"])

    return F.aggregate("_parts", F.lit(""), append_part)


def predict_question_sql(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the suggested SQL for each labeled log line and whether it matches the gold SQL."""
    labeled_df = (
        load(spark, lake, "run_log")
        .dropna(subset=["question", "gold_sql"])
        .select(
            "line_id", "question", "gold_sql", is_held_out("run_id").alias("held_out")
        )
    )
    suggestions_df = SqlTemplates(labeled_df.filter(~F.col("held_out"))).suggest(
        labeled_df
    )
    is_gold = F.col("suggested_sql") == trim("gold_sql")
    return suggestions_df.select(
        "line_id", "held_out", "suggested_sql", is_gold.alias("is_gold")
    )
