"""The text-to-SQL model interface, with LLM-based and template-based implementations."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from cinelake.grading.execution import ExecutionResult
from cinelake.learning.sql_templates import SqlTemplates


class QueryAttempt(NamedTuple):
    sql: str
    outcome: ExecutionResult


class Model(Protocol):
    def plan(self, question: str, schema: str) -> str:
        """Return a plan as a JSON object with `tables`, `join_paths` and `conditions`."""

    def write_sql(
        self,
        question: str,
        schema: str,
        plan: str,
        failed_attempts: Sequence[QueryAttempt],
    ) -> str | None:
        """Return a reply containing one SELECT that avoids earlier failures, or None to give up."""

    def explain(self, question: str, attempt: QueryAttempt) -> str:
        """Describe the result of a successful attempt in natural language."""


@dataclass(frozen=True)
class PromptedModel:
    """Adapter for any language model exposed as a prompt-to-completion function."""

    complete: Callable[[str], str]

    def plan(self, question: str, schema: str) -> str:
        return self.complete(
            f"Tables:\n{schema}\n\nQuestion: {question}\n\n"
            'Reply with one JSON object only: "tables" lists the tables needed, "join_paths" is a '
            'string that says how they join, and "conditions" is a string with the filters.'
        )

    def write_sql(
        self,
        question: str,
        schema: str,
        plan: str,
        failed_attempts: Sequence[QueryAttempt],
    ) -> str:
        error_feedback = "".join(
            f"This failed: {sql}\nReason: {result.error}\n\n"
            for sql, result in failed_attempts
        )
        return self.complete(
            f"Tables:\n{schema}\n\nQuestion: {question}\nPlan: {plan}\n\n{error_feedback}"
            "Reply with one Spark SQL statement only. It must start with SELECT, and limit its "
            "rows only if the question does."
        )

    def explain(self, question: str, attempt: QueryAttempt) -> str:
        return self.complete(
            f"Question: {question}\nSQL: {attempt.sql}\n"
            f"Result: {summarize(attempt.outcome)}\n\n"
            "Answer the question briefly in its own language, using only this result."
        )


@dataclass(frozen=True)
class TemplateModel:
    """Generates SQL from templates learned from solved questions, or gives up if none matches."""

    templates: SqlTemplates
    tables: Collection[str]

    def plan(self, question: str, schema: str) -> str:
        tokens = re.findall(r"\w+", self.templates.suggest_one(question) or "")
        tables = [table for table in self.tables if table in tokens]
        return json.dumps({"tables": tables, "join_paths": "", "conditions": ""})

    def write_sql(
        self,
        question: str,
        schema: str,
        plan: str,
        failed_attempts: Sequence[QueryAttempt],
    ) -> str | None:
        return None if failed_attempts else self.templates.suggest_one(question)

    def explain(self, question: str, attempt: QueryAttempt) -> str:
        return summarize(attempt.outcome)


def summarize(result: ExecutionResult) -> str:
    """Summarize a result in one sentence: its error, or its first rows and total if truncated."""
    if not result.ran:
        return f"SQL ERROR: {result.error}"
    if not result.row_count:
        return "Nothing matches."
    preview = "; ".join(
        ", ".join(f"{column} = {value}" for column, value in zip(result.columns, row))
        for row in result.rows
    )
    return (
        f"{result.row_count} rows, starting with {preview}."
        if result.is_cut
        else f"{preview}."
    )
