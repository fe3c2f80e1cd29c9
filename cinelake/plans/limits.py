"""Detect `LIMIT` clauses that make a query's result nondeterministic."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.compare import rename_by_position, build_comparison
from cinelake.sources.results import make_storable

EXTERNAL_REFERENCE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(OuterReference|CTERelationRef)"'
)


def detect_nondeterministic_limit(result: DataFrame) -> str | None:
    """Return "unordered_limit" or "tied_limit" if a limit is nondeterministic, otherwise None.

    Limits are read from Spark's analyzed plan, including subqueries. A limit is unordered if it has
    no ORDER BY of its own, and tied if its cutoff falls between rows with equal sort keys. It is
    still deterministic if it drops no rows or only separates identical rows, so the rows before
    each cutoff are computed with ascending and descending tie-breakers and compared. Correlated
    subqueries cannot run on their own and are skipped.
    """
    return next(
        (
            row.problem
            for check in build_limit_checks(result)
            for row in check.collect()
        ),
        None,
    )


def build_limit_checks(result: DataFrame) -> Iterator[DataFrame]:
    """Yield a lazy DataFrame for each cutoff that `detect_nondeterministic_limit` checks.

    Each DataFrame holds the cutoff's `problem`, or is empty if there is none.
    """
    for node in _walk_plan(result._jdf.queryExecution().analyzed()):
        if node.nodeName() == "GlobalLimit" and _is_self_contained(node):
            yield from _build_checks_for_limit(result.sparkSession, node)


def run_with_checks(
    result: DataFrame, checks: Sequence[DataFrame]
) -> tuple[int, str | None]:
    """Fully evaluate a result, and return its row count and the first problem found by `checks`.

    Everything runs as one query, so the joins and aggregations below a limit are shuffled only once.
    """
    combined = rename_by_position(make_storable(result))
    observation = Observation()
    for check_no, check in enumerate(checks):
        numbered = check.withColumn("check_no", F.lit(check_no))
        combined = combined.unionByName(numbered, allowMissingColumns=True)
    row_count = F.count_if(F.col("check_no").isNull()).alias("rows")
    problem = F.min_by("problem", "check_no").alias("problem")
    combined.observe(observation, row_count, problem).write.format("noop").mode(
        "append"
    ).save()
    return observation.get["rows"], observation.get["problem"]


def _build_checks_for_limit(
    spark: SparkSession, limit_node: JavaObject
) -> Iterator[DataFrame]:
    child, offset = limit_node.child().child(), 0
    if child.nodeName() == "Offset":
        child, offset = child.child(), child.offsetExpr().eval(None)
    output_columns = [
        _to_column(spark, attribute) for attribute in _seq_to_list(child.output())
    ]
    # Sorting by an unselected expression puts a projection between the sort and the limit.
    if child.nodeName() == "Project" and child.child().nodeName() == "Sort":
        child = child.child()
    is_sorted = child.nodeName() == "Sort" and getattr(child, "global")()
    order_by = (
        [_to_sort_column(spark, key) for key in _seq_to_list(child.order())]
        if is_sorted
        else []
    )

    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    input_df = DataFrame(dataset_class.ofRows(spark._jsparkSession, child), spark)
    row_json = F.to_json(F.array(*(column.cast("string") for column in output_columns)))
    row_limit = limit_node.limitExpr().eval(None)
    problem = F.lit("tied_limit" if order_by else "unordered_limit").alias("problem")
    for cutoff in {offset, offset + row_limit} - {0} if row_limit else ():
        asc_df, desc_df = (
            input_df.orderBy(*order_by, tie_breaker)
            .limit(cutoff)
            .select(output_columns)
            for tie_breaker in (row_json.asc(), row_json.desc())
        )
        comparison = build_comparison(asc_df, {"other": desc_df})
        yield comparison.filter(~F.col("is_match")).select(problem)


def _is_self_contained(plan: JavaObject) -> bool:
    return not EXTERNAL_REFERENCE_PATTERN.search(plan.toJSON())


def _to_sort_column(spark: SparkSession, key: JavaObject) -> Column:
    direction = f"{key.direction().sql()} {key.nullOrdering().sql()}"
    return getattr(
        _to_column(spark, key.child()), direction.lower().replace(" ", "_")
    )()


def _to_column(spark: SparkSession, expression: JavaObject) -> Column:
    expression_utils = getattr(
        spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils"
    )
    return Column(expression_utils.column(expression))


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield the nodes of a plan and its subqueries, without descending into registered views."""
    if plan.nodeName() != "View":
        yield plan
        for subplan in (
            *_seq_to_list(plan.children()),
            *_seq_to_list(plan.subqueries()),
        ):
            yield from _walk_plan(subplan)


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
