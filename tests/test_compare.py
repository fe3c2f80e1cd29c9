import random
from collections import Counter

import pytest

from cinelake.operators.compare import CountedResult, compare_results, have_same_rows
from tests.support import create_frame, collect_sorted

SAME = [
    ("VALUES (1, 'a'), (2, 'b')", "SELECT * FROM VALUES (2, 'b'), (1, 'a') AS t(x, y)"),
    ("SELECT 1Y AS a, 2S AS a", "SELECT 1L AS `b.c`, 2"),
    ("SELECT 9.9F", "SELECT double(9.9F)"),
    ("SELECT double('-0.0'), double('NaN')", "SELECT 0.0F, float('NaN')"),
    ("SELECT -1.50BD, 100BD", "SELECT CAST(-1.5 AS DECIMAL(38, 30)), 100.000BD"),
    ("SELECT int(NULL), NULL", "SELECT string(NULL), date(NULL)"),
    ("SELECT 1 WHERE false", "SELECT 'a', 'b' WHERE false"),
    ("SELECT array(1, NULL)", "SELECT array(1L, NULL)"),
    ("SELECT named_struct('a', 1Y)", "SELECT named_struct('b', 1)"),
    ("SELECT map('a', 1, 'b', 2)", "SELECT map('b', 2L, 'a', 1L)"),
    ("SELECT parse_json('{\"a\": 1}')", "SELECT parse_json('{ \"a\":1 }')"),
    (
        "SELECT INTERVAL 1 DAY, INTERVAL 1 YEAR",
        "SELECT INTERVAL 24 HOUR, INTERVAL 12 MONTH",
    ),
    ("SELECT map('a', make_interval(1))", "SELECT map('a', make_interval(0, 12))"),
    ("SELECT make_interval(1, 2), X'00'", "SELECT make_interval(1, 2), X'00'"),
]

MISMATCHED_QUERIES = [
    ("SELECT 1, 2", "SELECT 2, 1"),
    ("SELECT 1", "SELECT 1, NULL"),
    ("SELECT NULL", "SELECT NULL, NULL"),
    ("VALUES (1), (1), (2)", "VALUES (1), (2), (2)"),
    ("SELECT 1", "SELECT 1.0D"),
    ("SELECT 1", "SELECT 1BD"),
    ("SELECT 1.5BD", "SELECT 1.5D"),
    ("SELECT 1", "SELECT '1'"),
    ("SELECT 1", "SELECT true"),
    ("SELECT 9.9F", "SELECT 9.9D"),
    ("SELECT 9007199254740993L", "SELECT 9007199254740992L"),
    ("SELECT CAST(0 AS DECIMAL(38, 0))", "SELECT CAST('1e-38' AS DECIMAL(38, 38))"),
    ("SELECT string(NULL)", "SELECT 'null'"),
    ("SELECT NULL", "SELECT ''"),
    ("SELECT 'a', 'b,c'", "SELECT 'a,b', 'c'"),
    ("SELECT 'a' COLLATE UTF8_LCASE", "SELECT 'A' COLLATE UTF8_LCASE"),
    ("SELECT named_struct('a', int(NULL))", "SELECT CAST(NULL AS STRUCT<a: INT>)"),
    ("SELECT array(1)", "SELECT array(1.0D)"),
    ("SELECT 1 WHERE false", "SELECT int(NULL)"),
]


@pytest.mark.parametrize("one, other", SAME + MISMATCHED_QUERIES)
def test_result_equality(spark, one, other):
    expected = (one, other) in SAME
    assert have_same_rows(spark.sql(one), spark.sql(other)) is expected
    assert have_same_rows(spark.sql(other), spark.sql(one)) is expected


def test_differences_are_counted_as_multisets(spark):
    rng = random.Random(5)

    def generate_rows(numbers):
        return [(rng.choice(numbers), rng.choice([None, "", "a"])) for _ in range(40)]

    def to_multiset(rows):
        return Counter(map(repr, rows))

    gold = generate_rows([None, 1, 2])
    candidates = {
        "int": generate_rows([None, 1, 3]),
        "float": generate_rows([None, 1.0]),
    }
    differences = compare_results(
        create_frame(spark, "n bigint, t string", gold),
        {
            dtype: create_frame(spark, f"n {dtype}, t string", rows)
            for dtype, rows in candidates.items()
        },
    )
    assert collect_sorted(differences) == sorted(
        (
            dtype,
            (to_multiset(rows) - to_multiset(gold)).total(),
            (to_multiset(gold) - to_multiset(rows)).total(),
            False,
        )
        for dtype, rows in candidates.items()
    )


def test_counted_result_uses_counts_as_row_multiplicities(spark):
    gold = spark.sql("VALUES ('a'), ('a'), ('b')")
    counted = CountedResult(spark.sql("VALUES ('a', 2L), ('c', 5000000000L)"))
    assert collect_sorted(compare_results(gold, {"huge": counted})) == [
        ("huge", 5_000_000_000, 1, False)
    ]
