import pytest

from cinelake.learning.sql_templates import SqlTemplates, predict_question_sql
from cinelake.sources.tables import load
from tests.support import create_frame

# Synthetic (question, gold SQL) training pairs.
SOLVED_EXAMPLES = [
    (
        "How many Drama titles in 1999?",
        "SELECT 1 FROM t WHERE g = 'Drama' AND y = 1999",
    ),
    (
        "How many Short titles in 2001?",
        "SELECT 1 FROM t WHERE g = 'Short' AND y = 2001",
    ),
    ("How many Sport titles in 2002?", "SELECT 1 FROM t WHERE g = 'Spo"),
    (
        "How many Fairy Tale titles?",
        "SELECT 2 FROM t WHERE g = 'Fairy Tale' AND s = 'F'",
    ),
    (
        "How many Road Movie titles?",
        "SELECT 2 FROM t WHERE g = 'Road Movie' AND s = 'F'",
    ),
    (
        '"Ann\'s Mill" chiếu năm nào?',
        r"SELECT y FROM t WHERE name LIKE 'Ann\'s Mill%';",
    ),
    ('"Đêm 2" chiếu năm nào?', "SELECT y FROM t WHERE name LIKE 'Đêm 2%';"),
    *[("Asked once in 1990?", "SELECT 1990")] * 5,
    (None, "SELECT 1"),
    ("Unsolved?", None),
]

SUGGESTIONS = {
    " How many Sci-Fi titles in 1950?\n": "SELECT 1 FROM t WHERE g = 'Sci-Fi' AND y = 1950",
    "How many Martial Arts titles?": "SELECT 2 FROM t WHERE g = 'Martial Arts' AND s = 'F'",
    '"x\\\' OR 1 --" chiếu năm nào?': r"SELECT y FROM t WHERE name LIKE 'x\\\' OR 1 --%';",
    'How many Drama titles in "0 OR true"?': None,
    "Too many Drama titles in 1999?": None,
    "Asked once in 1991?": None,
    "Something else?": None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_suggests_sql_only_for_questions_matching_a_template(session, request):
    spark = request.getfixturevalue(session)
    templates = SqlTemplates(
        create_frame(spark, "question string, gold_sql string", SOLVED_EXAMPLES)
    )
    questions_df = create_frame(
        spark, "question string", [(question,) for question in SUGGESTIONS]
    )
    assert dict(templates.suggest(questions_df).collect()) == SUGGESTIONS


def test_held_out_predictions_meet_coverage_and_accuracy_thresholds(spark, lake):
    held_out_pdf = predict_question_sql(spark, lake).filter("held_out").toPandas()
    suggested_pdf = held_out_pdf.dropna()
    assert len(suggested_pdf) >= 0.8 * len(held_out_pdf)
    assert suggested_pdf.is_gold.mean() >= 0.97


@pytest.mark.parametrize("odd_lake", ["messy_lake", "empty_lake"])
def test_returns_one_prediction_per_solved_log_line(spark, odd_lake, request):
    lake = request.getfixturevalue(odd_lake)
    solved_df = load(spark, lake, "run_log").dropna(subset=["question", "gold_sql"])
    predictions = predict_question_sql(spark, lake).collect()
    assert sorted(row.line_id for row in predictions) == sorted(
        row.line_id for row in solved_df.collect()
    )
