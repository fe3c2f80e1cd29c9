"""Generate a small lake of edge-case data: nulls, duplicates, ties and unusual text.

All names, questions, model replies and malformed messages are synthetic test data.
"""

import random
from datetime import datetime, timedelta

HUGE_ID = 2**62
MOVIE_IDS = [None, -3, 0, 1, 2, 5, 100, 100, 1234, HUGE_ID, *range(10, 30)]
PERSON_IDS = [None, -1, 1, 1, 1, 2, HUGE_ID, *range(10, 24)]
TITLES = [
    None,
    "",
    "Lantern of Vorlmere",
    "Zarvoth Saga II",
    " Zarvoth Saga",
    "é",
    "e\u0301",
    "🎞",
]
NAMES = [
    ("Tavrin", "Oskelby"),
    ("Ilvane", "Quorrelmy"),
    ("John", None),
    ("john", "Oskelby"),
    ("Julia", "Ørn"),
    ("Steven", "\uffee"),
    ("Steven", "🎞"),
    (None, None),
    ("", ""),
    ("A B", "C"),
    ("A", "B C"),
]
GENRES = [
    None,
    "",
    "Action",
    "Action ",
    "Comedy",
    "Drama",
    "Horror",
    "Romance",
    "Sci-Fi",
]
YEARS = [None, -5, 0, 1990, 1991, 1995, 2000, 2000, 2005, 2006]
RANKS = [None, None, 1.0, 5.0, 5.9, 6.0, 7.0, 7.1, 8.0, 8.1, 9.9, 9.9]

QUESTIONS = [
    None,
    "",
    " \u3000\t",
    "How many?",
    "\xa0How many?\n",
    'Which, "if any", of C:\\films\\?',
    "Hai\r\ndòng\rnữa",
    "🎞" * 70,
    "🎞" * 71,
]
STATEMENTS = [
    None,
    "",
    "SELECT 1 FROM movies",
    "SELECT 1\r\nFROM movies_genres LIMIT 20",
    "select 1 from cast_roles, actors limit\n 20 ; \n",
    "SELECT 1 FROM movies LIMIT 200",
    "SELECT 1 FROM movies LIMIT\xa020",
]
PLANS = [
    None,
    "Use movies.",
    '{"tables": ["movies", "movies", "films"], "join_paths": "", "conditions": "", "more": 1}',
    ' {"conditions": "x", "join_paths": "y", "tables": ["actors", " actors", "\\u00e9"]}\n',
    '{"tables": [], "join_paths": "", "conditions": ""}',
    '{"tables": ["cut", null], "join_paths": "", "conditions": ""}',
    '{"tables": ["typed", 1], "join_paths": "", "conditions": ""}',
    '{"tables": [["nested"]], "join_paths": "", "conditions": ""}',
    '{"tables": "text", "join_paths": "", "conditions": ""}',
    '{"tables": ["number"], "join_paths": 1, "conditions": ""}',
    '{"tables": ["lacking"], "join_paths": ""}',
    '{"tables": ["trailing"], "join_paths": "", "conditions": ""} and so on',
    '{"tables": ["bracket"], "join_paths": "", "conditions": ""}]',
    '[{"tables": ["listed"], "join_paths": "", "conditions": ""}]',
    '```json\n{"tables": ["fenced"], "join_paths": "", "conditions": ""}\n```',
    "{'tables': ['quoted'], 'join_paths': '', 'conditions': ''}",
    '{"tables": ["open"], "join_paths": "", "conditions": ""',
]
REPLIES = [
    None,
    "",
    "```sql\nSELECT 1;\n```",
    "\xa0 ```SQL\r\n  select `a`\r\n  from t ; \r\n\u3000```\r\n",
    "```sql SELECT 1```",
    "I selected one.\nSELECT 1;;",
    "Here:\u2028```\u2028SELECT 2\r```",
    "SELECT 1\r\n-- no ``` at the start\r\nFROM t",
    "WITH t AS (SELECT 1) SELECT * FROM t",
    "DROP VIEW t;",
]
OUTCOMES = [
    None,
    "",
    "1 rows",
    "error: none",
    "SQL ERROR: Table or view not found: films",
    "first line\nERROR: second",
    "it cannot resolve that",
    "ParseException",
    "AnalysisException",
]
OBJECT_NAMES = [
    "silver/movies/part-0.parquet",
    "silver/actors/part-0.parquet",
    "silver/actors/b=1/é %20.PARQUET",
    "silver/flat.parquet",
    "silver/.parquet",
    "silver/silver/x.parquet",
    "silver/movies/part-0.parquet.crc",
    "silver/line.parquet\n",
    "Silver/movies/part-1.parquet",
    "silver_old/flat.parquet",
    "movies/part-0.parquet",
    "flat.parquet",
    "actors/part-0.parquet",
    "notes.txt",
]

# Daylight saving time starts in New York on this date: clocks skip from 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 30)
MICROSECOND_STEPS = [0, 0, 5_000, 15_000, 1_004_999, 3_600_000_000, 7_200_005_000]


def generate_messy_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(count, *pools):
        rows = [tuple(choice(pool) for pool in pools) for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def random_timestamp():
        return START + timedelta(
            microseconds=choice(MICROSECOND_STEPS) + choice(MICROSECOND_STEPS)
        )

    flags = [None, True, True, False]
    messages = {0: QUESTIONS, 1: PLANS, 2: REPLIES, 3: OUTCOMES}
    events = [
        (
            event_id,
            choice(range(80)),
            stage,
            random_timestamp(),
            random_timestamp(),
            choice(messages.get(stage, QUESTIONS)),
        )
        for event_id in range(500)
        for stage in [choice([-1, 0, 1, 1, 2, 3, 3, 4, 5])]
    ]
    run_log = [
        {
            "line_id": line_id * 3 - 50,
            "run_id": choice([1, 1, 1, 1, 5, HUGE_ID, *range(6, 12), 100 + line_id]),
            "logged_at": random_timestamp(),
            "case_index": choice([None, 1, 2]),
            "id": choice([None, "", "1", "01", " 1", 'a,"b"\n']),
            "question": choice(QUESTIONS),
            "gold_sql": choice(STATEMENTS),
            "pred_sql": choice(STATEMENTS),
            "is_success": choice(flags),
            "is_correct": choice(flags),
            "status": choice([None, None, "success", "Success", "error", ""]),
            "time_seconds": choice([None, 0.0, 0.1, 1e-7, 12345.678901234567]),
            "answer": choice([None, "", "ế" * 500, "🎞" * 501]),
            "had_initial_error": choice(flags),
            "retry_count": choice([None, 0, 3]),
        }
        for line_id in range(300)
    ]
    rng.shuffle(run_log)
    actors = generate_rows(40, [*PERSON_IDS, 77], NAMES, [None, "M", "M", "F", "m"])
    return {
        "movies": [
            *generate_rows(48, [*MOVIE_IDS, 77, 78], TITLES, YEARS, RANKS),
            (79, "x", 1950, 7.5),
        ],
        "actors": [(actor_id, *name, gender) for actor_id, name, gender in actors],
        "directors": [
            (director_id, *name)
            for director_id, name in generate_rows(32, [*PERSON_IDS, 77], NAMES)
        ],
        "movies_genres": generate_rows(64, [*MOVIE_IDS, 88], GENRES),
        "movies_directors": generate_rows(64, [*PERSON_IDS, 88], MOVIE_IDS),
        "cast_roles": generate_rows(
            120, [*PERSON_IDS, 88], MOVIE_IDS, [None, "", "Himself", "himself"]
        ),
        "directors_genres": generate_rows(
            48, PERSON_IDS, GENRES, [None, 0.0, 0.5, 1.0]
        ),
        "run_log": run_log,
        "stage_events": events + rng.sample(events, 100),
        "lake_objects": generate_rows(
            120,
            OBJECT_NAMES,
            ["bucket", "mirror", "tape"],
            [0, 2**33],
            [START, random_timestamp()],
        ),
    }
