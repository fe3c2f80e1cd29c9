"""Rankings and joins on a lake small enough to work out by hand, with parameters of our own."""

import pytest

from cinelake.concurrency import parallel_map
from cinelake.films import credits, genres, lookups, network, ratings
from tests.support import sort_rows, collect_sorted, write_lake

TABLES = {
    "movies": [
        (1, "Ash", 1990, 9.0),
        (2, "Birch", 1990, 7.0),
        (3, "Cedar", 2001, 9.0),
        (4, "Dune", 2002, 3.0),
        (5, "Elm", 2003, None),
        (None, "Stray", 2090, None),
    ],
    "actors": [
        (10, "Ann", "Lee", "F"),
        (11, "Bo", "Kim", "M"),
        (12, "Ann", "Lee", "F"),
    ],
    "directors": [(20, "Cy", "Roe"), (21, "Bo", "Kim"), (22, "Di", "Fox")],
    "movies_genres": [(1, "Noir"), (2, "Noir"), (2, "War"), (3, "War"), (4, "Noir")],
    "movies_directors": [
        (20, 1),
        (20, 2),
        (20, 3),
        (21, 3),
        (21, 4),
        (21, 5),
        (22, 99),
    ],
    "cast_roles": [
        (10, 1, "Spy"),
        (10, 1, "Twin"),
        (10, 2, None),
        (11, 2, ""),
        (11, 3, "Cook"),
        (11, 4, "Spy"),
        (12, 1, "Nun"),
    ],
}
ANN_LEE = {"first_name": "Ann", "last_name": "Lee"}
BO_KIM = {"first_name": "Bo", "last_name": "Kim"}

# A report, its parameters, the columns looked at, and their rows.
EXAMPLES = [
    (
        ratings.best_rated_movies,
        {"length": 2},
        "place name",
        [(1, "Ash"), (2, "Cedar")],
    ),
    (ratings.worst_rated_movies, {"length": 1}, "name rank", [("Dune", 3.0)]),
    (
        ratings.best_years,
        {"length": 2},
        "place year avg_rank",
        [(1, 2001, 9.0), (2, 1990, 8.0)],
    ),
    (ratings.best_genre, {}, "genre avg_rank", [("War", 8.0)]),
    (ratings.best_director, {}, "last_name", [("Roe",)]),
    (credits.busiest_directors, {"length": 2}, "place director_id", [(1, 20), (2, 21)]),
    (credits.busiest_actors, {"length": 2}, "actor_id role_count", [(11, 3), (10, 2)]),
    (
        credits.large_cast_movies,
        {"above": 1},
        "name cast_size",
        [("Ash", 3), ("Birch", 2)],
    ),
    (
        credits.most_directed_movies,
        {"length": 1},
        "name director_count",
        [("Cedar", 2)],
    ),
    (credits.prolific_directors, {"at_least": 3}, "director_id", [(20,), (21,)]),
    (
        credits.leading_genre_directors,
        {"genre": "Noir"},
        "place movie_count",
        [(1, 2), (2, 1)],
    ),
    (
        credits.busiest_recent_directors,
        {},
        "director_id movie_count",
        [(21, 3), (20, 1)],
    ),
    (
        credits.busiest_recent_directors,
        {"until": 1999},
        "director_id movie_count",
        [(20, 2)],
    ),
    (credits.self_role_actor_names, {"role": "Spy"}, "last_name", [("Kim",), ("Lee",)]),
    (genres.newest_genre_movies, {"genre": "Noir", "after": 1990}, "name", [("Dune",)]),
    (
        genres.actors_in_all_genres,
        {"genres": ["War", "Noir"]},
        "actor_id",
        [(10,), (11,)],
    ),
    (
        genres.actors_never_in_genre,
        {"genres": ["War", "Noir"]},
        "genre actor_id",
        [("War", 12)],
    ),
    (
        genres.versatile_directors,
        {"at_least": 2},
        "director_id genre_count",
        [(20, 2), (21, 2)],
    ),
    (
        lookups.cast_of_movie,
        {"movie_id": 2},
        "first_name role",
        [("Ann", None), ("Bo", "")],
    ),
    (lookups.roles_of_actor, ANN_LEE, "role", [("Spy",), ("Twin",), (None,), ("Nun",)]),
    (lookups.director_filmography, BO_KIM, "name", [("Cedar",), ("Dune",), ("Elm",)]),
    (lookups.director_collaborators, BO_KIM, "last_name", [("Kim",)]),
    (network.directors_in_own_cast, {}, "last_name", [("Kim",)]),
    (
        network.collaboration_distance,
        BO_KIM,
        "actor_id distance",
        [(11, 0), (10, 1), (12, 2)],
    ),
    (
        network.actor_director_partnerships,
        {"at_least": 2},
        "actor_id director_id shared_movies",
        [(10, 20, 2), (11, 20, 2), (11, 21, 2)],
    ),
]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_reports_give_the_rows_worked_out_by_hand(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    lake = write_lake(tmp_path, **TABLES)

    def check(example):
        report, parameters, columns, rows = example
        found = report(spark, lake, **parameters).select(columns.split())
        assert collect_sorted(found) == sort_rows(rows), report.__name__

    parallel_map(spark, check, EXAMPLES)
