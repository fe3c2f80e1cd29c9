from collections import Counter

import pytest

from cinelake.films import (
    audit,
    credits,
    derived,
    genres,
    lookups,
    network,
    ratings,
    totals,
)
from tests.support import collect_sorted, run_sql, write_lake

JOBS = [
    audit.link_integrity_audit,
    credits.actors_in_most_movies,
    credits.busiest_actors,
    credits.busiest_directors,
    credits.busiest_recent_directors,
    credits.large_cast_movies,
    credits.largest_cast,
    credits.leading_genre_directors,
    credits.most_directed_movies,
    credits.prolific_directors,
    credits.self_role_actor_names,
    derived.director_genre_refresh,
    derived.movie_summary_table,
    derived.people_full_names,
    genres.actors_in_all_genres,
    genres.actors_never_in_genre,
    genres.genre_actor_names,
    genres.genre_director_names,
    genres.most_versatile_actor,
    genres.movies_without_genre,
    genres.newest_genre_movies,
    genres.versatile_directors,
    lookups.cast_of_movie,
    lookups.credits_of_title,
    lookups.director_collaborators,
    lookups.director_filmography,
    lookups.movie_by_id,
    lookups.movie_searches,
    lookups.people_searches,
    lookups.roles_of_actor,
    network.actor_director_partnerships,
    network.directors_in_own_cast,
    ratings.best_director,
    ratings.best_genre,
    ratings.best_rated_in_genre,
    ratings.best_rated_movies,
    ratings.best_years,
    ratings.directors_without_low_ratings,
    ratings.genre_mean_rating,
    ratings.genres_above_baseline,
    ratings.high_rated_years,
    ratings.movies_above_baseline_year,
    ratings.worst_rated_movies,
    ratings.years_all_rated_high,
    totals.catalog_totals,
    totals.genre_sizes_in_year,
    totals.movies_per_genre,
    totals.movies_per_year,
    totals.oldest_and_newest_movies,
    totals.rating_coverage,
    totals.release_years,
    totals.repeated_titles,
]


def test_rankings_are_sorted_by_place(spark, lake):
    for job in (totals.release_years, totals.movies_per_genre, credits.busiest_actors):
        places = [row.place for row in job(spark, lake).collect()]
        assert places == list(range(1, len(places) + 1))


def test_sample_is_subset_of_movie_genre_pairs(setting):
    session, lake = setting
    _, pairs = run_sql(
        lake,
        "SELECT movie_id, name, genre FROM movies JOIN movies_genres ON movie_id = id",
    )
    sample_df = lookups.movie_genre_sample(session, lake)
    sample_counts = Counter(collect_sorted(sample_df))
    assert sample_df.columns == ["movie_id", "name", "genre"]
    assert sample_counts.total() == min(50, len(pairs))
    assert sample_counts <= Counter(pairs)


def test_sample_reaches_size_when_first_genre_rows_are_unmatched(
    shuffling_spark, tmp_path
):
    genre_rows = [(movie_id, "Drama") for movie_id in range(500)]
    lake = write_lake(
        tmp_path, movies=[(499, "Last", 2000, None)], movies_genres=genre_rows
    )
    sample_df = lookups.movie_genre_sample(shuffling_spark, lake, size=1)
    assert collect_sorted(sample_df) == [(499, "Last", "Drama")]


def test_approx_actor_counts_are_within_tolerance(setting):
    session, lake = setting
    _, exact_counts = run_sql(
        lake,
        """
        SELECT genre, (floor(year / 10) * 10)::INT, count(DISTINCT actor_id)
        FROM cast_roles JOIN movies_genres USING (movie_id) JOIN movies ON id = movie_id
        WHERE actor_id IS NOT NULL AND year IS NOT NULL AND genre IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted(totals.approx_actors_per_genre(session, lake))
    }
    assert estimates.keys() == {row[:2] for row in exact_counts}
    for genre, decade, actor_count in exact_counts:
        assert abs(estimates[genre, decade] - actor_count) <= max(2, 0.05 * actor_count)


def test_never_in_genre_treats_nulls_as_unknown(spark, tmp_path):
    lake = write_lake(
        tmp_path,
        actors=[(1, "In", "It", "M"), (2, "Not", "In", "F"), (None, "No", "Id", "F")],
        movies_genres=[(10, "Known cast"), (11, "Unknown cast"), (None, "No cast")],
        cast_roles=[(1, 10, ""), (None, 11, ""), (2, None, "")],
    )
    genre_names = ["Known cast", "Unknown cast", "No cast"]
    result_df = genres.actors_never_in_genre(spark, lake, genres=genre_names)
    assert collect_sorted(result_df.select("genre", "actor_id")) == [
        ("Known cast", 2),
        ("No cast", 1),
        ("No cast", 2),
        ("No cast", None),
    ]


def test_rating_filters_include_unrated_directors_but_exclude_unrated_years(
    spark, tmp_path
):
    lake = write_lake(
        tmp_path,
        movies=[(1, "a", 2000, None), (2, "b", 2001, 8.0), (3, "c", 2001, None)],
        directors=[(1, "Only", "Unrated"), (2, "No", "Movie")],
        movies_directors=[(1, 1)],
    )
    assert ratings.directors_without_low_ratings(spark, lake).count() == 2
    assert collect_sorted(ratings.years_all_rated_high(spark, lake)) == [(2001,)]


def test_rating_search_finds_single_precision_values(spark, tmp_path):
    lake = write_lake(tmp_path, movies=[(1, "a", None, 9.9)])
    assert collect_sorted(lookups.movie_searches(spark, lake, rating=9.9)) == [
        ("rating", 1, "a")
    ]


def test_lake_accepts_path_template_or_mapping_of_paths_and_dataframes(
    spark, small_lake
):
    movies = spark.read.parquet(str(small_lake / "movies.parquet"))
    movies = movies.selectExpr(
        "'extra' AS note", "double(rank)", "bigint(year)", "name", "id"
    )
    tables = {
        "movies": movies,
        "movies_genres": str(small_lake / "movies_genres.parquet"),
    }
    expected = collect_sorted(ratings.best_genre(spark, small_lake))
    assert collect_sorted(ratings.best_genre(spark, tables)) == expected
    assert (
        collect_sorted(ratings.best_genre(spark, small_lake / "{table}.parquet"))
        == expected
    )


@pytest.mark.parametrize("genre_count", [0, 100])
def test_genre_reports_handle_zero_or_many_genres(spark, tmp_path, genre_count):
    lake = write_lake(
        tmp_path,
        actors=[(1, "A", "B", "F")],
        cast_roles=[(1, 0, ""), (1, 1, "")],
        movies_genres=[
            (0, None),
            *[(i % 2, f"Genre {i}") for i in range(genre_count)] * 2,
        ],
    )
    assert collect_sorted(genres.most_versatile_actor(spark, lake)) == [
        (1, "A", "B", genre_count)
    ]
    names = [f"Genre {i}" for i in range(100)]
    assert genres.actors_in_all_genres(spark, lake, genres=names).count() == (
        genre_count == 100
    )
    assert (
        genres.actors_never_in_genre(spark, lake, genres=names).count()
        == 100 - genre_count
    )
