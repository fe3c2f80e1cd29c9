"""Test the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from cinelake.films import credits, genres, lookups, ratings, totals
from cinelake.grading import history, scores
from cinelake.session import create_isolated_session
from cinelake.traces import query_plans, replies, timing
from tests import test_film_reports, test_log_reports
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def plan(shuffling_spark, small_lake):
    session = create_isolated_session(
        shuffling_spark, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    return lambda job: get_executed_plan(job(session, small_lake))


@pytest.mark.parametrize(
    "job", test_film_reports.JOBS + test_log_reports.JOBS, ids=lambda job: job.__name__
)
def test_reports_avoid_forced_broadcasts_cross_joins_and_python_udfs(plan, job):
    assert not re.search("Broadcast|Cartesian|EvalPython", plan(job))


@pytest.mark.parametrize(
    "job, pushed",
    [
        (lookups.movie_by_id, "EqualTo(id,1234)"),
        (lookups.movie_searches, "StringStartsWith(name,Zarvoth Saga)"),
        (lookups.director_collaborators, "In(id, ["),
        (credits.self_role_actor_names, "EqualTo(role,Himself)"),
        (genres.newest_genre_movies, "GreaterThan(year,1990)"),
        (replies.retry_stats, "EqualTo(stage_no,3)"),
    ],
)
def test_filters_are_pushed_down(plan, job, pushed):
    assert pushed in "".join(re.findall(r"PushedFilters: .*", plan(job)))


@pytest.mark.parametrize(
    "job, unread",
    [
        (credits.largest_cast, "role"),
        (ratings.best_genre, "name"),
        (scores.latency_summary, "question"),
        (history.question_failure_profile, "answer"),
    ],
)
def test_unused_columns_are_pruned(plan, job, unread):
    assert unread not in "".join(re.findall(r"ReadSchema: .*", plan(job)))


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (lookups.people_searches, 0),
        (ratings.best_rated_movies, 0),
        (totals.oldest_and_newest_movies, 0),
        (totals.movies_per_year, 1),
        (timing.stage_durations, 1),
        (credits.busiest_directors, 2),
    ],
)
def test_shuffle_count_is_minimal(plan, job, shuffles):
    assert plan(job).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "job",
    [
        lookups.credits_of_title,
        lookups.director_filmography,
        lookups.movie_genre_sample,
        ratings.high_rated_years,
        totals.release_years,
    ],
)
def test_lookups_and_small_rankings_skip_materialization(
    shuffling_spark, small_lake, job
):
    assert all(
        small_lake.name in file
        for file in job(shuffling_spark, small_lake).inputFiles()
    )


def test_each_json_plan_is_parsed_once(plan):
    assert plan(query_plans.plan_table_usage).count("from_json") == 1
