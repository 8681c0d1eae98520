import pytest

from lagoon.plans import actors, apps, tours
from tests.oracle import assert_same

CASES = [
    ("actor_with_most_films", actors.actor_with_most_films_job, actors.ACTOR_WITH_MOST_FILMS_SQL),
    ("mean_top_film_gross", actors.mean_top_film_gross_job, actors.MEAN_TOP_FILM_GROSS_SQL),
    ("actor_with_best_average", actors.actor_with_best_average_job, actors.ACTOR_WITH_BEST_AVERAGE_SQL),
    ("top_film_frequency", actors.top_film_frequency_job, actors.TOP_FILM_FREQUENCY_SQL),
    ("actors_by_total_gross", actors.actors_by_total_gross_job, actors.ACTORS_BY_TOTAL_GROSS_SQL),
    ("clean_tours", tours.clean_tours_job, tours.CLEAN_TOURS_SQL),
    ("most_frequent_artist", tours.most_frequent_artist_job, tours.MOST_FREQUENT_ARTIST_SQL),
    ("best_single_year_tour", tours.best_single_year_tour_job, tours.BEST_SINGLE_YEAR_TOUR_SQL),
    ("best_gross_per_show", tours.best_gross_per_show_job, tours.BEST_GROSS_PER_SHOW_SQL),
    ("leader_gross_by_year", tours.leader_gross_by_year_job, tours.LEADER_GROSS_BY_YEAR_SQL),
    ("artists_by_shows", tours.artists_by_shows_job, tours.ARTISTS_BY_SHOWS_SQL),
    ("clean_apps", apps.clean_apps_job, apps.CLEAN_APPS_SQL),
    ("quarantine_uncastable_apps", apps.quarantine_uncastable_apps_job, apps.QUARANTINE_UNCASTABLE_APPS_SQL),
    ("app_duplicate_rows", apps.app_duplicate_rows_job, apps.APP_DUPLICATE_ROWS_SQL),
    ("most_installed_apps", apps.most_installed_apps_job, apps.MOST_INSTALLED_APPS_SQL),
    ("app_category_share", apps.app_category_share_job, apps.APP_CATEGORY_SHARE_SQL),
    ("priciest_app", apps.priciest_app_job, apps.PRICIEST_APP_SQL),
    ("apps_with_content_rating", apps.apps_with_content_rating_job, apps.APPS_WITH_CONTENT_RATING_SQL),
    ("most_reviewed_apps", apps.most_reviewed_apps_job, apps.MOST_REVIEWED_APPS_SQL),
    ("best_rated_apps", apps.best_rated_apps_job, apps.BEST_RATED_APPS_SQL),
    ("top_app_in_category", apps.top_app_in_category_job, apps.TOP_APP_IN_CATEGORY_SQL),
    ("apps_above_mean_price", apps.apps_above_mean_price_job, apps.APPS_ABOVE_MEAN_PRICE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
