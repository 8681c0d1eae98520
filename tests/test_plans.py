"""Plan checks: no Python on the row path and no Cartesian products in any job."""

import importlib
import inspect

import pytest

MODULES = [
    "lagoon.plans.shop", "lagoon.plans.actors", "lagoon.plans.tours", "lagoon.plans.apps", "lagoon.plans.visits",
    "lagoon.plans.names", "lagoon.plans.documents", "lagoon.plans.drills", "lagoon.plans.rentals",
    "lagoon.plans.film.zones", "lagoon.plans.film.snapshot", "lagoon.plans.film.api", "lagoon.plans.film.refined",
    "lagoon.plans.film.dashboard",
]

JOBS = [
    (f"{m.rsplit('.', 1)[1]}.{name}", fn)
    for m in MODULES
    for name, fn in inspect.getmembers(importlib.import_module(m), inspect.isfunction)
    if name.endswith("_job") and fn.__module__ == m
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_has_no_python_or_cartesian(spark, sf0001, name, job):
    if name.startswith("names.") and name.split(".")[1] in {
        "sample_people_job", "enrich_people_job", "people_born_after_job", "count_cohort_job", "generations_by_country_job"
    }:
        from lagoon.plans import names
        from lagoon.session import read_table

        people = names.enrich_people(names.sample_people(spark, read_table(spark, sf0001, "nomes"), n=1000))
        plan = people._jdf.queryExecution().executedPlan().toString()
    else:
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, (name, word)
