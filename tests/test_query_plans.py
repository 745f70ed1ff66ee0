"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest

from reelcast.features.fitted import FittedFeatures
from reelcast.features.profile import build_film_profiles
from reelcast.operators import corrections, ratings
from reelcast.plans import baseline, film_features, names
from reelcast.sources.inputs import Inputs
from reelcast.sources.schemas import SPLITS
from reelcast.sources.store import Store
from reelcast.sources.workspace import materialize
from tests.helpers import get_query_plan, settings

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


def build_profiles(inputs: Inputs):
    corrections_df = corrections.latest_corrections(inputs.corrections())
    return build_film_profiles(
        inputs.films(), ratings.resolve_ratings(inputs.ratings()), corrections_df
    )


def get_shuffled_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput .*", plan)))
    )


@pytest.fixture(scope="module")
def fitted(spark, odd_dir):
    profiles = materialize(build_profiles(Inputs(spark, odd_dir)))
    return FittedFeatures.fit(profiles, Store(spark)), profiles


@pytest.mark.usefixtures("without_broadcasts")
def test_text_columns_are_parsed_once_per_table_and_never_shuffled(spark, odd_dir):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_query_plan(build_profiles(Inputs(spark, odd_dir)))
    assert (
        plan.count("regexp_extract_all(crew#")
        == plan.count("regexp_extract_all(cast_list#")
        == len(SPLITS)
    )
    assert {"id", "crew_count"} <= get_shuffled_columns(plan)
    assert not {"crew", "cast_list", "keywords", "overview"} & get_shuffled_columns(
        plan
    )


def test_small_fitted_tables_are_applied_without_shuffles_or_python_udfs(fitted):
    features, profiles = fitted
    plan = get_query_plan(features.transform(profiles).vectors())
    assert not get_shuffled_columns(plan) and not re.search(
        "Python|Window|Cartesian|NestedLoop", plan
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_only_the_two_yearly_lookups_are_broadcast_unconditionally(fitted):
    features, profiles = fitted
    plan = get_query_plan(features.transform(profiles).rows, "simple")
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["release_year"] * 2
    assert "SinglePartition" not in plan


def test_feature_matrix_codegen_stays_below_huge_method_limit(spark, fitted):
    features, profiles = fitted
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            get_query_plan(features.transform(profiles).rows, "codegen"),
        )
    assert max(map(int, sizes)) < HUGE_METHOD_LIMIT


@pytest.mark.parametrize(
    ("job", "needed"),
    [
        (film_features.release_date_features, {"id", "release_date"}),
        (film_features.approx_median_budget_by_year, {"budget", "release_date"}),
        (
            baseline.linear_fold_average,
            {"id", "budget", "popularity", "runtime", "revenue"},
        ),
        (
            names.approx_frequent_names,
            {"production_companies", "keywords", "cast_list", "crew"},
        ),
    ],
)
def test_job_prunes_unused_columns(spark, odd_dir, job, needed):
    schemas = " ".join(
        re.findall("ReadSchema: (.*)", get_query_plan(job(spark, odd_dir)))
    )
    assert set(re.findall(r"(\w+):", schemas)) == needed
