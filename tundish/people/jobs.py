"""Identity and referral analysis jobs that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tundish.journeys import read_journeys
from tundish.people.identity import compute_person_funnel, persons
from tundish.people.referrals import build_referral_trees
from tundish.sources.inputs import read_input


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each linked visitor ID to a person, following identity links transitively."""
    return persons(read_input(spark, data_dir, "identity_links"))


def person_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel, counting each person once across browsers and devices."""
    links = read_input(spark, data_dir, "identity_links")
    return compute_person_funnel(read_journeys(spark, data_dir), links)


def referral_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each referral chain's root and count each referrer's total and paying descendants."""
    return build_referral_trees(
        read_input(spark, data_dir, "referrals"),
        read_input(spark, data_dir, "funnel_events"),
    )
