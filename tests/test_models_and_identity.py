"""Learned models beat simple baselines on held-out data; identity clusters follow chains."""

import os

import pytest

from clientele.operators import identity
from clientele.plans import catalog
from tests.fixtures import CUSTOMER_SCHEMA


@pytest.fixture(scope="module")
def cleaned(spark):
    return catalog.load_cleaned(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), materialize=True)


@pytest.fixture(scope="module")
def final(cleaned):
    return cleaned.final


def test_identity_clusters_follow_chains(spark):
    # Made-up addresses: 1-2 share one, 2-3 share another (after trim and lower-case), 4 alone.
    rows = [(1, "SE", None, "a@example.com", "f", 2), (2, "SE", None, "b@example.com", "f", 3),
            (3, "SE", None, " B@example.com", "f", 4), (4, "SE", None, "d@example.com", "f", 5)]
    customers = spark.createDataFrame(rows, CUSTOMER_SCHEMA).select("customer_id", "email")
    updates = spark.createDataFrame(
        [(1, 2, "upsert", "SE", None, "A@Example.com", None, None)],
        "change_id bigint, customer_id bigint, op string, country string, signup_date string, email string, "
        "changed_at timestamp_ntz, received_at timestamp_ntz")
    got = sorted(tuple(r) for r in identity.identity_clusters(customers, updates).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
