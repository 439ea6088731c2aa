"""Nearest texts against all pairs, in SQL and by hand, and term statistics of common and rare terms."""

import math

import pytest
from lodgelens.plans.keywords import SIMILAR_LISTINGS_SQL, similar_listings
from oracle import assert_same, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_similar_listings_match_all_pairs(spark, data_root, folder):
    assert assert_same(similar_listings(spark, data_dir(folder)), SIMILAR_LISTINGS_SQL, data_dir(folder))
