"""Tests for the Bloom filter and the Bloom filter join."""

import pytest

from countyweave.llm import bloom
from tests.support import assert_same_rows


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = bloom.build_bloom_filter(spark.range(0, 60_000, 10), "id")
    unmatched, candidates = bloom_filter.split(spark.range(60_000), "id")
    assert unmatched.filter("id % 10 = 0").isEmpty()
    assert 6_000 <= candidates.count() < 6_600


def test_duplicate_filter_matches_all_duplicates_and_few_unique_keys(spark):
    df = spark.range(20_000).union(spark.range(100))
    unmatched, candidates = bloom.filter_of_repeats(df, "id").split(df, "id")
    assert unmatched.filter("id < 100").isEmpty()
    assert 200 <= candidates.count() < 600


def test_size_capped_filter_has_no_false_negatives(spark):
    bloom_filter = bloom.build_bloom_filter(spark.range(5_000), "id", max_bytes=300)
    assert bloom_filter.pages.count() * bloom.WORDS_PER_PAGE * 8 <= 300
    assert bloom_filter.split(spark.range(5_000), "id")[0].isEmpty()


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 7, nullif(id, 1)) AS key", "id"
    )
    lookup_df = spark.range(0, 400, 7).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        bloom.bloom_filter_join(skewed_df, lookup_df, ["key"], how, hot_keys=True),
        skewed_df.join(lookup_df, "key", how),
    )
