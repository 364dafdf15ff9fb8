"""Rows that can't have a match are left out, and no others are needed."""

from tallyflow.operators.prefilter import with_likely_match


def test_keeps_every_match_and_little_else(spark):
    rows, keys = spark.range(100_000).selectExpr("id", "id % 7 AS part"), spark.range(0, 100_000, 50).selectExpr("id", "id % 7 AS part")
    kept = with_likely_match(rows, keys, "id", "part")
    assert kept.columns == ["id", "part"]
    ids = {r.id for r in kept.collect()}
    assert ids >= set(range(0, 100_000, 50)) and len(ids) < 2_100
    assert with_likely_match(rows, keys.limit(0), "id").count() == 0
