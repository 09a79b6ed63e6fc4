from collections import Counter

from tickwright.llm import sharding


def test_shards_match_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 40)
    rows = [(i, "t" * (i % 7), "hot" if i % 3 else f"s{i % 4}") for i in range(1003)] + [(5, None, None), (5, None, None), (None, "x", "alone")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), 8).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == k) == list(range(n)) for k, n in sizes.items())
    for source in ("hot", "s0", "s3"):
        each = Counter(r.shard for r in found if r.source == source)
        assert max(each.values()) - min(each[k] for k in range(8)) <= 2


def test_few_or_no_rows(spark):
    few = sharding.shard_documents(spark.createDataFrame([(1, "é", "a"), (2, "", "b")], "doc_id bigint, text string, source string"))
    assert sorted((r.doc_id, r.size, r.slot) for r in few.collect()) == [(1, 3, 0), (2, 1, 0)]
    assert sharding.shard_documents(few.limit(0).selectExpr("doc_id", "'' as text", "source")).count() == 0
