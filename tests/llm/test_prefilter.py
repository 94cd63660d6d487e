from lotwatch.llm.prefilter import may_match


def test_keeps_all_matches_and_drops_most_others(spark):
    rows = spark.range(20_000).selectExpr("id - 100 as k", "'x' as text")
    keys = rows.where("k % 10 = 0").select("k").union(spark.sql("select cast(null as bigint)"))
    got = {r.k for r in may_match(rows, keys, "k").collect()}
    want = {k for k in range(-100, 19_900) if k % 10 == 0}
    assert want <= got and len(got) < 1.05 * len(want)
    assert may_match(rows, keys.limit(0), "k").isEmpty()
