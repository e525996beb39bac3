"""Title vocabulary and count columns on small hand-made visits."""

from carelift.operators import titles as T


def _wide(spark, rows, max_columns, ratios=False):
    web = spark.createDataFrame(rows, "member_id long, title string")
    visits = T.title_visits(web)
    vocab = T.fit_title_vocabulary(visits, max_columns)
    return vocab, T.title_vectors(visits.join(vocab.table, "title"), vocab).select("member_id", *T.title_columns(vocab, ratios))


def test_each_title_has_its_column(spark):
    vocab, wide = _wide(spark, [(1, "Sleep"), (1, "Sleep"), (1, None), (2, "Diet")], 10)
    assert vocab.exact and vocab.size == 3
    got = {r["member_id"]: list(r)[1:] for r in wide.collect()}
    assert got == {1: [1, 0, 2], 2: [0, 1, 0]}  # in the order '', Diet, Sleep


def test_shares_sum_to_one(spark):
    _, wide = _wide(spark, [(1, "a"), (1, "a"), (1, "b"), (1, "c"), (2, "b")], 10, ratios=True)
    got = {r["member_id"]: list(r)[1:] for r in wide.collect()}
    assert got == {1: [0.5, 0.25, 0.25], 2: [0.0, 1.0, 0.0]}


def test_many_titles_share_columns_and_keep_their_own_counts(spark):
    rows = [(i % 3, f"title {i}") for i in range(6000)] + [(0, "title 0")]
    vocab, wide = _wide(spark, rows, 8)
    assert not vocab.exact and vocab.size == 6000
    for r in wide.collect():
        own = r["web_title_counts"]
        assert len(own) == 2000 and sum(own.values()) == sum(r[c] for c in vocab.columns())
        assert own.get("title 0", 2) == 2


def test_most_visited_titles_keep_their_columns_among_many(spark):
    rows = [(i % 3, f"title {i}") for i in range(500)] + [(1, "Sleep")] * 9 + [(2, "Group 0")] * 5
    vocab, wide = _wide(spark, rows, 3)
    assert vocab.slugs == ("Group_0", "Sleep", "group__0")  # the shared column's name is still free
    got = {r["member_id"]: list(r)[1:4] for r in wide.collect()}
    assert got == {0: [0, 0, 167], 1: [0, 9, 167], 2: [5, 0, 166]}


def test_concentration_counts_titles_without_visits(spark):
    members = spark.createDataFrame([(1,), (2,), (3,)], "member_id long")
    web = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (1, "b"), (2, "c"), (9, "d")], "member_id long, title string")
    got = {r["member_id"]: r for r in T.title_concentration(members, web).collect()}
    assert got[1]["web_title_top1_share"] == 0.75 and got[1]["web_title_top3_share"] == 1.0
    assert abs(got[1]["web_title_gini"] - (2 * (3 * 1 + 4 * 3) / (4 * 4) - 5 / 4)) < 1e-12
    assert got[2]["web_title_entropy"] == 0.0
    assert list(got[3])[1:] == [0.0] * 5
