from collections import defaultdict

from pyspark.sql import functions as F

from rosterspark.llm.mixing import apportion, mix_sources, mixed_documents


def dealt(votes, seats):
    """Seats one by one, each to the highest quotient."""
    won = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    return won


def test_seats_equal_those_dealt_one_by_one(spark):
    for votes, seats in (([53, 24, 23], 7), ([1000, 1, 1, 1, 1], 50), ([5, 5, 5], 4), ([10, 0, 3], 0), ([7], 9)):
        rows = spark.createDataFrame([(i, float(v)) for i, v in enumerate(votes)], "id long, votes double")
        found = apportion(rows, "votes", F.lit(seats), [], ["id"], "won").orderBy("id").collect()
        assert [r["won"] for r in found] == dealt(votes, seats)


def test_sources_meet_their_targets(spark, no_rows):
    rows = [(i, "w " * (i % 40), ["a", "b", "b", "b", None][i % 5]) for i in range(2000)] + [(5000, None, "a"), (5001, "x y", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(docs, shard_words=2000).collect()
    assert sorted(map(tuple, mix)) == sorted(map(tuple, mix_sources(docs, shard_words=2000).collect()))
    taken, size, target, source = defaultdict(int), defaultdict(int), {}, {r[0]: r[2] for r in rows}
    for r in mix:
        assert r["taken"] <= 3 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        size[source[r["doc_id"]]] += r["size"]
        target[source[r["doc_id"]]] = r["target"]
    # Weights are 1, 2, 3 and 1; the tiny source stops at three times its size.
    total = sum(size.values())
    assert target["tiny"] == 6
    left = total - 6
    assert all(abs(target[s] - left * w / 4) < 1e-6 for s, w in (("a", 1), ("b", 2), (None, 1)))
    assert all(abs(taken[s] - target[s]) <= 64 for s in taken)
    assert mix_sources(no_rows).count() == 0


def test_mixed_documents_hold_the_words_taken(spark):
    docs = spark.createDataFrame([(i, f"a{i}  b c\nd e ", "pq"[i > 3]) for i in range(40)], "doc_id long, text string, source string")
    taken = sum(r["taken"] for r in mix_sources(docs, block_words=3).collect())
    mixed = mixed_documents(docs, block_words=3)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == taken
