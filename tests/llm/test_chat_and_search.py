import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import chat, top_k


def test_conversations_read_back(spark):
    # Turns made up to look like the format's own control strings.
    rows = [
        (1, 0, "user", "<|end|>\n<\\|"), (1, 1, "user", "<|next|>"), (1, 2, "assistant", "<|turn:x|>|\\>"), (1, 3, "assistant", ""),
        (2, None, None, None), (2, 1, "a|>b", "\\"), (2, 1, "a|>b", "\\"), (None, 0, "assistant", "<<||>>|"),
    ]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(talks.withColumn("turns", F.lit(1)))
    found = {r.conv_id: r for r in out.select("conv_id", chat.read_turns(chat.formatted()).alias("turns"), chat.loss_text().alias("loss"), chat.formatted().alias("text")).collect()}
    for key in (1, 2, None):
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == key]
        assert [tuple(turn) for turn in found[key].turns] == own
        assert found[key].loss == "".join(text for role, text in own if role == "assistant")
    assert found[1].text.count("<|turn:") == 2  # adjacent turns of a role are one message
    assert chat.format_conversations(talks.limit(0)).isEmpty()


def test_top_k_against_all_products(spark):
    draws = np.random.default_rng(4)
    vectors = np.round(draws.normal(size=(700, 8)), 1)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [None] * 8), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8), (1200, [1.0, 2.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in top_k.top_k(table, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(256 * vectors).astype(int)
    for query in range(0, 700, 50):
        scores = whole @ whole[query]
        assert found.pop(query) == [(i, scores[i]) for i in sorted(set(range(700)) - {query}, key=lambda i: (-scores[i], i))[:5]]
    assert not found
    assert top_k.top_k(table.limit(0), F.lit(True)).isEmpty()


def test_threshold_stops_early_with_the_same_answer():
    draws = np.random.default_rng(8)
    vectors = (1000 * draws.exponential(size=(5000, 3)) ** 3).astype(int)
    lists = top_k.SortedLists(np.arange(5000), vectors)
    for query in ([1, 1, 1], [3, -1, 0], [0, 0, 0]):
        keys, scores = lists.best(-1, np.array(query), 5)
        best = np.argsort(-(vectors @ query), kind="stable")[:5]
        assert keys.tolist() == best.tolist() and scores.tolist() == (vectors @ query)[best].tolist()
