"""Texts and customers that differ by a typing error or two, against comparing all pairs."""

import random
from itertools import combinations

from tillroll.operators.edits import DROPS, near_rows, within_two_edits
from tillroll.plans import customers

from bakery import bakery, tables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def mistyped(rng: random.Random, text: str, times: int) -> str:
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "b", "é", "𝄞"]) + text[at + rng.randrange(2) :]
    return text


def test_finds_all_pairs_within_two_edits(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé𝄞") for _ in range(n)) for n in (1, 2, 3, 5, 8, 13, 21, 22, 23, 24, 25, 26, 27, 40, 300)]
    texts = {mistyped(rng, word, times) for word in words for times in (0, 1, 1, 1, 2, 2, 2, 3)} - {""}
    expected = {frozenset((a, b)): edits(a, b) for a, b in combinations(texts, 2) if edits(a, b) <= 2}
    rows = spark.createDataFrame([(text,) for text in [*texts, *texts, "", None]], "word string")
    found = within_two_edits(rows, "word").collect()
    assert len(found) == len(expected) > 100
    assert {frozenset(r[:2]): r[2] for r in found} == expected


def test_rows_sharing_a_text_are_not_paired(spark):
    # Made-up addresses: a mistyped one beside many rows of the right one.
    rows = [(n, "front.desk@post.test") for n in range(3000)] + [(-1, "front.desk@post.tst"), (-2, "else@post.test")]
    found = near_rows(spark.createDataFrame(rows, "id long, word string"), "word")
    assert {tuple(sorted(r)) for r in found.select("id_a", "id_b").distinct().collect()} == {(-1, n) for n in range(3000)}


def test_few_copies_of_a_text_serve_all_its_rests():
    assert len(DROPS) == 15
    assert sum(drops.shape[1] for drops in DROPS.values()) == 24 * 23 // 2


def test_similar_customers(spark):
    # Made-up people; the same one may have registered under a mistyped address.
    rows = bakery()
    rows["customers"] = [
        (1, "Ada Brook", "ada.brook@post.test", None, None, None),
        (2, "ADA BROOK ", " Ada.Brok@post.test", None, None, None),  # one edit
        (3, "Ada Brooks", "ada.brok@pots.test", None, None, None),  # three from 1, two from 2
        (4, "Ada Brook", "ada.brook@post.test", None, None, None),  # the email of 1
        (5, "Bo Lind", "ada.brook@post.tes", None, None, None),  # another name
        (6, None, "ada.brook@post.tes", None, None, None),
        (7, "Ada Brook", "  ", None, None, None),
    ]
    found = customers.similar_customers(tables(spark, rows)).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1, 0), (2, 3, 2, 1), (2, 4, 1, 0)]
