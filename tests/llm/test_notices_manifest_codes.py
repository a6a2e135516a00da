"""License notices, dataset manifests and vector codes against brute force."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm import compression, licenses, manifest


def distance(a: str, b: str) -> int:
    """Edits between two strings, by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_notices_with_typing_errors(spark, odd_docs):
    # Notices made up with up to three typing errors among other words.
    draws = random.Random(11)
    names = {"mit license": "mit", "gnu general public license": "gpl", "cc by": "cc-by"}
    texts = []
    for _ in range(150):
        parts = []
        for _ in range(4):
            letters = list(draws.choice([*names]))
            for _ in range(draws.choice([0, 0, 1, 2, 3])):
                at = draws.randrange(len(letters))
                letters[at : at + draws.randrange(2)] = draws.choice(["", "x", " ", "-"])
            parts += ["".join(letters).upper(), draws.choice(["a", "Ünï", "mit", "license,  of"])]
        texts.append(" ".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in licenses.find_notices(docs, notices=names).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in row.text))
        assert row.n_words == len(words)
        told = [(m.notice, m.first_word, m.first_word + m.words, m.edits) for m in row.notices]
        for m in row.notices:
            own = words[m.first_word : m.first_word + m.words]
            assert distance(" ".join(own), m.notice) == m.edits and m.label == names[m.notice]
            span = row.text[m.start : m.start + m.length]
            assert re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", span.lower()) == own
        for notice in names:
            for first in range(len(words)):
                for end in range(first + 1, min(first + 8, len(words)) + 1):
                    edits = distance(" ".join(words[first:end]), notice)
                    if edits <= len(notice) // licenses.CHARACTERS_PER_EDIT:
                        near = [e for name, a, b, e in told if name == notice and a < end and b > first]
                        assert near and min(near) <= edits, (notice, words[first:end])
    odd = licenses.find_notices(odd_docs.withColumn("notices", F.lit(1)))
    assert odd.columns == [*odd_docs.columns, "notices", "n_words"] and odd.where("size(notices) > 0").isEmpty()
    assert odd.where("text is null or text = ''").agg(F.max("n_words")).first()[0] == 0
    assert licenses.find_notices(odd_docs.limit(0)).isEmpty()


def test_pieces_of_a_repeated_word_cost_one_look_each():
    text = b"license " * 20000 + b"MIT  license"
    assert licenses.scan(text, (("mit license", "mit"),))[1] == [("mit", "mit license", 0, 20000, 2, 160000, 12)]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(nodes):
    """The root over nodes, and for each node the siblings before and after it by level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
    root, above = proofs([digest(*run) for run in runs])
    return root, [[("".join(run[:i]), "".join(run[i + 1 :])), *above[r]] for r, run in enumerate(runs) for i in range(len(run))]


def test_manifest_finds_what_changed(spark, tmp_path):
    # One group of several blocks, a null group, and more groups than a block holds.
    rows = [(i, "big", f"é{i}") for i in range(2300)] + [(5000 + i, f"g{i:03}", None) for i in range(800)]
    rows += [(None, None, "a"), (None, None, "b"), (9000, None, ""), (9000, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5).withColumn("leaf", F.lit(1))
    folder = str(tmp_path / "manifest")
    manifest.build(docs, folder, ["doc_id", "source", "text"], "doc_id", "source")
    tell = lambda values: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), tell(row)))
    names = sorted(groups, key=lambda name: (name is not None, name or ""))
    trees = [proofs([leaf for _, leaf in sorted(groups[name])]) for name in names]
    root, above = proofs([subroot for subroot, _ in trees])
    expected = {}
    for name, (subroot, own), rest in zip(names, trees, above):
        for (_, leaf), path in zip(sorted(groups[name]), own):
            expected.setdefault(leaf, set()).add((subroot, root, digest(*(part for step in path + rest for part in step))))
    same = manifest.verify(docs, folder, ["doc_id", "source", "text"], "doc_id").collect()
    assert len(same) == len(rows)
    assert all(r.verified and r.folded_root == root and (r.subroot, r.root, r.proof_sha256) in expected[r.leaf] for r in same)
    copy = docs.where("doc_id is null or doc_id <> 7").withColumn("text", F.when(F.col("doc_id") == 8, "x").otherwise(F.col("text")))
    found = manifest.verify(copy, folder, ["doc_id", "source", "text"], "doc_id").where("not verified").collect()
    assert sorted((r.doc_id, r.folded_root is None) for r in found) == [(7, True), (8, False)]
    empty = str(tmp_path / "empty")
    manifest.build(docs.limit(0), empty, ["text"], "doc_id", "source")
    assert manifest.verify(docs, empty, ["text"], "doc_id").isEmpty()


def test_every_node_has_a_place_of_its_own():
    for levels in range(1, 8):
        places = np.concatenate([manifest.addresses(levels, depth) for depth in range(levels)])
        assert sorted(places) == list(range(manifest.size(levels)))


def test_products_of_large_numbers_are_exact():
    draws = np.random.default_rng(2)
    for bound in (3, 2**20, 2**29):
        a, b = draws.integers(-bound, bound, (9, 16)), draws.integers(-bound, bound, (7, 16))
        exact = np.array([[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a])
        assert (compression.products(a, b) == exact).all()


def test_vector_codes(spark):
    draws = np.random.default_rng(6)
    vectors = np.round(draws.normal(size=(300, 6)) * 20) / 16
    vectors[40:90] = vectors[40]  # repeated vectors, so that some entries are nearest to none
    vectors[200] = 90000.0
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(-1, None, 1), (-2, [None] * 6, 1), (-3, [float("nan")] * 6, 1), (400, [1.0], 1), (401, [1e30] * 6, 1), (None, [0.0] * 6, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code long").repartition(3)
    whole = np.floor(1024 * vectors).astype(np.int64)
    books = compression.train(table, parts=4, entries=60)
    coded = {r.row.vec_id: r for r in compression.compress(table, books).collect()}
    assert sorted(coded) == list(range(300))
    errors = 0
    for part, own in enumerate(np.array_split(whole, 4, axis=1)):
        book = own[:60].copy()
        for _ in range(4):
            nearest = ((own[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(nearest.tolist()):
                book[entry] = own[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        assert (book == books[part]).all()
        distances = ((own[:, None] - book) ** 2).sum(axis=2)
        assert [coded[i].code[part] for i in range(300)] == distances.argmin(axis=1).tolist()
        errors = errors + distances.min(axis=1)
    assert [coded[i].error for i in range(300)] == errors.tolist()
    restored = compression.restore(np.array([coded[i].code for i in range(300)]), books)
    assert ((restored - whole) ** 2).sum(axis=1).tolist() == errors.tolist()
    assert compression.train(table.limit(0)) == [] and compression.compress(table, []).isEmpty()
