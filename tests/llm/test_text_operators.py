"""The corpus operators on small made-up rows, against brute force, other libraries and
exact round trips."""

import base64
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup, token_counts, token_files, toxicity

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("large_groups", [1, 30, 1000])
def test_exact_duplicates(spark, odd_docs, monkeypatch, large_groups):
    # With 1 no group counts as large, with 1000 all of this small table's do.
    monkeypatch.setattr(exact_dedup, "LARGE_GROUPS", large_groups)
    digest = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    rows = exact_dedup.duplicate_groups(odd_docs).collect()
    groups = {}
    for row in odd_docs.collect():
        groups.setdefault(digest(row.text), []).append(row.doc_id)
    assert len(rows) == odd_docs.count()
    for row in rows:
        keys = [k for k in groups[row.text_sha256] if k is not None]
        assert (row.keep_id, row.group_size) == (min(keys, default=None), len(groups[row.text_sha256]))
    assert sum(row.kept for row in rows) == len(groups)
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(odd_docs.limit(0)).isEmpty() and exact_dedup.drop_duplicates(odd_docs.limit(0)).isEmpty()


def test_byte_bpe_equals_the_library_and_decodes(spark, odd_docs):
    with open(byte_bpe.rank_file(), "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draws = random.Random(3)
    texts = ["".join(draws.choices("'''   \n\tsstdmrelv Av1२é!?… 　🙂\x1c", k=draws.randrange(30))) for _ in range(3000)]
    docs = odd_docs.select("doc_id", "text").unionAll(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    encoded = byte_bpe.encode(docs.withColumn("copy", F.col("text")))
    for row in encoded.collect():
        assert row.ids == library.encode_ordinary(row["copy"] or "")
        assert row.offsets == list(itertools.accumulate([len(library.decode_single_token_bytes(i)) for i in row.ids], initial=0))[:-1]
    assert byte_bpe.decode(encoded).where(F.col("decoded") != F.coalesce("copy", F.lit("")).cast("binary")).isEmpty()
    assert byte_bpe.encode(odd_docs).columns == ["doc_id", "source", "row", "kept", "a.b", "ids", "offsets"]
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0))).isEmpty()


def test_words_encoded_apart_equal_the_whole_text():
    library = Tokenizer.from_file(token_files.tokenizer_file())
    library.encode_special_tokens = True
    words_of = token_files.WordIds(token_files.tokenizer_file(), most=500)
    draws = random.Random(7)
    marks = "İ\u0329\u0307\u0301ßǅΣς\u0345eAi,.'1 \n\xa0\u3000\u200b\U0001d400가\u1100\u1161क\u094d🙂Åﬁ\x85\x1c\xad\u2028"
    texts = ["".join(draws.choices(marks, k=draws.randrange(1, 9))) for _ in range(4000)]
    texts += ["".join(chr(draws.choice([draws.randrange(32, 0xD7FF), draws.randrange(0xE000, 0x1FFFF)])) for _ in range(5)) for _ in range(4000)]
    for first in range(0, len(texts), 50):
        some = texts[first : first + 50]
        for text, ids in zip(some, words_of.encode([text.encode() for text in some]), strict=True):
            assert np.frombuffer(ids, words_of.kind).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_letters_with_marks_behind_them_are_encoded_once():
    library = Tokenizer.from_file(token_files.tokenizer_file())
    words_of, given = token_files.WordIds(token_files.tokenizer_file()), []

    class Watched:
        """Notes each text that the tokenizer gets."""

        def encode(self, text, **options):
            given.append(text)
            return library.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return library.encode_batch_fast(texts, **options)

    words_of.tokenizer = Watched()
    stems = ["haus", "ährbar", "übung"]
    marks = ["", "'", "...", "=", '!"', "?)", "_", "'s", "'!"]
    text = " ".join(stem + mark for mark in marks for stem in stems)
    (ids,) = words_of.encode([text.encode()])
    assert np.frombuffer(ids, words_of.kind).tolist() == library.encode(text, add_special_tokens=False).ids
    # Once by itself and once before the letter of "'s".
    assert "".join(given).count("haus") == 2


def test_token_files_round_trip(spark, odd_docs, tmp_path):
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    tokenizer.encode_special_tokens = True
    token_files.write(odd_docs, str(tmp_path / "files"))
    rows = sorted(token_files.read(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    keys = [r.key for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    ids = [tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
    want = [(*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1) for r in odd_docs.collect()]
    assert sorted(ids) == sorted(want)
    assert [r.start for r in rows] == list(itertools.accumulate(map(len, ids), initial=0))[:-1]
    token_files.write(odd_docs.limit(0), str(tmp_path / "none"))
    assert token_files.read(spark, str(tmp_path / "none")).isEmpty()


def test_packed_numbers_come_back():
    values = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack(*token_files.pack(values[:n]), n).tolist() == values[:n].tolist()


def test_token_counts_against_all_splits():
    pieces = {"▁": -4.0, "▁a": -3.0, "a": -2.0, "ab": -2.5, "b": -2.0, "aba": -3.5, "▁ab": -5.5}
    trie = token_counts.Trie(pieces, most=20)

    def brute(word):
        best = {0: (0.0, 0)}
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[end - 1][0] + token_counts.UNKNOWN_BYTE * size, -best[end - 1][1] - size)]
            options += [(best[s][0] + pieces[word[s:end]], -best[s][1] - 1) for s in range(end) if word[s:end] in pieces]
            total, count = max(options)
            best[end] = total, -count
        return best[len(word)][1]

    for n in range(1, 7):
        for word in map("".join, itertools.product("abé", repeat=n)):
            assert trie.insert("▁" + word) == brute("▁" + word)


def test_token_counts_of_odd_texts(odd_docs):
    rows = token_counts.token_counts(odd_docs).collect()
    assert sorted(r.n_words for r in rows) == sorted(len(words(r.text)) for r in odd_docs.collect())
    assert all(r.n_tokens >= r.n_words for r in rows)
    assert token_counts.token_counts(odd_docs.limit(0)).isEmpty()


def test_mix_reaches_targets_and_repeats(spark, odd_docs):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50 + 1).cast("int")).alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 > 0, F.concat(F.lit("s"), F.col("id") % 4)).alias("source"),
    )
    rows = mixing.mixed_sizes(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sums, targets, sizes = {}, {}, {}
    for r in rows:
        key = source[r.doc_id]
        sums[key] = sums.get(key, 0) + r.taken
        targets[key], sizes[key] = r.target, r.source_size
        assert r.copies <= 2 and r.taken == r.copies * r.size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[k] <= 2 * sizes[k] and abs(sums[k] - targets[k]) <= 50 for k in sums)
    # Shares follow the weights 3, 1, 2 by name (null last) wherever the limit allows.
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), itertools.cycle((3, 1, 2))))
    free = {round(targets[k] / weight[k], 6) for k in sizes if targets[k] < 2 * sizes[k]}
    assert len(free) <= 1 and all(2 * sizes[k] / weight[k] <= max(free, default=1e18) for k in sizes if targets[k] == 2 * sizes[k])
    assert mixing.mix(docs).count() == sum(r.copies for r in rows)
    assert sorted(mixing.mixed_sizes(docs).collect()) == sorted(rows)
    assert mixing.mixed_sizes(odd_docs).count() == odd_docs.count() and mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix(odd_docs.limit(0)).isEmpty()


def near_texts():
    """Made up: families of texts that differ in ever more words, and unrelated ones."""
    draws = random.Random(7)
    word = lambda: "".join(draws.choices("abcdefgh", k=6))
    texts = ["one two", "one two", "ONE two", "three", None, "", " "]
    for family in range(12):
        base = [word() for _ in range(120)]
        for copy in range(8):
            changed = list(base)
            for i in draws.sample(range(120), copy % 5):
                changed[i] = word()
            texts.append(" ".join(changed))
    return texts


def test_near_duplicates_against_all_pairs(spark, odd_docs):
    texts = near_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        own = [w.lower() for w in words(text)]
        sets.append({tuple(own[i : i + 5]) for i in range(max(len(own) - 4, 1))} if own else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }
    assert near_dedup.drop_near_duplicates(docs).count() == len(set(group))
    assert near_dedup.near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_dedup.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_dedup.near_duplicates(docs.limit(0)).isEmpty()


def test_near_duplicates_within_a_family_of_texts_from_one_template(spark):
    # Texts made up from a common passage of 304 words and 60 own ones: 0.71 between any
    # two. The last 80 also repeat 11 own words of an earlier one, which makes 0.76.
    common = " ".join(f"c{i}" for i in range(304))
    own = [[f"w{d}x{i}" for i in range(60)] for d in range(400)]
    for d in range(320, 400):
        own[d][:11] = own[d - 320][:11]
    docs = spark.createDataFrame([(d, f"{common} {' '.join(words)}") for d, words in enumerate(own)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {d: d - 320 if d >= 320 else d for d in range(400)}


def test_neighbours_are_found_across_partitions(spark):
    texts = [(i, text) for i, text in enumerate(near_texts()) if text]
    signed = near_dedup.signatures(spark.createDataFrame(texts, "key long, text string")).where("n_shingles > 0").checkpoint()
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    found = []
    try:
        for partitions in ("1", "97"):
            for name, value in (settings | {"spark.sql.shuffle.partitions": partitions}).items():
                spark.conf.set(name, value)
            rows = near_dedup.candidates(signed).collect()
            found.append({(r.a, r.b, r.tree, r.path and bytes(r.path)) for r in rows})
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found[0] and found[0] <= found[1]


def test_languages_on_held_out_texts(spark, odd_docs):
    # Words made up from syllables stand for three languages.
    draws = random.Random(5)
    sounds = {"aa": ["la", "mo", "ri", "ta"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["ção", "lhe", "nh", "que"]}
    text = lambda lang: " ".join("".join(draws.choices(sounds[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(draws.choices(list(sounds), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 200"))
    found = language_id.identify(docs.where("doc_id >= 200"), model).select("row.lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97 and all(0 <= r.score <= 1 for r in found)
    odd = {r.text: r.lang_pred for r in language_id.identify(odd_docs, model).select("row.text", "lang_pred").collect()}
    assert odd[None] == odd[""] == odd[" \n\t"] == "und" and odd["a b"] in sounds
    assert language_id.train(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert language_id.identify(odd_docs, None).where("lang_pred <> 'und'").isEmpty()
    code = language_id.codewords(40)
    assert len({tuple(row) for row in code.tolist()}) == 40


def test_documents_stay_where_no_language_is_labelled(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in docs.collect() if re.search(r"[^\W\d_]", r.text or ""))


def test_toxicity_on_held_out_texts(spark, odd_docs):
    # The insults are made-up words.
    draws = random.Random(9)
    plain = ["".join(draws.choices("abcdefgh", k=3)) for _ in range(200)]
    rows = []
    for i in range(600):
        own = draws.choices(plain, k=40)
        if i % 4 == 0:
            own[: 1 + i % 7] = draws.choices(["zurk", "blorf", "grunx"], k=1 + i % 7)
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in toxicity.severity(docs, model).collect()}
    assert np.mean([found[i].toxic == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    strong, mild = ([found[i].severity for i in range(400, 600) if i % 4 == 0 and i % 7 in some] for some in ((5, 6), (0, 1)))
    assert np.mean(strong) > np.mean(mild) > 0.5 and (np.diff(model.thresholds) > 0).all()
    assert not any(r.toxic for r in toxicity.severity(odd_docs, model).collect())
    assert toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic"))) is None
    assert toxicity.severity(odd_docs, None).count() == odd_docs.count()
