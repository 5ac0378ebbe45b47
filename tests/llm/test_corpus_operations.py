"""Each operation against a plain version of its rule, on rows made up here."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termwise.llm import decontamination, languages, line_quality, mixing, near_duplicates, nearest, repeated_passages, storage, toxicity, word_hashes


def words(n, seed, vocabulary=5000):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


ODD = [None, "", " \n\t ", "word", "é ü  ß", "same same same same same same same same", "a" * 3000]


@pytest.fixture
def copies(documents):
    """Random texts with exact copies, near copies, shared passages and odd texts."""
    base, passage = words(120, 1), words(60, 2)
    texts = [" ".join(base), " ".join(base), "\n".join(base[:60]) + " X " + " ".join(base[61:])]
    for seed in range(3, 9):
        near = list(base)
        for at in random.Random(seed).sample(range(120), seed - 2):
            near[at] = f"new{seed}"
        texts.append(" ".join(near))
    texts += [" ".join(words(40, s) + passage + words(30, s + 50)) for s in range(10, 14)]
    texts += [" ".join(words(3000, 20, 50)), " ".join(["x", "y"] * 40), *ODD, *ODD]
    return documents(*[(100 - i, text, None if i % 5 == 0 else f"s{i % 3}") for i, text in enumerate(texts)], (None, "no id", "s1"))


def texts_of(df):
    return [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]


def test_words_match_a_regular_expression():
    texts = [*ODD, "A b\x0bC\x00d", "naïve Ünit 日本"]
    found = word_hashes.split_words(pa.array(texts), lower=False)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    cut = [bytes(found.data[a:b]).decode() for a, b in zip(found.starts, found.ends)]
    assert cut == sum(expected, []) and np.diff(found.bounds).tolist() == list(map(len, expected))
    names = dict(zip(found.hashes.tolist(), cut))
    assert len(names) == len(set(cut))


def test_near_duplicate_groups_match_all_pairs(copies):
    sets = {}
    for i, text in texts_of(copies):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in filter(None, sets):
            for b in filter(None, sets):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(copies).collect()
    assert len(found) == copies.count()
    assert {r.id: r.component for r in found} == group
    assert {r.id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}


def test_repeated_passages_match_counted_windows(copies):
    window, counts = 20, {}
    every = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in texts_of(copies)}
    for own in every.values():
        for k in range(len(own) - window + 1):
            counts[tuple(own[k:k + window])] = counts.get(tuple(own[k:k + window]), 0) + 1
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(copies, window=window)
             .select("doc.doc_id", "text", "n_words", "n_removed").collect()}
    assert len(found) == len(every)
    for i, own in every.items():
        gone = {at for k in range(len(own) - window + 1) if counts[tuple(own[k:k + window])] > 1 for at in range(k, k + window)}
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(gone))
        assert (found[i].text or "").split() == [w for at, w in enumerate(own) if at not in gone]
    null = copies.where("text is null").first().doc_id
    assert found[null].text is None


def test_benchmark_passages_match_a_search(spark, copies):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(1, " ".join(words(60, 2)[5:30])), (2, "é, ü"), (3, None), (4, "!!"), (5, "WORD"), (6, " ".join(words(30, 99))),
             (7, " ".join(words(60, 2)[5:30])), (7, "same same same")]
    windows = {}
    for item, text in items:
        own = re.findall(pattern, (text or "").lower())
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(str(item))
    found = {r.id: r for r in decontamination.find_benchmark_passages(copies, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in texts_of(copies):
        own, hit, held = re.findall(pattern, (text or "").lower()), set(), set()
        for window, owners in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    held |= owners
        assert (found[i].n_words, found[i].n_hit, found[i].items) == (len(own), len(hit), sorted(held))


def test_mix_meets_its_targets(documents):
    docs = documents(*[(i, "w " * (i % 7 + 1), None if i % 10 == 9 else "big" if i % 3 else f"s{i % 4}") for i in range(900)],
                     (None, None, "empty"), (5, "w " * 6, "s1"))
    mix = mixing.mix_sources(docs, mixing.cyclic_weights(docs)).select("doc.source", "size", "source_size", "target", "copies")
    rows = mix.collect()
    assert len(rows) == 902 and all(0 <= r.copies <= 3 for r in rows)
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(sum(r.source_size for r in sources.values()))
    for name, own in sources.items():
        assert own.source_size == sum(r.size for r in rows if r.source == name)
        assert own.target <= 3 * own.source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in rows if r.source == name) - own.target) <= 7
    assert sorted(map(str, mix.collect())) == sorted(map(str, rows))


def test_nearest_vectors_reach_the_true_ones(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16)).round(3)
    vectors[300:330] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0]), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(df, F.col("vec_id") % 20 == 0, most=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        score = (vectors * vectors[query]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(600), -score)) if i != query][:10]
        own = sorted((r.rank, r.id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(s == pytest.approx(score[i]) for _, i, s in own)
        hits += len(set(best) & {i for _, i, _ in own})
    assert hits >= 0.9 * 300


@pytest.mark.parametrize("long", [3, 60])
def test_a_few_very_long_vectors_hide_no_neighbours(spark, long):
    vectors = np.random.default_rng(5).normal(size=(2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[-long:] *= 10
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.id) for r in nearest.nearest_vectors(df, F.col("vec_id") % 40 == 0).collect()}
    score = vectors[::40] @ vectors.T
    score[np.arange(50), np.arange(0, 2000, 40)] = -np.inf
    best = {(40 * query, int(i)) for query, row in enumerate(score) for i in np.argsort(-row)[:20]}
    assert len(found & best) >= 0.9 * len(best)


@pytest.mark.parametrize("size", [0, 1, 2, 12, 40])
def test_small_tables_fill_every_list_of_neighbours(spark, size):
    vectors = np.random.default_rng(size).normal(size=(size, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(df, F.col("vec_id") % 5 == 0).collect()
    for query in range(0, size, 5):
        own = sorted((r.rank, r.id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, min(20, size - 1) + 1))
        if size <= 21:
            score = vectors @ vectors[query]
            assert [i for _, i in own] == [i for i in np.argsort(-score) if i != query]
    assert len(found) == len(range(0, size, 5)) * min(20, max(0, size - 1))


def test_rows_keep_their_places_when_cores_come_and_go(spark, tmp_path):
    setting = "spark.sql.files.minPartitionNum"
    spark.range(5000).repartition(3).write.parquet(str(tmp_path / "rows"))
    before = spark.conf.get(setting, None)
    try:
        spark.conf.unset(setting)
        rows = spark.read.parquet(str(tmp_path / "rows"))
        placed = rows.select("id", storage.row_place(rows).alias("row"))
        assert int(spark.conf.get(setting)) == spark.sparkContext.defaultParallelism
        assert sorted(placed.collect()) == sorted(placed.collect())
        spark.conf.set(setting, "7")
        storage.row_place(rows)
        assert spark.conf.get(setting) == "7"
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def test_chain_marginals_match_all_labellings():
    odds, moves = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.7, -0.2], [0.1, 0.4]])
    found, _ = line_quality.marginals(odds, np.array([0, 3, 4]), moves)
    total, good = 0, np.zeros(3)
    for labels in np.ndindex(2, 2, 2):
        weight = np.exp(sum(o * y for o, y in zip(odds, labels)) + moves[labels[0], labels[1]] + moves[labels[1], labels[2]])
        total, good = total + weight, good + weight * np.array(labels)
    assert found == pytest.approx([*(good / total), 1 / (1 + np.exp(-0.3))])


def test_quality_tells_junk_from_prose(documents):
    prose = [" ".join(words(12, s)) + ".\n" + " ".join(words(9, s + 500)) for s in range(60)]
    junk = ["\n".join(" ".join(f"{w}###" for w in words(9, s + k)) for k in (1, 2)) for s in range(60)]
    model = line_quality.fit(pa.array((prose + junk)[::2]), np.array([1] * 30 + [0] * 30))
    rows = documents(*[(i, t, "s") for i, t in enumerate([*prose, *junk, *ODD])])
    score = {r.doc_id: r.score for r in line_quality.score_quality(rows, model).select("doc.doc_id", "score").collect()}
    assert len(score) == rows.count() and all(0 <= s <= 1 for s in score.values())
    assert min(score[i] for i in range(60)) > 0.7 > 0.3 > max(score[i] for i in range(60, 120))


def test_quality_learns_from_more_than_one_copied_text(documents):
    prose = [" ".join(words(12, s)) + "." for s in range(30)]
    junk = [" ".join(f"{w}###" for w in words(9, s)) for s in range(30)]
    rows = documents(*[(i, t, "s") for i, t in enumerate([*prose, *junk])]).withColumn("quality", (F.col("doc_id") < 30).cast("int"))
    copied = rows.where("quality = 0").orderBy(F.xxhash64("text")).limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("copy")
    # The copies have a lower hash than any prose.
    rows = rows.join(copied.select(F.xxhash64("text").alias("least")).distinct()).where("quality = 0 or xxhash64(text) > least").drop("least")
    model = line_quality.fit_quality(rows.unionByName(copied), sample=40)
    score = {r.doc_id: r.score for r in line_quality.score_quality(rows, model).select("doc.doc_id", "score").collect()}
    assert len(score) > 45 and all((s > 0.5) == (i < 30) for i, s in score.items())


def test_language_of_held_out_texts(documents):
    alphabets = {"aa": "abcde", "bb": "cdefg", "éé": "aéèüç"}
    texts = [(name, " ".join("".join(random.Random(s * 31 + k).choices(letters, k=6)) for k in range(20)))
             for s in range(30) for name, letters in alphabets.items()]
    docs = documents(*[(i, t, "s") for i, (_, t) in enumerate(texts)])
    docs = docs.withColumn("lang", F.element_at(F.array(*map(F.lit, alphabets)), (F.col("doc_id") % 3 + 1).cast("int")))
    model = languages.fit_languages(docs.where("doc_id < 60"))
    found = languages.predict_language(docs.unionByName(documents(*[(1000 + i, t, "s") for i, t in enumerate([*ODD, "12 3!"])])), model)
    found = {r.doc_id: r for r in found.select("doc.doc_id", "language", "score").collect()}
    assert sum(found[i].language == name for i, (name, _) in enumerate(texts)) >= 88
    assert [found[1000 + i].language == "und" for i in range(8)] == [True, True, True, False, False, False, False, True]


def test_toxicity_finds_one_bad_word_anywhere(documents):
    # Made up: "vile" and "foul" stand for toxic words.
    clean = [" ".join(words(150, s, 300)) for s in range(120)]
    toxic = [" ".join(w if k != s % 150 else ("vile", "foul")[s % 2] for k, w in enumerate(words(150, s + 900, 300))) for s in range(120)]
    network = toxicity.fit(pa.array(clean[:90] + toxic[:90]), np.array([0] * 90 + [1] * 90))
    rows = documents(*[(i, t, "s") for i, t in enumerate([*clean[90:], *toxic[90:], *ODD])])
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(rows, network).select("doc.doc_id", "score").collect()}
    assert len(score) == rows.count() and all(0 <= s <= 1 for s in score.values())
    assert sum(score[i] < 0.3 for i in range(30)) >= 27 and sum(score[i] >= 0.3 for i in range(30, 60)) >= 27


def test_toxicity_learns_from_more_than_one_copied_text(documents, monkeypatch):
    rows = documents(*[(i, " ".join(words(9, i)), "s") for i in range(60)]).withColumn("toxic", (F.col("doc_id") < 30).cast("int"))
    copies = [rows.where(F.col("toxic") == label).orderBy(F.xxhash64("text")).limit(1).withColumn("toxic", F.explode(F.array_repeat("toxic", 100)))
              for label in (0, 1)]
    monkeypatch.setattr(toxicity, "fit", lambda texts, labels: list(zip(texts.to_pylist(), labels.tolist())))
    learned = toxicity.fit_toxicity(rows.unionByName(copies[0]).unionByName(copies[1]), sample=10)
    assert len(learned) == len(set(learned)) == 30 and sum(label for _, label in learned) == 10


def test_queries_meet_their_neighbours_but_few_other_vectors():
    draw = np.random.default_rng(8)
    groups = draw.normal(size=(1000, 64))
    vectors = np.repeat(groups, 50, axis=0) + 1.2 * draw.normal(size=(50_000, 64))
    queries = vectors[::1000]
    share = nearest.REACH / np.sqrt(len(vectors))
    met = np.zeros((len(queries), len(vectors)), np.int64)
    for given, asked in zip(nearest.near_axes(vectors, nearest.TABLES), nearest.near_axes(queries, nearest.TABLES)):
        axes = np.sort(np.argpartition(-given, 1, axis=1)[:, :2], axis=1) @ [1000, 1]
        one, other = nearest.likeliest_pairs(asked, share)
        for query, buckets in enumerate(one * 1000 + other):
            met[query] += np.isin(axes, buckets)
    directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    best = np.argsort(-(directions[::1000] @ directions.T), axis=1)[:, 1:21]
    assert np.take_along_axis(met > 0, best, 1).mean() >= 0.9
    assert met.sum(axis=1).mean() < 0.2 * len(vectors)
