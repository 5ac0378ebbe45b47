"""Packing, ranked search and collocations against plain versions of their rules, on rows made up here."""

import math
import os
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termwise.llm import collocations, packing, ranked_search, word_hashes

ODD = [None, "", " \n\t ", "word", "é ü  ß", "a  b　 c", "same same same same", "a" * 3000, "x\r\n\r\n  y's 12,5!!  "]


def prose(seed, n, vocabulary=12):
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(['Ab', 'co', 'dé'])}{int(pick.random() ** 3 * vocabulary)}{pick.choice(['', '', '', '.', ',', chr(10)])}" for _ in range(n))


@pytest.fixture
def docs(documents):
    texts = [prose(s, 5 + s * 7 % 90) for s in range(60)] + [prose(3, 26)] * 4 + ODD * 2
    return documents(*[(200 - i, text, "s") for i, text in enumerate(texts)], (None, prose(1, 30), "s"))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("added", [[], ["é7"]])
def test_new_parts_of_texts_are_encoded_together(added):
    tokenizer = packing.loaded_tokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())
    tokenizer = type(tokenizer).from_str(tokenizer.to_str())
    tokenizer.add_tokens(added)
    given = []

    def encode(texts, **options):
        given.extend(texts)
        return tokenizer.encode_batch_fast(texts, **options)

    texts = [*ODD, *(" ".join(f"{'é' * (n % 3)}{n}x" for n in range(at, at + 1000)) for at in range(0, 5000, 1000))]
    encoder = packing.PartEncoder(SimpleNamespace(encode_batch_fast=encode), packing.token_sizes(tokenizer))
    ids, bounds = encoder.encode(pa.array(texts), 0)
    expected = [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
    assert added or len(given) < 100


@pytest.mark.parametrize("window", [64, 100])
def test_packed_pieces_hold_every_token_once_without_padding(docs, window):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs.where("doc_id is not null"), file, window=window).collect()
    sequences, found = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        found[r.id].append((r.start, ids, r.doc_tokens))
    for i, text in docs.where("doc_id is not null").select("doc_id", "text").collect():
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(found[i])
        assert [start for start, *_ in pieces] == np.cumsum([0, *(len(ids) for _, ids, _ in pieces)])[:-1].tolist()
        assert sum((ids for _, ids, _ in pieces), []) == expected and {n for *_, n in pieces} == {len(expected)}
    assert sorted(sequences) == list(range(len(sequences)))
    for number, parts in sequences.items():
        size = 0
        for offset, length in sorted(parts):
            assert offset == size
            size += length
        assert size == window or (size < window and size & (size - 1) == 0)


def test_plans_stay_small_and_cut_few_documents():
    counts = np.bincount(np.minimum(1024, np.random.default_rng(1).lognormal(6, 1, 100_000).astype(int) + 1), minlength=1025) * 10_000
    places = packing.plan_windows(counts, 1024)
    assert len(places) < 300_000
    assert (places[:, 1] - places[:, 0]).sum() == counts.sum()
    end_to_end = places[places[:, 3] < 1024]
    assert (end_to_end[:, 1] - end_to_end[:, 0]).sum() < 0.05 * counts.sum()


@pytest.mark.parametrize("block", [50, 1 << 18])
def test_ranked_documents_match_all_scores(spark, docs, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(ranked_search, "CELLS", 1000)
    docs = docs.where("doc_id is not null")
    items = [(1, prose(3, 26)), (2, prose(70, 15)), (3, None), (4, "!"), (5, "unseen"), (6, "WORD é"), *[(i, prose(i, 9)) for i in range(10, 40)]]
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    terms = {r.doc_id: Counter(re.findall(pattern, lower(r.text))) for r in docs.select("doc_id", "text").collect()}
    n_docs, n_words = sum(map(bool, terms.values())), sum(t.total() for t in terms.values())
    expected = []
    for item, text in items:
        scores = []
        for doc, held in terms.items():
            score = 0
            for term in set(re.findall(pattern, lower(text))) & set(held):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in t for t in terms.values()) + 1)))
                score += weight * (10**9 * held[term] // (1000 * held[term] + 8 * (10 + 90 * held.total() * n_docs // n_words)))
            scores += [(-score, doc)] if score else []
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    found = ranked_search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("share", [1000, 5])
def test_collocations_match_counts_of_every_phrase(docs, monkeypatch, share):
    monkeypatch.setattr(collocations, "SHARE", share)
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.lit("en")))
    counts, every = Counter(), Counter()
    for text, lang in docs.select("text", "lang").collect():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            every[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= 4}
    inside = {(p[0], *p[i:i + k]) for p, a in candidates.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
              if 100 * a >= 80 * counts[(p[0], *p[i:i + k])]}
    ranked = defaultdict(list)
    for (lang, *words), a in candidates.items():
        if (lang, *words) not in inside:
            parts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k = min((2_000_000 * a // (l + r), k) for k, (l, r) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), *parts[k]))
    expected = [(lang, rank, phrase.decode(), -a, l, r, every[lang], -score)
                for lang, rows in ranked.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:50], 1)]
    assert len(expected) > 50
    assert sorted(map(tuple, collocations.collocations(docs, most=50, least=4).collect())) == sorted(expected)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).isEmpty()
    assert ranked_search.best_documents(none, items).isEmpty() and ranked_search.best_documents(docs, items.where("false")).isEmpty()
    assert collocations.collocations(none).isEmpty()


def test_long_words_that_share_a_sum_have_different_hashes():
    import pyarrow as pa

    word = "a"
    for _ in range(11):  # a Thue-Morse word and its complement: equal sums for every odd factor
        word += word.translate(str.maketrans("ab", "ba"))
    hashes = word_hashes.split_words(pa.array([word, word.translate(str.maketrans("ab", "ba")), word.upper(), word]), lower=True).hashes
    assert hashes[0] != hashes[1] and hashes[0] == hashes[2] == hashes[3]


def test_words_after_a_phrase_are_moved_in_seven_bytes_each():
    hashes = collocations._short(np.array([1 << 8, 2**64 - 1, 12345678901234567890], np.uint64))
    packed = collocations._packed_words(hashes, np.array([0, 1, 3]))
    assert [len(x) for x in packed.to_pylist()] == [7, 14]
    assert collocations._unpacked_words(packed).tolist() == hashes.tolist()


def test_texts_are_counted_by_parts_that_are_encoded_once():
    class Letters:  # made up: one token for each character
        def __init__(self):
            self.encoded = []

        def encode_batch_fast(self, texts, add_special_tokens):
            self.encoded += texts
            return [SimpleNamespace(ids=[1] * len(text)) for text in texts]

    tokenizer = Letters()
    encoder = packing.PartEncoder(tokenizer)
    texts = ["the cat the cat", None, "", "the  dog", "é the"]
    for _ in range(2):
        assert encoder.lengths(pa.array(texts)).tolist() == [len(text or "") for text in texts]
    assert len(tokenizer.encoded) == len(set(tokenizer.encoded)) == 5
