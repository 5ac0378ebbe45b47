"""Round trips through archives and token totals, and the whole pipeline."""

import gzip
import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from termwise.llm import near_duplicates, packing, queries, token_counts, warc


def test_pages_survive_archives(spark, tmp_path):
    long = "<p>é</p>" * 40
    pages = [(3, "u3", long), (1, "u1\r\nX: y", long), (2, None, "short"), (4, "u4", "short"), (5, "u5", None), (3, "u3", long),
             (6, "u6", "WARC/1.1\r\n\r\n" * 30), (None, "u7", long)]
    warc.register(spark)
    records = warc.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    records.repartition(3).write.format("warc").mode("append").save(str(tmp_path / "w"))
    held = spark.read.format("warc").load(str(tmp_path / "w"))
    found = held.collect()
    assert len(found) == len(pages)
    responses = [r for r in found if r.record_type == "response"]
    assert sorted(bytes(r.payload).decode() for r in responses) == sorted([long, "short", "short", "", pages[6][2]])
    again = held.where("record_type = 'revisit'").select("record_id", "refers_to", "payload_bytes").collect()
    assert len(again) == 3 and {(r.refers_to, r.payload_bytes) for r in again} == {("<urn:page:1>", len(long.encode()))}
    assert held.where("record_id in ('<urn:page:2>', '<urn:page:5>')").count() == 2


def test_compressed_archives_and_responses_without_a_length(spark, tmp_path):
    # Made up: one gzip member for each record, as crawlers write them.
    def made(kind, number, http, body):
        content = http.encode() + body
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{number}>\r\n"
        head += f"Content-Type: {'application/http' if http else 'text/plain'}\r\nContent-Length: {len(content)}\r\n\r\n"
        return gzip.compress(head.encode() + content + b"\r\n\r\n")

    body = "é\r\n\r\nWARC/1.0".encode() * 1000
    (tmp_path / "a.warc.gz").write_bytes(b"".join([
        made("warcinfo", 1, "", b"software: x"), made("response", 2, "HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", body),
        made("request", 3, "GET / HTTP/1.1\r\n\r\n", b""), made("response", 4, "HTTP/1.1 200 OK\r\nContent-Length: 3\r\n\r\n", b"abc")]))
    warc.register(spark)
    held = spark.read.format("warc").load(str(tmp_path))
    assert [(r.record_id, r.payload_bytes) for r in held.select("record_id", "payload_bytes").collect()] == [("<1>", 11), ("<2>", len(body)), ("<3>", 0), ("<4>", 3)]
    assert [bytes(r.payload) for r in held.where("record_type = 'response'").collect()] == [body, b"abc"]


def test_a_write_that_stops_halfway_stays_invisible(tmp_path):
    writer = warc.WarcWriter(str(tmp_path))
    row = Row(**dict.fromkeys(warc.HEADERS, "x"), payload_bytes=1, payload=b"a")
    kept, _ = writer.write(iter([row])), writer.write(iter([row, row]))
    reader = warc.WarcReader(str(tmp_path), StructType().add("record_id", "string"))
    assert [part.paths for part in reader.partitions()] == [[]]
    writer.commit([kept, None])
    assert sum(1 for part in reader.partitions() for _ in reader.read(part)) == 1


def test_token_totals_follow_changes(spark, tmp_path):
    counts = "source string, lang string, tokenizer string, tokens long"
    first = spark.createDataFrame([("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, "de", "v1", 7)], counts)
    revised, deleted = first.where("tokens = 10"), first.where("tokens = 7")
    totals = token_counts.TokenTotals(spark, str(tmp_path / "t"))
    assert totals.totals().isEmpty()
    assert totals.commit("load", token_counts.signed_changes(added=first))
    change = token_counts.signed_changes(added=revised.withColumn("tokens", F.lit(12).cast("long")), removed=revised.union(deleted))
    assert totals.commit("edit", change) and not totals.commit("edit", change)
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "v1", 2, 17)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_tokens_of_odd_texts(documents):
    docs = documents((1, None, "a"), (2, "", "a"), (3, "the the", None), (4, "<|endoftext|>", "b"))
    found = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert [r.tokens for r in found.select("tokens").collect()][:3] == [0, 0, 2]
    assert found.where("tokens > 1").count() == 2


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_tokenizer_holds_few_parts_at_once():
    tokenizer, most = packing.loaded_tokenizer(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()), []

    def encode(texts, **options):
        most.append(sum(map(len, texts)))
        return tokenizer.encode_batch_fast(texts, **options)

    encoder = packing.PartEncoder(SimpleNamespace(encode_batch_fast=encode), packing.token_sizes(tokenizer))
    text = " ".join(f"{n}x" for n in range(100_000))
    assert encoder.lengths(pa.array([text])).tolist() == [len(tokenizer.encode(text, add_special_tokens=False).ids)]
    assert max(most) < len(text) / 4


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizers")
def test_totals_after_all_batches_are_those_of_the_table(documents, spark, tmp_path, monkeypatch):
    docs = documents(*[(i or None, None if i == 7 else f"word{i} and {i * i} more", f"s{i % 3}") for i in range(80)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    commit, done = token_counts.TokenTotals.commit, []
    monkeypatch.setattr(token_counts.TokenTotals, "commit", lambda self, batch, changes: done.append((batch, commit(self, batch, changes))))
    found = queries.token_totals(spark, str(tmp_path)).collect()
    counts = token_counts.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = counts.groupBy(*token_counts.KEYS).agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens")).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, whole))
    assert [new for _, new in done].count(True) >= 4 and ("revise", False) in done


def test_pipeline_keeps_clean_documents(spark, documents, tmp_path):
    prose = [" ".join(f"w{(i * 37 + k * k * 11) % 997}" for k in range(80)) + "." for i in range(40)]
    junk = [" ".join(f"w{k}###" for k in range(i, i + 30)) for i in range(20)]
    texts = [*prose, *junk, prose[0], prose[1] + " more", None, ""]
    docs = documents(*[(i, t, f"s{i % 3}") for i, t in enumerate(texts)])
    folder = str(tmp_path / uuid.uuid4().hex)
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(60)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, " ".join(prose[5].split()[20:40]))], "item_id long, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{folder}/{name}.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == table_columns(spark, folder)
    kept = {r.doc_id for r in docs.collect()}
    assert set(range(40)) - {5} <= kept and not kept & {5, 40, 50, 60, 61}
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
    assert near_duplicates.near_duplicate_groups(docs).where("id <> component").isEmpty()


def table_columns(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").columns
