"""The text jobs against plain versions of the same questions, on small invented rows."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from epiframe.llm import hnsw, ngram_join, packing, repeated_passages, simhash_leaks, token_counts, token_files, toxicity, url_filter, warc
from epiframe.llm.tokens import WordEncoder

WORDS = [a + b for a in ("ka", "lo", "mi", "ré", "su") for b in ("ton", "ver", "nix", "pal", "dü", "gor")]


def prose(rng, size):
    return " ".join(rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = [prose(rng, 80) for _ in range(12)]
    near = [t.replace(t.split()[40], "changed", 1) for t in base[:4]]
    odd = [None, "", " ", "a  b\n \n c ", "word", "<|endoftext|> it's 12,5 x²", "ŞIİ e\u0301a\u0301 \u00a0x", "\t tab \n", prose(rng, 9000)]
    return base + near + base[:3] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 5 else None, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name, spaced", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_words_encoded_once_give_the_ids_of_whole_texts(name, spaced):
    # Made-up texts: letters that change length in lower case or when composed,
    # next to marks, digits, spaces and special strings.
    rng = random.Random(3)
    chars = "ab Zé\u0301İ'sςΣ,.1<|\n\t日ẞﬁ\u00a0\u200d\ufb1d  "
    texts = ["".join(rng.choice(chars) for _ in range(rng.randrange(40))) for _ in range(1000)]
    texts += ["xİ, yİ.", "it's WE'LL", "a<|endoftext|>b", " two  spaces ", ""]
    whole = Tokenizer.from_file(tokenizer(name))
    found = WordEncoder(tokenizer(name), spaced).encode(texts)
    assert [ids.tolist() for ids in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_counts_are_the_librarys(docs):
    path = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    for row in docs.withColumn("n", token_counts.token_count(docs.text, path)).collect():
        assert row.n == len(model.encode(row.text or ""))


@pytest.mark.parametrize("rows", ["all", "none"])
def test_token_files_and_packing_keep_every_id(spark, docs, tmp_path, rows):
    docs = docs if rows == "all" else docs.limit(0)
    held = docs.collect()
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer("word_bpe_49k.json"), 2)
    back = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    want = Counter((r.doc_id, np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in held)
    assert Counter((r.doc_id, bytes(r.ids)) for r in back) == want
    assert [r.start for r in back] == [sum(x.n_tokens for x in back[:i]) for i in range(len(back))]
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs.where("doc_id <> 1"), tokenizer("byte_bpe_50k.json"), 1, size=64).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        parts[p.doc_id].append((p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
    for r in held:
        if r.doc_id not in (None, 1):
            ids = [*whole.encode(r.text or "", add_special_tokens=False).ids, 1]
            assert b"".join(b for _, b in sorted(parts[r.doc_id])) == np.array(ids, "<u4").tobytes()
    for sequence in sequences.values():
        total = 0
        for offset, length in sorted(sequence):
            assert offset == total
            total += length
        assert total in {1, 2, 4, 8, 16, 32, 64}


def test_document_ends_are_found_one_by_one_and_together():
    ends = np.cumsum(np.random.default_rng(0).integers(1, 900, 500))
    packed = token_files.EliasFano.of(ends)
    assert [packed[i] for i in range(len(packed))] == ends.tolist() == packed.values().tolist()


@pytest.mark.parametrize("group", [4000, 2])
def test_repeated_bytes_go(docs, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    length, held = 60, [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + length] for _, t in held for i in range(len(t) - length + 1))
    want = Counter()
    for doc, text in held:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        want[doc, hashlib.md5(bytes(np.frombuffer(text, np.uint8)[~gone])).digest()] += 1
    got = repeated_passages.remove_repeats(docs, length).collect()
    assert Counter((r.row.doc_id, hashlib.md5(r.kept).digest()) for r in got) == want


def test_near_duplicates_are_exactly_those_alike_enough(docs, texts):
    found = {r.doc_id: r for r in ngram_join.near_duplicates(docs).collect()}
    for i in range(4):
        near, links = 12 + i, found[i].n_links
        assert found[near].class_id == found[i].class_id == i
        assert links == 1 + (i < 3) + (i == 1)  # the changed text, the copy, the repeated row
    assert all(found[i].n_links == 0 and found[i].class_id == i for i in range(6, 12))
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [400, 2])
def test_chains_of_near_duplicates_are_one_class_in_every_key_order(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng, chains = random.Random(5), []
    for _ in range(24):
        words = prose(rng, 150).split()
        chains.append([" ".join(words)])
        for place in (20, 70, 120):  # neighbours in the chain are alike enough, others are not
            words[place : place + 10] = prose(rng, 10).split()
            chains[-1].append(" ".join(words))
    orders = {tuple(np.argsort([hashlib.md5(t.encode()).digest() for t in chain])) for chain in chains}
    assert len(orders) > 12
    rows = [(4 * i + k, text) for i, chain in enumerate(chains) for k, text in enumerate(chain)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id // 4 * 4 and r.n_links == (1, 2, 2, 1)[r.doc_id % 4] for r in found)


def test_leaked_items_are_found_and_nothing_else(spark, docs, texts):
    words, more = texts[8].split(), texts[9].split()
    changed = [*more[10:57], "other", *more[58:60]]
    items = [(1, " ".join(words[10:60])), (2, " ".join(changed)), (3, "lo ton"), (4, None), (5, "nothing like it was ever written here")]
    found = simhash_leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(8, 1), (9, 2)}
    assert {r.first_word for r in found} == {10}


def test_archives_return_pages_that_hold_record_marks(spark, tmp_path):
    fake = "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    pages = [(i, f"http://x/{i}", [fake * i, None, "same", f"é{i}"][i % 4]) for i in range(24)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), str(tmp_path / "w"))
        records = warc.read_archives(spark, str(tmp_path / "w")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(records) == len(pages)
    latest = {(html or "").encode(): i for i, _, html in pages}
    responses = {bytes(r.payload) for r in records if "WARC-Type: response" in r["head"]}
    assert responses == set(latest)
    assert sum("WARC-Type: revisit" in r["head"] for r in records) == len(pages) - len(latest)


@pytest.mark.parametrize("end", ["\u2028", "\u2029", "\x85", "\r\n", "\x0b"])
def test_addresses_cannot_add_fields(spark, tmp_path, end):
    # A made-up address that tries to state another length.
    pages = spark.createDataFrame([(1, f"http://x/{end}content-length: 1{end}WARC-Type: other", "twelve bytes")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    row = warc.described(warc.read_archives(spark, str(tmp_path / "w"))).first()
    assert (row.page_id, row.payload_bytes, row.record_type, row.refers_to) == (1, 12, "response", None)


def test_archived_payloads_are_measured_and_hashed_as_read_back(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "same"), (2, None, "same"), (3, None, "é"), (4, None, None)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    records = warc.read_archives(spark, str(tmp_path / "w"))
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    found = lambda rows: {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc.described(rows).collect()}
    whole = {1: (4, digest(b"same")), 2: (4, digest(b"same")), 3: (2, digest("é".encode())), 4: (0, digest(b""))}
    assert found(records) == whole
    # Payloads damaged on purpose; page 1 is a revisit and has none.
    damaged = records.withColumn("payload", F.lit(b"damaged"))
    assert found(damaged) == {i: whole[1] if i == 1 else (7, digest(b"damaged")) for i in whole}


@pytest.mark.parametrize("scale, shift", [(1, 0), (1e20, 0), (1e-25, 0), (1, 1e4)])
def test_neighbours_match_an_exhaustive_search(spark, scale, shift):
    points = np.random.default_rng(1).normal(size=(1500, 16)) * scale + shift
    points[700:760] = points[3]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in hnsw.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 3")).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for query, got in found.items():
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        hits += len(got & set([i for i in np.lexsort((np.arange(1500), far)) if i != query][:10]))
    assert len(found) == 15 and hits >= 0.9 * 150


def test_queries_meet_the_index_without_a_broadcast(spark):
    rows = [(i, [float(i % 7 + 1), float(i)]) for i in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = hnsw.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_toxicity_holds_on_unseen_texts():
    rng = random.Random(3)  # invented insults among invented words
    rows = [(prose(rng, 60) + (f" {rng.choice(['vilefool', 'scumbrain'])} " if i % 3 == 0 else " ") + prose(rng, 60), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.fit([t for t, _ in rows[:200]], [y for _, y in rows[:200]])
    assert np.mean([(model.score(t) >= 0.3) == y for t, y in rows[200:]]) > 0.95
    assert toxicity.fit([], []).score("") < 0.3


def test_long_texts_score_alike_however_they_are_cut(monkeypatch):
    rng = random.Random(4)  # invented insults among invented words
    rows = [(prose(rng, 60) + " vilefool" * (i % 2), i % 2) for i in range(80)]
    model = toxicity.fit([t for t, _ in rows], [y for _, y in rows])
    texts = ["xvilefoolx", "vilefool", "", *(t for t, _ in rows[:20])]
    whole = [model.score(t) for t in texts]
    monkeypatch.setattr(toxicity, "CHUNK", 7)
    assert [model.score(t) for t in texts] == whole


def test_toxicity_learns_from_one_text_of_each_id(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "other"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    assert toxicity.labelled_sample(docs, labels, 5) == (["text 0", "other"], [1, 0])


def test_url_rules_and_parts(spark):
    urls = [("http://WWW.Example.com/en/1?x", "allow", "www.example.com/en/"), ("x://a.example.com/en/", "block", "example.com/en/"),
            ("http://b.net/es/#t", "block", "net/es/"), ("http://c.com", None, None), (None, None, None), ("c.com/en/", None, None)]
    host, path = url_filter.host_and_path(F.col("url"))
    rows = spark.createDataFrame(urls, "url string, v string, r string").withColumns({"host": host, "path": path})
    for row in rows.withColumn("found", url_filter.matching_rule(rows.host, rows.path)).collect():
        assert (row.found and row.found.verdict, row.found and row.found.rule) == (row.v, row.r)
    judged = url_filter.judge_urls(rows.drop("v", "r"), url_filter.labelled_urls(spark)).collect()
    assert len(judged) == len(urls) and {r.verdict for r in judged} <= {"allow", "block"}
