"""Sharding, the filter audit and whitening against plain versions, on small invented rows."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epiframe.llm import filter_audit, sharding, whitening


def test_shards_keep_rows_whole_and_number_them_without_gaps(spark, tmp_path):
    rows = [(i % 900 if i % 50 else None, f"text é{i % 7}", i) for i in range(3000)]
    given = spark.createDataFrame(rows, "id int, row string, shard long")
    sharding.write_shards(given, ["id"], {0: 1.0, 5: 2.0, 7: 1.0}, str(tmp_path / "s"))
    found = sharding.read_shards(spark, str(tmp_path / "s"), given.schema).collect()
    assert Counter(tuple(r["row"]) for r in found) == Counter(rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        shards[r["row"]["id"]].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_shards_win_rows_by_weight_and_a_new_shard_only_takes_rows(spark):
    ids = spark.range(20_000)
    at = lambda weights, kind="long": sharding.shard_of(sharding.key_hash(F.col("id").cast(kind)), weights)
    before, grown = {0: 1.0, 1: 1.0, 2: 2.0}, {0: 1.0, 1: 1.0, 2: 2.0, 3: 1.0}
    rows = ids.select(at(before).alias("a"), at(grown).alias("b"), at(before, "int").alias("c")).collect()
    assert all(r.b in (r.a, 3) and r.a == r.c for r in rows)
    shares = Counter(r.a for r in rows)
    assert abs(shares[2] / len(rows) - 0.5) < 0.02 and abs(shares[0] / len(rows) - 0.25) < 0.02
    assert abs(sum(r.b == 3 for r in rows) / len(rows) - 0.2) < 0.02
    with pytest.raises(ValueError):
        at({0: 0.0})


def test_no_rows_make_no_shards(spark, tmp_path):
    none = spark.createDataFrame([], "id long, text string")
    sharding.write_shards(none, ["id"], {0: 1.0}, str(tmp_path / "s"))
    assert sharding.read_shards(spark, str(tmp_path / "s"), none.schema).count() == 0


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(11)  # made-up words, some of them in capitals or with markup
    words = ["lorem", "ipsum", "dolor", "SIT", "amet", "a&b", "é", "x y"]
    texts = [" ".join(rng.choice(words[: rng.randrange(1, 9)]) for _ in range(rng.choice([3, 210, 400]))) for _ in range(60)]
    texts += [f"{'common start ' * 20}{i % 9}" for i in range(40)] + [None, "", "", " \t\v", "\x1c\x85", "A" * 5000]
    rows = [(i * 7 % 101, t, ["x", "y", None][i % 3]) for i, t in enumerate(texts + texts[:50])]
    return rows + [(None, texts[0], "x"), (None, "alone", "y"), rows[3], rows[3]]


def failures(rows):
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and least[text] < i,
        }
        yield i, part or "", "".join(f for f in "ABCDE" if failed[f])


@pytest.mark.parametrize("size", [32 << 20, 500])
def test_filter_failures_are_those_of_a_plain_scan(spark, documents, monkeypatch, size):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", size)
    docs = spark.createDataFrame(documents, "doc_id long, text string, source string").repartition(4)
    found = Counter()
    for r in filter_audit.filter_failures(docs).collect():
        found[r.doc_id, r.part, "".join(f for i, f in enumerate("ABCDE") if r.mask >> i & 1)] += r.copies
    assert found == Counter(failures(documents))


def test_crowded_prefixes_grow_until_few_texts_share_them(spark):
    texts = [f"{'s' * 300}{i:03}".encode() for i in range(200)] + [b"other", b"", b"s"]
    keyed = filter_audit.prefix_keys(spark.createDataFrame([(t,) for t in texts], "text binary"), limit=2_000, first=4).collect()
    assert sorted(r.text for r in keyed) == sorted(bytearray(t) for t in texts)
    assert max(Counter(bytes(r.key) for r in keyed).values()) == 1


def test_filter_interactions_count_every_order(spark, documents):
    docs = spark.createDataFrame(documents, "doc_id long, text string, source string")
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 101, 2)] + [(None, 1, 1), (4, 1, 0)]
    good, toxic = {i for i, q, _ in labels if q and i is not None}, {i for i, _, t in labels if t and i is not None}
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.filter_interactions(filter_audit.filter_failures(docs), marks).collect()}
    rows, shapley = list(failures(documents)), Counter()
    assert len(found) == 600 * len({part for _, part, _ in rows})
    for part in {part for _, part, _ in rows}:
        for order in map("".join, permutations("ABCDE")):
            kept = mine = [(i, failed) for i, p, failed in rows if p == part]
            for step, name in enumerate(order, 1):
                removed, kept = [r for r in kept if name in r[1]], [r for r in kept if name not in r[1]]
                shapley[part, name] += len(removed)
                r = found[part, order, step]
                assert (r.kept, r.removed) == (len(kept), len(removed))
                assert r.redundant == sum(name in f for _, f in mine) - len(removed)
                assert r.unique_fails == sum(name == f for _, f in mine)
                assert (r.good_lost, r.toxic_lost) == tuple(sum(i in marked for i, _ in removed) for marked in (good, toxic))
    assert all(r.shapley == shapley[part, order[step - 1]] for (part, order, step), r in found.items())


def test_the_audit_of_no_documents_is_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(filter_audit.filter_failures(none), labels).count() == 0


@pytest.mark.parametrize("shift, scale", [(0.0, 1.0), (1e4, 1.0), (0.0, 1e6)])
def test_whitening_matches_the_covariance_of_distinct_vectors(spark, shift, scale):
    rng = np.random.default_rng(zlib.crc32(b"whitening"))
    points = rng.normal(size=(400, 6)) * [9, 5, 3, 1.5, 1, 0.5] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] * scale + shift
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, points[0].tolist()), (1001, None), (1002, [1.0, None, 0.0, 0.0, 0.0, 0.0])]
    rows += [(1003, [float("nan")] * 6), (1004, [float("inf")] * 6), (1005, [1e300] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n", F.lit("x")).repartition(3)
    found = whitening.whiten(table).collect()
    assert Counter(r.vec_id for r in found) == {i: 4 for i in [*range(400), 1000]}
    x = np.floor(points * 256)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    got = np.zeros((400, 4))
    for r in found:
        if r.vec_id < 400:
            got[r.vec_id, r.component - 1] = r.whitened
            assert r.n == 400 and r.explained == pytest.approx(variances[-r.component] / variances.sum(), rel=1e-9)
            assert r.deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(axis=0), strict=True))
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    assert found[0].identity_error < 1e-9


def test_vectors_that_span_little_have_components_without_variance(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)] + [(9, [])], "vec_id long, embedding array<double>")
    first, *others = (line.where("vec_id < 9"), line.limit(1), line.where("vec_id = 9"), line.limit(0))
    found = {(r.vec_id, r.component): r.whitened for r in whitening.whiten(first).collect()}
    assert len(found) == 27 and all(v == 0 for (_, c), v in found.items() if c > 1)
    assert np.std([found[i, 1] for i in range(9)]) == pytest.approx(1)
    assert [whitening.whiten(o).where("whitened <> 0").count() for o in others] == [0, 0, 0]
