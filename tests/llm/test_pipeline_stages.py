"""Each stage of the corpus pipeline on small invented documents, and on none."""

import random

import pytest

import corpus_pipeline as pipeline

WORDS = [a + b for a in ("river", "stone", "cloud", "table", "green") for b in ("", "s", "ed", "ing", "er", "land")]
# Extra columns are named like ones that the stages use themselves.
COLUMNS = "doc_id long, text string, key string, row int, packed int, removed int, kept int, spans int, n_chars long"


def prose(rng, size):
    return " ".join(rng.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(11)
    passage, item = prose(rng, 55), prose(rng, 40)
    texts = [prose(rng, 200) for _ in range(12)]
    texts[1] = texts[0].replace(texts[0].split()[100], "other", 1)
    texts[2] = f"{prose(rng, 80)} {passage} {prose(rng, 80)}"
    texts[3] = f"{prose(rng, 90)} {passage} {prose(rng, 90)}"
    texts[4] = f"{prose(rng, 60)} {item} {prose(rng, 60)}"
    texts += [None, "", "short"]
    toxic = [f"{prose(rng, 30)} vilefool {prose(rng, 30)}" for _ in range(12)]  # an invented insult
    rows = [(i, t, "k", i, 1, 2, 3, 4, len(t or "")) for i, t in enumerate(texts + toxic)]
    rows.append((None, prose(rng, 50), None, None, None, None, None, None, None))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i >= len(texts))) for i in range(len(texts) + len(toxic))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, passage


def test_stages_remove_what_they_name_and_keep_the_rest(spark, folder):
    path, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    clean = pipeline.drop_toxic(spark, docs, path)
    assert {r.doc_id for r in clean.collect()} == {*range(15), None}
    single = pipeline.drop_near_duplicates(spark, clean, path)
    assert {r.doc_id for r in single.collect()} == {*range(15), None} - {1}
    cut = pipeline.cut_repeated_passages(spark, single, path)
    found = {r.doc_id: r for r in cut.collect()}
    before = {r.doc_id: r.text or "" for r in single.collect()}
    assert {i for i, r in found.items() if r.text != before[i]} == {2, 3}
    assert all(passage not in found[i].text and found[i].n_chars == len(found[i].text) for i in (2, 3))
    left = pipeline.drop_leaks(spark, cut, path)
    assert {r.doc_id for r in left.collect()} == set(found) - {4}
    assert clean.columns == single.columns == cut.columns == left.columns == docs.columns


def test_documents_count_by_row_where_ids_repeat_or_are_missing(spark, folder):
    path, _ = folder
    rng = random.Random(12)
    twice, nameless, other, symbols = prose(rng, 80), prose(rng, 80), prose(rng, 80), "+-*/ =<>" * 40
    item = spark.read.parquet(f"{path}/benchmark.parquet").where("item_id = 1").first().text
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (2, twice), (2, other), (3, symbols), (4, symbols)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    single = pipeline.drop_near_duplicates(spark, docs, path)
    wanted = [(1, twice), (2, other), (3, symbols), (None, nameless)]
    assert sorted(map(tuple, single.collect()), key=str) == sorted(wanted, key=str)
    leaky = spark.createDataFrame([(None, f"{other} {item}"), (None, other), (5, item), (5, twice)], docs.schema)
    assert sorted(map(tuple, pipeline.drop_leaks(spark, leaky, path).collect()), key=str) == [(5, twice), (None, other)]


def test_stages_accept_no_documents(spark, folder):
    path, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, path).count() == 0


def test_a_run_leaves_the_session_as_it_was(spark, folder, monkeypatch):
    path, _ = folder
    monkeypatch.setattr(pipeline, "STAGES", pipeline.STAGES[-1:])
    spark.conf.set(pipeline.BATCH_ROWS, 900)
    assert pipeline.run(spark, path).count() > 0 and spark.conf.get(pipeline.BATCH_ROWS) == "900"
    spark.conf.unset(pipeline.BATCH_ROWS)
