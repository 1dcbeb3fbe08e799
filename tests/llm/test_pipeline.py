"""The stages of the corpus pipeline on small made-up tables with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RUDE = ["you vile stupid fool", "shut up you filthy idiot", "what a stupid vile moron"]  # made up, to learn from


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    shared, question = prose("shared", 40), prose("question", 20)
    texts = {k: prose(k) for k in range(40)}
    texts |= {k: f"{RUDE[k % 3]} {RUDE[(k + 1) % 3]} {prose(k, 3)}" for k in range(100, 140)}
    texts |= {200: None, 201: "", 202: prose("long", 30_000), 203: texts[3], 204: texts[3] + " more",
              205: f"{prose(205)} {shared}", 206: f"{prose(206)} é{shared}é", 207: f"{prose(207, 5)} {question}"}
    return texts, shared, question


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    rows = [(k, t, "en", "web", None if t is None else len(t)) for k, t in texts[0].items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k >= 100)) for k in texts[0] if k < 200], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q", texts[2]), ("none", None)], "item_id string, text string").write.parquet(
        f"{root}/benchmark.parquet")
    return str(root)


@pytest.fixture(scope="module")
def docs(spark, folder):
    given = spark.read.parquet(f"{folder}/documents.parquet")
    return given.unionByName(given.where("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))


def test_toxic_documents_go(spark, docs, folder):
    kept = {r.doc_id for r in pipeline.drop_toxic(spark, docs, folder).collect()}
    assert kept >= {*range(40), *range(200, 208), None} and not kept & set(range(100, 140))


def test_one_near_duplicate_stays(spark, docs, folder):
    left = pipeline.drop_near_duplicates(spark, docs.where("doc_id is null or doc_id not between 100 and 199"), folder)
    kept = [r.doc_id for r in left.collect()]
    assert sorted(kept, key=str) == sorted([*range(40), 200, 202, 205, 206, 207, None], key=str)
    assert left.columns == docs.columns


def test_repeated_passages_are_cut(spark, docs, folder, texts):
    rows = {r.doc_id: r for r in pipeline.cut_repeated_passages(spark, docs, folder).collect()}
    given, shared, _ = texts
    assert len(rows) == len(given) + 1
    assert all(rows[k].text == given[k] for k in [*range(5), *range(6, 40), 200, 201, 202, 205])
    assert rows[None].text == given[5] and rows[5].text == "" and rows[203].text == ""  # rows without a key come first
    assert shared not in rows[206].text and rows[206].text.startswith(prose(206)) and rows[206].text.endswith("éé")
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows.values())


def test_contaminated_documents_go(spark, docs, folder, texts):
    kept = {r.doc_id for r in pipeline.drop_contaminated(spark, docs, folder).collect()}
    assert kept == {*texts[0], None} - {207}


def test_all_that_is_left_is_packed(spark, docs, folder):
    pieces = pipeline.pack_sequences(spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.collect()}
    assert sum(p.length for p in pieces if p.doc_id == 200) == sum(p.length for p in pieces if p.doc_id == 201) == 1


@pytest.mark.parametrize("stage", [f for _, f in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_stages_take_empty_tables(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
