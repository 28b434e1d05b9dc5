from pyspark.sql import functions as F

import corpus_pipeline
from keyfold.llm.saved import saved
from tests.llm.rows import documents


def test_stages_drop_what_they_should(spark, medium, tmp_path):
    """Every text here is made up; the toxic ones repeat insults that the labelled texts hold."""
    real = spark.read.parquet(f"{medium}/documents.parquet")
    item = spark.read.parquet(f"{medium}/benchmark.parquet").first()["text"]
    texts = ["a plain note about the river and its boats", "a plain note about the river and its boats", "so it says: " + item, None]
    rows = [(10_000 + i, t, "en", "made", 0) for i, t in enumerate(texts)]
    docs = real.union(spark.createDataFrame(rows, real.schema))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, medium)
        assert docs.columns == real.columns
        docs.write.parquet(f"{tmp_path}/{name.replace(' ', '_')}")
        docs = spark.read.parquet(f"{tmp_path}/{name.replace(' ', '_')}")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert {10_000, 10_001, 10_002} <= kept["toxicity"]
    assert 10_000 in kept["near duplicates"] and 10_001 not in kept["near duplicates"]
    assert 10_002 not in kept["decontamination"] and 10_000 in kept["decontamination"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, medium)
    assert packed.count() == docs.count()


def test_different_texts_stay_without_ids_of_their_own(spark, medium):
    river, hills, market = "a plain note about the river", "the hills are steep and green in May", "fish is sold on the market at dawn"
    rows = [(None, river), (None, hills), (None, hills), (7, market), (7, "seven geese flew over the old mill"), (7, market), (9, None), (None, "")]
    rows += [(3, "a Plain  note about the river"), (4, market)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), medium)
    assert kept.columns == ["doc_id", "text", "source"]
    want = [(None, hills), (7, "seven geese flew over the old mill"), (9, None), (3, "a Plain  note about the river"), (4, market)]
    assert sorted(map(str, ((r["doc_id"], r["text"]) for r in kept.collect()))) == sorted(map(str, want))


def test_other_columns_are_carried_along(spark, medium):
    names = ["toxic", "of", "found", "row", "label", "fingerprint", "entry", "key", "size", "first"]
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(f"{n} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, medium), "stage")
        assert docs.columns[-len(names):] == names, name
    rows = docs.collect()
    assert len(rows) > 500 and all(r[n] == f"{n} of {r['doc_id']}" for r in rows for n in names)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, medium).count() == len(rows)


def test_no_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, medium).count() == 0
    assert documents(spark, []).count() == 0
