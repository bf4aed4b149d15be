"""The corpus pipeline end to end on small tables."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_does_its_part(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf01).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] == left[4] > left[0] // 2
    assert docs.where(F.col("text").rlike("@mail|password=[0-9a-f]")).count() == 0
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    assert docs.join(labels.where("quality = 0"), "doc_id").count() <= 2
    pieces = corpus_pipeline.run(spark, sf01)
    assert pieces.select("doc_id").distinct().count() == left[4]


def test_tables_without_rows(spark, sf01, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{sf01}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
