"""Steps of the corpus pipeline on made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from streamtally.llm.sampling import fold
from streamtally.sources.tables import read_table


def test_one_row_of_each_group_of_near_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    near, other, third = text + " more", "another text that has no copy at all", "a third text that is here twice without an id"
    rows = [(7, near), (3, text), (3, text), (None, text), (5, other), (5, other), (None, third), (None, third), (8, "one of two texts with one id"), (8, "and this is the other of them")]
    docs = spark.createDataFrame([(t, i) for i, t in rows], "text string, doc_id long").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(3, text), (5, other), (None, third), *rows[-2:]]
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(want, key=str)
    unique = docs.where("doc_id = 7").unionByName(docs.where("doc_id = 3").limit(1))
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, unique, "").collect()] == [3]


def test_texts_in_a_language_that_no_label_teaches_go(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.1", "documents")
    held_out = (fold(F.col("doc_id"), 4) == 2) | (F.col("lang") == "fr")
    unlabelled = docs.withColumn("lang", F.when(~held_out, F.col("lang")))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "").select("doc_id", F.lit(1).alias("kept"))
    good = read_table(spark, f"{data_dir}/sf0.1", "labels").where("quality = 1").select("doc_id")
    rows = docs.where(held_out & (F.length("text") > 200)).join(good, "doc_id").join(kept, "doc_id", "left")
    share = {r["fr"]: r["kept"] for r in rows.groupBy((F.col("lang") == "fr").alias("fr")).agg((F.count("kept") / F.count("*")).alias("kept")).collect()}
    assert share[True] < 0.05 and share[False] > 0.99


def test_all_steps_leave_columns_with_clashing_names_alone(spark, data_dir, tmp_path):
    """The whole pipeline on real tables, with columns named like those that its steps work with."""
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents").where("lang IN ('en', 'de')")
    clashing = ["score", "predicted", "band", "floor", "lang_pred", "component_id"]
    docs = docs.withColumns({c: F.concat(F.lit(c), "doc_id") for c in clashing})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    read_table(spark, folder, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    rows = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, step in corpus_pipeline.STAGES[:-1]:
        rows = step(spark, rows, str(tmp_path))
        assert rows.columns == docs.columns
        assert rows.where(" AND ".join(f"{c} = concat('{c}', doc_id)" for c in clashing)).count() == rows.count() > 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in rows.collect()}
