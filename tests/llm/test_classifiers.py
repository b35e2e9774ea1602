"""Language, rules, quality and toxicity: held-out accuracy, and defined results for odd rows."""

import random
import re
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamtally.llm import jobs, language, quality, rules, toxicity
from streamtally.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_language_of_held_out_documents(spark, folder):
    found = jobs.document_languages(spark, folder).join(read_table(spark, folder, "documents"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_quality_of_held_out_documents(spark, folder):
    found = jobs.document_quality(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_words_of_unlabelled_texts_have_vectors(spark, monkeypatch):
    seen = []
    learn = quality.learn_word_vectors
    monkeypatch.setattr(quality, "learn_word_vectors", lambda texts: seen.append(learn(texts)) or seen[-1])
    rows = [(i, f"left{i} common right{i}", i % 2 if i < 4 else None) for i in range(3000)]  # made up: few have a label
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    monkeypatch.setattr(jobs, "read_table", lambda *_: docs)
    jobs.document_quality(spark, "")
    assert len(seen[0].words) == 6001 and len({v.tobytes() for v in seen[0].vectors}) > 5900


def test_toxicity_of_held_out_documents(spark, folder):
    found = jobs.document_toxicity(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_rules_drop_poor_texts_and_keep_good_ones(spark, folder):
    found = jobs.documents_by_rules(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    kept = {r["quality"]: r["k"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("k")).collect()}
    assert kept[0] < 0.05 and kept[1] > 0.95


def counted(text):
    text = text or ""
    find = re.compile(r"[^\x20\x09-\x0D]+")
    words = find.findall(text)
    lines = [line for line in text.split("\n") if find.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics_of_odd_texts(spark, odd_docs, no_docs):
    more = [(100, "a a a a a a a", "", 0), (101, "b c d e f\nb c d e f\n\n#x b c d e f", "", 0), (102, "1 2 3 4 5", "", 0), (103, "1 2 3 4 5 6", "", 0)]
    docs = odd_docs.unionByName(spark.createDataFrame(more, odd_docs.schema))
    got = Counter((r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rules.text_statistics(docs).collect())
    assert got == Counter(counted(r["text"]) for r in docs.collect())
    assert rules.text_statistics(no_docs).count() == 0


def test_odd_documents_have_scores(odd_docs, no_docs):
    sample = odd_docs.where("doc_id IS NOT NULL").selectExpr("doc_id", "text", "int(doc_id % 2) AS label", "if(doc_id % 2 = 0, 'en', 'fr') AS lang")
    models = [
        (language.identify_language, language.learn_languages(sample)),
        (quality.score_quality, quality.learn_quality(sample)),
        (toxicity.score_toxicity, toxicity.learn_toxicity(sample.where("label = 1"), sample, 0.1)),
    ]
    for apply, model in models:
        rows = apply(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
        assert apply(no_docs, model).count() == 0


def test_many_short_texts_take_little_memory():
    """Made-up texts of many different letters, where a table of all texts and n-grams would be large."""
    letters = random.Random(3)
    texts = ["".join(chr(letters.randrange(0x4E00, 0x9000)) for _ in range(90)) for _ in range(10_000)]
    language.profiles(texts[:1])
    tracemalloc.start()
    found = language.profiles(texts)
    assert tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()
    for first in range(0, 2000, 500):
        assert abs(found[first : first + 100] - language.profiles(texts[first : first + 100])).max() == 0


def test_nothing_to_learn_from(odd_docs):
    none = odd_docs.where("false").selectExpr("doc_id", "text", "1 AS label", "'en' AS lang")
    assert {r["lang_pred"] for r in language.identify_language(odd_docs, language.learn_languages(none)).collect()} == {"und"}
    assert {r["score"] for r in quality.score_quality(odd_docs, quality.learn_quality(none)).collect()} == {0.5}
    assert {round(r["score"], 6) for r in toxicity.score_toxicity(odd_docs, toxicity.learn_toxicity(none, odd_docs, 0.1)).collect()} == {0.1}


def test_every_labelled_text_teaches_languages_and_floors(spark):
    """Made up: most texts fit their language closely, every tenth one less so, whatever their ids."""
    texts = ["the cat sat on the mat and the rat sat there", "the zebu qux vexed jumpy wolf kept by grim ogre"]
    docs = spark.createDataFrame([(i, texts[i % 10 == 0], "en") for i in range(6000)], "doc_id long, text string, lang string")
    model = language.learn_languages(docs)
    profile = language.profiles(texts)
    total = profile[0] * 5400 + profile[1] * 600
    assert abs(model.prototypes[0] - total / (total @ total) ** 0.5).max() < 1e-5
    floors = {r["band"]: r["floor"] for r in language.learn_floors(docs, model).collect()}
    assert abs(floors[6] - language.FLOOR_MARGIN * (profile @ model.prototypes[0]).min()) < 1e-5
