import os

from pyspark.sql import functions as F

from tests.llm.texts import docs
from tidewise.llm.language_id import LanguageModel, document_languages, predicted, train


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, folder).where("held_out")
    known = spark.read.parquet(os.path.join(folder, "documents.parquet")).where("lang IS NOT NULL")
    right = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.99


def test_odd_texts(spark):
    table = docs(spark, {i: "the cat and the dog" for i in range(5)}).withColumn("lang", F.lit("en"))
    table = table.union(docs(spark, {9: "der Hund und die Katze"}).withColumn("lang", F.lit("de")))
    model = train(table)
    assert model.predict(None) == model.predict("12 ½ ² !") == model.predict("") == ("und", 0.0)
    assert model.predict("Der Hund " * 50_000)[0] == "de" and model.predict("the dog")[0] == "en"
    rows = docs(spark, [(1, None), (1, "the cat"), (None, "und die")]).select(predicted(spark, model, F.col("text")).alias("p"))
    assert sorted(r.p.lang_pred for r in rows.collect()) == ["de", "en", "und"]


def test_nothing_to_learn_from(spark):
    model = train(docs(spark, {}))
    assert isinstance(model, LanguageModel) and model.predict("text") == ("und", 0.0)
