import os

import numpy as np
from pyspark.sql import functions as F

from tests.llm.texts import docs
from tidewise.llm.quality import combined_grade, rated, train


def test_held_out_grades(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    texts = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality", combined_grade().alias("grade"))
    model = train(texts, labels.where("doc_id % 4 != 0"))
    assert np.all(np.diff(model.thresholds) > 0)
    found = rated(texts, model, 2).join(labels.where("doc_id % 4 = 0"), "doc_id").groupBy("quality")
    share = {r.quality: r.s for r in found.agg(F.avg(F.col("selected").cast("int")).alias("s")).collect()}
    assert share[1] > 0.85 and share[0] < 0.2


def test_odd_rows(spark):
    table = docs(spark, [(1, None), (2, ""), (2, ""), (None, "x " * 100_000)])
    none = spark.createDataFrame([], "doc_id bigint, grade int")
    one = spark.createDataFrame([(2, 3), (None, 1), (1, None)], "doc_id bigint, grade int")
    for ratings, grade in ((none, 0), (one, 3)):
        assert [r.expected_grade for r in rated(table, train(table, ratings), 1).collect()] == [grade] * 4
