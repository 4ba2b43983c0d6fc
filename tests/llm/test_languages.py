from __future__ import annotations

from pyspark.sql import functions as F

from mktlens.llm.languages import identify_languages, train


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    got = identify_languages(docs.where(held), *train(docs.where(~held)))
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 <= right[1] <= right[2] <= 1


def test_backs_off_and_copes_with_odd_rows(spark):
    taught = spark.createDataFrame([("the thing there", "en"), ("der Dinge dort", "de"), (None, "fr"), ("lost", None)], "text string, lang string")
    model = train(taught)
    odd = spark.createDataFrame([(1, "thingy", 0), (2, "Dortchen", 0), (3, None, 0), (4, "12 !?", 0), (None, "", 0), (6, "日本", 0), (7, "the " * 9000, 0)], "doc_id long, text string, score int")
    got = {r.doc_id: r.lang_pred for r in identify_languages(odd, *model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", None: "und", 6: got[6], 7: "en"} and got[6] in ("en", "de")
    assert {r.lang_pred for r in identify_languages(odd, *train(taught.where("false"))).collect()} == {"und"}
    assert identify_languages(odd.where("false"), *model).collect() == []
