"""Language identification: accuracy on rows kept from learning, and odd rows."""

import os

from tallyflow.llm.language import fit, held_out, predict_language, predicted_languages


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    rows = predicted_languages(spark, folder).join(truth, "doc_id").where("held_out AND length(text) > 100").collect()
    assert len(rows) > 150
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(1, "the cat and the dog", "en", "x"), (1, "the cat and the dog", "en", "x"), (2, "der hund und die katze", "de", ""),
            (3, "was learned from nothing", None, None), (None, "le chien", "fr", None), (4, None, "en", None)]
    model = fit(spark.createDataFrame(rows, schema))
    assert model.langs == ["de", "en"]
    asked = spark.createDataFrame([(1, "The DOG", "de", "x"), (2, "hunden", None, None), (3, None, None, None), (4, "12 ½ _ !", "en", ""),
                                   (5, "", "en", ""), (6, "漢字", None, None), (None, "und die", None, None), (7, "the " * 50_000, "", "")], schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict_language(asked, model).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4, 5, None, 7)] == ["en", "de", "und", "und", "und", "de", "en"]
    assert got[6][0] in ("de", "en") and got[3][1] == 0


def test_nothing_to_learn(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit(none)
    assert predict_language(none, model).count() == 0
    assert predict_language(spark.createDataFrame([(1, "a word")], "doc_id long, text string"), model).first().lang_pred == "und"


def test_every_fourth_id_is_held_out(spark):
    share = spark.range(4000).where(held_out("id")).count()
    assert 900 < share < 1100
