from pyspark.sql import functions as F

from rosterspark.llm.language_id import fit_languages, has_letter, held_out, identify_language, training_rows
from rosterspark.llm.tables import read


def test_held_out_documents_get_their_language(spark, small_dir, rows, no_rows):
    documents = read(spark, small_dir, "documents")
    model = fit_languages(training_rows(documents))
    found = identify_language(documents.where(held_out("doc_id") & (F.length("text") > 100)), model, ["doc_id", "lang"]).collect()
    assert len(found) > 20
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    odd = {r["doc_id"]: r for r in identify_language(rows.drop("score"), model, ["doc_id"]).collect()}
    assert [odd[i]["lang_pred"] for i in (3, 4, 5, 14)] == ["und"] * 4
    assert odd[0]["lang_pred"] == "en" and all(0 <= r["score"] <= 1 for r in odd.values())
    assert identify_language(no_rows, model, ["doc_id"]).count() == 0


def test_letters_and_tables_without_labels(spark):
    texts = ["½", "10²", "७", "日本", "a", None]
    assert [has_letter(t) for t in texts] == [False, False, False, True, True, False]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    found = identify_language(df, fit_languages(df), ["doc_id"]).collect()
    assert {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}
