import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.llm.corpora import documents, prose, collect_results
from tests.support import table
from txnscore.llm.language import fit_languages, identify_languages
from txnscore.llm.queries import document_languages
from txnscore.sources.tables import load_table

# Synthetic languages with overlapping alphabets.
ALPHABETS = {"aa": "abcdefg", "bb": "efghijk", "cc": "aeßñøλж"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, prose(0, 3000, alphabet)) for lang, alphabet in ALPHABETS.items()]
    rows += [(None, "unlabelled"), ("dd", None), ("ee", "123")]
    return fit_languages(table(spark, "lang string, text string", *rows))


def predict_languages(spark, model, texts):
    rows = collect_results(identify_languages(documents(spark, texts), model))
    assert len(rows) == len(texts) + 3
    by_text = {
        r["text"]: (r["lang_pred"], r["score"], dict(r["lang_shares"])) for r in rows
    }
    return [by_text[text] for text in texts]


def test_fit_ignores_languages_without_letters(model):
    assert model.languages == tuple(ALPHABETS)


def test_estimates_language_shares_and_ignores_isolated_foreign_word(spark, model):
    a, b, c = (prose(1, 600, alphabet) for alphabet in ALPHABETS.values())
    texts = [f"{a} {b} {b} {b}", f"{a} {b} {c.upper()} {c}", f"{a} hi"]
    bilingual, trilingual, with_foreign_word = predict_languages(spark, model, texts)
    assert bilingual[0] == "bb" and bilingual[2] == pytest.approx(
        {"aa": 0.25, "bb": 0.75}, abs=0.03
    )
    assert trilingual[2] == pytest.approx({"aa": 0.25, "bb": 0.25, "cc": 0.5}, abs=0.12)
    assert with_foreign_word == ("aa", 1.0, {"aa": 1.0})


def test_long_text_is_scored_without_truncation(spark, model):
    prefix, suffix = (f"{prose(2, 1000, ALPHABETS[lang])} " for lang in ("aa", "cc"))
    ((lang, score, _),) = predict_languages(spark, model, [prefix * 200 + suffix * 300])
    assert lang == "cc" and score == pytest.approx(0.6, abs=0.02)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    texts = ["", None, " 12 ?!\n", prose(3, 50, "あいうえおかき")]
    *no_letters, unknown = predict_languages(spark, model, texts)
    assert no_letters == [("und", 0.0, {})] * 3
    assert unknown[0] in ALPHABETS and unknown[1] < 0.1


def test_empty_tables(spark, model):
    untrained = fit_languages(table(spark, "lang string, text string"))
    assert predict_languages(spark, untrained, ["word"]) == [("und", 0.0, {})]
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_accuracy_on_held_out_documents(spark, data_dir):
    ground_truth = load_table(spark, data_dir, "documents")
    held_out = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    count, accuracy = held_out.agg(
        F.count("*"), expr("avg(int(lang_pred = lang))")
    ).first()
    assert count > 250 and accuracy > 0.97
