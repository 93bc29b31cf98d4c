import corpus_pipeline
from tests.llm.corpora import replace_random_words, prose
from tests.support import collect_by_key, table
from txnscore.llm.tables import stored

# Synthetic corpus where "zzyzx" marks toxic text. `score` and `copies` collide with operator outputs.
SCHEMA = (
    "doc_id long, text string, lang string, source string, score string, copies string"
)
QUESTION = prose(0, 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 80) for doc_id in range(1, 61)}
TOXIC_DOCS = {doc_id: f"zzyzx {prose(doc_id, 80)} zzyzx!" for doc_id in range(100, 120)}
BAD_DOCS_BY_STAGE = {
    "language_id": {200: None, 201: "", 202: "12 34", 203: prose(0, 50, "あいうえお")},
    "near_duplicates": {
        300: CLEAN_DOCS[1],
        301: replace_random_words(CLEAN_DOCS[2], 0, 1),
    },
    "decontamination": {400: f"{prose(400, 50)} {QUESTION}"},
    "mixing": TOXIC_DOCS,
    "sharding": {},
}


def write_tables(spark, sf_dir, texts):
    rows = [
        (n, t, None if n == 203 else "aa", None, "kept", "kept")
        for n, t in texts.items()
    ]
    labels = [(n, 1, int(n in TOXIC_DOCS)) for n in texts if n % 4]
    table(spark, SCHEMA, *rows, *rows[:1]).write.parquet(f"{sf_dir}/documents.parquet")
    labels_df = table(spark, "doc_id long, quality int, toxic int", *labels)
    labels_df.write.parquet(f"{sf_dir}/labels.parquet")
    benchmark = table(spark, "item_id long, text string", (0, QUESTION))
    benchmark.write.parquet(f"{sf_dir}/benchmark.parquet")
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def test_each_stage_drops_exactly_its_expected_documents(spark, tmp_path):
    texts = CLEAN_DOCS | {
        n: text
        for bad_docs in BAD_DOCS_BY_STAGE.values()
        for n, text in bad_docs.items()
    }
    docs = write_tables(spark, tmp_path, texts)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)))
        texts = {
            n: text for n, text in texts.items() if n not in BAD_DOCS_BY_STAGE[name]
        }
        assert collect_by_key(docs.distinct(), "doc_id", "text") == texts, name
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
    assert docs.filter("score = 'kept' AND copies = 'kept'").count() == len(CLEAN_DOCS)


def test_keeps_mixed_known_languages_and_drops_mostly_unknown_text(spark):
    alphabets = {"aa": "abcdef", "bb": "ghijkl", "cc": "mnopqr"}
    monolingual = [
        (n, prose(n, 3000, alphabets[lang]), lang) for n, lang in enumerate(alphabets)
    ]
    trilingual = " ".join(prose(7, 60, alphabet) for alphabet in alphabets.values())
    mostly_unknown = f"{prose(8, 30, alphabets['aa'])} {prose(8, 120, 'あいうえお')}"
    rows = [*monolingual, (7, trilingual, None), (8, mostly_unknown, None)]
    docs = table(spark, "doc_id long, text string, lang string", *rows)
    filtered = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert collect_by_key(filtered, "doc_id").keys() == {0, 1, 2, 7}


def test_drops_only_documents_without_letters_when_no_language_is_labelled(spark):
    docs = table(
        spark, "doc_id long, text string, lang string", (1, "a", None), (2, "1", None)
    )
    assert collect_by_key(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id"
    ).keys() == {1}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
