import corpus_pipeline
from adloom.llm import queries


def made_up_words(name, n):
    return " ".join(f"{name}{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}" for k in range(n))


def after_passages(spark, docs):
    """What the stages up to the removal of passages leave."""
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int")
    for _, stage in corpus_pipeline.STAGES[:3]:
        table = stage(spark, table, "").cache()
    return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)


def test_documents_without_an_id_are_cleaned_like_others(spark, tmp_path):
    one, two, three, shared = (made_up_words(name, 60) for name in ("one", "two", "three", "same"))
    docs = [(7, one + " " + shared), (None, one + " " + shared + " more"), (None, two), (None, two), (None, three + " " + shared)]
    assert after_passages(spark, [(*d, "en", "s", 0) for d in docs]) == [(7, one + " " + shared), (None, three), (None, two)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    groups = queries.near_duplicate_components(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in groups) == [(0, 56, 0), (0, 56, 0), (0, 116, 0), (0, 117, 7), (7, 116, 7)]
    removed = queries.passages_removed(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in removed) == [(0, 60, 0), (0, 60, 60), (0, 120, 60), (0, 121, 120), (7, 120, 0)]


def test_one_document_of_a_repeated_row_stays(spark):
    one, two, three = (made_up_words(name, 60) for name in ("one", "two", "three"))
    docs = [(1, one), (2, two), (3, three)] * 2 + [(3, one + " " + two + " " + made_up_words("new", 60))]
    assert after_passages(spark, [(*d, "en", "s", 0) for d in docs]) == [(1, one), (2, two), (3, made_up_words("new", 60)), (3, three)]


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_path):
    words = lambda name, n: " ".join(f"{name}{'abcdefghij'[k % 10]}{'klmnopqrst'[k // 10 % 10]}" for k in range(n))
    shared = words("same", 40)
    docs = [
        (1, words("one", 60) + "\n" + shared, "en", "s", 0),
        (2, words("two", 60) + "  " + shared, "en", "s", 0),
        (3, words("one", 60) + "\n" + shared + " more", "en", "s", 0),
        (4, "12 34", "en", "s", 0),
        (5, "a password = hunter2222 made up for this test", None, None, None),
        (6, None, "en", "s", None),
        (7, "Clean text\n\n  as it is.", "en", "s", 23),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int")
    states = [table]
    for _, stage in corpus_pipeline.STAGES:
        states.append(stage(spark, states[-1], "").cache())
    assert all(s.dtypes == table.dtypes for s in states[:-1])
    ids = [{r.doc_id for r in s.collect()} for s in states]
    assert ids[1:] == [{1, 2, 3, 5, 7}] + [{1, 2, 5, 7}] * 4
    texts = {r.doc_id: (r.text, r.n_chars) for r in states[4].collect()}
    assert texts[2] == (words("two", 60), len(words("two", 60)))
    assert texts[5][0] == "a [assign removed] made up for this test"
    assert texts[7] == (docs[6][1], 23)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 4


def test_extra_columns_survive_whatever_their_names(spark):
    names = ("row_id", "given_id", "n_words", "n_removed", "others", "keys", "component_id", "carried")
    docs = [(k, made_up_words(f"w{k}x", 30), "en", "s", 0, *range(k, k + len(names))) for k in (7, 8)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{n} int" for n in names))
    for _, stage in corpus_pipeline.STAGES[:4]:
        table = stage(spark, table, "").cache()
        assert sorted(r[5:] for r in table.collect()) == [d[5:] for d in docs]


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
