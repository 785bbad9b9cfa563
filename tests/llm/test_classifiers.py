import random

import numpy as np

from adloom.llm import language
from adloom.llm.language import fit_language_model, identify_language, ngram_counts
from adloom.llm.toxicity import fit_toxicity_model, score_toxicity


def made_up_corpus(seed, n):
    """Texts of two made-up languages that differ in their syllables."""
    rng = random.Random(seed)
    syllables = {"aa": ("ka", "to", "mi", "re"), "bb": ("schn", "über", "ik", "elt")}
    word = lambda lang: "".join(rng.choice(syllables[lang]) for _ in range(rng.randrange(1, 4)))
    return [(k, " ".join(word(lang) for _ in range(rng.randrange(4, 60))), lang) for k, lang in ((k, rng.choice(("aa", "bb"))) for k in range(n))]


def test_counts_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["Ab c", "", "é", "x" * 5000, None, "12 !"] * 30
    together = ngram_counts(texts)
    for i in range(6):
        assert np.array_equal(together[i + 60], ngram_counts([texts[i]])[0])
    assert not together[1].any() and not together[4].any() and not together[5].any()


def test_languages_of_unseen_texts(spark):
    schema = "doc_id long, text string, lang string"
    model = fit_language_model(spark.createDataFrame(made_up_corpus(1, 300) + [(900, None, "aa"), (901, "x", None)], schema))
    odd = [(-1, None, None), (-2, "", None), (-3, "12 ?!", None), (None, "kato mire", None)]
    got = {r.doc_id: r for r in identify_language(spark.createDataFrame(made_up_corpus(2, 200) + odd, schema), model).collect()}
    assert sum(got[k].lang_pred == lang for k, _, lang in made_up_corpus(2, 200)) >= 196
    assert all((got[k].lang_pred, got[k].score) == ("und", 0.0) for k in (-1, -2, -3)) and got[None].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = fit_language_model(spark.createDataFrame([], schema))
    assert identify_language(spark.createDataFrame([(1, "a", None)], schema), nothing).first().lang_pred == "und"


def test_few_examples_are_drawn_from_rows_without_an_id(spark, monkeypatch):
    drawn = []
    fit = language.fit_by_leader
    monkeypatch.setattr(language, "fit_by_leader", lambda rows, *rest: drawn.append(len(rows)) or fit(rows, *rest))
    rows = [(None, text, lang) for _, text, lang in made_up_corpus(4, 600)]
    fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), examples=100)
    assert 40 <= drawn[0] <= 130


def test_toxicity_is_learned_from_documents_and_found_in_sentences(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfgklm" for b in ("alo", "ine", "oru", "est")]

    def made_up(n):
        for k in range(n):
            sentences = [" ".join(rng.choice(words) for _ in range(6)) for _ in range(rng.randrange(1, 12))]
            toxic = int(rng.random() < 0.2)
            bad = rng.randrange(len(sentences))
            if toxic:  # a made-up insult in one sentence
                sentences[bad] += " " + rng.choice(("grumblehead", "snotling"))
            yield k, ". ".join(sentences), toxic, bad

    schema = "doc_id long, text string, toxic int"
    model = fit_toxicity_model(spark.createDataFrame([r[:3] for r in made_up(600)] + [(900, None, 1), (901, "x", None)], schema))
    unseen = list(made_up(300))
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame([r[:3] for r in unseen] + [(-1, None, 0), (-2, "", 0)], schema), model).collect()}
    for k, text, toxic, bad in unseen:
        assert (got[k].score >= 0.5) == bool(toxic)
        assert [text[: s.start].count(".") for s in got[k].sentences] == [bad] * toxic
    assert got[-1].score == got[-2].score < 0.5
    assert fit_toxicity_model(spark.createDataFrame([], schema)).score([]) == 0


def test_every_telling_word_is_weighed(spark):
    # 600 made-up insults, each in six of 400 toxic texts; the other words are as common in clean ones.
    insults = [f"grumble{a}{b}" for a in "abcdefghijklmnopqrstuvwxyzäöüß" for b in "abcdefghijklmnopqrst"]
    rng = random.Random(8)
    drawn = insults * 6
    rng.shuffle(drawn)
    plain = lambda: " ".join(rng.choice(("alo", "ine", "oru", "est", "bim", "kor")) for _ in range(4))
    rows = [(k, f"{plain()}. {' '.join(drawn[9 * k : 9 * k + 9])}. {plain()}", 1) for k in range(400)] + [(k, plain(), 0) for k in range(400, 2000)]
    model = fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert set(insults) <= model.weights.keys()
    score = lambda text: model.score(model.sentences(text))
    rng.shuffle(insults)
    assert all(score(f"alo ine. {' '.join(insults[k : k + 9])}. oru") > 0.5 > score("alo ine. oru") for k in range(0, 594, 9))
