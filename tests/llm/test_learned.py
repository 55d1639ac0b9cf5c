"""Learned scores: accuracy on held-out documents, gradients, and odd inputs."""

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import characters, jobs, language, toxicity
from ledgerflow.llm.byte_network import PAD, ByteNetwork


@pytest.fixture(scope="module")
def tables():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


def test_gradients_equal_differences():
    network, rng = ByteNetwork.random(3, 4), np.random.default_rng(1)
    codes, labels = rng.integers(0, PAD + 1, (6, 5)), np.array([0, 1, 2, 1, 0])

    def loss():
        told = np.log(network.label(codes)[:, labels, np.arange(5)])
        return -told[codes != PAD].mean()

    for table, slopes in zip(network.tables, network.gradients(codes, labels), strict=True):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        value, losses = table[at], []
        for step in (0.01, -0.01):
            table[at] = value + step
            losses.append(loss())
        table[at] = value
        assert slopes[at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02)


def test_language_of_held_out_documents(spark, tables):
    found = jobs.languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
    right = found.filter("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !", "de"), (4, "abc", None), (5, "ja", "de")],
                                "doc_id long, text string, lang string")
    model = language.fit_language(odd, steps=5)
    told = odd.select("doc_id", language.language(F.col("text"), model)["lang"].alias("l")).collect()
    assert {r.doc_id: r.l for r in told} == {1: "und", 2: "und", 3: "und", 4: "de", 5: "de"}
    assert language.fit_language(odd.limit(0)).names == []


def test_languages_are_learned_from_all_of_a_text(spark):
    # Made-up texts that differ only behind a long common beginning.
    rows = [(i, "0 " * 2000 + ("the house " if i % 2 else "das zimmer ") * 400, "en" if i % 2 else "de") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = docs.select("lang", language.language(F.col("text"), language.fit_language(docs))["lang"].alias("told"))
    assert found.filter("lang <> told").count() == 0


def test_toxicity_of_held_out_documents(spark, tables):
    found = jobs.toxicity_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    rows = found.filter("held_out").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.01


def test_disguised_words_are_restored(spark):
    words = "the idiot went over there and said that this is not right"
    counts = characters.count_characters(spark.createDataFrame([(words,)] * 50, "text string"))
    restorer = characters.Restorer(characters.log_probabilities(counts))
    for written in ("1d10t", "i.d.i.o.t", "idiiiot", "id!ot"):
        assert restorer.word(written) == "idiot"
    assert "i d i o t".replace(" ", "") in restorer.tokens("you i d i o t")


def test_short_disguises_are_restored_and_numbers_are_not(spark):
    # Disguised insults, made up for the test.
    words = "the idiot and the moron took a good book from an ass in the room"
    counts = characters.count_characters(spark.createDataFrame([(words,)] * 50, "text string"))
    restorer = characters.Restorer(characters.log_probabilities(counts))
    written = {"1d107": "idiot", "a55": "ass", "mooron": "moron", "iddiot": "idiot", "good": "good", "book": "book"}
    assert {w for w, word in written.items() if word not in restorer.words(w)} == set()
    assert not any(map(restorer.words, ["2024", "8", "..."]))


def test_spaced_and_split_words_are_restored(spark):
    # Disguised insults, made up for the test.
    words = "you are such a moron and this is stupid trash that you said to a friend"
    counts = characters.count_characters(spark.createDataFrame([(words,)] * 50, "text string"))
    restorer = characters.Restorer(characters.log_probabilities(counts))
    for text, want in [("such a m o r o n", {"a", "moron"}), ("y o u a r e t r a s h", {"you", "are", "trash"}),
                       ("m  o  r  o  n", {"moron"}), ("this is stu pid", {"stupid"}), ("a m.o.r.o.n.", {"moron"})]:
        assert want <= set().union(*map(restorer.words, restorer.tokens(text))), text
    assert restorer.tokens("this is a friend") == ["this", "is", "a", "friend"]


def made_up_model():
    counts = np.random.default_rng(2).integers(0, 40, (characters.SIZE,) * 3) ** 2
    return characters.log_probabilities(counts.astype(float))


def path_score(model, text):
    codes = [0, 0, *map(characters.letter_class, text), 0]
    return sum(model[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:]))


def test_decoder_finds_the_best_of_all_readings():
    model, rng = made_up_model(), random.Random(3)
    restorer = characters.Restorer(model)
    for _ in range(400):
        written = "".join(rng.choice("aabit107$") for _ in range(rng.randint(2, 7)))
        readings = []
        for i, char in enumerate(written):
            letters = [(char, 0)] if char.isalpha() else [
                (c, -characters.SWAP_COST) for c in characters.LOOKALIKES[char]]
            if not char.isalpha() or i and char == written[i - 1]:
                letters.append(("", -characters.SKIP_COST))
            readings.append(letters)
        scores = {}
        for path in itertools.product(*readings):
            text = "".join(c for c, _ in path)
            scores[text] = max(scores.get(text, -np.inf), path_score(model, text) + sum(cost for _, cost in path))
        found, score = restorer.decode(written)
        assert score == pytest.approx(max(scores.values())) == pytest.approx(scores[found])
        if written.isalpha():
            assert scores[restorer.word(written)] == pytest.approx(score)


def test_gaps_are_read_as_in_the_whole_lattice():
    model, rng = made_up_model(), random.Random(4)
    restorer = characters.Restorer(model)
    for _ in range(300):
        one, two = ("".join(rng.choice("abcé") for _ in range(rng.randint(1, 4))) for _ in range(2))
        likelier = path_score(model, one + two) - characters.JOIN_COST > path_score(model, one) + path_score(model, two)
        assert restorer.tokens(f"{one}\n {two}") == [one, two, *[one + two] * int(likelier)]


def test_long_disguised_words_are_decoded_whole():
    restorer = characters.Restorer(made_up_model())
    word, score = restorer.decode("ab1" * 3000)
    assert len(word) >= 6000 and np.isfinite(score)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in scores)


def test_pipeline_stages_keep_columns_and_clean_documents(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumn("score", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, data)
        assert left.columns == docs.columns
        assert 0.8 * docs.count() < left.count() <= docs.count()
    repeated = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b"), (3, None), (4, "")],
                                     "doc_id long, text string")
    assert [tuple(r) for r in corpus_pipeline.drop_exact_copies(spark, repeated, data).orderBy("doc_id").collect()] == [
        (2, "a b"), (4, "")]


def test_pipeline_judges_documents_without_ids_one_by_one(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    passage = spark.read.parquet(f"{data}/benchmark.parquet").orderBy(F.length("text").desc()).first()["text"]
    # Made-up documents, with columns named like the stages' own.
    words = [f"word{i}" for i in range(400)]
    near = [" ".join(words), " ".join(words[:-1] + ["other"])]
    rows = [(None, near[0]), (None, near[1]), (None, "quite another text"), (None, f"see {passage} here"), (5, "x y z"),
            (None, "x y z"), (None, "quite another text")]
    docs = spark.createDataFrame([(i, t, "same", "same", 1) for i, t in rows],
                                 "doc_id long, text string, kept_text string, digest string, key int")
    left = docs
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies,
                  corpus_pipeline.drop_benchmark_leaks):
        left = stage(spark, left, data).checkpoint()
    found = [(r.doc_id, r.text) for r in left.collect()]
    assert len(found) == 3 and (5, "x y z") in found and (None, "quite another text") in found
    assert sum(t in near for _, t in found) == 1 and left.columns == docs.columns
