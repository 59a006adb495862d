"""Tests for the language and toxicity classifiers, evaluated on held-out rows. All texts are synthetic."""

import copy
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plangap.llm import convolution
from plangap.llm.characters import split_passages
from plangap.llm.language import identify_languages, subword_buckets
from plangap.llm.queries import read_corpus_table, predicted_languages, toxicity_scores
from plangap.llm.rows import select_keyed_texts
from plangap.llm.toxicity import score_toxicity
from plangap.llm.training import find_min_cost_thresholds, draw_sample
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    insert_toxic_words,
    generate_text,
    table,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_passages_cover_the_whole_text():
    for text in (
        "",
        "x" * 200_000,
        " " + "y" * 70_000,
        generate_text(random.Random(0), 40_000),
    ):
        assert (
            "".join(split_passages(text)) == text
            and max(map(len, split_passages(text))) <= 2**16
        )


def test_subwords_include_but_never_cross_word_boundaries():
    assert len(set(subword_buckets("ab"))) == len("a b <a ab b> <ab ab> <ab>".split())
    per_word = [*subword_buckets("abc"), *subword_buckets("é")]
    assert (
        sorted(subword_buckets("ABC, É"))
        == sorted(subword_buckets("abc é"))
        == sorted(per_word)
    )


def test_sample_is_bounded_balanced_and_order_independent(spark):
    docs = documents(
        spark, [(n, f"text {n:04}", "xx" if n < 99 else "yy") for n in range(2000)]
    )

    def sample_documents(df, max_rows, max_bytes):
        labelled_df = select_keyed_texts(
            df, F.col("lang").alias("label"), F.lit(9).alias("n_bytes")
        )
        return draw_sample(df, labelled_df, max_rows, max_bytes)

    sample = sample_documents(docs, 100, 10**6)
    byte_limited = sample_documents(docs.repartition(5), 10**4, 900)
    assert sample.texts == byte_limited.texts and len(sample.labels) == 100
    assert 35 < sample.labels.count("xx") < 65
    assert [str(text) < "text 0099" for text in sample.texts] == [
        x == "xx" for x in sample.labels
    ]


def test_thresholds_are_tuned_per_group(spark):
    rows = [
        ("noisy", 0.55, 1.0),
        ("noisy", 0.9, -2.0),
        ("shy", 0.1, -2.0),
        ("shy", 0.01, 1.0),
    ] * 9
    rows += [("clear", 0.0, 1.0), ("clear", 1.0, -2.0), ("thin", 0.8, 1.0)]
    scored_df = spark.createDataFrame(rows, "lang string, score double, cost double")
    thresholds = dict(
        collect_rows(
            find_min_cost_thresholds(scored_df, ["lang"], default=0.3, floor=0.05)
        )
    )
    assert thresholds == {"noisy": 0.555, "shy": 0.1, "clear": 0.3, "thin": 0.3}


def test_identifies_languages_of_unlabelled_and_edge_case_rows(spark):
    rng = random.Random(1)
    languages = rng.choices(list(SYLLABLES), [8, 1, 1], k=400)
    rows = [
        (n, generate_text(rng, 30, lang), lang if n < 300 else None)
        for n, lang in enumerate(languages)
    ]
    rows += [
        (None, generate_text(rng, 2000, "aa") + generate_text(rng, 60_000, "bb"), None)
    ] * 2
    rows += [(400, "Это совсем другой язык, которого никто здесь не учил", None)]
    rows += [(500 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    predictions = identify_languages(documents(spark, rows)).sort("doc_id").collect()
    assert [(r.lang_pred, r.rejected) for r in predictions[:402]] == [
        (language, False) for language in ["bb", "bb", *languages]
    ]
    assert predictions[402].rejected and predictions[402].lang_pred in SYLLABLES
    for text, row in zip(EDGE_CASE_TEXTS, predictions[403:], strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert 0 <= row.score <= 1 and (row.lang_pred == "und") == (not has_letter)
        assert row.rejected or has_letter


def test_language_is_undetermined_without_labelled_rows(spark):
    result_df = identify_languages(documents(spark, [(1, "some text", None)]))
    assert collect_rows(result_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]


def test_held_out_language_accuracy_on_sample_corpus(spark, medium):
    ground_truth_df = read_corpus_table(spark, medium, "documents")
    held_out_df = (
        predicted_languages(spark, medium)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.selectExpr("avg(int(lang_pred = lang AND NOT rejected))").first()[0]
        > 0.98
    )


def test_uncertain_languages_are_rejected_according_to_error_cost(spark):
    rng = random.Random(4)
    rows = [
        (n, generate_text(rng, 40, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 1500)
    ]
    # Mixed-language texts that are mostly "aa", which is the correct label for two thirds of them.
    mixed_texts = (
        f"{generate_text(rng, 330, 'aa')} {generate_text(rng, 200, 'bb')}"
        for _ in range(90)
    )
    rows += [
        (3000 + n, text, "aa" if n % 3 else "bb") for n, text in enumerate(mixed_texts)
    ]

    def get_rejected_ids(**options) -> list[int]:
        result_df = identify_languages(documents(spark, rows), max_rows=300, **options)
        return [row.doc_id for row in result_df.filter("rejected").collect()]

    rejected_at_high_cost = get_rejected_ids(error_cost=10)
    assert (
        len(get_rejected_ids()) < 10
        and len(rejected_at_high_cost) > 60
        and min(rejected_at_high_cost) >= 3000
    )


def test_training_step_matches_numerical_gradient():
    rng = random.Random(2)
    texts = [
        insert_toxic_words(rng, generate_text(rng, 150)),
        generate_text(rng, 150),
    ] * 2
    model = convolution._initialise_model(
        texts, np.array([1, 0, 1, 0]), np.random.default_rng(0)
    )
    for name in ("embeddings", "filters", "output"):
        setattr(model, name, getattr(model, name).astype(float))
    updated_model = copy.deepcopy(model)
    updated_model.learn(model.rows(convolution.term_hashes(texts[0])), 1, rate=1.0)
    for name, rate in convolution._LEARNING_RATES.items():
        gradient = (getattr(updated_model, name) - getattr(model, name)) / rate
        perturbed_model = copy.deepcopy(model)
        setattr(perturbed_model, name, getattr(model, name) + 1e-7 * gradient)
        slope = np.log(perturbed_model.score(texts[0]) / model.score(texts[0])) / 1e-7
        assert slope == pytest.approx((gradient**2).sum(), rel=1e-3) and slope > 0


def test_scores_toxicity_of_unlabelled_and_edge_case_rows(spark):
    rng, rows = random.Random(3), []
    for n, language in enumerate(rng.choices([*SYLLABLES, None], k=900)):
        text = generate_text(rng, rng.randint(5, 200), language or "aa")
        rows.append(
            (n, insert_toxic_words(rng, text) if n % 6 == 0 else text, language)
        )
    rows += [
        (
            None,
            f"{generate_text(rng, 30_000)} {insert_toxic_words(rng, generate_text(rng, 500))}",
            "aa",
        )
    ] * 2
    rows += [
        (1000 + n, text, "aa")
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 30_000)])
    ]
    labels = [(n, int(n % 6 == 0)) for n in range(700)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (1000, 0),
    ]
    scored_df = score_toxicity(
        documents(spark, rows), table(spark, labels, LABEL_SCHEMA)
    )
    predictions = scored_df.sort("doc_id").collect()
    assert [row.doc_id for row in predictions if row.rejected] == [
        None,
        None,
        *range(0, 900, 6),
    ]
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert [row.score for row in predictions[902:905]] == [0.0] * 3


@pytest.mark.parametrize(
    "marks", [[], [(1, 1), (2, 1)]], ids=["no labels", "one label"]
)
def test_toxicity_is_zero_unless_both_classes_are_labelled(spark, marks):
    docs = documents(spark, [(1, "some text", "aa"), (2, "more text", "aa")])
    scored_df = score_toxicity(docs, table(spark, marks, LABEL_SCHEMA))
    assert (
        collect_rows(scored_df, "score", "threshold", "rejected")
        == [(0.0, 0.3, False)] * 2
    )


def test_held_out_toxicity_recall_and_false_positive_rate_on_sample_corpus(
    spark, large
):
    ground_truth_df = read_corpus_table(spark, large, "labels")
    held_out_df = (
        toxicity_scores(spark, large).filter("held_out").join(ground_truth_df, "doc_id")
    )
    positive_rates = dict(collect_rows(held_out_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02
