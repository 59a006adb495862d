"""Tests that each pipeline stage removes exactly the bad rows injected for it. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from plangap.llm.queries import read_corpus_table
from plangap.sources.parquet import table_path
from plangap.sources.versions import current_version
from tests.compare import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    insert_toxic_words,
    generate_text,
    table,
)


def write_corpus(spark, corpus_dir, rows, labels, items) -> str:
    tables = {
        "documents": documents(spark, rows),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(corpus_dir), name))
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_rows(
    spark, data_dir, output_dir, token_ids
):
    rng = random.Random(7)
    languages = rng.choices(list(SYLLABLES), k=500)
    clean_rows = [
        (n, generate_text(rng, rng.randint(20, 300), lang), lang)
        for n, lang in enumerate(languages)
    ]
    clean_rows += [
        (None, generate_text(rng, 50), "aa"),
        (500, generate_text(rng, 30_000), None),
    ]
    benchmark_text = generate_text(rng, 40)
    toxic_rows = [
        (1000 + n, insert_toxic_words(rng, generate_text(rng, 90, x)), x)
        for n, x in enumerate(languages[:99])
    ]
    bad_rows_by_stage = {
        "language_id": [(600, None, "aa"), (601, "", None), (None, "12345 ?!", "bb")],
        "toxicity": [
            *toxic_rows,
            (None, insert_toxic_words(rng, generate_text(rng, 90)), None),
        ],
        "simhash_near_dedup": [
            clean_rows[0],
            (700, *clean_rows[1][1:]),
            (701, f"{clean_rows[-1][1]} ho", "aa"),
        ],
        "decontamination": [
            (
                800,
                f"{generate_text(rng, 200)} {benchmark_text} {generate_text(rng, 9)}",
                "aa",
            )
        ],
    }
    rows = clean_rows + sum(bad_rows_by_stage.values(), [])
    labels = [(n, 0) for n in range(400)] + [(n, 1) for n in range(1000, 1080)]
    corpus_dir = write_corpus(spark, data_dir, rows, labels, [(1, benchmark_text)])

    pieces_df = corpus_pipeline.run(spark, corpus_dir, output_dir=output_dir)
    for stage, bad_rows in bad_rows_by_stage.items():
        for row in bad_rows:
            rows.remove(row)
        stage_df = read_corpus_table(
            spark, current_version(spark, f"{output_dir}/{stage}"), "rows"
        )
        assert stage_df.columns == documents(spark, []).columns
        assert sorted(
            collect_rows(stage_df, "doc_id", "text", "lang"), key=str
        ) == sorted(rows, key=str)
    token_counts = dict(collect_rows(pieces_df.groupBy("doc_id").sum("length")))
    assert token_counts == {
        doc_id: len(token_ids(text)) + 1 for doc_id, text, _ in clean_rows
    }

    resumed_df = corpus_pipeline.run(
        spark, "unused", output_dir=output_dir, after="decontamination"
    )
    assert set(resumed_df.collect()) == set(pieces_df.collect())


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_empty_tables_pass_through_every_stage(spark, data_dir, name, apply_stage):
    corpus_dir = write_corpus(spark, data_dir, [], [], [])
    assert apply_stage(spark, documents(spark, []), corpus_dir).count() == 0
