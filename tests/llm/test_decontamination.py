"""Tests that the prefix-filtered join matches a brute-force comparison of every window at every position."""

import random
import re
from collections import Counter

import pytest

from plangap.llm.decontamination import find_contamination
from tests.compare import physical_plan
from tests.llm.corpus import generate_edge_case_rows, documents, generate_text, table


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, items) -> Counter:
    item_ids_by_window = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_window.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    results = Counter()
    for doc_id, text in set(rows):
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        results[
            doc_id, len(words), len(matched_positions), tuple(sorted(matched_ids))
        ] += 1
    return results


def search(spark, rows, items, **options):
    benchmark_df = table(spark, items, "item_id long, text string")
    return find_contamination(documents(spark, rows), benchmark_df, **options)


def outcome(result_df) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in result_df.collect()
    )


@pytest.mark.parametrize(
    "block_bytes", [2**27, 2**14], ids=["one block", "several blocks"]
)
def test_finds_injected_passages_among_edge_case_rows(spark, block_bytes):
    rng = random.Random(3)
    first = generate_text(rng, 60)
    second = generate_text(rng, 60, "cc")
    items = [
        (1, first),
        (1, first),
        (10, second),
        (2, first[40:]),
        (None, "just these four words"),
    ]
    items += [
        (3, "ONE"),
        (4, "two, words"),
        (5, None),
        (6, "?!"),
        (7, "école"),
        (7, "la " * 12),
    ]
    injected_texts = [
        first.upper().replace(" ", " -\n"),
        " ".join(second.split()[:9]),
        " ".join(second.split()[-10:]),
        f"{generate_text(rng, 50_000, 'bb')} {second} and {first} {first}",
        "la " * 25,
        "Just these four words",
        "these four words just",
    ]
    rows = generate_edge_case_rows() + list(enumerate(injected_texts, 1000))
    expected = brute_force(rows, items)
    assert outcome(search(spark, rows, items, block_bytes=block_bytes)) == expected
    assert {
        (1000, 60, 60, (1, 2)),
        (1001, 9, 0, ()),
        (1005, 4, 4, ()),
    } <= expected.keys()


def test_small_vocabulary_with_many_candidates_has_no_false_positives(spark):
    rng = random.Random(4)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(200)]
    items = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(7, 16)))) for n in range(12)
    ]
    assert outcome(search(spark, rows, items)) == brute_force(rows, items)


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    chars = [*map(chr, range(256)), "\u0130", "\u03a3", "\u2003", "\u212a", "🙂"]
    rows = [(n, f"Up{char}DOWN") for n, char in enumerate(chars)]
    rows += [rows[0], (0, "é UP down"), (None, "UP DOWN"), (None, None), (-1, "")]
    items = [(n, f"up{char.lower()}down") for n, char in enumerate(chars)]
    assert outcome(search(spark, rows, items)) == brute_force(rows, items)


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark):
    # The corrupted texts are synthetic test data.
    rows = [(1, b"A\xffB C"), (2, b"A\x80B C \xc3\x89"), (3, b"AB C\xc3")]
    docs = table(spark, rows, "doc_id long, raw binary").selectExpr(
        "doc_id", "string(raw) AS text"
    )
    benchmark_df = table(spark, [(9, "a\ufffdb c")], "item_id long, text string")
    expected = [(1, 2, 2, (9,)), (2, 3, 2, (9,)), (3, 2, 0, ())]
    assert outcome(find_contamination(docs, benchmark_df)) == Counter(expected)


def test_tokenization_avoids_regex_ranges_and_skips_translate_for_ascii(
    spark, tmp_path
):
    docs_path = str(tmp_path / "documents")
    documents(spark, [(1, "A b")]).write.parquet(docs_path)
    benchmark_df = table(spark, [(9, "a B")], "item_id long, text string")
    plan = physical_plan(
        find_contamination(spark.read.parquet(docs_path), benchmark_df)
    )
    [separators] = re.findall(r"regexp_extract_all\(.*\[\^(\S+)\]\+", plan)
    assert "-" not in separators
    assert re.search(r"THEN lower\(.* ELSE translate\(", plan)


def test_each_query_broadcasts_at_most_one_block_of_windows(spark, stored_plans):
    rng = random.Random(6)
    items = [(n, generate_text(rng, 30)) for n in range(4)]
    result_df = search(spark, items, items, block_bytes=2**13)
    assert outcome(result_df) == brute_force(items, items)
    plans = [*stored_plans, physical_plan(result_df.select("*"))]
    join_counts = [
        len(re.findall(r"Join condition: .*slice\(words", plan)) for plan in plans
    ]
    assert sum(join_counts) > 1 and max(join_counts) == 1


def test_returns_word_span_of_each_match_without_python_udfs(spark):
    result_df = search(spark, [(1, "x a b c x a b")], [(9, "a b c")], window_words=2)
    assert [tuple(span) for span in result_df.first().spans] == [(1, 3), (2, 4), (5, 7)]
    assert not re.search("Python|InArrow|Pandas|NestedLoop", physical_plan(result_df))


def test_empty_tables(spark):
    assert outcome(search(spark, [(1, "a b")], [])) == {(1, 2, 0, ()): 1}
    assert not outcome(search(spark, [], [(1, "a b")]))
