"""Round-trip tests for encoding, storing and reading token ids, in bulk and by position."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plangap.llm import addressable_codes, tokens
from plangap.llm.addressable_codes import AddressableCodes
from plangap.llm.queries import TOKENIZER
from plangap.llm.tasks import create_file
from plangap.llm.token_store import read_token_store, lookup_tokens, write_token_store
from plangap.llm.tokens import Encoder, read_tokenizer
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_edge_case_rows, documents

EDGE_CASE_FRAGMENTS = [
    *"aAJIÉß.,'s1 \t\n\v\u0301\u030c\u0307\u00a0Σ世",
    "<|endoftext|>",
    "'LL",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer(TOKENIZER))


@trials(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, token_ids, texts):
    ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:], 2)
    expected = [[*token_ids(text), 2] for text in texts]
    assert encoder.by_words
    assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch, encoder, token_ids):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 0)
    monkeypatch.setattr(tokens, "_WORDS_AT_ONCE", 2)
    for text in ("one two", "two three, two four"):
        assert encoder.encode(pa.array([text]), 2)[0].tolist() == [*token_ids(text), 2]


def test_encodes_full_texts_when_tokenizer_preserves_case_and_whitespace():
    tokenizer_json = read_tokenizer("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[1:-1]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    encoder = Encoder(tokenizer_json)
    assert not encoder.by_words
    ids, _ = encoder.encode(pa.array(texts), 9)
    assert ids.tolist() == [n for encoding in expected for n in (*encoding.ids, 9)]


@trials(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9), max_size=1200))
def test_addressable_codes_round_trip(values):
    words = addressable_codes.encode(np.array(values, "<u4"))
    codes = AddressableCodes(lambda offset, n: words[offset : offset + n])
    assert codes.decode().tolist() == list(codes) == values


def test_codes_are_compact_and_random_access_reads_few_words():
    values = np.minimum(np.random.default_rng(0).zipf(1.4, 100_000), 2**20).astype(
        "<u4"
    )
    words = addressable_codes.encode(values)
    read_sizes = []
    n_levels = len(addressable_codes.choose_widths(values))
    codes = AddressableCodes(
        lambda offset, n: read_sizes.append(n) or words[offset : offset + n]
    )
    assert n_levels > 2 and 64 * len(words) < 9 * len(values)
    for index in [0, 511, 512, 513, int(values.argmax()), *range(99_000, 100_000)]:
        read_sizes.clear()
        assert codes[index] == values[index] and sum(read_sizes) <= 10 * n_levels


def test_store_contains_all_rows_in_doc_id_order(spark, output_dir, token_ids):
    rows = generate_edge_case_rows()
    write_token_store(documents(spark, rows), output_dir, TOKENIZER, end_id=2)
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    stored_rows, all_ids = (
        read_token_store(spark, output_dir).sort("start").collect(),
        [],
    )
    for row, stored in zip(rows, stored_rows, strict=True):
        ids = [*token_ids(row[1]), 2]
        assert (stored.doc_id, stored.start, stored.n_tokens) == (
            row[0],
            len(all_ids),
            len(ids),
        )
        assert np.frombuffer(stored.ids, "<u4").tolist() == ids
        all_ids += ids

    in_bounds = [0, 0, *range(1, len(all_ids), 997), len(all_ids) - 1]
    lookup_df = spark.createDataFrame(
        pa.table({"position": [*in_bounds, None, -1, len(all_ids)]})
    )
    assert sorted(collect_rows(lookup_tokens(lookup_df, output_dir))) == [
        (n, all_ids[n]) for n in in_bounds
    ]


def test_start_offsets_are_contiguous_across_segments_and_files(
    spark, settings, output_dir
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2"}
    )
    docs_df = spark.range(120).selectExpr(
        "119 - id AS doc_id", "repeat('word ', 20000) AS text"
    )
    segments_df = write_token_store(docs_df, output_dir, TOKENIZER, end_id=2)
    assert segments_df.count() > len(list(Path(output_dir).glob("*.dac"))) == 2
    stored_rows = collect_rows(read_token_store(spark, output_dir), "doc_id", "start")
    assert sorted(stored_rows) == [(n, 20_001 * n) for n in range(120)]


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, output_dir):
    write_token_store(documents(spark, []), output_dir, TOKENIZER, end_id=2)
    assert read_token_store(spark, output_dir).count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, []), output_dir, TOKENIZER, end_id=2)


def test_failed_task_leaves_no_visible_file_and_retry_succeeds(tmp_path):
    target = tmp_path / "part.dac"
    with pytest.raises(ConnectionError), create_file(str(target)) as file:
        file.write(b"half")
        raise ConnectionError
    assert not target.exists()
    with create_file(f"file:{target}") as file:
        file.write(b"whole")
    assert target.read_bytes() == b"whole"
