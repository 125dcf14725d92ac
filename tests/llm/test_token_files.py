"""Round-trip tests for directly addressable codes and token files."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import queries
from orderloom.llm.direct_codes import DirectCodes
from orderloom.llm.token_files import read_token_files, lookup_tokens, write_token_files
from orderloom.llm.tokenizing import TextEncoder, WordEncoder
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    read_rows,
    table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows


def tokenizer_path(filename="word_bpe_49k.json"):
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def encoders(tokenizer):
    return TextEncoder(tokenizer.to_str()), WordEncoder(
        tokenizer.to_str(), cached_words=20
    )


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 9) | st.integers(0, 70_000) | st.integers(0, 2**32 - 1),
        max_size=700,
    )
)
def test_direct_codes_round_trip_with_sequential_and_random_access(values):
    codes = DirectCodes.from_arrays(DirectCodes.encode(values).to_arrays())
    assert codes.decode().tolist() == values
    assert codes.at(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_skewed_ids_use_multiple_levels_and_fewer_bits_than_fixed_width():
    rng = np.random.default_rng(0)
    values = rng.zipf(1.2, 200_000) % 50_000
    positions = rng.integers(0, 200_000, 5000)
    codes = DirectCodes.encode(values)
    assert len(codes.levels) >= 3
    assert 8 * sum(array.nbytes for array in codes.to_arrays().values()) < 11 * len(
        values
    )
    assert np.array_equal(codes.at(positions), values[positions])
    with pytest.raises(IndexError):
        codes.at([len(values)])


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("aΣ's \n\x1c\u0301\u00a0İ1."), min_size=1, max_size=5)
)
def test_word_encoder_matches_text_encoder(encoders, texts):
    text_encoded, word_encoded = (
        encoder.encode(pa.array([*texts, "a <|endoftext|>b"])) for encoder in encoders
    )
    assert [array.tolist() for array in word_encoded] == [
        array.tolist() for array in text_encoded
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  spaces\nand a line"
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            create_documents_df(spark, [text]), str(tmp_path), path, 50256, by_word=True
        )
    write_token_files(create_documents_df(spark, [text]), str(tmp_path), path, 50256)
    assert read_token_files(spark, str(tmp_path)).first().ids == [
        *Tokenizer.from_file(path).encode(text).ids,
        50256,
    ]


def test_query_matches_tokenizer_on_sample_data(spark, sample_folder, tokenizer):
    expected, offset = [], 0
    for row in sorted(
        read_rows(sample_folder, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2]
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
                token_ids[0],
            )
        )
        offset += len(token_ids)
    assert_rows(queries.token_files(spark, sample_folder), expected)


def test_edge_case_rows_support_full_scan_and_token_lookup_across_files(
    spark, tmp_path, tokenizer
):
    rows = [
        *make_edge_case_rows(),
        *((100 + i, generate_text(i, 90), None, None) for i in range(80)),
    ]
    output_dir = str(tmp_path / "with space")
    manifest_df = write_token_files(
        with_conflicting_columns(table(spark, rows)),
        output_dir,
        tokenizer_path(),
        2,
        True,
        file_tokens=900,
    )
    assert manifest_df.count() > 16
    # Orphaned files from failed write attempts are not in the manifest, so readers ignore them.
    (tmp_path / "with space" / "tokens" / "000000-00000-abandoned.dac").write_bytes(
        b"half a file"
    )

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 2])
        for row in rows
    ]
    assert_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in stored_rows[1:]] == np.cumsum(
        [row.n_tokens for row in stored_rows[:-1]]
    ).tolist()

    corpus_tokens = [token for row in stored_rows for token in row.ids]
    valid_positions = [*range(0, len(corpus_tokens), 997), 0, len(corpus_tokens) - 1]
    positions_df = table(
        spark,
        [(position,) for position in [*valid_positions, None, -1, len(corpus_tokens)]],
        "position bigint",
    )
    assert_rows(
        lookup_tokens(positions_df, output_dir),
        [(position, corpus_tokens[position]) for position in valid_positions],
    )


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_token_files(table(spark, []), str(tmp_path), tokenizer_path(), 2).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), str(tmp_path), tokenizer_path(), 2)
