"""Test word tokenization and size-bounded batching of kernel inputs."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm.frames import sanitize_text
from orderloom.llm.tasks import map_texts, chunk_ranges_by_size
from orderloom.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, TokenizedTexts
from tests.llm.corpus import alphanumeric_words, spaced_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9 \t\n\x00_-É\u00a0😀"), max_size=6))
def test_tokenization_matches_regex_reference(texts):
    array = pa.array(["skipped", *texts], pa.string())[1:]
    for separators, split in (
        (WHITE_SPACE, spaced_words),
        (NOT_ALPHANUMERIC, alphanumeric_words),
    ):
        tokenized, expected = TokenizedTexts(array, separators), [
            word for text in texts for word in split(text)
        ]
        assert tokenized.strings.to_pylist() == expected
        assert tokenized.counts.tolist() == [len(split(text)) for text in texts]
        assert tokenized.joined().decode() == "".join(f"{word} " for word in expected)


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_ranges_by_size(np.array([2, 3, 9, 0, 1, 4, 1]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_invalid_utf8_is_passed_to_kernel_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    passthrough_col = map_texts(
        spark,
        lambda texts: pa.array(texts.to_pylist()),
        sanitize_text("text"),
        "string",
    )
    assert corrupt_df.select(passthrough_col).first()[0] == "a\ufffdb"
