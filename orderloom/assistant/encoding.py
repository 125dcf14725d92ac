"""Text embeddings from a user-supplied encoder or built-in feature hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.text import ascii_lower, has_words, strip_white_space, words
from orderloom.session import create_local_df

DIMENSIONS = 384
_PROBE_TEXT = "Which five sellers quickly shipped a dozen jumbo boxes of glass in 2018?"

# An encoder maps a list of texts to one vector per text. It is pickled and called inside tasks, once per
# batch, so it should load a large model lazily and cache it.
Encoder = Callable[[list[str]], ArrayLike]


def get_encoder_name(encoder: Encoder | None) -> str:
    """Return the encoder's display name. Names are not unique, so use ``compute_probe_vector`` to compare encoders."""
    if encoder is None:
        return "word hashing"
    func_or_class = encoder if hasattr(encoder, "__qualname__") else type(encoder)
    return f"{func_or_class.__module__}:{func_or_class.__qualname__}"


def compute_probe_vector(spark: SparkSession, encoder: Encoder | None) -> list[float]:
    """Fingerprint an encoder by embedding a fixed text. Encoders with different probe vectors are incompatible."""
    return (
        embed(create_local_df(spark, [(_PROBE_TEXT,)], "text string"), "text", encoder)
        .first()
        .embedding
    )


def embed(df: DataFrame, text_column: str, encoder: Encoder | None = None) -> DataFrame:
    """Add ``embedding``, an L2-normalized float array that is null for text without an ASCII letter or digit.

    ASCII case and leading or trailing whitespace are ignored. Without an encoder, words are hashed into 384
    dimensions inside the JVM, which captures lexical overlap but not semantics.
    """
    text = F.col(text_column)
    if encoder is not None:
        normalized_text = F.when(has_words(text), ascii_lower(strip_white_space(text)))
        return df.withColumn("embedding", _as_udf(encoder)(normalized_text))
    # Hash each word twice, with and without a suffix, since two words rarely collide in both buckets.
    terms = F.flatten(
        F.transform(words(text), lambda word: F.array(word, F.concat(word, F.lit("#"))))
    )
    terms_df = df.withColumn("_terms", F.coalesce(terms, F.array()))
    counts_df = HashingTF(
        numFeatures=DIMENSIONS, inputCol="_terms", outputCol="_counts"
    ).transform(terms_df)
    normalized_df = Normalizer(inputCol="_counts", outputCol="_unit").transform(
        counts_df
    )
    return normalized_df.select(
        *df.columns,
        F.when(has_words(text), vector_to_array("_unit", "float32")).alias("embedding"),
    )


def _as_udf(encoder: Encoder):
    @F.pandas_udf("array<float>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            unique_texts = texts.dropna().unique().tolist()
            embeddings_by_text = {}
            if unique_texts:
                vectors = np.asarray(encoder(unique_texts), dtype=np.float64)
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                if not (np.isfinite(norms) & (norms > 0)).all():
                    raise ValueError(
                        "the encoder returned a vector that is zero or not finite"
                    )
                embeddings_by_text = dict(
                    zip(unique_texts, (vectors / norms).astype(np.float32), strict=True)
                )
            yield pd.Series(
                [embeddings_by_text.get(text) for text in texts], dtype=object
            )

    return encode
