"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakecheck.llm.arrow_text import byte_slices, string_bytes
from lakecheck.llm.tokenizer import load_encoder, safe_pieces, splits_at_spaces


def count_tokens(text: Column, tokenizer_file: str, batch_bytes: int = 1 << 20, piece_chars: int = 1 << 16) -> Column:
    """Column expression: the number of tokens (long) of ``text`` under a tokenizer file.

    Texts are taken in batches of about ``batch_bytes`` bytes, not of a fixed number of
    rows, and texts longer than ``piece_chars`` are encoded piece by piece, so a task's
    memory depends neither on the length of a text nor on how long texts cluster.
    A null or empty text has 0 tokens.  The file must be readable under the same path
    on every executor.
    """

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        encode, splits = load_encoder(tokenizer_file), splits_at_spaces(tokenizer_file)
        counts = np.zeros(len(texts), np.int64)
        lengths = np.diff(string_bytes(texts)[1])
        for first, last in byte_slices(lengths, batch_bytes):
            for row, value in enumerate(texts.slice(first, last - first).to_pylist(), first):
                if value:
                    pieces = safe_pieces(value, piece_chars) if splits else [value]
                    counts[row] = sum(len(encode(piece)) for piece in pieces)
        return pa.array(counts)

    return tokens(text)
