"""Compute exact token counts in a single pass without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tapledger.llm.batches import iter_text_chunks
from tapledger.llm.columns import make_struct, text_or_empty, with_struct_fields
from tapledger.llm.tokenizer import Vocabulary
from tapledger.llm.workers import ship_library


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` under a ``tokenizer.json`` BPE tokenizer.

    Vocabulary entries that encode to a single token are verified before the job starts. Tasks count
    matching pre-tokens as one token and apply BPE merges only to the rest. Counts match the
    ``tokenizers`` library, without BOS or EOS tokens. A special token's string appearing in the
    text counts as that token.

    Returns one row per input row, including duplicates and rows with nulls. Empty input gives empty
    output. Null and empty texts have 0 tokens, and long texts are never truncated. An existing
    ``n_tokens`` column is overwritten.
    """
    ship_library(docs.sparkSession)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary.load(tokenizer_path)
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = broadcast_vocabulary.value.encoder
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [encoder.count(chunk) for chunk in iter_text_chunks(texts)]
                )
            )

    return with_struct_fields(
        docs, make_struct(n_tokens=count_tokens_udf(text_or_empty()))
    )
