"""Count the tokens of texts under a byte-level BPE vocabulary.

Texts are cut into often repeated chunks; the chunks a task has not seen before are merged together as
ragged arrays (``bpe.BpeVocabulary.merge``) and only their token counts are kept.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.bpe import (
    ChunkCache,
    encode_chunks,
    fold_texts,
    load_vocabulary,
    vocabulary_path,
)
from tidemill.llm.texts import map_texts, read_corpus

CONTEXT_TOKENS = 1024


def token_counts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str = "byte_bpe_50k.json"
) -> DataFrame:
    """The size of every text: (id, n_bytes, n_tokens).

    Special tokens written in a text count as one token each, and none are added. A null text counts as
    empty: 0 bytes and 0 tokens. Repeated rows and null identifiers each keep their own output row.
    """

    def make():
        bpe = load_vocabulary(vocabulary_path(vocabulary))
        cache = ChunkCache(lambda chunks: encode_chunks(chunks, bpe.merge)[1].tolist(), most=800_000)

        def work(texts: list[str]) -> dict[str, pa.Array]:
            return {
                "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
                "n_tokens": pa.array(fold_texts(texts, bpe, cache, lambda _: 1, sum), pa.int64()),
            }

        return work

    return map_texts(docs, id_col, text_col, make, "n_bytes long, n_tokens long")


def document_token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, and whether it is longer than a model context of 1,024 tokens."""
    sizes = token_counts(read_corpus(spark, root, "documents"))
    return sizes.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
