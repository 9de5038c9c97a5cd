"""Token counts of whole documents under a sentencepiece vocabulary.

Vocabulary strings that encode alone as one token are found once per worker by
encoding the vocabulary itself; words equal to one of them count directly, and
only the remaining words go through byte-pair merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.common import text_function
from fleetwatch.llm.tokens import piece_counts, tokenizer_file

MODEL = "piece_bpe_32k.model"
#: Longest context, in tokens, that a document may fill.
CONTEXT = 4096


def token_counts(docs: DataFrame, model: str = MODEL, folder: str | None = None,
                 limit: int = CONTEXT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens and whether the
    count exceeds ``limit``.  A null or empty text has no tokens."""
    def count(text: str) -> tuple:
        return len(text.encode()), piece_counts(tokenizer_file(model, folder)).count(text)

    counted = docs.select("doc_id", text_function(count, "n_bytes long, n_tokens long")("text").alias("c"))
    return counted.select("doc_id", "c.n_bytes", "c.n_tokens").withColumn("over_limit", F.col("n_tokens") > limit)
