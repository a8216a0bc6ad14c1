"""Texts of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.steps import saved

# Labelled documents that a model is fitted on at most, give or take chance.
SAMPLE_DOCS = 24_000


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``labels`` with the text of each document, for about ``sample_docs`` of them.

    Label rows are picked first, by a hash of their key. They are few, so they
    are sent to the documents, and no text moves but those picked.
    """
    share = min(1.0, sample_docs / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64(key, F.lit(29)), F.lit(1 << 30)) < round(share * (1 << 30)))
    return saved(docs.select(key, text).join(F.broadcast(picked), key))
