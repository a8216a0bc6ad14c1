"""Turn a document table into token ids for training a language model.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm.bpe import tokenise_corpus
from parcelflow.llm.decontamination import drop_leaks
from parcelflow.llm.language import keep_known_languages
from parcelflow.llm.near_duplicates import keep_one_per_group
from parcelflow.llm.toxicity import drop_toxic
from parcelflow.session import table_path, work_path

STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_leaks),
    ("tokens", tokenise_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; returns the kept documents with
    their token ids. Each stage's result stays under the checkpoint folder, so
    a lost executor never repeats an earlier stage."""
    folder = work_path(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
