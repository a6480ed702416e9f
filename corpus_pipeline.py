"""Prepare the documents table for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet to the shared checkpoint folder and read again as the next
stage's input. A lost executor therefore costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorestream.llm.decontamination import drop_contaminated_documents
from scorestream.llm.pseudonyms import replace_personal_data
from scorestream.llm.sentencepiece_bpe import add_token_ids
from scorestream.llm.simhash_groups import drop_near_duplicates
from scorestream.llm.toxicity import drop_toxic_documents
from scorestream.sources.tables import read_table
from scorestream.workspace import new_run_dir

STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_contaminated_documents),
    ("personal_data", replace_personal_data),
    ("token_ids", add_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
