"""The training-corpus pipeline: from raw documents to token files.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps.  ``run``
writes every stage's result as Parquet below the shared folder and reads it again
for the next one, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import jobs
from tessera.llm.common import saved
from tessera.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("decontamination", jobs.drop_contaminated),
    ("mixing", jobs.take_mix),
    ("token_files", jobs.tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one returns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
