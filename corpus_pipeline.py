"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder of tables) and works on all documents that the
one before kept. Stages are run with a written table between them, so a lost
executor or a stopped run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feira.llm import decontamination, packing, personal_data, simhash, toxicity
from feira.llm.batches import stored
from feira.llm.jobs import tokenizer_file, toxicity_scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that don't score as toxic."""
    return toxicity.without_toxic(docs, toxicity_scorer(docs, spark.read.parquet(f"{root}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data masked."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their ids, each with its sequence and place."""
    return packing.pack_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
