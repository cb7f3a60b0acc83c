"""Corpus jobs over a folder of tables: each takes (spark, folder) and covers its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.llm import (
    archives,
    decontamination,
    digests,
    filter_audit,
    packing,
    personal_data,
    repeats,
    secrets,
    simhash,
    subwords,
    tokens,
    toxicity,
)
from feira.llm.spans import count_of, listed


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer's file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_file() -> str:
    """The vocabulary that token files and packed sequences are encoded with."""
    return vocabulary("word_bpe_49k.json")


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document without the passages of 20 words that stand earlier in the corpus."""
    return repeats.without_repeats(_table(spark, root, "documents"), with_text=False)


def toxicity_scorer(docs: DataFrame, marks: DataFrame) -> toxicity.Scorer:
    """A scorer fitted on the marked documents outside the held-out third."""
    return toxicity.fit(docs, marks.where(~toxicity.held_out()))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; a third of the marked ones is held out to measure accuracy."""
    docs = _table(spark, root, "documents")
    scores = toxicity.toxicity(docs, toxicity_scorer(docs, _table(spark, root, "labels")))
    return scores.select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC).cast("int").alias("predicted"),
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and its group of near-duplicates."""
    return simhash.simhash_groups(_table(spark, root, "documents"))


def digest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digest of each document, compared with that of an edited copy and of the next document."""
    return digests.neighbour_digests(_table(spark, root, "documents"))


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Token files of the corpus, and what they hold for each document."""
    path = tokens.write_tokens(_table(spark, root, "documents"), tokenizer_file())
    return tokens.with_checksums(tokens.read_tokens(spark, path))


def find_benchmark_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it holds."""
    docs, benchmark = _table(spark, root, "documents"), _table(spark, root, "benchmark")
    found = decontamination.benchmark_matches(docs.select("doc_id", "text"), benchmark, keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("bench_matches", lambda m: m["item_id"])))
    return found.select(
        "doc_id",
        F.col("bench_words").alias("n_words"),
        decontamination.hit_words().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
        F.coalesce(F.array_max(F.transform("bench_matches", lambda m: m["length"])), F.lit(0)).alias("longest_match"),
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages to WARC packages, equal payloads once, and list the records read back."""
    written = archives.write_archives(archives.with_revisits(_table(spark, root, "pages")))
    return archives.read_archives(written)


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts for each kind, and all places."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    base = [k.name for k in personal_data.KINDS if k.certain]
    certain = F.filter("found", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *(count_of("found", k) for k in base),
        F.sha2(listed(certain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts for the main kinds, and all places."""
    found = secrets.secret_spans(_table(spark, root, "documents"))
    base = ["assign", "access", "hex"]
    main = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id",
        *(count_of("secrets", k) for k in base),
        F.sha2(listed(main).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Sequence and place of every token piece, in sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file())


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes at each step of each order, for every language."""
    return filter_audit.filter_interactions(_table(spark, root, "documents"), _table(spark, root, "labels"))


def encode_subwords(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document, and the text got back from them, as counts and hashes."""
    docs = _table(spark, root, "documents")
    return subwords.round_trip(docs, vocabulary("piece_bpe_32k.model"), keep=["doc_id"])
