"""Corpus jobs over one folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightwx.llm.decontamination import find_benchmark
from flightwx.llm.jaccard_join import similar_documents
from flightwx.llm.packing import pack
from flightwx.llm.quality import fit_quality, score_quality
from flightwx.llm.sharding import shard_documents
from flightwx.llm.simhash import similar_fingerprints
from flightwx.llm.tables import table
from flightwx.llm.target_likelihood import judge_texts
from flightwx.llm.term_ranking import rank_documents
from flightwx.llm.token_alignment import align_tokens
from flightwx.llm.token_lengths import token_lengths
from flightwx.llm.toxicity import fit_toxicity, score_toxicity
from flightwx.llm.web_text import extract_text


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def context_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens fit any context limit."""
    return token_lengths(table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones."""
    docs = table(spark, folder, "documents")
    return score_quality(docs, fit_quality(docs, table(spark, folder, "labels")))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones."""
    docs = table(spark, folder, "documents")
    return score_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels")))


def text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are whole and close enough to trusted texts."""
    return judge_texts(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return similar_documents(table(spark, folder, "documents"), width=4, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return extract_text(table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack(table(spark, folder, "documents"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal size, equal texts together."""
    return shard_documents(table(spark, folder, "documents"))


def near_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in two bits at most."""
    return similar_fingerprints(table(spark, folder, "documents"))


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return align_tokens(table(spark, folder, "documents"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents closest in wording to each benchmark item."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
