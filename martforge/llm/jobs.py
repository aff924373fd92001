"""Corpus jobs over a folder of tables: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.language_model import score_texts
from martforge.llm.middle import digest_outputs, fill_in_middle
from martforge.llm.mixing import mix_report
from martforge.llm.packing import default_tokenizer, pack_documents
from martforge.llm.pages import extract_main_text
from martforge.llm.privacy import find_personal_data
from martforge.llm.quality import judge_documents
from martforge.llm.secrets import RandomStringModel, ordinary_samples, random_samples, scan_secrets
from martforge.llm.setjoin import similar_documents
from martforge.llm.token_files import read_documents, write_token_files
from martforge.llm.toxicity import fit_toxicity, score_toxicity
from martforge.llm.whitening import whiten


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def _fold(count: int) -> Column:
    """The share, of ``count`` equal ones, that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(_documents(spark, source_dir), default_tokenizer())


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials and random strings in every document."""
    docs = _documents(spark, source_dir)
    return scan_secrets(docs, RandomStringModel(random_samples(), ordinary_samples(docs)))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of every document; one in seven is held out from training."""
    return score_texts(_documents(spark, source_dir), _fold(7) != 2)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and the verdict of line-first cleaning for every document."""
    return judge_documents(_documents(spark, source_dir), with_text=False).drop("n_words_left")


def personal_data_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact and payment data in every document, and terms that disclose them."""
    return find_personal_data(_documents(spark, source_dir))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is toxic; the labels of one in three are held out from training."""
    docs = _documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(_fold(3) != 1).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{source_dir}/pages.parquet"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by 85% common four-word shingles, with the group each belongs to."""
    return similar_documents(_documents(spark, source_dir), words=4, percent=85)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a weighted mix of all sources takes of every document."""
    return mix_report(_documents(spark, source_dir))


def middle_filling_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document cut for filling in its middle, with digests of the training text and of its original."""
    return digest_outputs(fill_in_middle(_documents(spark, source_dir)))


def token_file_contents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents written to token files, and what the files hold of each."""
    return read_documents(write_token_files(_documents(spark, source_dir), default_tokenizer()))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding on the eight main axes of all of them."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
