"""Jobs over a folder of corpus tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catprism.llm.byte_bpe import share_ranks, token_digests
from catprism.llm.decontamination import contaminated_documents, questions_and_answers
from catprism.llm.exact_dedup import text_owners
from catprism.llm.hard_negatives import hard_negatives
from catprism.llm.html_text import extract_text
from catprism.llm.language_id import document_languages
from catprism.llm.line_dedup import line_groups
from catprism.llm.phrases import collocations
from catprism.llm.ppm import score_documents
from catprism.llm.shingle_join import document_components
from catprism.llm.text_outliers import judge_texts
from catprism.llm.url_filter import UrlPolicy, judge_urls
from catprism.sources.tables import table_path

#: Host and path rules of the page filter.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int, fold: int) -> Column:
    """True for the documents of one of several folds, dealt by a checksum of their identifier."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document with the byte-level vocabulary and decodes it again."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(_table(spark, tables_dir, "documents"), share_ranks(spark, ranks))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allows or blocks every page by its address."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, UrlPolicy(URL_RULES)).select("page_id", "judged.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for every document, out of those with the same text."""
    return text_owners(_table(spark, tables_dir, "documents"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the passage that holds it best."""
    items = questions_and_answers(_table(spark, tables_dir, "benchmark"))
    return contaminated_documents(_table(spark, tables_dir, "documents"), items)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document with a language model of six sevenths of them."""
    return score_documents(_table(spark, tables_dir, "documents"), _fold(7, 2))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of every document with a model of four fifths of them."""
    return document_languages(_table(spark, tables_dir, "documents"), _fold(5, 0))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal lines of every line of every document."""
    return line_groups(_table(spark, tables_dir, "documents")).drop("row")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of every document under links of 85 % of all four-word shingles."""
    return document_components(_table(spark, tables_dir, "documents"), width=4, share=85)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    pages = extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector. One label in seven is moved on by one, as labels in practice are never all right."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(rows, F.col("id") % 50 == 0)


def text_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is like the others of its language and source."""
    return judge_texts(_table(spark, tables_dir, "documents"))


def mined_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations(_table(spark, tables_dir, "documents"))
