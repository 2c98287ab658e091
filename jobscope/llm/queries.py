"""The text jobs over the tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.llm import (
    archives,
    collocations,
    contamination,
    language_model,
    mixing,
    packing,
    page_text,
    quality,
    repeated_text,
    similarity,
    toxicity,
)
from jobscope.sources.tables import load_table


def _share(parts: int) -> Column:
    """True for the documents set aside for evaluation: one in ``parts``, by id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == 0, F.lit(False))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is under a model of the others' words."""
    scored = language_model.score_texts(load_table(spark, data_dir, "documents"), _share(10))
    return scored.select("doc_id", _share(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document gives to a mix of all sources by weight."""
    mixed = mixing.mix_sources(load_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity.link_similar(load_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from the labelled ones that aren't set aside."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.filter(~_share(5)))
    return toxicity.score_toxicity(docs, model).select("doc_id", _share(5).alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and from how many items."""
    docs, benchmark = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark")
    found = contamination.find_contamination(docs, benchmark)
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated", "spans")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    return page_text.extract_text(load_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return quality.assess_quality(load_table(spark, data_dir, "documents")).drop("cleaned_text")


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack_tokens(load_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All web pages written as WARC archives, and the ordered capture history read back from them."""
    return archives.archive_pages(load_table(spark, data_dir, "pages"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return collocations.mine_collocations(load_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier text, and a digest of the other words."""
    found = repeated_text.remove_repeats(load_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
