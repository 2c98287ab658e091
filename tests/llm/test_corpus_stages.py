"""The stages of the corpus pipeline on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from jobscope.llm import queries

WORDS = [f"w{i}" for i in range(400)]


def text(rng: random.Random, sentences: int = 5) -> str:
    return " ".join(" ".join(rng.choice(WORDS) for _ in range(12)) + "." for _ in range(sentences))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A data folder with documents, whose columns clash with those of the jobs, and a benchmark."""
    rng = random.Random(51)
    texts = [text(rng) for _ in range(40)]
    texts += [texts[0], f"{texts[1]} end.", None, "", "home | about", text(rng, 2)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 1, 2, 3) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, _copies int, _copy int, _id int"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", texts[5]), ("r", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_queries_name_what_was_held_out_and_found(spark, corpus):
    found = {r.doc_id: r for r in queries.benchmark_overlap(spark, corpus).collect()}
    assert found[5].items_sha256 == hashlib.sha256(b"q").hexdigest() and found[6].items_sha256 == hashlib.sha256(b"").hexdigest()
    scored = queries.text_probabilities(spark, corpus).withColumn("part", F.crc32(F.col("doc_id").cast("string")) % 10)
    assert scored.filter("held_out <> (part = 0)").count() == 0 and scored.filter("held_out").count() > 0
    assert queries.source_mix(spark, corpus).filter("taken <> size * copies or taken > 3 * size").count() == 0
    assert os.path.isdir(corpus)
