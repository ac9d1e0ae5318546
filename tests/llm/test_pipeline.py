"""Each stage of the corpus pipeline decides row by row."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
import pytest

from marketlens.session import shared_dir
from tests.llm.test_corpus_operators import changed, prose

GOOD = prose(20, 300)


@pytest.fixture(scope="module")
def bad_texts(spark, mid_dir):
    """A text that each stage rejects."""
    item = spark.read.parquet(f"{mid_dir}/benchmark.parquet").orderBy("item_id").first().text
    toxic = (spark.read.parquet(f"{mid_dir}/labels.parquet").where("toxic = 1 and quality = 0")
             .join(spark.read.parquet(f"{mid_dir}/documents.parquet"), "doc_id").orderBy("doc_id"))
    return {
        "quality classifier": toxic.first().text,
        "quality rules": "too short",
        "near duplicates": changed(GOOD, 5),
        "benchmark passages": f"{prose(21, 80)} {item} {prose(22, 80)}",
    }


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES[:4])
def test_a_stage_judges_rows_with_null_and_repeated_ids(spark, mid_dir, bad_texts, name, function):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet")
    good = documents.join(spark.read.parquet(f"{mid_dir}/labels.parquet").where("toxic = 0 and quality = 1"), "doc_id").orderBy("doc_id").first().text
    good = good if name == "quality classifier" else GOOD
    rows = [(1, good), (1, bad_texts[name]), (None, bad_texts[name])]
    frame = spark.createDataFrame([(i, text, "en", "made up", len(text)) for i, text in rows], documents.schema)
    kept = function(spark, frame, mid_dir)
    assert kept.columns == documents.columns
    left = [(row.doc_id, row.text) for row in kept.collect()]
    assert left == [(1, good)] if name != "near duplicates" else len(left) == 1


def test_stages_write_few_copies_of_the_documents(spark, mid_dir):
    """Stages that judge each row by itself write none, the others one each, packed tightly."""
    path = f"{mid_dir}/documents.parquet"
    shared = Path(shared_dir(spark).removeprefix("file:"))
    written = lambda: sum(file.stat().st_size for file in shared.rglob("*.parquet"))
    sizes = [written()]
    for _, function in corpus_pipeline.STAGES[:4]:
        function(spark, spark.read.parquet(path), mid_dir).write.format("noop").mode("overwrite").save()
        sizes.append(written())
    assert sizes[2] == sizes[0]
    assert sizes[4] - sizes[0] < 2 * Path(path).stat().st_size
