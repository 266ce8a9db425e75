"""The whole pipeline over the test tables, and over tables without rows."""

from __future__ import annotations

import hashlib
import os

import pytest

import corpus_pipeline
from firegrid.session import checkpoint_root


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_documents_that_are_left_are_packed(spark, data_dir, tmp_path, folder):
    source = os.path.join(data_dir, "odd")
    if folder == "empty":
        for name in ("documents", "labels"):
            spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
        return
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{source}/labels.parquet").where("toxic = 1").collect()}
    rows = corpus_pipeline.run(spark, source).collect()
    kept = {r["doc_id"] for r in rows}
    digests = [hashlib.sha256(texts[i].encode()).digest() for i in kept]
    assert len(set(digests)) == len(digests)  # no text is left twice
    # So few labels teach only the more frequent toxic terms.
    assert 0.5 * len(texts) < len(kept) and len(kept & toxic) <= 0.5 * len(toxic)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert ends.get(r["sequence_id"], 0) == r["offset"] and r["offset"] + r["length"] <= 4096
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    # Of all that the stages wrote, only the last one's documents are left beside what packing reads.
    root = checkpoint_root(spark).removeprefix("file:") + "/firegrid"
    left = [name for name in os.listdir(root) if name.startswith("corpus-pipeline") and os.listdir(f"{root}/{name}")]
    assert left == ["corpus-pipeline-source-mixture"]
