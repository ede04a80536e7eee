"""The whole corpus pipeline on documents made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_clean_documents_come_through_once(spark, tmp_path):
    rng, rows = np.random.default_rng(5), []
    stems = {"aa": "bolu rem tikan sho mira lunte", "bb": "zrk plin vog dresk chab unz"}
    for i in range(300):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choice(stems[lang].split(), 2)) + f"{'abcdefghij'[i // 2 % 10]}" for _ in range(60)]
        rows.append((i, " ".join(words), lang, "web"))
    rows += [(1000 + i, rows[i][1], rows[i][2], "web") for i in range(20)]  # copies
    rows += [(2000, "12 34 ?!", None, "web"), (2001, None, None, None), (2002, "zrk " * 50, "bb", "web"), (2003, "", "aa", None)]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    kept, stages = spark.read.parquet(f"{tmp_path}/documents.parquet"), dict(corpus_pipeline.STAGES)
    for name in ("language", "quality", "near-duplicates"):
        kept = stages[name](spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == 300 and len({i % 1000 for i in ids}) == 300 and max(ids) < 2000
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert tokens and {r["doc_id"] % 1000 for r in tokens} <= set(range(300))
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in tokens)
