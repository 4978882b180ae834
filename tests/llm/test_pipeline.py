"""The chain from raw documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
from sqlcheck import tables_dir


def test_sequences_follow_the_training_order(spark, data_dir, monkeypatch):
    seen = {}
    pack = corpus_pipeline.STAGES[-1]

    def packed(spark, docs, tables_dir):
        rows = docs.select("doc_id", "_metadata.file_name", "_metadata.row_index").collect()
        for place, row in enumerate(sorted(rows, key=lambda r: (r.file_name, r.row_index))):
            seen.setdefault(row.doc_id, []).append(place)
        return pack[1](spark, docs, tables_dir)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*corpus_pipeline.STAGES[:-1], (pack[0], packed)])
    found = corpus_pipeline.run(spark, tables_dir()).where("piece = 0").collect()
    once = [(seen[r.doc_id][0], r.sequence_id) for r in found if len(seen[r.doc_id]) == 1]
    assert len(found) == sum(map(len, seen.values())) and len(once) > 100
    assert np.corrcoef(np.array(once).T)[0, 1] > 0.8
