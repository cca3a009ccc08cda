"""Packing gives its pieces out in small batches, however much text comes at once."""

from types import SimpleNamespace

import pyarrow as pa

from orgpulse.llm import packing, queries


def test_pieces_leave_in_small_batches(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "")], "doc_id long, text string")
    steps, apply = [], type(docs).mapInArrow

    def remember(frame, step, schema):
        steps.append(step)
        return apply(frame, step, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", remember)
    packing.pack_documents(docs, queries.rank_file())
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = [f"{n} is a number. " * 200 for n in range(1000)]
    arrived = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(texts)], names=["key", "text"])
    left = list(steps[0](iter([arrived])))
    assert sum(len(t) for b in left for t in b.column("tokens").to_pylist()) > 3_000_000
    assert max(b.nbytes for b in left) < 2_000_000
