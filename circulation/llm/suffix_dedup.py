"""Removing every byte string that a corpus holds more than once.

Strings are found by the hashed search for repeated windows, not by a suffix
array: no order of the suffixes is built. Each window of the wanted length
chooses an anchor by its content, so equal windows choose equal anchors, and
only windows around an anchor that occurs again are compared, by 64-bit
fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.llm.repeats import Window, covered, keyed, repeated_windows

SPANS = "array<struct<start:int,stop:int>>"


def remove_repeated_bytes(docs: DataFrame, length: int = 200, sample: int = 150) -> DataFrame:
    """Cut from each text the bytes covered by a `length`-byte string that also starts anywhere else.

    Returns doc_id, n_bytes, spans (the maximal removed stretches, as byte
    offsets) and kept (the remaining bytes, which may split a character).
    Strings never cross texts; repeats may overlap and may lie in one text.
    All copies go, the first included. A null text counts as empty, rows equal
    in doc_id and text count as copies of each other, and other columns are
    ignored. `sample` bytes identify a sample position.
    """
    docs = keyed(docs)
    found = repeated_windows(docs, Window("bytes", length, sample))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, sizes = [], [], []
            for text, runs in zip(batch["data"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                start, stop = covered(runs, length, len(text))
                sizes.append(len(text))
                spans.append([{"start": a, "stop": b} for a, b in zip(start.tolist(), stop.tolist(), strict=True)])
                kept.append(b"".join(text[a:b] for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(text)], strict=True)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    data = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data")
    return docs.join(found, "key", "left").select("doc_id", data, "runs").mapInArrow(cut, f"doc_id long, n_bytes long, spans {SPANS}, kept binary")
