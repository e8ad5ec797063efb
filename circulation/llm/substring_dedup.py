"""Removing passages that an earlier document already holds.

A count-min prefilter decides what is worth comparing: each partition counts
the anchors of its windows in a sketch, the sketches are merged, and only
windows whose anchor is estimated to repeat are grouped exactly. The estimate
is never too low, so no repeated window is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.llm.repeats import Window, covered, keyed, repeated_windows


def remove_repeated_passages(docs: DataFrame, n_words: int = 50, anchor: int = 42) -> DataFrame:
    """Cut from each text the words covered by an `n_words`-word window that also starts in a document with a smaller doc_id.

    Returns doc_id, n_words, n_removed and kept (the remaining words joined by
    one space, UTF-8). Words are separated by ASCII white space. Windows never
    cross texts and are judged on the input. A null text has no words; rows
    with a null doc_id neither cause nor suffer removal; rows with equal
    doc_id do not affect each other; other columns are ignored. `anchor`
    words identify the spot at which windows are compared.
    """
    docs = keyed(docs)
    found = repeated_windows(docs, Window("words", n_words, anchor), earlier=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, runs in zip(batch["data"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                own = text.split()
                start, stop = covered(runs, n_words, len(own))
                total.append(len(own))
                removed.append(int(np.sum(stop - start)))
                left = own if not len(start) else [w for a, b in zip([0, *stop.tolist()], [*start.tolist(), len(own)], strict=True) for w in own[a:b]]
                kept.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    data = F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data")
    return docs.join(found, "key", "left").select("doc_id", data, "runs").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept binary")
