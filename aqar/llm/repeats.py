"""Marks that tell which stretches of documents can repeat in another document.

A mark is a hash that a window's content alone decides, so equal windows have equal
marks wherever they stand, and neighbouring windows mostly share theirs. Only
documents with a mark that another document has too are looked at again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqar.llm.texthash import Chunk, chunks
from aqar.session import stored_within


def distinct_by_text(values: np.ndarray, text: np.ndarray, texts: int) -> list[np.ndarray]:
    """The distinct values of each text; ``text`` says in rising order whose each value is."""
    if len(values):
        new = np.append(True, (values[1:] != values[:-1]) | (text[1:] != text[:-1]))
        values, text = values[new], text[new]
    cut = np.searchsorted(text, np.arange(texts + 1))
    return [np.unique(values[a:b]).view(np.int64) for a, b in zip(cut[:-1], cut[1:])]


@contextmanager
def shared_marks(docs: DataFrame, marks_of: Callable[[Chunk], list[np.ndarray]]) -> Iterator[DataFrame]:
    """doc_id, text and ``marks`` (those that another document has too) of the documents that have any.

    The rows can be read within the ``with`` block.
    """

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for i, j, chunk in chunks(b["text"]):
                yield pd.DataFrame({"doc_id": b["doc_id"].iloc[i:j].to_numpy(), "marks": marks_of(chunk)})

    texts = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    with ExitStack() as kept:
        with (stored_within(texts.mapInPandas(mark, "doc_id long, marks array<long>").filter("size(marks) > 0"), "marks") as marks,
              ExitStack() as used):
            each = marks.select("doc_id", F.explode("marks").alias("mark"))
            several = each.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
            shared = used.enter_context(stored_within(several.select("mark"), "shared-marks"))
            own = kept.enter_context(stored_within(
                each.join(shared, "mark").groupBy("doc_id").agg(F.collect_list("mark").alias("marks")), "own-marks"))
        yield texts.join(own, "doc_id")
