"""Deduplicate repeated word sequences by compacting a de Bruijn graph.

The graph is sparse: its edges are the word k-mers that anchor a window in more than one document,
and one edge follows another where their windows are adjacent in a text. A non-branching path is
always traversed end to end, so it compacts into one unitig whose occurrences are identified by
their source offsets. Identical windows lie on the same unitig, and the words at those offsets are
compared to verify which windows are true duplicates.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit, when

from tillroll.llm.anchors import WORD_TOKENIZER, entries, find_shared_anchors
from tillroll.llm.batches import merge_ranges
from tillroll.llm.passages import Passage, Ranges, remove_repeats
from tillroll.operators.skew import lookup_join
from tillroll.workspace import materialize

WINDOW_WORDS = 50


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove each sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are found in the original
    input, and repeats within a document or between rows with the same id are kept. Returns per row:
    `doc_id`, `n_words`, the `removed` spans as word offsets, and the remaining `text` joined by
    single spaces. A null text has no words, and a text shorter than a window keeps all its words.
    """
    texts = entries(docs)
    unitigs = compact_paths(
        find_shared_anchors(texts, WORD_TOKENIZER, window, by_source=False)
    )

    def verify_unitigs(passages: list[Passage]) -> Iterator[Ranges]:
        for _, occurrences in groupby(passages, lambda passage: passage.label):
            yield from _verify_repeats(list(occurrences), window)

    cleaned = remove_repeats(texts, unitigs, WORD_TOKENIZER, window, verify_unitigs)
    text = col("text").cast("string")
    return cleaned.select("doc_id", col("size").alias("n_words"), "removed", text)


def compact_paths(occurrences: DataFrame) -> DataFrame:
    """Compact edge occurrences `(entry, start, stop, label)` into unitig occurrences.

    A unitig is labelled by its first edge. Only the two endpoints of each path are looked up in the
    texts, so the number of joins is independent of path length.
    """
    entry_window = Window.partitionBy("entry").orderBy("start")
    prev_label = when(
        lag("stop").over(entry_window) == col("start"), lag("label").over(entry_window)
    )
    next_label = when(
        lead("start").over(entry_window) == col("stop"),
        lead("label").over(entry_window),
    )
    occurrences = materialize(
        occurrences.withColumns({"previous": prev_label, "following": next_label})
    )
    edges = materialize(
        occurrences.groupBy("label").agg(
            _unique_neighbour("previous"), _unique_neighbour("following")
        )
    )

    # A node is non-branching if its two edges are each other's unique successor and predecessor.
    successors = edges.select(
        col("label").alias("into"), col("following").alias("out_of")
    )
    predecessors = edges.select(
        col("previous").alias("into"), col("label").alias("out_of")
    )
    transitions = successors.withColumn("ends", lit(True)).join(
        predecessors.withColumn("begins", lit(True)), ["into", "out_of"], "full"
    )
    unmatched = transitions.filter(col("ends").isNull() | col("begins").isNull())
    edge = when(col("ends"), col("into")).otherwise(col("out_of"))
    endpoints = unmatched.groupBy(edge.alias("label"))
    endpoints = materialize(
        endpoints.agg(F.max("begins").alias("begins"), F.max("ends").alias("ends"))
    )

    stop = when(col("ends"), col("stop")).otherwise(lead("stop").over(entry_window))
    paths = lookup_join(occurrences, endpoints, "label").withColumn("stop", stop)
    return paths.filter("begins").select("entry", "start", "stop", "label")


def _unique_neighbour(col_name: str) -> Column:
    """Return an edge's neighbour if it is the same in every occurrence, otherwise null."""
    is_constant = (count(col_name) == count("*")) & (F.min(col_name) == F.max(col_name))
    return when(is_constant, F.min(col_name)).alias(col_name)


def _verify_repeats(occurrences: list[Passage], window: int) -> Iterator[Ranges]:
    """For each occurrence of a unitig, yield the ranges of windows found in an earlier document.

    Occurrences may differ around the anchors, so individual windows are compared exactly unless
    the whole passages are identical.
    """
    all_equal = len({passage.text for passage in occurrences}) == 1
    first_doc_by_passage: dict[bytes, int] = {}
    first_doc_by_window: dict[bytes, int] = {}
    for passage in occurrences:
        text, doc = passage.text, passage.doc
        if first_doc_by_passage.setdefault(text, doc) < doc:
            yield [(0, passage.stop - passage.start)]
        elif all_equal:
            yield []
        else:
            word_offsets = [0, *accumulate(len(word) + 1 for word in text.split())]
            yield merge_ranges(
                (i, i + 1)
                for i, (start, stop) in enumerate(
                    zip(word_offsets, word_offsets[window:])
                )
                if first_doc_by_window.setdefault(text[start : stop - 1], doc) < doc
            )
