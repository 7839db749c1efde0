"""A trigram inverted index for finding candidate texts for a regular expression.

Each regex is compiled into a Boolean trigram query that every matching text satisfies, following
Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is split into segments of
a few thousand texts, so posting lists stay bounded as the corpus grows, even for common trigrams.
A trigram is three bytes of UTF-8, with A-Z lowercased.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import reduce
from itertools import product
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    try_element_at,
)
from xxhash import xxh3_64_intdigest

from tillroll.llm.batches import flatten_bytes, pieces

SEGMENT_BYTES = 8 << 20

# A subexpression that can match more strings than this is treated as a wildcard.
_MAX_ALTERNATIVES = 12


class Query(NamedTuple):
    """A Boolean query over `parts` (trigrams or subqueries): AND if `needs_all`, otherwise OR."""

    needs_all: bool
    parts: tuple["int | Query", ...]


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that every text matching `pattern` satisfies.

    Returns `MATCH_ALL` if no constraint can be derived. The pattern is parsed with `re.ASCII`.
    """
    return _as_query(_analyse(parser.parse(pattern, re.ASCII)))


def trigrams_of(query: int | Query) -> set[int]:
    """Return all trigrams referenced by `query`."""
    return (
        {query}
        if isinstance(query, int)
        else set().union(*map(trigrams_of, query.parts))
    )


def build_index(texts: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Index `texts` (`entry` long, `text` binary) as rows of `segment`, `trigram` and `entries`.

    If `trigrams` is given, only their postings are kept, which is enough for queries on them.
    """
    selected_trigrams = None if trigrams is None else list(trigrams)

    def index_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.full(1 << 24, selected_trigrams is None)
        trigram_mask[selected_trigrams or []] = True
        for segment in pieces(batches, SEGMENT_BYTES):
            postings = [
                _extract_postings(batch, trigram_mask) for batch in pieces([segment])
            ]
            codes, entry_ids = map(np.concatenate, zip(*postings))
            order = np.argsort(codes, kind="stable")
            unique_codes, list_offsets = np.unique(codes[order], return_index=True)
            segment_id = xxh3_64_intdigest(segment["entry"].to_numpy().tobytes()) >> 1
            posting_lists = pa.ListArray.from_arrays(
                np.append(list_offsets, len(order)), entry_ids[order]
            )
            columns = [
                np.full(len(unique_codes), segment_id),
                unique_codes,
                posting_lists,
            ]
            yield pa.record_batch(columns, names=["segment", "trigram", "entries"])

    return texts.mapInArrow(
        index_segments, "segment long, trigram int, entries array<long>"
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `entry` that matches any of `queries`, with the matching query `names`."""

    def evaluate_query(query: int | Query) -> Column:
        if isinstance(query, int):
            return coalesce(try_element_at("postings", lit(query)), array())
        posting_lists = [evaluate_query(part) for part in query.parts]
        return (
            reduce(array_intersect, posting_lists)
            if query.needs_all
            else concat(*posting_lists)
        )

    if MATCH_ALL in queries.values():
        raise ValueError("An index cannot narrow down a query without trigrams")
    query_trigrams = set().union(*map(trigrams_of, queries.values()))
    postings = map_from_entries(collect_list(struct("trigram", "entries")))
    # Deduplication is safe because segments share an ID only if they contain the same entries.
    segments = (
        index.filter(col("trigram").isin(query_trigrams))
        .repartition("segment")
        .dropDuplicates(["segment", "trigram"])
        .groupBy("segment")
        .agg(postings.alias("postings"))
    )
    matches_by_query = map_from_arrays(
        lit(list(queries)), array(*map(evaluate_query, queries.values()))
    )
    return (
        segments.select(explode(matches_by_query).alias("name", "entries"))
        .select("name", explode("entries").alias("entry"))
        .groupBy("entry")
        .agg(collect_set("name").alias("names"))
    )


def _extract_postings(
    batch: pa.RecordBatch, trigram_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (trigram, entry) pairs for the trigrams selected by `trigram_mask`."""
    data, offsets = flatten_bytes(batch["text"])
    lower = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.int32)
    codes = lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]
    starts = np.flatnonzero(trigram_mask.take(codes))
    rows = np.searchsorted(offsets, starts, side="right") - 1
    is_within_text = starts + 3 <= offsets[rows + 1]
    pairs = np.sort(rows[is_within_text] << 24 | codes[starts[is_within_text]])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return (pairs & 0xFFFFFF).astype(np.int32), batch["entry"].to_numpy()[pairs >> 24]


def _analyse(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact match set of a sequence of syntax nodes if small, otherwise a query."""
    exact_strings, clauses = {b""}, []
    for node in nodes:
        result = _analyse_node(*node)
        if isinstance(result, Query):
            clauses += [_as_query(exact_strings), result]
            exact_strings = {b""}
        elif len(exact_strings) * len(result) > _MAX_ALTERNATIVES:
            clauses.append(_as_query(exact_strings))
            exact_strings = result
        else:
            exact_strings = {
                left + right for left, right in product(exact_strings, result)
            }
    return (
        _combine_queries(True, [*clauses, _as_query(exact_strings)])
        if clauses
        else exact_strings
    )


def _analyse_node(kind: object, value: object) -> set[bytes] | Query:
    if kind is syntax.LITERAL:
        return {chr(value).encode(errors="replace").lower()}
    if kind is syntax.AT:
        return {b""}
    if kind is syntax.SUBPATTERN:
        _, added_flags, _, subpattern = value
        return MATCH_ALL if added_flags & re.UNICODE else _analyse(subpattern)
    if kind in (syntax.BRANCH, syntax.IN):
        branches = value[1] if kind is syntax.BRANCH else [[member] for member in value]
        alternatives = [_analyse(branch) for branch in branches]
        if not any(isinstance(alternative, Query) for alternative in alternatives):
            if len(strings := set().union(*alternatives)) <= _MAX_ALTERNATIVES:
                return strings
        return _combine_queries(False, map(_as_query, alternatives))
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, subpattern = value
        result = _analyse(subpattern)
        if (min_repeats, max_repeats) == (0, 1) and not isinstance(result, Query):
            return result | {b""}
        return _as_query(result) if min_repeats else MATCH_ALL
    return MATCH_ALL


def _as_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    trigram_lists = (
        [int.from_bytes(string[i : i + 3]) for i in range(len(string) - 2)]
        for string in sorted(known)
    )
    return _combine_queries(
        False, [_combine_queries(True, trigrams) for trigrams in trigram_lists]
    )


def _combine_queries(needs_all: bool, parts: Iterable[int | Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    if MATCH_ALL in parts:
        if not needs_all:
            return MATCH_ALL
        parts.remove(MATCH_ALL)
    is_single_query = len(parts) == 1 and isinstance(parts[0], Query)
    return parts[0] if is_single_query else Query(needs_all, tuple(parts))
