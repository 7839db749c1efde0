"""Scan documents for credentials using a trigram inverted index.

Each rule's regex is converted to a trigram query that selects candidate documents from the index.
The regex then runs only on those candidates. Rules without required trigrams scan every document.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64

from tillroll.llm.batches import (
    Columns,
    flat_map_texts,
    complement_ranges,
    merge_ranges,
)
from tillroll.llm.documents import text_or_empty
from tillroll.llm.sieve import bloom_filter_join
from tillroll.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
    trigrams_of,
)
from tillroll.workspace import materialize


class SecretRule(NamedTuple):
    """A rule that detects one `kind` of secret as leftmost non-overlapping matches of `pattern`.

    A match is dropped if its `group` has under `min_length` characters. Patterns use `re.ASCII`.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f][0-9a-f]{15,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----[\sA-Za-z0-9+/=]*",
    ),
    SecretRule("github", r"\b(?:gh[pousr]_|github_pat_)[A-Za-z0-9_]{30,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES

_SPANS_SCHEMA = "spans array<struct<kind string, start long, end long>>"


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, replacement: str | None = None
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of full rule matches as `(kind, start, end)`.

    Spans use code point offsets, are end-exclusive, and are sorted by start, then by rule order.
    Spans of different kinds may overlap. Null and empty texts have no spans. If `replacement` is
    given, the result also includes the redacted `text`, with each merged span replaced by it.
    """
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Each rule needs a kind of its own")
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    compiled_rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]

    text = make_valid_utf8(text_or_empty())
    entry = xxhash64("doc_id", "text").alias("entry")
    texts = docs.select("doc_id", entry, text.alias("text"))
    if indexed_queries:
        query_trigrams = set().union(*map(trigrams_of, indexed_queries.values()))
        index = materialize(build_index(texts.drop("doc_id"), query_trigrams))
        texts = bloom_filter_join(
            texts, materialize(search_index(index, indexed_queries)), "entry", "left"
        )
    else:
        texts = texts.withColumn("names", lit(None).cast("array<string>"))

    def find_secret_spans(
        text: str, candidate_kinds: list[str] | None
    ) -> list[tuple[str, int, int]]:
        spans = [
            (rule.kind, *match.span())
            for rule, regex in compiled_rules
            if rule.kind not in indexed_queries or rule.kind in (candidate_kinds or ())
            for match in regex.finditer(text)
            if len(match[rule.group] or "") >= rule.min_length
        ]
        return sorted(spans, key=lambda span: span[1])

    def verify_candidates(batch: pa.RecordBatch) -> Columns:
        batch_texts = batch["text"].to_pylist()
        spans = list(map(find_secret_spans, batch_texts, batch["names"].to_pylist()))
        columns = {"doc_id": batch["doc_id"], "spans": spans}
        if replacement is not None:
            columns["text"] = [
                _redact_spans(*pair, replacement) for pair in zip(batch_texts, spans)
            ]
        return columns

    schema = f"{texts.select('doc_id').schema.toDDL()}, {_SPANS_SCHEMA}"
    schema += "" if replacement is None else ", text string"
    return flat_map_texts(texts.drop("entry"), verify_candidates, schema)


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], replacement: str
) -> str:
    merged_spans = merge_ranges((start, end) for _, start, end in spans)
    parts = [
        (start, text[start:stop])
        for start, stop in complement_ranges(merged_spans, len(text))
    ]
    return "".join(
        part
        for _, part in sorted(
            parts + [(offset, replacement) for offset, _ in merged_spans]
        )
    )
