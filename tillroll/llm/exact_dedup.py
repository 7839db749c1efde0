"""Exact deduplication by deterministic block encoding, using only DataFrame functions.

Each text is split into fixed-size blocks, which are dictionary-encoded by sorting so that each
distinct block gets a unique integer ID (the `name` column). Adjacent IDs are then paired and
encoded in the same way, level by level, until a single root ID remains. Two texts have the same
root ID and level if and only if they are equal. Hashes are only used to partition the blocks, so
collisions cannot cause false matches.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillroll.llm.documents import (
    ROW_KEY,
    restore_null_id,
    keep_documents,
    number_duplicates,
    row_key,
    text_or_empty,
)
from tillroll.operators.skew import lookup_join
from tillroll.session import shuffle_partitions
from tillroll.workspace import materialize

BLOCK_BYTES = 1024

# Fraction of rows sampled to detect frequent symbols, and the size limit for broadcasting them.
SAMPLE_FRACTION = 0.02
MAX_FREQUENT_SYMBOL_BYTES = 4 << 20

# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_NUM_BUCKETS = 1 << 24


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal after collapsing whitespace runs to a single space.

    Returns one row per input row: `doc_id`, `keep_id` (the smallest ID in the group), `group_size`,
    a `kept` flag, `text_sha256` of the normalised text, and `ROW_KEY`. Exactly one row per group is
    kept, even if several share the smallest ID. Null and empty texts form one group; texts are not
    trimmed.
    """
    rows = _assign_content_ids(docs, block_bytes)
    groups = rows.groupBy("level", "name").agg(
        F.min(struct(*ROW_KEY)).alias("first"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter(col("group_size") > 1))
    canonical_key = coalesce("first", struct(*ROW_KEY))
    return lookup_join(rows, duplicate_groups, ["level", "name"], "left").select(
        restore_null_id("doc").alias("doc_id"),
        restore_null_id(canonical_key["doc"]).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        ((canonical_key == struct(*ROW_KEY)) & (col("repeat") == 1)).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        *ROW_KEY,
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all columns unchanged."""
    return keep_documents(docs, find_exact_duplicates(docs, block_bytes))


def _assign_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each row's `ROW_KEY`, `repeat`, `digest` and content ID (`level`, `name`)."""
    sample = docs.sample(fraction=SAMPLE_FRACTION, seed=0)
    nodes = _encode_symbols(
        _split_into_blocks(docs, block_bytes),
        _split_into_blocks(sample, block_bytes),
        block_bytes,
    )
    roots = []
    for level in count():
        roots.append(nodes.filter(col("width") == 1).withColumn("level", lit(level)))
        pending = nodes.filter(col("width") > 1)
        if pending.isEmpty():
            break
        is_sampled = (
            pmod(xxhash64(*ROW_KEY), lit(_NUM_BUCKETS)) < _NUM_BUCKETS * SAMPLE_FRACTION
        )
        nodes = _encode_symbols(
            _pair_adjacent_nodes(pending),
            _pair_adjacent_nodes(pending.filter(is_sampled)),
            symbol_bytes=16,
        )
    rows = reduce(DataFrame.unionByName, roots)
    rows = rows.withColumn("rows", explode(sequence(lit(1), "rows")))
    return materialize(number_duplicates(rows, [*ROW_KEY, "digest", "level", "name"]))


def _split_into_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Split each normalised text into one node per block, with its `index` out of `width` blocks.

    The first node also carries the text's `digest`. An empty text produces one empty block.
    """
    normalised = regexp_replace(
        text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " "
    ).cast("binary")
    texts = docs.select(*row_key(), normalised.alias("text"))
    starts = sequence(lit(1), greatest(length("text"), lit(1)), lit(size))
    doc_blocks = texts.select(
        *ROW_KEY,
        unhex(sha2("text", 256)).alias("digest"),
        transform(starts, lambda start: substring("text", start, size)).alias("blocks"),
        F.size(starts).alias("width"),
    )
    # posexplode_outer stops the optimizer from inferring a non-empty filter, which would normalise
    # each text again.
    return (
        doc_blocks.select("*", posexplode_outer("blocks").alias("index", "symbol"))
        .withColumn("digest", when(col("index") == 0, col("digest")))
        .withColumn("rows", lit(1).cast("long"))
        .drop("blocks")
    )


def _pair_adjacent_nodes(nodes: DataFrame) -> DataFrame:
    """Build the next tree level by pairing adjacent IDs; an odd trailing ID stays unpaired.

    Duplicate input rows are merged here, with their count tracked in `rows`.
    """
    is_left = col("index") % 2 == 0
    left = when(is_left, col("name"))
    right = when(~is_left, col("name"))
    return nodes.groupBy(*ROW_KEY, shiftright("index", 1).alias("index")).agg(
        struct(F.max(left).alias("left"), F.max(right).alias("right")).alias("symbol"),
        shiftright(F.max("width") + 1, 1).alias("width"),
        F.max("digest").alias("digest"),
        F.sum(when(is_left, col("rows"))).alias("rows"),
    )


def _encode_symbols(
    nodes: DataFrame, sample: DataFrame, symbol_bytes: int
) -> DataFrame:
    """Replace each `symbol` with an integer ID (`name`) and materialize the result.

    The ID combines the symbol's rank within its hash bucket with the bucket number, so it is
    deterministic across tasks and retries. Symbols that are frequent in `sample` get their IDs
    from a broadcast lookup table instead, and their rows are spread across buckets to avoid skew.
    """
    nodes = nodes.join(_encode_frequent_symbols(sample, symbol_bytes), "symbol", "left")
    needs_id = col("name").isNull()
    bucket_hash = when(needs_id, xxhash64("symbol")).otherwise(
        xxhash64(*ROW_KEY, "index")
    )
    nodes = nodes.withColumns(
        {
            "bucket": pmod(bucket_hash, lit(_NUM_BUCKETS)),
            "symbol": when(needs_id, col("symbol")),
        }
    )
    symbol_id = coalesce(
        "name", _rank_within_bucket("bucket") * _NUM_BUCKETS + col("bucket")
    )
    return materialize(nodes.withColumn("name", symbol_id).drop("symbol", "bucket"))


def _encode_frequent_symbols(sample: DataFrame, symbol_bytes: int) -> DataFrame:
    """Build a broadcast lookup table of negative IDs for the most frequent symbols.

    The table holds a few symbols per shuffle partition, capped by `MAX_FREQUENT_SYMBOL_BYTES`.
    """
    max_symbols = min(
        4 * shuffle_partitions(sample.sparkSession),
        MAX_FREQUENT_SYMBOL_BYTES // symbol_bytes,
    )
    counts = sample.groupBy("symbol").count().filter(col("count") > 1)
    frequent = counts.orderBy(desc("count"), "symbol").limit(max_symbols)
    frequent = frequent.withColumn(
        "bucket", pmod(xxhash64("symbol"), lit(_NUM_BUCKETS))
    )
    symbol_id = -_rank_within_bucket("bucket") * _NUM_BUCKETS + col("bucket")
    return broadcast(frequent.select("symbol", symbol_id.alias("name")))


def _rank_within_bucket(bucket: str) -> Column:
    return dense_rank().over(Window.partitionBy(bucket).orderBy("symbol")).cast("long")
