"""Cross-document line deduplication using only built-in DataFrame functions.

Only line hashes and positions are sorted. They are range-partitioned by hash and ordered by document and position, so
the first row for each hash identifies the document that keeps the line. The output is a small bitmap per modified
document.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellsift.distributed.parallel import get_shuffle_partitions
from wellsift.distributed.scratch import materialise_to_parquet, temporary_store
from wellsift.distributed.sizes import with_join_hint
from wellsift.functions.sql import quote_identifier

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Lines are identified by a 128-bit hash: 64 bits would cause thousands of collisions across 10^12 lines.
HASH = ("hash_high", "hash_low")
# A hash is salted across range partitions if it would fill more than a quarter of an average partition.
HOT_PER_PARTITION = 4
SAMPLED_PER_HOT_HASH = 50


def split_lines(text: Column) -> Column:
    """Split text into lines. Null or empty text yields a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(split_lines(F.col("text"))).alias("position", "line"),
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
        F.length("line") >= min_length
    )
    keyed = trimmed.withColumn("key", _ascii_lower(F.col("line")))
    hashes = (F.xxhash64(F.lit(name), "key").alias(name) for name in HASH)
    return keyed.select(*hashes, "doc_id", "text_hash", "position")


def _find_hot_hashes(occurrences: DataFrame, max_hot_hashes: int) -> DataFrame:
    """Find skewed hashes that account for over 1 / `max_hot_hashes` of the rows (roughly `max_hot_hashes` at most).

    Each hash's owner and document count are exact. Sampling only selects which hashes to salt and does not affect the
    deduplication result.
    """
    n_rows = max(occurrences.count(), 1)
    fraction = min(1.0, SAMPLED_PER_HOT_HASH * max_hot_hashes / n_rows)
    sample_counts = occurrences.sample(fraction, seed=0).groupBy(*HASH).count()
    hot_hashes = sample_counts.filter(
        F.col("count") > n_rows * fraction / max_hot_hashes
    ).select(*HASH)
    return (
        occurrences.join(F.broadcast(hot_hashes), list(HASH))
        .groupBy(*HASH)
        .agg(
            F.max(F.struct("doc_id")).alias("hot_owner"),
            F.count_distinct(F.struct("doc_id")).alias("hot_documents"),
            F.ceil(F.count("*") / n_rows * max_hot_hashes).alias("slices"),
        )
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, hot_hashes: DataFrame, min_documents: int
) -> DataFrame:
    """Return occurrences of hashes found in at least `min_documents` documents, except those in the largest doc_id."""
    salt = F.pmod(F.xxhash64("doc_id", "position"), F.coalesce("slices", F.lit(1)))
    salted = occurrences.join(F.broadcast(hot_hashes), list(HASH), "left").withColumn(
        "slice", salt
    )
    sort_keys = (F.desc("doc_id"), "position")
    partitioned = salted.repartitionByRange(*HASH, "slice").sortWithinPartitions(
        *HASH, "slice", *sort_keys
    )
    window = Window.partitionBy(*HASH, "slice")
    ranked = partitioned.withColumn(
        "rank", F.dense_rank().over(window.orderBy(sort_keys[0]))
    )
    with_counts = ranked.withColumn(
        "documents", F.coalesce("hot_documents", F.max("rank").over(window))
    )
    is_owner = F.expr("if(hot_owner IS NULL, rank = 1, doc_id <=> hot_owner.doc_id)")
    return with_counts.filter((F.col("documents") >= min_documents) & ~is_owner)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return (doc_id, text_hash, keep) for each document that has lines to drop.

    The deduplication key is the line with surrounding whitespace trimmed and ASCII letters lowercased. If a key has at
    least `min_length` code points and appears in at least `min_documents` documents, the document with the largest id
    keeps all its occurrences and the others drop theirs.

    `keep` maps the index of each 64-line block to a bitmask whose set bits mark the lines to keep. Unchanged blocks and
    documents are omitted. Rows with the same id count as one document, and are distinguished by `text_hash` if their
    texts differ. A null id is treated as the smallest id.
    """
    with temporary_store(docs.sparkSession) as store:
        occurrences = store(_occurrences(docs, min_length))
        hot_hashes = store(
            _find_hot_hashes(
                occurrences, HOT_PER_PARTITION * get_shuffle_partitions(docs)
            )
        )
        duplicates = _find_duplicate_occurrences(
            occurrences, hot_hashes, min_documents
        ).repartition("doc_id", "text_hash")
        blocks = duplicates.groupBy(
            "doc_id", "text_hash", F.expr("shiftright(position, 6) AS block")
        ).agg(F.expr("~bit_or(shiftleft(1L, position % 64)) AS bits"))
        bitmap = F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("block", "bits")))
        )
        return materialise_to_parquet(
            blocks.groupBy("doc_id", "text_hash").agg(bitmap.alias("keep"))
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as a `document` struct, along with n_lines, n_dropped and the filtered `text`.

    Text with no dropped lines is returned unchanged, including nulls. If all lines are dropped, the text is empty.
    """

    def should_keep_line(_: Column, position: Column) -> Column:
        bits = F.coalesce(
            F.try_element_at("keep", F.shiftright(position, 6)), F.lit(-1)
        )
        return F.bit_get(bits, position % 64) == 1

    hashed_docs = docs.select(
        F.struct("*").alias("document"), F.xxhash64("text").alias("own_hash")
    )
    joined = hashed_docs.join(
        with_join_hint(bitmaps),
        F.expr("document.doc_id <=> doc_id AND own_hash = text_hash"),
        "left",
    )
    text = F.col("document.text")
    filtered_text = F.when(F.isnull("keep"), text).otherwise(
        F.array_join(F.filter(split_lines(text), should_keep_line), "\n")
    )
    return joined.select(
        "document",
        F.size(split_lines(text)).cast("bigint").alias("n_lines"),
        F.expr(
            "coalesce(aggregate(map_values(keep), 0L, (n, bits) -> n + bit_count(~bits)), 0L) AS n_dropped"
        ),
        filtered_text.alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps` from `text`, preserving all rows and columns."""
    deduplicated = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length, min_documents)
    )
    return deduplicated.selectExpr(
        *(
            "text" if name == "text" else f"document.{quote_identifier(name)}"
            for name in docs.columns
        )
    )
