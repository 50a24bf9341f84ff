"""Near-duplicate document detection with SimHash (Charikar 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_text_batches, to_utf8
from cohortlens.llm.components import min_id_per_component
from cohortlens.llm.pivot_table import find_hamming_edges
from cohortlens.operators.joins import join_lookup
from cohortlens.runtime import materialize

HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a bigint.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles, including duplicates. Text shorter than `shingle_words` forms a single shingle, and text
    with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return map_text_batches(
        text, partial(_compute_fingerprints, shingle_words), "bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component).

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`; all such
    pairs are found. Null, empty and blank texts have fingerprint 0 and are matched like any other. Each row is
    fingerprinted from its own text, even if its id is duplicated. `component_id` is null only if every id in the
    component is null. Other columns are ignored, and empty input produces empty output. Very long texts are hashed
    whole, using about 10x their size in memory.
    """
    hashed = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("node"))
    )
    return _with_components(hashed, max_distance).selectExpr(
        "doc_id", "node AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component found by `find_near_duplicates`, with all columns unchanged.

    The row with the smallest id is kept, with nulls sorting last. Texts are shuffled only if the set of rows to drop
    is too large to broadcast. Empty input produces empty output.
    """
    # Distinguishes rows even if ids are null or duplicated, and sorts the row to keep first.
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64(to_utf8("text")).alias("text_hash"),
    ).alias("identity")
    hashed = materialize(
        docs.select("doc_id", row_key, fingerprint("text", shingle_words).alias("node"))
    )
    key_counts = hashed.groupBy("doc_id", "identity", "node").agg(
        F.count("*").alias("n_rows")
    )
    members = materialize(_with_components(key_counts, max_distance))
    groups = members.groupBy("component").agg(
        F.min("identity").alias("winner"), F.sum("n_rows").alias("n_members")
    )
    duplicates = join_lookup(
        members,
        materialize(groups.filter("n_members > 1")),
        ["component"],
        spread_by=["identity"],
    )
    dedup_keys = duplicates.filter("identity != winner OR n_rows > 1").selectExpr(
        "identity", "identity = winner AS wins"
    )
    dedup_keys = materialize(dedup_keys)

    keyed_docs = docs.select(F.struct("*").alias("row"), row_key)
    flagged = join_lookup(
        keyed_docs, dedup_keys, ["identity"], spread_by=["identity"], how="left"
    )
    deduplicated = flagged.filter("wins IS NULL")
    if dedup_keys.filter("wins").count():
        deduplicated = deduplicated.union(
            flagged.filter("wins").dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def _with_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Add `component` and `component_id`, deduplicating fingerprints (`node`) before the Hamming search."""
    nodes = materialize(
        df.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n_sharing")
        )
    )
    components = min_id_per_component(nodes, find_hamming_edges(nodes, max_distance))
    duplicates = nodes.join(components, "node", "left").filter(
        "n_sharing > 1 OR component IS NOT NULL"
    )
    lookup = materialize(
        duplicates.selectExpr(
            "node", "component", "coalesce(component_id, first_id) AS component_id"
        )
    )
    joined = join_lookup(df, lookup, ["node"], spread_by=["doc_id"], how="left")
    return joined.withColumns(
        {
            "component": F.coalesce("component", "node"),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_simhash(text.lower().split(), shingle_words)
        for text in texts.to_pylist()
    )
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()
