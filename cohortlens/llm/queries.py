"""Queries that run each corpus operator on a full table in a data directory, reporting large outputs as digests."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    decontamination,
    sentence_pieces,
    sharding,
    simhash,
    web_archives,
)
from cohortlens.llm.batches import in_small_batches, small_batches, to_utf8
from cohortlens.llm.collocations import mine_collocations
from cohortlens.llm.embedding_dedup import find_near_duplicate_vectors
from cohortlens.llm.language_model import LanguageModel
from cohortlens.llm.quality import QualityClassifier
from cohortlens.llm.substring_dedup import remove_repeated_spans
from cohortlens.llm.tables import (
    BYTE_PAIR_TOKENIZER,
    SENTENCE_PIECE_MODEL,
    in_fold,
    load_documents,
    load_table,
    tokenizer_path,
)
from cohortlens.llm.token_counts import LengthHistogram
from cohortlens.llm.token_files import TokenFiles
from cohortlens.runtime import materialize, new_run_dir

END_ID = 0
N_SHARDS = 40
QUALITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, token count and checksum."""
    docs = load_table(spark, data_dir, "documents")
    files = TokenFiles.write(
        docs, new_run_dir(spark, "tokens"), tokenizer_path(BYTE_PAIR_TOKENIZER), END_ID
    )
    checksum = F.arrow_udf(_crc32_of_ids, "bigint")
    with small_batches(spark):
        return materialize(
            files.documents().select(
                "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
            )
        )


@in_small_batches
def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with totals, quantiles and retention at each context limit."""
    return LengthHistogram.of_texts(
        load_documents(spark, data_dir), tokenizer_path(BYTE_PAIR_TOKENIZER)
    ).report()


@in_small_batches
def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance at most 2)."""
    groups = simhash.find_near_duplicates(
        load_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 contiguous shards of roughly equal byte size."""
    docs = load_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(to_utf8("text"))
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    shards = sharding.assign_shards(docs, N_SHARDS)
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "byte_offset",
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to web archives with payload deduplication and read back each record's metadata."""
    archives = web_archives.write_archives(
        load_table(spark, data_dir, "pages"), new_run_dir(spark, "archives")
    )
    records = web_archives.read_records(web_archives.read_index(archives))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


WEB_ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER same_payload, page_id) END AS refers_to
    FROM payloads WINDOW same_payload AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""


@in_small_batches
def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matching items."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256_of_list(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM texts
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS words FROM placed
), windows AS (
    SELECT id AS item_id, words, len(words) AS width FROM ahead WHERE is_item AND len(words) = least(n_words, 10)
), hits AS (
    SELECT ahead.id, item_id, unnest(range(place, place + width)) AS place
    FROM ahead JOIN windows ON ahead.word = windows.words[1] AND ahead.words[:width] = windows.words
    WHERE NOT is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""


@in_small_batches
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with one of five folds held out."""
    docs = load_documents(spark, data_dir)
    scored = fit_quality_classifier(docs, data_dir).classify(docs)
    return scored.select(
        "doc_id", in_fold(QUALITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def fit_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on `docs` using the labels in `data_dir`, excluding the held-out fold."""
    labels = load_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~in_fold(QUALITY_TEST_FOLD)))


@in_small_batches
def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    return sentence_pieces.round_trip(
        load_documents(spark, data_dir), tokenizer_path(SENTENCE_PIECE_MODEL)
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256_of_list(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("byte_offsets", -1) - F.get("byte_offsets", 0)).alias(
            "bytes_covered"
        ),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and recurrent models trained on four of five folds."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    model, scored = LanguageModel.fit_and_score(docs, ~held_out)
    train_tokens = F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens")
    metric_cols = ["n_tokens", "n_known", train_tokens, "base_score", "score"]
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its group, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    phrases = mine_collocations(
        load_documents(spark, data_dir), max_words=4, min_count=30, top=2000
    )
    metric_exprs = [
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    ]
    return phrases.selectExpr("lang", "rank", "phrase", *metric_exprs)


PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words FROM documents
), ahead AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + 3])) AS words FROM pieces
), counts AS (
    SELECT lang, array_to_string(words[:width], ' ') AS phrase, width, count(*) AS f
    FROM ahead JOIN range(1, 5) widths(width) ON width <= len(words) GROUP BY ALL HAVING f >= 30
), parts AS (
    SELECT *, array_to_string(string_split(phrase, ' ')[low:high], ' ') AS part
    FROM counts JOIN range(1, 5) highs(high) ON high <= width JOIN range(1, 5) lows(low) ON low <= high
    WHERE high - low + 1 < width
), counted_parts AS (
    SELECT parts.*, counts.f AS part_f FROM parts JOIN counts ON counts.lang = parts.lang AND counts.phrase = part
), scored AS (
    SELECT lang, phrase, head.f AS a, head.part_f AS l, rest.part_f AS r,
        (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM counted_parts head JOIN counted_parts rest USING (lang, phrase)
    WHERE head.low = 1 AND rest.low = head.high + 1 AND rest.high = rest.width
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, head.high) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM ahead GROUP BY lang) USING (lang)
ANTI JOIN (SELECT lang, part AS phrase FROM counted_parts WHERE 100 * f >= 80 * part_f) USING (lang, phrase)
QUALIFY rank <= 2000
"""


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 20-word spans seen earlier in the corpus, and hash the remaining words."""
    deduplicated = remove_repeated_spans(
        load_documents(spark, data_dir).select("doc_id", "text"), window_words=20
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_SUBSTRINGS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
        unnest(list_transform(range(1, len(words) - 18), lambda i: array_to_string(words[i:i + 19], ' '))) AS spelling
    FROM split
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY spelling ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_words, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def _crc32_of_ids(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().view("<u4")
    return pa.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


def _sha256_of_list(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
