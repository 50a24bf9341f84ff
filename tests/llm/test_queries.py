"""Test the built-in corpus queries and the pipeline end to end on a data directory."""

import zlib
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from cohortlens.llm import queries
from cohortlens.llm.tables import (
    BYTE_PAIR_TOKENIZER,
    SCHEMAS,
    SENTENCE_PIECE_MODEL,
    in_fold,
    load_table,
    tokenizer_path,
)
from cohortlens.runtime import run_concurrently
from cohortlens.sources.records import from_records
from cohortlens.sources.tables import table_path
from tests.comparing import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import corpus, make_edge_case_rows, collect_tuples
from tests.test_lost_executors import simulate_executor_loss

SENTENCE_PIECE_PROCESSOR = SentencePieceProcessor(
    model_file=tokenizer_path(SENTENCE_PIECE_MODEL)
)


def read(path, *columns):
    return sorted(
        zip(
            *(
                values.to_pylist()
                for values in pq.read_table(path, columns=list(columns)).columns
            )
        )
    )


@pytest.fixture(scope="module")
def docs(small_dir):
    return read(f"{small_dir}/documents.parquet", "doc_id", "text")


@pytest.mark.parametrize(
    "name",
    [
        "web_archive_round_trip",
        "benchmark_contamination",
        "phrase_collocations",
        "repeated_substrings",
    ],
)
def test_query_matches_reference_sql(spark, small_dir, name):
    statement = getattr(queries, f"{name.upper()}_SQL")
    assert_same_rows(
        getattr(queries, name)(spark, small_dir), run_sql(statement, small_dir)
    )


def test_token_files_and_counts(spark, small_dir, docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_PAIR_TOKENIZER))
    id_lists = [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(
            [text for _, text in docs], add_special_tokens=False
        )
    ]
    docs_with_offsets = zip(docs, accumulate(map(len, id_lists), initial=0), id_lists)
    expected = [
        (doc[0], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, start, ids in docs_with_offsets
    ]
    assert sorted(collect_tuples(queries.token_files(spark, small_dir))) == expected
    totals = set(
        collect_tuples(
            queries.token_counts(spark, small_dir), "total_docs", "total_tokens"
        )
    )
    assert totals == {(len(docs), sum(map(len, id_lists)) - len(docs))}


def test_simhash_duplicates_survives_executor_loss_after_each_checkpoint(
    spark, monkeypatch, small_dir, docs
):
    dataframe_class = type(spark.range(0))
    checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in brute_force.simhash_groups(docs)
    ]
    assert (
        sorted(collect_tuples(queries.simhash_duplicates(spark, small_dir))) == expected
    )


def test_balanced_shards(spark, small_dir, docs):
    rows = queries.balanced_shards(spark, small_dir).orderBy("shard", "slot").collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in docs
    ]
    assert [row[:4] for row in rows] == expected
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 40 and np.abs(sizes - sizes.mean()).max() <= max(
        row.size for row in rows
    )


def test_quality_scores_on_held_out_labels(spark, small_dir, docs):
    labels = dict(read(f"{small_dir}/labels.parquet", "doc_id", "quality"))
    rows = queries.quality_scores(spark, small_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, brute_force.assign_fold(doc_id) == 0) for doc_id, _ in docs
    ]
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) > 0.93


def test_held_out_labels_do_not_leak_into_quality_model(spark, tiny_dir, tmp_path):
    docs, labels = (
        load_table(spark, tiny_dir, name) for name in ("documents", "labels")
    )
    flipped = F.when(in_fold(0), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels.withColumn("quality", flipped).write.parquet(
        table_path(str(tmp_path), "labels")
    )
    baseline_weights, flipped_label_weights = (
        queries.fit_quality_classifier(docs, data_dir).weights
        for data_dir in (tiny_dir, str(tmp_path))
    )
    assert baseline_weights.any() and (baseline_weights == flipped_label_weights).all()


def test_sentence_piece_round_trip(spark, small_dir, docs):
    encoded = zip(docs, SENTENCE_PIECE_PROCESSOR.encode([text for _, text in docs]))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(SENTENCE_PIECE_PROCESSOR.decode(ids)),
            len(text.encode()),
        )
        for (doc_id, text), ids in encoded
    ]
    assert (
        sorted(collect_tuples(queries.sentence_piece_round_trip(spark, small_dir)))
        == expected
    )


def test_language_model_beats_unigrams_on_held_out_documents(spark, small_dir, docs):
    training_texts = [
        text for doc_id, text in docs if brute_force.assign_fold(doc_id) != 1
    ]
    n_training_tokens = sum(len(brute_force.words(text)) + 1 for text in training_texts)
    scores = zip(
        docs, brute_force.unigram_scores(training_texts, [text for _, text in docs])
    )
    expected = [
        (
            n,
            brute_force.assign_fold(n) == 1,
            n_tokens,
            n_known,
            n_training_tokens,
            base_score,
        )
        for (n, _), (n_tokens, n_known, base_score) in scores
    ]
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_embedding_duplicates(spark, small_dir, tmp_path):
    rows = read(f"{small_dir}/embeddings.parquet", "vec_id", "embedding")
    # Add a synthetic near-duplicate of every tenth vector, since the source table has none.
    rows += [
        (-1 - vec_id, [value * (1 + i % 3 / 50) for i, value in enumerate(embedding)])
        for vec_id, embedding in rows[::10]
    ]
    from_records(spark, rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = sorted(brute_force.vector_groups(rows))
    assert (
        sorted(collect_tuples(queries.embedding_duplicates(spark, str(tmp_path))))
        == expected
    )
    assert sum(n_links for _, n_links, _, _ in expected) >= len(rows) // 6


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, tmp_path, small_dir, docs
):
    result = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    filtered, deduplicated, decontaminated = (
        read(tmp_path / name, "doc_id", "text")
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    accepted_ids = {
        row.doc_id
        for row in queries.quality_scores(spark, small_dir)
        .filter("predicted = 1")
        .collect()
    }
    contaminated_ids = {
        row["doc_id"]
        for row in run_sql(queries.BENCHMARK_CONTAMINATION_SQL, small_dir)
        if row["contaminated"]
    }
    assert filtered == [doc for doc in docs if doc[0] in accepted_ids]
    assert deduplicated == [
        doc
        for doc, (_, _, canonical_id) in zip(
            filtered, brute_force.simhash_groups(filtered)
        )
        if doc[0] == canonical_id
    ]
    assert decontaminated == [
        doc for doc in deduplicated if doc[0] not in contaminated_ids
    ]
    assert (
        len(docs)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        > 0.6 * len(docs)
    )
    assert sorted(collect_tuples(result, "doc_id", "ids")) == [
        (doc_id, SENTENCE_PIECE_PROCESSOR.encode(text))
        for doc_id, text in decontaminated
    ]


@pytest.mark.parametrize("n_rows", [0, 3])
def test_queries_handle_empty_and_id_only_tables(spark, tmp_path, n_rows):
    for name, schema in SCHEMAS.items():
        rows = [{schema.split()[0]: row_id} for row_id in range(n_rows)]
        from_records(spark, rows, schema).coalesce(1).write.parquet(
            table_path(str(tmp_path), name)
        )
    per_row_queries = """token_files simhash_duplicates balanced_shards web_archive_round_trip benchmark_contamination
        quality_scores sentence_piece_round_trip language_model_scores embedding_duplicates
        repeated_substrings""".split()

    def collect_ids(name):
        return sorted(
            row[0] for row in getattr(queries, name)(spark, str(tmp_path)).collect()
        )

    actual = run_concurrently(
        spark, {name: partial(collect_ids, name) for name in per_row_queries}
    )
    assert actual == dict.fromkeys(per_row_queries, list(range(n_rows)))
    assert (
        collect_tuples(queries.token_counts(spark, str(tmp_path)), "n_tokens", "n_docs")
        == [(0, n_rows)][:n_rows]
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_and_empty_input(spark, tiny_dir, rows, name, stage):
    input_docs = corpus(spark, rows, "score node hit_spans ids n_tokens")
    result = stage(spark, input_docs, tiny_dir)
    if stage is corpus_pipeline.encode:
        assert_same_rows(
            collect_tuples(result, "doc_id", "ids"),
            [(n, SENTENCE_PIECE_PROCESSOR.encode(text or "")) for n, text in rows],
        )
    else:
        assert result.dtypes == input_docs.dtypes and set(
            collect_tuples(result)
        ) <= set(collect_tuples(input_docs))
        assert_same_rows(
            collect_tuples(result, "doc_id", "text"),
            expected_retained_docs(name, input_docs, rows, tiny_dir),
        )


def expected_retained_docs(stage_name, docs, rows, data_dir):
    if stage_name == "quality_classifier":
        model = queries.fit_quality_classifier(docs, data_dir)
        return [
            row
            for row in rows
            if brute_force.quality_score(row[1], model.weights) >= 0.3
        ]
    if stage_name == "benchmark_decontamination":
        items = read(f"{data_dir}/benchmark.parquet", "item_id", "text")
        return [row for row in rows if not brute_force.contamination(row[1], items)[1]]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    groups = brute_force.simhash_groups(
        [(index, text) for index, (_, text) in enumerate(sorted_rows)]
    )
    return [
        sorted_rows[index]
        for index, _, canonical_index in groups
        if index == canonical_index
    ]


def test_text_queries_handle_document_over_eight_megabytes(spark, tmp_path):
    sentence = "supercalifragilistic expialidocious antidisestablishmentarianism "
    n_repeats = 130_000
    text = sentence * n_repeats + "the leak"
    tables = {
        "documents": [{"doc_id": 1, "text": text}],
        "benchmark": [(1, "The leak")],
        "pages": [(1, None, text)],
    }
    for name, schema in SCHEMAS.items():
        from_records(spark, tables.get(name, []), schema).coalesce(1).write.parquet(
            table_path(str(tmp_path), name)
        )

    def extrapolate_token_count(encode):
        single_count, double_count = (
            len(encode(sentence * repeats + "the leak")) for repeats in (1, 2)
        )
        return single_count + (n_repeats - 1) * (double_count - single_count)

    bpe_encode = partial(
        Tokenizer.from_file(tokenizer_path(BYTE_PAIR_TOKENIZER)).encode,
        add_special_tokens=False,
    )
    expected = {
        "token_files": ("n_tokens", extrapolate_token_count(bpe_encode) + 1),
        "token_counts": ("n_tokens", extrapolate_token_count(bpe_encode)),
        "simhash_duplicates": (
            "fingerprint",
            f"{brute_force.simhash_groups([(1, sentence * 9)])[0][1]:016x}",
        ),
        "balanced_shards": ("size", len(text) + 16),
        "web_archive_round_trip": ("payload_digest", sha256(text)),
        "benchmark_contamination": ("n_hit", 2),
        "quality_scores": ("score", 0.5),
        "sentence_piece_round_trip": (
            "n_tokens",
            extrapolate_token_count(SENTENCE_PIECE_PROCESSOR.encode),
        ),
    }

    def get_column_and_value(name):
        return (
            expected[name][0],
            getattr(queries, name)(spark, str(tmp_path)).first()[expected[name][0]],
        )

    assert (
        run_concurrently(
            spark, {name: partial(get_column_and_value, name) for name in expected}
        )
        == expected
    )
