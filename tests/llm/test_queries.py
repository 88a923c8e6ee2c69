import logging
import struct
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, expr
from tokenizers import Tokenizer

import corpus_pipeline
from roadflow.llm import packing, queries, queries_sql, recipe
from roadflow.llm.tokenizing import get_tokenizer_path
from tests.llm.samples import (
    drop_null_ids,
    make_edge_case_documents,
    make_random_text,
    to_sorted_tuples,
    round_usage_counts,
    split_words,
)


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "repeated_passages", "nearest_embeddings"]
)
def test_queries_match_reference_sql(spark, sample, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    expected = connection.execute(getattr(queries_sql, name.upper())).fetchall()
    assert to_sorted_tuples(getattr(queries, name)(spark, sample)) == sorted(
        expected, key=repr
    )


def test_predicts_held_out_quality_labels(spark, sample):
    scored = (
        queries.quality_scores(spark, sample)
        .filter("held_out")
        .join(queries.table(spark, sample, "labels"), "doc_id")
    )
    assert (
        scored.agg(avg((col("predicted") == col("quality")).cast("int"))).first()[0]
        > 0.93
    )


def test_predicts_held_out_languages(spark, sample):
    predictions = queries.document_languages(spark, sample).filter("held_out")
    joined = predictions.join(queries.table(spark, sample, "documents"), "doc_id")
    assert (
        joined.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0] > 0.97
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.near_duplicates, queries.target_likeness]
)
def test_query_returns_one_row_per_document(spark, sample, query):
    assert to_sorted_tuples(query(spark, sample), "doc_id") == to_sorted_tuples(
        queries.table(spark, sample, "documents"), "doc_id"
    )


@pytest.mark.parametrize("query", [queries.source_mix, queries.formatted_chats])
def test_query_plans_use_only_built_in_functions(
    monkeypatch, capsys, spark, sample, tmp_path, query
):
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, *a, **k: self._df.explain() or write(self, *a, **k),
    )
    query(spark, sample).write.parquet(str(tmp_path / "result"))
    plans = capsys.readouterr().out
    assert (
        plans.count("Physical Plan") > 2
        and spark.read.parquet(str(tmp_path / "result")).count() > 0
    )
    assert not any(
        name in plans for name in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def test_piece_checksums_match_token_ids(spark, corpus, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(recipe.TOKENIZER))
    expected = []
    for doc_id, text, *_ in drop_null_ids(make_edge_case_documents()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, start, zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)))
            )
    corpus(make_edge_case_documents()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = queries.packed_sequences(spark, str(tmp_path))
    assert to_sorted_tuples(actual, "doc_id", "start", "ids_crc32") == sorted(
        expected, key=repr
    )


def test_sample_packs_into_near_minimum_sequence_count(spark, sample):
    n_tokens, n_sequences = (
        queries.packed_sequences(spark, sample)
        .agg(F.sum("length"), count_distinct("sequence_id"))
        .first()
    )
    assert n_sequences <= n_tokens // recipe.SEQUENCE_LENGTH + 2


def staged(spark, documents, output_dir):
    """Run the pipeline stages in order, writing each to Parquet, and return each stage's output rows."""
    results, columns = [], documents.columns
    for name, stage in corpus_pipeline.STAGES:
        assert documents.columns == columns
        stage(spark, documents, str(output_dir)).write.parquet(str(output_dir / name))
        documents = spark.read.parquet(str(output_dir / name))
        results.append(documents.collect())
    return results


def test_each_pipeline_stage_produces_expected_output(spark, sample, tmp_path):
    documents = queries.table(spark, sample, "documents")
    lang_filtered, exact_deduped, near_deduped, mixed, packed = staged(
        spark, documents, tmp_path
    )
    assert len(lang_filtered) >= 0.99 * documents.count()
    assert (
        len(exact_deduped)
        == len({"".join(split_words(row.text)) for row in lang_filtered})
        < len(lang_filtered)
    )
    assert {row.doc_id for row in near_deduped} < {row.doc_id for row in exact_deduped}
    usage = (
        recipe.plan_source_mix(spark.read.parquet(str(tmp_path / "simhash_near_dedup")))
        .usage()
        .collect()
    )
    n_words = sum(len(split_words(row.text)) for row in near_deduped)
    assert sum(row.taken for row in usage) == pytest.approx(
        recipe.MIX_BUDGET * n_words, abs=20
    )
    assert Counter(row.doc_id for row in mixed) == round_usage_counts(usage)
    assert set(mixed) <= set(near_deduped)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_pipeline_handles_edge_case_rows(spark, corpus, tmp_path):
    lang_filtered, exact_deduped, near_deduped, mixed, packed = staged(
        spark, corpus(make_edge_case_documents()), tmp_path
    )
    assert not {None, 1, 2, 3} & {row.doc_id for row in lang_filtered}
    assert 6 in {row.doc_id for row in lang_filtered} - {
        row.doc_id for row in exact_deduped
    }
    assert max(Counter(row.doc_id for row in near_deduped).values()) == 1
    assert {row.doc_id for row in packed} == {row.doc_id for row in mixed} != set()


def test_every_prefix_of_packed_output_preserves_source_proportions(
    monkeypatch, spark, corpus, tmp_path
):
    monkeypatch.setattr(packing, "TOKENS_PER_SHARD", 60_000)
    documents = corpus(
        [
            (n, make_random_text(n, 50 + n % 200), "en", "abc"[n // 1000])
            for n in range(3000)
        ]
    )
    corpus_pipeline.mix_sources(spark, documents, "").write.parquet(
        str(tmp_path / "mixed")
    )
    packed = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(str(tmp_path / "mixed")), ""
    )
    pieces = (
        packed.orderBy("sequence_id", "offset")
        .select(expr("doc_id div 1000"), "length")
        .collect()
    )
    # The first source is capped at twice its size; the other two split the remaining budget 2:1.
    proportions = (12 / 27, 10 / 27, 5 / 27)
    seen = Counter()
    for source, n_tokens in pieces:
        seen[source] += n_tokens
        assert all(
            abs(seen[source] - proportion * seen.total()) < 25_000
            for source, proportion in enumerate(proportions)
        )
    assert seen.total() > 2_000_000


def test_rejects_corpus_without_language_labels(spark, corpus):
    with pytest.raises(ValueError, match="no document has a lang"):
        corpus_pipeline.keep_identified_languages(
            spark, corpus([(1, "some words", None, "a")]), ""
        )


def test_pipeline_handles_empty_corpus(spark, corpus, tmp_path):
    corpus([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_cleans_up_intermediate_outputs_and_logs_row_counts(
    spark, corpus, shared, tmp_path, caplog
):
    corpus(make_edge_case_documents()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with caplog.at_level(logging.INFO, "corpus_pipeline"):
        packed = corpus_pipeline.run(spark, str(tmp_path))
    assert caplog.messages[:2] == [
        "language_id is given 14 rows",
        "language_id passes on 10 rows",
    ]
    assert len(list(shared.iterdir())) == 1
    assert packed.count() > 0
    assert queries.table(spark, str(tmp_path), "documents").count() == len(
        make_edge_case_documents()
    )
