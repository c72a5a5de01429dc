"""Test the corpus jobs and the pipeline against the sample tables."""

import random
import re
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm import jobs, jobs_sql, tables
from riskloom.llm.__main__ import main
from tests.llm.corpus import generate_words, table
from tests.support import assert_rows_equal, to_records, run_sql, read_table_rows

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.mark.parametrize(
    "corpus_job, sql, sample",
    [
        (jobs.judge_urls, jobs_sql.URL_VERDICTS_SQL, "sf0.01"),
        (jobs.report_contamination, jobs_sql.CONTAMINATION_SQL, "sf0.01"),
        (jobs.remove_repeated_passages, jobs_sql.REMOVED_PASSAGES_SQL, "sf0.01"),
        (jobs.report_licenses, jobs_sql.LICENSE_FINDINGS_SQL, "sf0.01"),
        (jobs.remove_repeated_lines, jobs_sql.REMOVED_LINES_SQL, "sf0.001"),
    ],
    ids=["urls", "contamination", "passages", "licenses", "lines"],
)
def test_job_matches_reference_sql(spark, data_root, corpus_job, sql, sample):
    data_dir = str(data_root / sample)
    assert_rows_equal(corpus_job(spark, data_dir), run_sql(data_dir, sql))


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(["locate_benchmark_matches", small_dir, f"{tmp_path}/matches"])
    assert pq.read_table(tmp_path / "matches")["length"].to_numpy().max() >= 13


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    articles_by_id = {
        row.page_id: row for row in jobs.extract_articles(spark, medium_dir).collect()
    }
    for page in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert articles_by_id[page["page_id"]][1:] == (page["url"], text, len(text))


def test_toxicity_precision_and_recall_on_holdout(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = jobs.score_toxicity(spark, data_dir).filter("held_out").collect()
    toxic_ids = {row.doc_id for row in rows if labels.get(row.doc_id)}
    predicted_ids = {
        row.doc_id for row in rows if row.predicted and row.doc_id in labels
    }
    assert len(toxic_ids & predicted_ids) >= 0.97 * len(predicted_ids) > 50
    # About 5% of the sample texts labelled toxic contain no abusive word, which limits recall.
    assert len(toxic_ids & predicted_ids) >= 0.92 * len(toxic_ids)


def test_embedding_search_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(data_dir, "embeddings")
    }
    points = np.array(list(vectors.values()))
    rows = jobs.search_embeddings(spark, data_dir).collect()
    query_ids = (key for key in vectors if key % 100 == 0)
    kth_distances = {
        key: np.sort(np.linalg.norm(points - vectors[key], axis=1))[10]
        for key in query_ids
    }
    assert len(rows) == 10 * len(kth_distances)
    assert (
        np.mean([row.score <= kth_distances[row.query_id] + 1e-12 for row in rows])
        >= 0.9
    )


def test_license_and_fingerprint_reports(spark, tmp_path):
    texts = [
        "x under the MIT license. All rights reserved. CC BY-NC",
        "All rights reserved",
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": [0, 1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    assert sorted(jobs.report_licenses(spark, str(tmp_path)).collect()) == [
        (0, 11, 2, 1, 8, "cc-by-nc,mit", "all-rights-reserved,cc-by-nc,mit", 1.0),
        (1, 3, 0, None, None, "", "all-rights-reserved", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]
    shingle_hash = spark.sql("SELECT xxhash64('all rights reserved')").first()[0]
    groups = sorted(jobs.group_near_duplicates(spark, str(tmp_path)).collect())
    assert groups[1:] == [(1, f"{shingle_hash % 2**64:016x}", 1), (2, "0" * 16, 2)]


def test_each_stage_removes_its_target_documents(spark, medium_dir):
    rng = random.Random(7)
    item = read_table_rows(medium_dir, "benchmark")[0]["text"]
    clean_text, toxic_filler, contaminated_filler = (
        " ".join(generate_words(rng, 100)) for _ in range(3)
    )
    repetitive_text = "one two three four five " * 200
    # Synthetic documents to inject into the sample corpus.
    injected_docs = {
        "clean": clean_text,
        "chant": repetitive_text + "p q r",
        "toxicity": f"you idiot, {toxic_filler} stupid, worthless clown",
        "line_dedup": f"{clean_text} again",
        "near_dedup": repetitive_text + "x y z",
        "decontamination": f"{contaminated_filler} {item.replace('\n', ' ')}",
    }
    ids = {name: 10_000 + n for n, name in enumerate(injected_docs)}
    rows = [tuple(row.values()) for row in read_table_rows(medium_dir, "documents")] + [
        (None,) * 5
    ]
    rows += [
        (ids[name], text, "en", "src0", len(text))
        for name, text in injected_docs.items()
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    input_dtypes = docs_df.dtypes
    row_counts = [len(rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = tables.stored(stage(spark, docs_df, medium_dir))
        retained = {row["doc_id"]: row for row in to_records(docs_df)}
        assert docs_df.dtypes == input_dtypes and ids.pop(name, -1) not in retained
        assert all(
            row["n_chars"] == len(row["text"])
            for row in retained.values()
            if row["text"]
        )
        if name != "mixing":
            assert (
                set(ids.values()) <= retained.keys()
                and len(retained) > 0.8 * row_counts[-1]
            )
        row_counts.append(len(retained))
    assert row_counts[-1] == pytest.approx(row_counts[-2] / 2, rel=0.2)


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}").slice(0, 0), tmp_path / name
        )
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.schema.toDDL() == DOCUMENTS_SCHEMA.replace(
        ", ", ","
    )
