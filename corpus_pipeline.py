"""Training corpus pipeline: filter, deduplicate, decontaminate and sample raw documents.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. It preserves
the input columns, whatever their names. Text is never truncated, and empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import select_columns
from riskloom.llm import jobs
from riskloom.llm.decontamination import decontaminate
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.tables import pack_rows, read_table, scratch, stored, unpack_rows
from riskloom.llm.toxicity import drop_toxic, fit_toxicity
from riskloom.operators.lookup import with_join_hint


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by models trained on the corpus labels.

    Classification depends only on the text, so duplicate rows get the same result. Null and empty
    texts are treated as non-toxic.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, jobs.load_training_labels(spark, sf_dir))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, recompute ``n_chars``, and drop documents with no lines left.

    The first occurrence of similar lines is kept. Documents with no words or no id are unchanged.
    """
    deduped_df = dedup_lines(pack_rows(docs, "doc_id", "text", "n_chars"))
    n_chars_expr = "IF(n_removed > 0, length(text), n_chars)"
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return unpack_rows(retained_df, {"text": "text", "n_chars": n_chars_expr})


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Texts with no words form one cluster, and duplicate rows are kept once. Rows with a null id are
    always kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with benchmark items.

    Rows with the same id are dropped together. Documents with no words or no id are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics.

    A null source or language is treated as its own category. Rows with the same id are sampled
    together. Documents with no words or no id are never sampled.
    """
    sampled_ids = stored(jobs.plan_mixture(docs).filter("selected").select("doc_id"))
    return select_columns(
        docs.join(with_join_hint(sampled_ids), "doc_id", "left_semi"), docs.columns
    )


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as materialize_fn:
        for stage in upstream_stages:
            docs = materialize_fn(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
