"""Prepare training tokens from raw documents: filter, deduplicate, redact, mix and tokenize.

Each stage takes the previous stage's output and the data directory that holds the labelled
training documents. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbline.llm import jobs, mixing, tokenizing
from kerbline.llm.near_duplicates import drop_near_duplicates
from kerbline.llm.secret_scan import redact_secrets
from kerbline.llm.toxicity import drop_toxic
from kerbline.operators.lineage import materialize_and_release


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.7 or higher."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars`` accordingly, keeping every document."""
    docs_with_offset = docs.withColumn(
        "n_chars", expr("n_chars - coalesce(length(text), 0)")
    )
    redacted = redact_secrets(docs_with_offset)
    return redacted.withColumn("n_chars", expr("n_chars + coalesce(length(text), 0)"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to reach each language's target token share."""
    plan = mixing.plan_mixture(
        docs, jobs.domain_examples(spark, sf_dir), jobs.TARGET_WEIGHTS
    )
    return mixing.apply_mixture(docs, plan)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded ``text`` for each row."""
    tokenizer = jobs.default_tokenizer(spark)
    encoded = tokenizing.encode(docs, tokenizer)
    with_token_counts = encoded.selectExpr(
        "*", "ids AS token_ids", "bigint(size(ids)) AS n_tokens"
    )
    return tokenizing.decode(with_token_counts, tokenizer)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir))
    return docs
