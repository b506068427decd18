"""Corpus jobs configured with production settings, each reading from a data directory.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Jobs report
digests instead of full texts and token lists; use the underlying operators to get the full values.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from kerbline import files
from kerbline.llm import mixing, permutation_index, secret_scan, tokenizing, toxicity
from kerbline.llm.byte_bpe import ByteBpe, read_tokenizer
from kerbline.llm.corpus import labelled_sample
from kerbline.llm.exact_search import top_inner_products
from kerbline.llm.language_model import score_with_hmm
from kerbline.llm.near_duplicates import near_duplicate_classes
from kerbline.llm.repeats import remove_repeats
from kerbline.llm.url_filter import UrlRule, classify_urls
from kerbline.llm.vectors import is_finite

# Target fraction of total tokens per language.
TARGET_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
MAX_DOMAIN_EXAMPLES = 20_000
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model, holding out a third of the labels for testing."""
    labels_df = read_table(spark, data_dir, "labels").filter(~_in_fold(3, 1))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def domain_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a bounded sample of documents labelled high quality, with language as ``domain``."""
    high_quality_df = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    sample_df = labelled_sample(
        read_table(spark, data_dir, "documents"), high_quality_df, MAX_DOMAIN_EXAMPLES
    )
    return sample_df.selectExpr("doc.text", "doc.lang AS domain")


def default_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level tokenizer from a directory, by default the local ``$TOKENIZER_DIR``."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).absolute()}"
    )
    return read_tokenizer(spark, files.join(tokenizer_dir, TOKENIZER_FILE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    docs_df = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs_df, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copies in the target mix."""
    docs_df = read_table(spark, data_dir, "documents")
    return mixing.plan_mixture(
        docs_df, domain_examples(spark, data_dir), TARGET_WEIGHTS
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 over five-word shingles."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "class_size"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = default_tokenizer(spark, tokenizer_dir)
    encoded_df = tokenizing.encode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "*",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
    )
    return tokenizing.decode(encoded_df, tokenizer).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(text, 256) AS decoded_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    return score_with_hmm(
        read_table(spark, data_dir, "documents"), held_out=_in_fold(7, 2)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule, and whether it is allowed."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, URL_RULES).drop("url")


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th vector's top 20 inner-product neighbours, quantizing components to 1/64."""
    vectors_df = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_finite(col("embedding")))
        .selectExpr(
            "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS embedding"
        )
    )
    return top_inner_products(vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector using a permutation index."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    index = permutation_index.build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    return permutation_index.nearest_neighbours(index, queries_df, k=10, exact=True)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in earlier documents; report counts and a remainder digest."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest for base kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
