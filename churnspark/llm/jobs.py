"""Batch jobs that run the corpus operators over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.llm.classifier_chain import ChainModel
from churnspark.llm.columns import resolve_tokenizer_path
from churnspark.llm.jaccard_join import JaccardJoin
from churnspark.llm.license_templates import BASE_NAME_TEMPLATES
from churnspark.llm.licenses import scan_licenses
from churnspark.llm.mixing import MixConfig, mix_sources
from churnspark.llm.packing import assign_sequences
from churnspark.llm.quality import assess_quality
from churnspark.llm.tables import load_corpus_table, load_documents
from churnspark.llm.token_counts import count_tokens
from churnspark.llm.token_pieces import tokenize_into_pieces
from churnspark.llm.toxicity import train_chain, with_toxicity
from churnspark.llm.warc import read_archives, write_archives
from churnspark.workspace import resolve_output_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0

# Spam (the inverse of the quality label) is predicted first and serves only as an input to the toxicity classifier.
CHAIN_CATEGORIES = ("spam", "toxic")
# Assumes that keeping a toxic document costs three times as much as dropping a clean one.
TOXICITY_THRESHOLDS = {"toxic": 0.25}

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, flagging it as ``over_limit`` if it exceeds a 4,096-token context."""
    counts = count_tokens(
        load_documents(spark, data_dir),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_pre_tokens", "n_merged"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and its thresholded ``toxic`` flag."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    scored = with_toxicity(docs, toxicity_chain(spark, data_dir), TOXICITY_THRESHOLDS)
    return scored.select(
        "doc_id",
        F.col("rejected").alias("toxic"),
        "toxic_probability",
        "spam_probability",
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> ChainModel:
    """Train the classifier chain on the ``labels`` table in ``data_dir``."""
    labels = load_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS spam", "toxic"
    )
    return train_chain(load_documents(spark, data_dir), labels, CHAIN_CATEGORIES).chain


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text statistics, ``kept`` flag, posterior ``quality`` and rule votes."""
    scored = assess_quality(
        load_documents(spark, data_dir).select("doc_id", "text"), keep_text=False
    ).docs
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "quality",
        F.concat_ws(",", "votes").alias("votes"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels``, best ``score`` and positions of MIT, Apache or GPL name matches."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{spans_col}.label")), ",")

    base_spans = F.filter(
        "spans",
        lambda span: span["template"].isin(
            [template.name for template in BASE_NAME_TEMPLATES]
        ),
    )
    return (
        scan_licenses(load_documents(spark, data_dir))
        .withColumn("base", base_spans)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.first_word").alias("first_word"),
            F.array_max("base.first_word").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("spans").alias("labels"),
            F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, using a 75% Jaccard threshold on five-word shingles."""
    return (
        JaccardJoin(load_documents(spark, data_dir)).documents().drop("representative")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``archives/``, then read back, validate and return the records."""
    path = f"{resolve_output_folder(spark, output_dir)}/archives"
    write_archives(load_corpus_table(spark, data_dir, "pages"), path)
    records = read_archives(spark, path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def source_mix(
    spark: SparkSession, data_dir: str, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Return each document's sampled word count (``taken``) and size, with its source's size and target."""
    docs = load_documents(spark, data_dir).select("doc_id", "text", "source")
    mixed = mix_sources(docs, config, keep_text=False).docs
    first_shard = F.array_min("spans.shard").alias("first_shard")
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_shard
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the ``packing_manifest`` for all documents."""
    return packing_manifest(load_documents(spark, data_dir), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return assign_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
