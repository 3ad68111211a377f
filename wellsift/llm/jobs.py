"""Predefined corpus jobs. Each runs one operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellsift.llm.chat import render_perspectives
from wellsift.llm.class_model import ClassModel
from wellsift.llm.corpus import in_fold, read_table, tokenizer_path
from wellsift.llm.decontamination import Decontaminator
from wellsift.llm.language import LanguageIdentifier
from wellsift.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from wellsift.llm.near_duplicates import NearDuplicates
from wellsift.llm.packing import tokenise_and_split_documents, pack_pieces, count_pools
from wellsift.llm.quality import QualityRules
from wellsift.llm.token_counts import count_tokens
from wellsift.llm.toxicity import ToxicityModel

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

TOXICITY_THRESHOLD = 0.7


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, with a checksum replacing its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenise_and_split_documents(
        docs,
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    piece_checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(piece_checksums, SEQUENCE_TOKENS, count_pools(docs))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines removed from each document, with a checksum of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = apply_bitmaps(docs, build_keep_bitmaps(docs))
    return deduplicated.selectExpr(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed a 512-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% Jaccard similarity of five-word shingles, marking the first of each cluster as kept."""
    return NearDuplicates(percent=85).groups(read_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training text per participant, with the spans to train on."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filter, with its statistics and any learnt rule that rejects it."""
    docs = read_table(spark, data_dir, "documents")
    results = QualityRules.fit(docs, read_table(spark, data_dir, "labels")).judge(docs)
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based trigram language model. A tenth of the corpus is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = ClassModel.fit(docs.filter(~held_out))
    scores = model.score(docs).withColumns(
        {"held_out": held_out, "train_tokens": F.lit(model.n_tokens).cast("long")}
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. A third of the labels are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    scores = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item has the highest overlap."""
    return Decontaminator().report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
