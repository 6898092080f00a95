"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.classifiers.quality import QualityModel
from shelfspark.llm.classifiers.toxicity import ToxicityModel
from shelfspark.llm.divergence.audit import audit_sources
from shelfspark.llm.documents import in_fold
from shelfspark.llm.duplicates.exact import find_exact_duplicates
from shelfspark.llm.duplicates.min_max import SimilarityConfig
from shelfspark.llm.duplicates.near import find_near_duplicates
from shelfspark.llm.mixing import plan_mix, cyclic_weights
from shelfspark.llm.ngrams.model import NgramModel
from shelfspark.llm.ngrams.scoring import score_documents
from shelfspark.llm.packing.sequences import TIERS, pack_documents, explode_pieces
from shelfspark.llm.packing.steps import balance_steps
from shelfspark.llm.pages.extraction import extract_articles
from shelfspark.llm.tokens.pieces import SentencePieceTokenizer
from shelfspark.llm.tokens.store import TokenStore
from shelfspark.sinks.workspace import create_temp_dir

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
END_OF_DOCUMENT = 1
PACKED_END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text, removing the host's boilerplate."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "by_template")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, cycling source weights of 5, 2 and 1."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = QualityModel.fit(
        docs, _read_training_labels(spark, data_dir, "quality", held_out)
    )
    return _build_predictions(docs, model.score("text"), held_out, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(spark, data_dir).score("text")
    return _build_predictions(docs, score, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "toxic", _is_toxicity_holdout())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids, then read back each document's offset and checksum."""
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        out_dir or create_temp_dir(spark, "tokens"),
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return store.documents().select("doc_id", "start", "n_tokens", checksum)


def language_model_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability under a trigram model fit on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = NgramModel.fit(
        docs.where(~held_out), out_dir or create_temp_dir(spark, "ngrams")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to its text."""
    return load_sentencepiece_model(tokenizer_dir).encode_documents(
        read_table(spark, data_dir, "documents")
    )


def load_sentencepiece_model(
    tokenizer_dir: str | None = None,
) -> SentencePieceTokenizer:
    """Load the SentencePiece model with a 32,000-piece vocabulary."""
    return SentencePieceTokenizer(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (80% similarity on four-word shingles)."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, and include its SHA-256 digest for auditing."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), with_sha256=True
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's divergence from same-language sources and ten most distinctive terms."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    devices: int = 8,
) -> DataFrame:
    """Pack documents for training, and report each piece's position, checksum, step and device."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        PACKED_END_OF_DOCUMENT,
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    pieces = (
        explode_pieces(sequences)
        .withColumn("ids_crc32", F.crc32("ids"))
        .select(columns)
    )
    steps = balance_steps(sequences, devices, device_tokens=max(TIERS))
    scheduled = pieces.join(steps.hint("merge"), "sequence_id")
    return scheduled.select(*columns, "context", "step", "device")


def _is_toxicity_holdout() -> Column:
    return in_fold(1, 3)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _build_predictions(
    docs: DataFrame, score: Column, held_out: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
