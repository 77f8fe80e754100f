"""Jobs that run the corpus operators on the tables in a data directory."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import secret_scan, toxicity, warc
from flightlens.llm.chat_trees import MAX_TOKENS, build_chat_trees, decode_chat_trees
from flightlens.llm.decontamination import find_benchmark_passages
from flightlens.llm.embedding_duplicates import cluster_embeddings
from flightlens.llm.mixing import Mixer, Source
from flightlens.llm.near_duplicates import cluster_near_duplicates
from flightlens.llm.sharding import assign_shards, document_bytes
from flightlens.llm.sketches import Similarity
from flightlens.llm.token_counts import count_tokens, tokenizer_path
from flightlens.llm.words import word_count
from flightlens.sources.datasets import table_path
from flightlens.sources.scratch import materialize, scratch_folder

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
SHARDS = 8
PIECE_MODEL = "piece_bpe_32k.model"
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def assign_source_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> dict[Source, float]:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = [row.source for row in docs.select("source").distinct().collect()]
    return dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(weights))
    )


def is_held_out() -> Column:
    """Flag the third of documents whose labels are held out to evaluate the toxicity model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity_on_labels(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the training split. Negative labels only affect the prior."""
    train_labels = labels.filter(~is_held_out())
    is_toxic = F.col("toxic") == 1
    n_toxic, n_labeled = train_labels.agg(
        F.count_if(is_toxic), F.count("toxic")
    ).first()
    return toxicity.fit_toxicity(
        docs, train_labels.filter(is_toxic), prior=n_toxic / (n_labeled + 1)
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Compute each document's copy count in a weighted source mix, preserving total word count."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = Mixer().mix(doc_sizes, assign_source_weights(doc_sizes, weights))
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and flag one per cluster to keep."""
    return cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to a new directory of WARC files, then read back the record metadata."""
    archive_dir = archive_dir or f"{scratch_folder(spark)}/archive"
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.resolve_revisits(
        warc.read_warc(spark, archive_dir, keep_payload=False)
    )
    refers_to = F.col("original_page_id").alias("refers_to")
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to,
        "problem",
    )


def audit_chat_format(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as prefix trees, then measure and hash their turns and loss text."""
    vocab_path = tokenizer_path(CHAT_VOCABULARY, tokenizer_dir)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return decode_chat_trees(build_chat_trees(turns, vocab_path), vocab_path).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def chat_examples(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = MAX_TOKENS,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Convert conversations to tokenized training examples, deduplicating shared turns."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return build_chat_trees(
        turns, tokenizer_path(CHAT_VOCABULARY, tokenizer_dir), max_tokens
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credentials and random-looking keys in each document."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter(
        "secrets", lambda secret: secret["kind"] != secret_scan.RANDOM.kind
    )
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in secret_scan.RULES],
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on two thirds of the positive labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_on_labels(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_path(PIECE_MODEL, tokenizer_dir)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents by shingle similarity and flag one per cluster to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, Similarity(shingle_words, threshold))


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    sized_docs = docs.withColumns({"size": document_bytes(), "text_crc32": checksum})
    # Shards are balanced by bytes, so there is no guarantee which rows move if a shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(sized_docs, shards).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
