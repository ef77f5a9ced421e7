"""Jobs that run each operator with its production settings on a full table from an input directory.

Large outputs, such as token IDs, are reported as digests so results can be compared across runs or systems.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.llm.arrays import BatchFinalizer
from rooftally.llm.bpe import IDS_FINALIZER, decode, encode
from rooftally.llm.chat import rotate_perspectives
from rooftally.llm.embedding_dedup import find_embedding_duplicates
from rooftally.llm.hard_negatives import mine_hard_negatives
from rooftally.llm.jaccard import cluster_near_duplicates
from rooftally.llm.language import identify_language, learn_profiles
from rooftally.llm.line_dedup import remove_repeated_runs
from rooftally.llm.packing import (
    compress_ids,
    make_chunking_finalizer,
    decompress_ids,
    pack,
)
from rooftally.llm.repetition import check_repetition
from rooftally.llm.secret_scan import BASE_RULES, find_secrets, redact_secrets
from rooftally.llm.sharding import assign_shards, shard_for_key
from rooftally.llm.tables import read_corpus, get_tokenizer_path
from rooftally.llm.vectors import is_finite, quantise
from rooftally.llm.weak_labels import score_quality, train_quality_model
from rooftally.llm.whitening import fit_whitening, whiten
from rooftally.operators.partitions import repartition_small_scan
from rooftally.sources.scratch import resolve_output_folder

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEPARATOR_ID = 0
N_SHARDS = 16
N_FOLDS = 5
ROWS_PER_ANCHOR = 50
N_COMPONENTS = 4


def chat_perspectives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant, and add training spans."""
    return rotate_perspectives(read_corpus(spark, input_dir, "conversations"))


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token IDs and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    digest_finalizer = BatchFinalizer(
        _with_ids_digest, f"{IDS_FINALIZER.schema}, n_tokens BIGINT, ids_sha256 STRING"
    )
    decoded = decode(
        encode(
            repartition_small_scan(read_corpus(spark, input_dir)),
            tokenizer_path,
            digest_finalizer,
        ),
        tokenizer_path,
    )
    return decoded.withColumn("decoded_sha256", F.sha2("text", 256)).drop("text")


def sequence_layout(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return each chunk's position and token ID checksum."""
    docs = repartition_small_scan(read_corpus(spark, input_dir))
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return pack(
        encode(
            docs, tokenizer_path, make_chunking_finalizer(SEPARATOR_ID, with_ids=False)
        )
    )


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a packed sequence."""
    chunks = encode(
        docs,
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        compress_ids(make_chunking_finalizer(SEPARATOR_ID)),
    )
    return decompress_ids(pack(chunks))


def near_duplicate_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 90%."""
    return cluster_near_duplicates(
        repartition_small_scan(read_corpus(spark, input_dir)), n_words=3, min_percent=90
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove runs of at least three lines or fifty words that already occur earlier in the corpus."""
    return remove_repeated_runs(read_corpus(spark, input_dir).select("doc_id", "text"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a quality model on heuristic weak labels, score each document, and report whether training converged."""
    docs = repartition_small_scan(read_corpus(spark, input_dir))
    model = train_quality_model(docs)
    converged = F.lit(model.scorer.converged).alias("converged")
    return score_quality(docs, model).select("doc_id", "score", "kept", converged)


def near_duplicate_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity of 0.98 or more, and keep one per cluster."""
    return find_embedding_duplicates(read_corpus(spark, input_dir, "embeddings"))


def shard_layout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a shard and slot, and report which shard it would map to if one more shard were added."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    sizes = read_corpus(spark, input_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    grown_shard = shard_for_key("doc_id", N_SHARDS + 1).alias("grown_shard")
    sharding_strategy = F.lit("key").alias("law")
    return assign_shards(sizes, N_SHARDS).select(
        *sizes.columns, sharding_strategy, "shard", "slot", grown_shard
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train language profiles on an 80% split of the documents, and predict the language of every document."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
    docs = repartition_small_scan(read_corpus(spark, input_dir)).withColumn(
        "held_out", held_out
    )
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repetition_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute repetition metrics for each document, and report whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    repeat_cols = [
        "repeat_chars",
        "longest_repeat",
        F.size("repeat_spans").alias("n_repeat_spans"),
    ]
    metrics = check_repetition(repartition_small_scan(read_corpus(spark, input_dir)))
    return metrics.select("doc_id", *count_cols, "base_failed", "kept", *repeat_cols)


def training_triples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mine five positives for every fiftieth embedding, and three hard negatives per positive from the full table."""
    return mine_hard_negatives(read_corpus(spark, input_dir, "embeddings"), is_anchor())


def is_anchor() -> Column:
    """Return a predicate that selects the anchor embeddings for triplet mining."""
    return F.col("vec_id") % ROWS_PER_ANCHOR == 0


def whitened_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whiten the quantised embeddings, and return the top four components of each along with fit statistics.

    ``deviation`` is the squared distance from the mean, scaled by n squared to keep it an integer; null on overflow.
    """
    finite_embeddings = read_corpus(spark, input_dir, "embeddings").filter(
        is_finite("embedding")
    )
    # The generator blocks predicate pushdown, so downstream filters do not quantise every vector again.
    vectors = finite_embeddings.select(
        "vec_id", F.explode(F.array(quantise("embedding"))).alias("embedding")
    )
    model = fit_whitening(vectors, N_COMPONENTS)
    n = F.lit(model.n_vectors).cast("long")
    sums = F.lit(model.sums).try_cast("ARRAY<BIGINT>")
    scaled_diffs = F.zip_with(
        "embedding", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    components = whiten(vectors.withColumn("deviation", deviation), model).select(
        "*", F.posexplode("embedding")
    )
    return components.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained), "pos").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def whitened_embeddings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Whiten all embedding dimensions, and write the result to a new input directory for mining or deduplication.

    The directory is named ``whitened_embeddings``. Use ``Whitening.load`` to read the fitted transform from it.
    """
    output_path = f"{resolve_output_folder(spark, output_dir)}/whitened_embeddings"
    embeddings = read_corpus(spark, input_dir, "embeddings")
    model = fit_whitening(embeddings)
    whiten(embeddings, model).write.parquet(f"{output_path}/embeddings.parquet")
    model.save(spark, output_path)
    return read_corpus(spark, output_path, "embeddings")


def redacted_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Redact the secrets in each document, update ``n_chars``, and add the number found as ``n_secrets``."""
    docs = repartition_small_scan(read_corpus(spark, input_dir))
    n_secrets = F.size("secrets").cast("long")
    n_chars = F.when(n_secrets > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        redact_secrets(docs)
        .withColumn("n_chars", n_chars)
        .select(*docs.columns, n_secrets.alias("n_secrets"))
    )


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the secrets in each document by kind and span, with counts and a digest for the kinds in ``BASE_RULES``."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)),
            ",",
        )

    return find_secrets(
        repartition_small_scan(read_corpus(spark, input_dir).select("doc_id", "text"))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def _with_ids_digest(encoded: pa.RecordBatch) -> pa.RecordBatch:
    """Add the token count and a SHA-256 digest of the token IDs serialised as little-endian uint32."""
    id_arrays = encoded["ids"].to_numpy(zero_copy_only=False)
    digests = [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in id_arrays]
    return encoded.append_column(
        "n_tokens", pa.array(map(len, id_arrays))
    ).append_column("ids_sha256", pa.array(digests))
