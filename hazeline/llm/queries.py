"""Queries that run each operator with production settings on a full table in a snapshot directory.

Large outputs such as token ids and texts are returned as counts and digests, which are small enough
to compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat_ws,
    crc32,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from hazeline.llm import (
    bpe,
    packing,
    quality,
    repeats,
    secret_scan,
    token_shards,
    toxicity,
)
from hazeline.llm.minhash import MinHash
from hazeline.llm.near_duplicates import near_duplicate_classes
from hazeline.llm.top_k import top_inner_products
from hazeline.session import new_scratch_path

SHARD_END_ID = 2
PACKING_END_ID = 0
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a snapshot directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def grammar_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token shards, then read back and checksum each document."""
    shard_dir = new_scratch_path(spark)
    token_shards.write_shards(
        read_table(spark, data_dir, "documents"), shard_dir, SHARD_END_ID
    )
    stored_docs = token_shards.read_documents(spark, shard_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def histogram_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), PACKING_END_ID
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and quality flags, then its duplicate character counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    metrics = quality.assess_quality(docs).drop("text")
    dup_columns = [name for name in metrics.columns if name.startswith("dup_")]
    return metrics.select(*metrics.drop(*dup_columns).columns, *dup_columns)


def recurrent_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set's labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = toxicity.is_held_out()
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs).selectExpr(
        "doc_id",
        "octet_length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def markov_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List findings per document as `kind:start:end`, with pattern match counts and a digest."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train(secret_scan.build_training_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    def format_spans(*kinds: str) -> Column:
        spans = transform(
            filter_by_kind(*kinds), lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(spans, ",")

    pattern_kinds = ("assign", "access", "hex")
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(*pattern_kinds), 256).alias("base_sha256"),
        format_spans(*secret_scan.KINDS).alias("spans"),
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over two-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_classes(docs, MinHash(shingle_words=2))


def inner_product_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches for every 50th embedding, quantizing components to steps of 1/256.

    Non-finite components become null, which excludes their vectors from the search.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * 256
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining text.

    `n_passage_words` counts the words in repeated passages of over 50 words. These passages may be
    below the byte threshold for removal.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    n_words = aggregate(
        "passages", lit(0).cast("long"), lambda acc, p: acc + p.stop - p.start
    )
    return repeats.find_repeats(docs, passage_words=PASSAGE_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("remainder")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
        n_words.alias("n_passage_words"),
    )
