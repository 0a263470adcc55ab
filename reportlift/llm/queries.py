"""Entry points that run each corpus operator, given a Spark session and a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from reportlift.folders import escape_glob
from reportlift.llm.decontamination import as_completion_items, find_leaks
from reportlift.llm.licenses import COMMON_NOTICES, scan_licenses
from reportlift.llm.near_duplicates import near_duplicate_groups
from reportlift.llm.neighbours import nearest_neighbours
from reportlift.llm.pieces import load_piece_model, sample_pieces
from reportlift.llm.secrets import GENERIC_RULES, scan_secrets
from reportlift.llm.sharding import assign_shards, equal_value_links
from reportlift.llm.token_files import read_token_files, write_token_files
from reportlift.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from reportlift.scratch import materialize, scratch_folder
from reportlift.session import entry_point
from reportlift.sources.tables import table_path

TOXICITY_THRESHOLD = 0.5
END_OF_DOCUMENT = 2
ROW_OVERHEAD_BYTES = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations`` with all its columns."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


@entry_point
def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the three generic kinds."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


@entry_point
def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the evidence for the match."""
    items = as_completion_items(read_corpus_table(spark, data_dir, "benchmark"))
    scanned = find_leaks(read_corpus_table(spark, data_dir, "documents"), items)
    return scanned.select("doc_id", inline("leaks"))


def held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set that is excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on documents outside the holdout set. Negative labels are only used to estimate the class prior."""
    train_labels = (
        labels.filter(~held_out() & col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
        .distinct()
    )
    prior = train_labels.agg(
        (count_if(col("toxic") == 1) + 1) / (count("*") + 10)
    ).first()[0]
    return train_toxicity(
        docs.filter(~held_out()), train_labels.filter("toxic = 1"), prior
    )


@entry_point
def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    score = col("toxicity")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


@entry_point
def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license notices; the ``base`` columns cover exact matches of the three common ones.

    ``score`` is the highest edit similarity (1 - edits / phrase length) of any notice, or 0 if there is none.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    phrases = [notice.phrase for notice in COMMON_NOTICES]
    base_notices = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(phrases),
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )
    spans = transform(
        "notices",
        lambda notice: concat_ws(":", notice["label"], notice["start"], notice["end"]),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("bigint").alias("n_base"),
        array_min(base_notices["word"]).cast("bigint").alias("first_word"),
        array_max(base_notices["word"]).cast("bigint").alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        array_join(spans, ",").alias("spans"),
    )


@entry_point
def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through a temporary token store and return each one's offset, length and checksum."""
    path = scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), path, END_OF_DOCUMENT
    )
    stored = read_token_files(spark, path, packed=True)
    return stored.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


@entry_point
def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


@entry_point
def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a subword segmentation of every document and check that it decodes to the original text."""
    encoded = sample_pieces(
        read_corpus_table(spark, data_dir, "documents"), load_piece_model(), verify=True
    )
    return encoded.select(
        "doc_id", "piece_ids", size("piece_ids").alias("n_pieces"), "lossless"
    )


@entry_point
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


@entry_point
def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Partition the documents into shards of equal byte size, co-locating identical texts where balance allows.

    ``grown_shard`` is null because a byte-balanced layout does not guarantee stable assignments when a shard is added.
    """
    text = coalesce("text", lit(""))
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    docs = materialize(doc_stats)
    assigned = assign_shards(
        docs,
        equal_value_links(docs, ["size", "text_crc32", "text_hash"]),
        n_shards,
        slack=0,
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
