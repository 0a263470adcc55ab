"""Store a tokenized corpus as Huffman-coded bit streams, and read it back.

A store is a directory of three Parquet tables, so Spark's commit protocol makes task retries safe:

``code``
    ``id`` and ``bits``: the code length of every token id in the corpus, which determines the canonical code.
``frames``
    One file per ``shard``, with documents sorted by ascending id across shards. A frame is a sequence of whole
    documents: their ``doc_ids`` and ``lengths``, the ``offset`` of its first token in the shard, the encoded
    ``bits``, and ``checkpoints``, the bit offset of every ``block_size``-th token, where decoding can start.
``shards``
    ``start``: the number of tokens before each shard. This table is written last and marks the store as complete.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, spark_partition_id, xxhash64

from reportlift.folders import escape_glob
from reportlift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    slice_by_budget,
    flat_bytes,
    list_array,
)
from reportlift.llm.huffman import CanonicalCode, code_lengths
from reportlift.llm.tasks import annotate, cache_per_worker, sanitize_text
from reportlift.llm.vocabulary import (
    BYTE_BPE,
    ENCODER_SLICE_BYTES,
    TextEncoder,
    read_vocabulary,
)
from reportlift.scratch import materialize, scratch_scope

_FRAME_SCHEMA = (
    "shard int, offset bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_size bigint, checkpoints array<bigint>, bits binary"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_code_bits: int = 20,
    block_size: int = 256,
    frame_tokens: int = 1 << 19,
) -> None:
    """Tokenize every text, append ``end_id``, and write a new store, Huffman-coded by corpus token frequency.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Every row is stored: null
    ids sort last, and rows with the same id are ordered by a hash of their tokens. Other columns are ignored, and
    empty input produces an empty store. ``path`` must not already contain a store.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer_path, BYTE_BPE)
    vocab_size = max(TextEncoder(vocabulary).size, end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1)
    get_encoder = cache_per_worker(spark, TextEncoder, vocabulary)

    def tokenize(texts):
        ids, offsets = get_encoder().encode(texts)
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        return {
            "tokens": binary_array(terminated_ids, offsets + np.arange(len(offsets)))
        }

    with scratch_scope():
        texts = docs.select(
            col(id_col).cast("bigint").alias("doc_id"),
            sanitize_text(text_col).alias("text"),
        )
        tokenized = annotate(
            texts, [col("text")], "tokens binary", lambda: tokenize, ENCODER_SLICE_BYTES
        )
        tokenized = materialize(tokenized.drop("text"))

        bit_lengths = code_lengths(
            _count_ids(tokenized, vocab_size, id_type), max_code_bits
        )
        used_ids = np.flatnonzero(bit_lengths)
        _write_small_table(
            spark,
            {"id": used_ids, "bits": bit_lengths[used_ids].astype(np.int32)},
            f"{path}/code",
        )

        sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("tokens")]
        sorted_docs = tokenized.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        frames = _encode_frames(
            sorted_docs, bit_lengths, id_type, block_size, frame_tokens
        )
        frames.write.option("parquet.enable.dictionary", False).parquet(
            f"{path}/frames", compression="none"
        )

    doc_lengths = _read_part(spark, path, "frames").select(
        "shard", explode("lengths").alias("length")
    )
    totals = (
        doc_lengths.groupBy("shard")
        .agg(F.sum("length").alias("tokens"))
        .toArrow()
        .sort_by("shard")
    )
    starts = lengths_to_offsets(totals["tokens"].to_numpy())[:-1]
    _write_small_table(
        spark, {"shard": totals["shard"], "start": starts}, f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Decode a store into ``doc_id``, ``start`` (the number of tokens before the document) and ``ids``.

    ``ids`` is an array or, if ``packed`` is set, a single binary value of little-endian unsigned 32-bit integers.
    """
    shard_starts = dict(_read_part(spark, path, "shards").collect())
    code_table = _read_part(spark, path, "code").toArrow()
    used_ids = code_table["id"].to_numpy()
    bit_lengths = np.zeros(used_ids.max(initial=0) + 1, np.uint8)
    bit_lengths[used_ids] = code_table["bits"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(bit_lengths)
        for frame in itertools.chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            offsets = lengths_to_offsets(frame["lengths"].values.to_numpy())
            checkpoints = frame["checkpoints"].values.to_numpy()
            ids = code.decode(
                frame["bits"].as_py(), checkpoints, frame["block_size"].as_py()
            ).ravel()[: offsets[-1]]
            starts = (
                shard_starts[frame["shard"].as_py()]
                + frame["offset"].as_py()
                + offsets[:-1]
            )
            rows = (
                binary_array(ids.astype("<u4"), offsets).cast(pa.binary())
                if packed
                else list_array(ids, offsets)
            )
            yield pa.record_batch(
                {"doc_id": frame["doc_ids"].values, "start": starts, "ids": rows}
            )

    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return _read_part(spark, path, "frames").mapInArrow(decode, schema)


def _count_ids(tokenized: DataFrame, vocab_size: int, id_type: np.dtype) -> np.ndarray:
    """Return the corpus frequency of each token id. Each task emits one partial histogram, and these are summed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            np.add.at(counts, flat_bytes(batch["tokens"])[0].view(id_type), 1)
        used_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": used_ids, "count": counts[used_ids]})

    partial_counts = tokenized.select("tokens").mapInArrow(
        count, "id bigint, count bigint"
    )
    merged_counts = (
        partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[merged_counts["id"].to_numpy()] = merged_counts["count"].to_numpy()
    return totals


def _encode_frames(
    sorted_docs: DataFrame,
    bit_lengths: np.ndarray,
    id_type: np.dtype,
    block_size: int,
    frame_tokens: int,
) -> DataFrame:
    """Encode each partition of sorted documents as the frames of one shard."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, frame_offset = CanonicalCode(bit_lengths), 0
        for batch in batches:
            data, byte_offsets = flat_bytes(batch["tokens"])
            ids = data.view(id_type)
            offsets = byte_offsets // id_type.itemsize
            doc_lengths = np.diff(offsets)
            for chunk in slice_by_budget(doc_lengths, frame_tokens):
                bits, checkpoints = code.encode(
                    ids[offsets[chunk.start] : offsets[chunk.stop]], block_size
                )
                frame = {
                    "shard": batch["shard"][:1],
                    "offset": [frame_offset],
                    "doc_ids": pa.array(
                        [batch["doc_id"][chunk].to_pylist()], pa.list_(pa.int64())
                    ),
                    "lengths": [doc_lengths[chunk]],
                    "block_size": [block_size],
                    "checkpoints": [checkpoints],
                    "bits": [bits],
                }
                yield pa.record_batch(frame)
                frame_offset += int(doc_lengths[chunk].sum())

    return sorted_docs.withColumn("shard", spark_partition_id()).mapInArrow(
        encode, _FRAME_SCHEMA
    )


def _write_small_table(spark: SparkSession, columns: dict, path: str) -> None:
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)


def _read_part(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{path}/{name}"))
