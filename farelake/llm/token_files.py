"""On-disk format for a tokenised corpus, stored as independently decodable Huffman-coded blocks.

A corpus is a directory of three Parquet tables, so Spark handles file commits and any storage it supports can be used:

- `blocks`: whole documents in ascending id order, one file per shard. Each row has `shard`, `start` (token offset in
  the shard), `doc_ids`, `doc_lengths`, `bits` (encoded tokens), and `checkpoints` (bit offset of every 256th token).
- `code`: the code length of each token id, from which the canonical Huffman code is reconstructed.
- `shards`: the global token offset of each shard. Written last, so a corpus without it is incomplete and unreadable.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from pyspark.sql.types import StructType

from farelake.llm.huffman import HuffmanCode, code_lengths
from farelake.llm.texts import (
    Texts,
    chunk_ranges,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
    with_text_metrics,
)
from farelake.llm.tokenizing import BATCH_BYTES, BroadcastEncoder
from farelake.session import create_local_df
from farelake.sources import storage
from farelake.sources.scratch import staging

_BLOCKS_SCHEMA = (
    "shard int, start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "checkpoints array<long>, bits binary"
)
_CODE_SCHEMA = "id long, length int"
_SHARDS_SCHEMA = "shard int, start long"

# The encoded bits do not compress further. Keep row groups small: rows are large and readers load a whole row group.
_BLOCK_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_code_bits: int = 18,
    block_tokens: int = 2**19,
) -> None:
    """Tokenise each full text, append `eos_id`, and write the documents in ascending order of the integer `id_col`.

    Texts are tokenised once. Corpus-wide token frequencies determine the Huffman code, and documents are
    range-partitioned by id in a single shuffle. A block holds up to `block_tokens` tokens, or one oversized document.
    Existing data is never overwritten: the write fails if `path` already contains a corpus.

    A null or empty text is stored as just the EOS token. Null document ids sort last. Rows with duplicate ids are all
    written, ordered by content hash. Other columns are ignored. Empty input produces an empty corpus.
    """
    if not 0 <= eos_id < 2**24:
        raise ValueError(f"{eos_id} cannot be a token id")
    spark = docs.sparkSession
    broadcast_encoder = BroadcastEncoder(spark, tokenizer_path)
    vocab_size = max(broadcast_encoder.get().id_limit(), eos_id + 1)
    id_dtype = "<u2" if vocab_size <= 2**16 else "<u4"

    def tokenise(batches: Iterable[Texts]) -> Iterator[dict]:
        for texts in batches:
            ids, offsets = broadcast_encoder.get().encode(texts)
            ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            yield {"ids": pack_binary(ids_with_eos, offsets + np.arange(len(offsets)))}

    input_df = docs.select(
        col(id_col).cast("long").alias("doc_id"), col(text_col).alias("text")
    )
    # `row` only breaks ties between identical documents, and lets a heavily duplicated document span several shards.
    tokens_df = with_text_metrics(
        input_df, "text", tokenise, "ids binary", BATCH_BYTES
    ).select(
        "doc_id",
        xxhash64("ids").alias("content"),
        monotonically_increasing_id().alias("row"),
        "ids",
    )
    sort_keys = [col("doc_id").asc_nulls_last(), "content", "row"]
    with staging(spark) as stage:
        tokens_df = stage(tokens_df)
        lengths = code_lengths(
            _count_ids(tokens_df, id_dtype, vocab_size), max_code_bits
        )
        sorted_df = (
            tokens_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "ids")
        )
        blocks_df = _encode_blocks(sorted_df, id_dtype, lengths, block_tokens)
        blocks_df.write.options(**_BLOCK_OPTIONS).parquet(storage.join(path, "blocks"))

    sizes = dict(
        sorted(
            _read_table(spark, path, "blocks", _BLOCKS_SCHEMA)
            .groupBy("shard")
            .sum("n_tokens")
            .collect()
        )
    )
    _write(
        spark,
        path,
        "code",
        _CODE_SCHEMA,
        [(token, length) for token, length in enumerate(lengths.tolist()) if length],
    )
    _write(
        spark,
        path,
        "shards",
        _SHARDS_SCHEMA,
        list(zip(sizes, accumulate(sizes.values(), initial=0))),
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored corpus as one row per document, without a shuffle.

    The columns are `doc_id`, `start` (the global token offset), `n_tokens`, and `ids` as little-endian unsigned
    32-bit integers, ready for `numpy.frombuffer`.
    """
    shard_starts = dict(_read_table(spark, path, "shards", _SHARDS_SCHEMA).collect())
    code_table = _read_table(spark, path, "code", _CODE_SCHEMA).toArrow()
    lengths = np.zeros(code_table["id"].to_numpy().max(initial=0) + 1, np.uint8)
    lengths[code_table["id"].to_numpy()] = code_table["length"].to_numpy()

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for block in (block for batch in batches for block in batch.to_struct_array()):
            offsets = lengths_to_offsets(block["doc_lengths"].values.to_numpy())
            ids = code.decode(
                block["bits"].as_py(),
                block["checkpoints"].values.to_numpy(),
                0,
                offsets[-1],
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"].values,
                    "start": shard_starts[block["shard"].as_py()]
                    + block["start"].as_py()
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack_binary(ids.astype("<u4", copy=False), offsets),
                }
            )

    blocks_df = _read_table(spark, path, "blocks", _BLOCKS_SCHEMA)
    return blocks_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _count_ids(tokens_df: DataFrame, id_dtype: str, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in Texts.of(batch["ids"]).batches():
                counts += np.bincount(chunk.data.view(id_dtype), minlength=vocab_size)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": seen, "n": counts[seen]})

    id_counts = (
        tokens_df.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros(vocab_size, np.int64)
    totals[id_counts[0].to_numpy()] = id_counts[1].to_numpy()
    return totals


def _encode_blocks(
    sorted_df: DataFrame, id_dtype: str, lengths: np.ndarray, block_tokens: int
) -> DataFrame:
    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        shard = TaskContext.get().partitionId()
        start = 0
        for batch in batches:
            ids, offsets = unpack_binary(batch["ids"], id_dtype)
            for start_row, end_row in chunk_ranges(offsets, block_tokens):
                block = ids[offsets[start_row] : offsets[end_row]].astype(np.intp)
                bits, checkpoints = code.encode(block)
                yield pa.record_batch(
                    {
                        "shard": pa.array([shard], pa.int32()),
                        "start": [start],
                        "n_tokens": [len(block)],
                        "doc_ids": _single_row_list_array(
                            batch["doc_id"][start_row:end_row]
                        ),
                        "doc_lengths": _single_row_list_array(
                            np.diff(offsets[start_row : end_row + 1])
                        ),
                        "checkpoints": _single_row_list_array(checkpoints),
                        "bits": [bits],
                    }
                )
                start += len(block)

    return sorted_df.mapInArrow(encode_partition, _BLOCKS_SCHEMA)


def _single_row_list_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _read_table(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(storage.join(path, table))


def _write(
    spark: SparkSession, path: str, table: str, schema: str, rows: list[tuple]
) -> None:
    create_local_df(spark, rows, StructType.fromDDL(schema)).coalesce(1).write.parquet(
        storage.join(path, table)
    )
