"""Write and read a corpus as binary shards of token ids, in document order.

Each task writes one shard (see :mod:`token_shards`) with a file name unique to the task attempt. The
``manifest`` Parquet table in the same folder lists only the shards from committed attempts, so
orphaned files from a lost executor are never read.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tableferry.llm.batches import to_binary_array, iter_sub_batch_slices
from tableferry.llm.frames import text_or_empty
from tableferry.llm.pieces import TOKEN_ID, Encoder, encode_by_pieces
from tableferry.llm.token_shards import ShardReader, ShardWriter
from tableferry.sources.folders import Folder

MANIFEST_SCHEMA = "shard long, file string, n_documents long, n_tokens long"

_IDS_PER_BATCH = 1 << 18


def _resolve_folder_url(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark folder path to a fully qualified URL that Arrow file systems accept."""
    location = Folder(spark, folder)
    url = location.file_system.makeQualified(location.path).toUri().toASCIIString()
    return re.sub("^s3a:", "s3:", url)


def _write_shard(
    batches: Iterator[pa.RecordBatch], url: str, encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid4().hex}.s8b"
    file_system, folder = FileSystem.from_uri(url)
    with file_system.open_output_stream(f"{folder}/{file_name}") as file:
        writer = ShardWriter(file)
        for docs in chain([first_batch], batches):
            doc_ids = docs["doc_id"]
            for token_ids, offsets in encode_by_pieces(docs["text"], encoder):
                doc_count, terminated_ids = len(offsets) - 1, np.insert(
                    token_ids, offsets[1:], end_id
                )
                writer.append(
                    doc_ids[:doc_count],
                    terminated_ids,
                    offsets + np.arange(doc_count + 1),
                )
                doc_ids = doc_ids[doc_count:]
        num_documents, num_tokens = writer.finish()
    manifest_row = {
        "shard": shard_id,
        "file": file_name,
        "n_documents": num_documents,
        "n_tokens": num_tokens,
    }
    yield pa.RecordBatch.from_pylist([manifest_row])


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the shards.

    All rows are written in ascending ``doc_id`` order, with null ids first and ties broken by text.
    Null text is treated as empty and produces only ``end_id``. Each non-empty shuffle partition
    produces one shard. The write fails if the folder already contains a manifest.
    """
    url = _resolve_folder_url(docs.sparkSession, folder)
    write_partition = partial(_write_shard, url=url, encoder=encoder, end_id=end_id)
    (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], url: str
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(url)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{folder}/{shard['file']}") as file:
            reader = ShardReader(file)
            for doc_slice in iter_sub_batch_slices(reader.offsets, _IDS_PER_BATCH):
                offsets = reader.offsets[doc_slice.start : doc_slice.stop + 1]
                token_ids = reader.ids(offsets[0], offsets[-1]).astype(TOKEN_ID)
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_slice],
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_binary_array(token_ids, offsets - offsets[0]),
                    }
                )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset ``start``, ``n_tokens`` and ``token_ids``."""
    # The unpartitioned window processes only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return (
        manifest.select("file", start_offset.alias("start"))
        .repartition(max(1, manifest.count()))
        .mapInArrow(
            partial(_read_shards, url=_resolve_folder_url(spark, folder)),
            "doc_id long, start long, n_tokens long, token_ids binary",
        )
    )
