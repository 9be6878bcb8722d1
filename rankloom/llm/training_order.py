"""Write a tokenized corpus as binary shards, pre-shuffled into training order.

Documents are sorted by id, terminated with an EOS token and concatenated into one token stream,
which is split into fixed-length sequences. A keyed permutation assigns each sequence a slot (its
position in the training order), and each shard stores a range of slots at a fixed stride. A trainer
reads the shards sequentially and only needs the next slot number to resume.
"""

import itertools
import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankloom.functions.arrays import run_bounds
from rankloom.llm.feistel import FeistelPermutation
from rankloom.llm.files import SharedFolder
from rankloom.llm.tasks import from_buffers, map_slices, iter_slices, to_buffers
from rankloom.llm.text import sanitize_text
from rankloom.llm.vocabulary import ENCODER_SLICE_BYTES, PACKED_ID, Vocabulary
from rankloom.operators.ordering import offsets_literal
from rankloom.session import with_sql_conf
from rankloom.sources.storage import Scratch, require_paths_absent

MANIFEST = "manifest.json"
CHUNK_SCHEMA = "part int, start bigint, size int, ids binary"
SEQUENCE_SCHEMA = "slot bigint, sequence_no bigint, n_tokens bigint, ids binary"
READ_BYTES = 4 << 20
# Each shuffle is as large as the corpus, so clean up its files as soon as its output is written.
JOB_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * ENCODER_SLICE_BYTES),
}


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read the shards. Written last, so it also serves as a success marker."""

    dtype: str
    sequence_length: int
    shard_sequences: int
    n_tokens: int
    end_id: int
    key: str
    tokenizer: str

    @classmethod
    def read(cls, folder: SharedFolder) -> "Manifest":
        """Load the manifest from a completed output folder."""
        with folder.open(MANIFEST) as stream:
            return cls(**json.loads(stream.read()))

    @property
    def n_sequences(self) -> int:
        """Number of sequences. The last sequence of the token stream is padded with EOS tokens."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """Number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        """Permutation that maps a sequence's number in the token stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)


def shard_name(shard_id: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_id:08d}.bin"


def write_training_order(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    key: str = "epoch-1",
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    waves: int = 2,
    id_column: str = "doc_id",
    text: str = "text",
) -> Manifest:
    """Tokenize each document once and write the shards and their manifest to a new folder.

    Token ids are stored as little-endian uint16, or uint32 if the vocabulary requires it. The
    output depends only on the rows and the arguments, not on row order or the cluster. Null ids
    sort first and ties are broken by text hash. Duplicate rows are preserved, a null or empty text
    produces only an EOS token, and empty input produces a manifest with no shards.

    Shards are written in ``waves`` passes, each with its own shuffle, so more waves reduce peak
    disk usage. Only one token count per partition is collected to the driver. Other columns are
    ignored.
    """
    if min(sequence_length, shard_sequences, waves) < 1 or end_id < 0:
        raise ValueError("sizes and waves must be at least 1, and end_id at least 0")
    require_paths_absent(docs.sparkSession, path)
    folder = SharedFolder.at(docs.sparkSession, path)
    folder.make()
    dtype = "<u2" if max(vocabulary.size() - 1, end_id) < 2**16 else "<u4"
    texts = docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
    texts = with_sql_conf(texts, JOB_SETTINGS)
    with Scratch(texts.sparkSession) as scratch:
        encoded = _encode_in_order(texts, vocabulary, end_id, dtype, sequence_length)
        chunks = scratch.keep(
            encoded, {"compression": "zstd", "parquet.enable.dictionary": "false"}
        )
        token_counts = Counter(
            dict(chunks.groupBy("part").agg(F.sum("size")).collect())
        )
        manifest = Manifest(
            dtype,
            sequence_length,
            shard_sequences,
            token_counts.total(),
            end_id,
            key,
            vocabulary.digest(),
        )
        segments = _assign_slots(chunks, offsets_literal(token_counts), manifest)
        wave_bounds = sorted(
            {manifest.n_shards * wave // waves for wave in range(waves + 1)}
        )
        for shard_ids in map(range, wave_bounds, wave_bounds[1:]):
            _write_shards(segments, shard_ids, folder, manifest)
    with folder.create(MANIFEST) as output:
        output.write(json.dumps(asdict(manifest), indent=2).encode())
    return manifest


def read_slots(
    uri: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield sequences from slot ``start`` as matrices of a few MB, for trainers without Spark."""
    folder = SharedFolder(uri)
    manifest = Manifest.read(folder)
    stop = manifest.n_sequences if stop is None else min(stop, manifest.n_sequences)
    while start < stop:
        shard_id, slot_offset = divmod(start, manifest.shard_sequences)
        shard_stop = min(stop, (shard_id + 1) * manifest.shard_sequences)
        with folder.open(shard_name(shard_id)) as stream:
            stream.seek(slot_offset * manifest.stride)
            while batch_size := min(
                shard_stop - start, max(READ_BYTES // manifest.stride, 1)
            ):
                ids = np.frombuffer(
                    stream.read(batch_size * manifest.stride), manifest.dtype
                )
                yield ids.reshape(batch_size, manifest.sequence_length)
                start += batch_size


def read_training_order(spark: SparkSession, path: str, start: int = 0) -> DataFrame:
    """Return one row per slot from ``start`` onward, using one task per shard.

    The columns are ``slot``, ``sequence_no`` (position in the token stream), ``n_tokens``
    (excluding padding) and ``ids`` (in the packed format of :mod:`rankloom.llm.bpe`).
    """
    folder = SharedFolder.at(spark, path)
    manifest = Manifest.read(folder)
    seq_len = manifest.sequence_length
    slots_per_shard = manifest.shard_sequences

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            slot = max(start, shard_id * slots_per_shard)
            for matrix in read_slots(
                folder.uri, slot, (shard_id + 1) * slots_per_shard
            ):
                slots = np.arange(slot, slot := slot + len(matrix))
                sequence_numbers = manifest.permutation.backward(slots)
                token_counts = np.minimum(
                    seq_len, manifest.n_tokens - sequence_numbers * seq_len
                )
                ids = from_buffers(
                    matrix.astype(PACKED_ID), np.arange(len(matrix) + 1) * seq_len
                )
                column_names = ["slot", "sequence_no", "n_tokens", "ids"]
                yield pa.record_batch(
                    [slots, sequence_numbers, token_counts, ids], column_names
                )

    shard_ids = range(start // slots_per_shard, manifest.n_shards)
    shard_ids_df = spark.range(
        shard_ids.start, shard_ids.stop, numPartitions=max(len(shard_ids), 1)
    )
    return shard_ids_df.mapInArrow(read_partition, SEQUENCE_SCHEMA)


def _encode_in_order(
    texts: DataFrame, vocabulary: Vocabulary, end_id: int, dtype: str, seq_len: int
) -> DataFrame:
    """Sort and tokenize texts into chunks of up to ``seq_len`` ids with partition-local offsets."""
    encoder = vocabulary.library_encoder()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"], ENCODER_SLICE_BYTES):
                data, byte_offsets = to_buffers(encoder.get()(batch["text"][row_slice]))
                ids = data.view(PACKED_ID).astype(dtype)
                ids = np.insert(ids, byte_offsets[1:] // PACKED_ID.itemsize, end_id)
                chunk_offsets = np.append(np.arange(0, len(ids), seq_len), len(ids))
                yield pa.record_batch(
                    {
                        "part": np.full(len(chunk_offsets) - 1, partition_id, np.int32),
                        "start": token_offset + chunk_offsets[:-1],
                        "size": np.diff(chunk_offsets).astype(np.int32),
                        "ids": from_buffers(ids, chunk_offsets),
                    }
                )
                token_offset += len(ids)

    # The input partition id is only a salt, to avoid skew from heavily duplicated rows.
    return (
        texts.selectExpr(
            "*", "unhex(sha2(text, 256)) AS digest", "spark_partition_id() AS origin"
        )
        .repartitionByRange("id", "digest", "origin")
        .sortWithinPartitions("id", "digest")
        .select("text")
        .mapInArrow(encode_partition, CHUNK_SCHEMA)
    )


def _assign_slots(
    chunks: DataFrame, partition_offsets_sql: str, manifest: Manifest
) -> DataFrame:
    """Split chunks at sequence boundaries and assign each segment a slot and offset ``at``."""
    seq_len = manifest.sequence_length
    itemsize = np.dtype(manifest.dtype).itemsize
    overlapping_sequences = (
        f"sequence(start div {seq_len}, (start + size - 1) div {seq_len})"
    )
    first_byte = f"greatest(-at, 0) * {itemsize} + 1"
    max_bytes = f"({seq_len} - greatest(at, 0)) * {itemsize}"

    def compute_slots(sequence_numbers: pa.Array) -> pa.Array:
        return pa.array(manifest.permutation.forward(sequence_numbers.to_numpy()))

    return (
        chunks.selectExpr(
            f"{partition_offsets_sql}[part] + start AS start", "size", "ids"
        )
        .selectExpr("*", f"explode({overlapping_sequences}) AS sequence_no")
        .selectExpr("sequence_no", "ids", f"int(start - sequence_no * {seq_len}) AS at")
        .withColumn("ids", F.expr(f"substring(ids, {first_byte}, {max_bytes})"))
        .select(
            map_slices(compute_slots, F.col("sequence_no"), "bigint").alias("slot"),
            "at",
            "ids",
        )
    )


def _write_shards(
    segments: DataFrame, shard_ids: range, folder: SharedFolder, manifest: Manifest
) -> None:
    """Shuffle segments into one partition per shard in ``shard_ids`` and stream each to a file."""
    n_pad_tokens = -manifest.n_tokens % manifest.sequence_length
    padding = segments.sparkSession.range(1).select(
        F.lit(int(manifest.permutation.forward([manifest.n_sequences - 1])[0])).cast(
            "bigint"
        ),
        F.lit(manifest.sequence_length),
        F.lit(np.full(n_pad_tokens, manifest.end_id, manifest.dtype).tobytes()),
    )

    def iter_shard_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in filter(len, batches):
            row_shard_ids = batch["slot"].to_numpy() // manifest.shard_sequences
            for start, end in itertools.pairwise(run_bounds(row_shard_ids)):
                yield int(row_shard_ids[start]), to_buffers(batch["ids"][start:end])[0]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, runs in itertools.groupby(
            iter_shard_runs(batches), lambda run: run[0]
        ):
            with folder.create(shard_name(shard_id)) as stream:
                n_bytes = sum(stream.write(data) for _, data in runs)
            yield pa.record_batch({"n_bytes": [n_bytes]})

    start_slot = shard_ids.start * manifest.shard_sequences
    stop_slot = min(shard_ids.stop * manifest.shard_sequences, manifest.n_sequences)
    partition_id = F.expr(f"int((slot - {start_slot}) div {manifest.shard_sequences})")
    (n_bytes,) = (
        segments.union(padding)
        .filter(F.col("slot").between(start_slot, stop_slot - 1))
        .repartitionById(len(shard_ids), partition_id)
        .sortWithinPartitions("slot", "at")
        .mapInArrow(write_partition, "n_bytes bigint")
        .agg(F.sum("n_bytes"))
        .first()
    )
    if n_bytes != (stop_slot - start_slot) * manifest.stride:
        raise OSError(
            f"slots {start_slot} to {stop_slot - 1} were written with {n_bytes} bytes"
        )
