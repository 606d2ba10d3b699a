"""Token ids of a corpus in Arrow files of equal-length sequences.

The ids of all documents, in the order of their ids, form one long stream.
Each file holds a run of it, cut into rows of ``length`` ids: a fixed-size
list ``ids`` and a fixed-size list ``mask`` that is false for the filling of
the last row.  Arrow's file format keeps such rows in place, so a trainer maps
a file into memory and reads any row without parsing.  Beside it stands a
``.docs.arrow`` file with the id and the number of tokens of each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.llm.pieces import PieceEncoder, byte_encoder, parts

#: Rows written to a file at once.
_BATCH = 256

_encoders: dict[str, PieceEncoder] = {}


def write_sequences(
    docs: DataFrame,
    vocabulary_path: str,
    folder: str,
    end_id: int = 2,
    length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[tuple[str, int]]:
    """Encode every whole text, add ``end_id`` and write the ids below ``folder``.

    ``folder`` is new and seen by all executors, as a path or a URI that Arrow
    can open.  Returns each file with its number of tokens, in the order of
    the stream; the list is one short row per file.

    Documents go in ascending order of their ids, NULL first; rows with equal
    ids go by text.  A NULL or empty text is the end token alone.  A task that
    runs again writes the same file again, and a file appears only when whole.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(vocabulary_path) or _encoders.setdefault(vocabulary_path, byte_encoder(vocabulary.value))
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}"
        total = _write_part(batches, encoder, end_id, length, folder, name, task.taskAttemptId())
        if total:
            yield pa.RecordBatch.from_pydict({"name": [name], "tokens": [total]})

    written = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(write, "name string, tokens long")
    )
    return sorted((row["name"], row["tokens"]) for row in written.collect())


def _write_part(batches, encoder: PieceEncoder, end_id: int, length: int, folder: str, name: str, attempt: int) -> int:
    """Write the documents of one task; the number of ids written."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ids_type = pa.list_(pa.from_numpy_dtype(encoder.type), length)
    schema = pa.schema([("ids", ids_type), ("mask", pa.list_(pa.bool_(), length))])
    doc_schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])
    row_bytes, total, held = length * encoder.type.itemsize, 0, bytearray()

    def rows(data: bytes) -> pa.RecordBatch:
        real = len(data) // encoder.type.itemsize
        ids = np.frombuffer(data + bytes(-len(data) % row_bytes), encoder.type)
        mask = np.arange(len(ids)) < real
        return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)], schema)

    names = [f"{root}/{name}.arrow", f"{root}/{name}.docs.arrow"]
    drafts = [f"{path}.{attempt}.draft" for path in names]
    with (
        store.open_output_stream(drafts[0]) as ids_out,
        ipc.new_file(ids_out, schema) as sequences,
        store.open_output_stream(drafts[1]) as docs_out,
        ipc.new_file(docs_out, doc_schema) as index,
    ):
        for batch in batches:
            for first, number in parts(batch.column("text")):
                own = batch.slice(first, number)
                ids, sizes = encoder.encode(own.column("text"))
                held += np.insert(ids, np.cumsum(sizes), end_id).astype(encoder.type).tobytes()
                for start in range(0, len(held) - _BATCH * row_bytes + 1, _BATCH * row_bytes):
                    sequences.write_batch(rows(bytes(held[start : start + _BATCH * row_bytes])))
                del held[: len(held) // (_BATCH * row_bytes) * (_BATCH * row_bytes)]
                total += int(sizes.sum()) + len(sizes)
                index.write_batch(pa.record_batch([own.column("id"), pa.array(sizes + 1)], doc_schema))
        if held:
            sequences.write_batch(rows(bytes(held)))
    for draft, path in zip(drafts, names):
        store.move(draft, path)
    return total


def read_documents(spark: SparkSession, folder: str, files: list[tuple[str, int]]) -> DataFrame:
    """Each document as the files hold it.

    Returns doc_id, ``start`` (ids of all documents before it), ``n_tokens``
    with the end token, and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit integers).  Files are read in parallel, one per task.
    """
    names = [name for name, _ in files]
    starts = [0, *accumulate(tokens for _, tokens in files)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for number in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            yield from _read_part(store, f"{root}/{names[number]}", starts[number])

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _read_part(store: fs.FileSystem, path: str, start: int) -> Iterator[pa.RecordBatch]:
    with store.open_input_file(f"{path}.docs.arrow") as docs_in, store.open_input_file(f"{path}.arrow") as ids_in:
        index, sequences = ipc.open_file(docs_in), ipc.open_file(ids_in)
        batches = (sequences.get_batch(i) for i in range(sequences.num_record_batches))
        held = np.empty(0, "<u4")
        for i in range(index.num_record_batches):
            batch = index.get_batch(i)
            sums = []
            for size in batch.column("n_tokens").to_pylist():
                parts = [held]
                have = len(held)
                while have < size:
                    rows = next(batches)
                    ids = rows.column("ids").flatten().to_numpy()
                    parts.append(ids[rows.column("mask").flatten().to_numpy(zero_copy_only=False)].astype("<u4"))
                    have += len(parts[-1])
                held = np.concatenate(parts) if len(parts) > 1 else held
                sums.append(zlib.crc32(held[:size].tobytes()))
                held = held[size:]
            sizes = batch.column("n_tokens").to_numpy()
            ends = start + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ends - sizes), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )
            start = int(ends[-1]) if len(ends) else start
