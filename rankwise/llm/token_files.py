"""Token ids as Arrow files of equal-length sequences with masks.

Each file is in the Arrow IPC file format. Its record batches hold two fixed-size-list
columns of ``length`` entries a row: ``ids`` and ``mask`` (true where an id stands, false
for padding at the end of the file). Any sequence can be read in place through a memory
map, without copying or parsing what stands before it. Documents follow each other
without gaps; an index says where each one lies.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.code_memory import CodeMemory
from rankwise.llm.once import once
from rankwise.llm.text import slices, utf8, words
from rankwise.session import reliable_checkpoint

LENGTH = 2048
BATCH_ROWS = 256
INDEX = "doc_id long, file string, offset long, n_tokens long"


class WordTokenizer:
    """Ids of whole texts by a tokenizer file whose tokens never span white space."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.memory = CodeMemory(self._encode)

    def _encode(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        codes = [e.ids for e in self.tokenizer.encode_batch_fast([w.rstrip().decode() for w in found],
                                                                 add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(codes), np.int32), np.fromiter(map(len, codes), np.int64, len(codes))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in a row, and where each text's ids start; nulls have none."""
        raw, at = utf8(column)
        hashes, starts, first = words(raw, at)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        ends = np.append(starts[1:], len(raw))
        last = first[1:][first[1:] > first[:-1]] - 1  # a text's last word ends with the text
        ends[last] = at[1:][first[1:] > first[:-1]]
        begins, lengths = self.memory.find(raw.tobytes(), starts, ends, hashes)
        return self.memory.codes(begins, lengths), np.concatenate([[0], np.cumsum(lengths)])[first]


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each process."""
    return once(WordTokenizer, path)


def _schema(length: int, wide: bool) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.uint32() if wide else pa.uint16(), length)),
                      ("mask", pa.list_(pa.bool_(), length))])


def _record_batch(ids: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    kind = schema.field("ids").type
    rows = -(-len(ids) // kind.list_size)
    padded = np.zeros(rows * kind.list_size, kind.value_type.to_pandas_dtype())
    padded[:len(ids)] = ids
    mask = np.arange(len(padded)) < len(ids)
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(padded), type=kind),
                            pa.FixedSizeListArray.from_arrays(pa.array(mask), type=schema.field("mask").type)],
                           schema=schema)


def _encode(batches: Iterable[pa.RecordBatch], encoder: Callable[[], WordTokenizer], end_id: int, kind: type,
            bounds: list[int]) -> Iterator[pa.RecordBatch]:
    """Each document's ids as bytes, and the number of the doc_id range that it lies in."""
    tokenizer = encoder()
    width = np.dtype(kind).itemsize
    for batch in slices(batches):
        found, at = tokenizer.encode(batch.column("text"))
        data = np.insert(found.astype(kind), at[1:], end_id).tobytes()
        ends = ((at + np.arange(len(at))) * width).tolist()
        ids = [data[s:e] for s, e in zip(ends, ends[1:])]
        keys = pc.fill_null(batch.column("doc_id"), np.iinfo(np.int64).min).to_numpy()
        part = np.maximum(np.searchsorted(bounds, keys, "right") - 1, 0)
        yield pa.record_batch([pa.array(part.astype(np.int32)), batch.column("doc_id"), pa.array(ids, pa.binary())],
                              ["part", "doc_id", "ids"])


def _write(batches: Iterable[pa.RecordBatch], folder: str, length: int, wide: bool) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    name, schema = f"tokens-{uuid.uuid4().hex}.arrow", _schema(length, wide)
    kind = schema.field("ids").type.value_type.to_pandas_dtype()
    full, waiting, held, offset, writer = BATCH_ROWS * length, [], 0, 0, None
    for batch in slices(batches, "ids"):
        if writer is None:
            sink = store.open_output_stream(f"{root}/{name}")
            writer = pa.ipc.new_file(sink, schema)
        found = [np.frombuffer(i.as_buffer(), kind) for i in batch.column("ids")]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        waiting += found
        held += int(sizes.sum())
        if held >= full:
            ids = np.concatenate(waiting)
            cut = held - held % full
            for i in range(0, cut, full):
                writer.write_batch(_record_batch(ids[i:i + full], schema))
            waiting, held = [ids[cut:].copy()], held - cut
        begins = offset + np.cumsum(sizes) - sizes
        offset += int(sizes.sum())
        yield pa.record_batch([batch.column("doc_id"), pa.array([name] * len(sizes)), pa.array(begins),
                               pa.array(sizes)], ["doc_id", "file", "offset", "n_tokens"])
    if writer is not None:
        if held:
            writer.write_batch(_record_batch(np.concatenate(waiting), schema))
        writer.close()
        sink.close()


def write_token_files(docs: DataFrame, folder: str, encoder: Callable[[], WordTokenizer],
                      end_id: int, length: int = LENGTH, wide: bool = False) -> DataFrame:
    """Encode documents in ascending doc_id order into files under ``folder``; return the index.

    ``encoder`` makes, once in each task, what encodes texts; ``end_id`` follows
    every document. Ids take 16 bits each, or 32 with ``wide``. The index has
    doc_id, file, offset (ids before the document in its file) and n_tokens. Null texts
    count as empty. Rows that repeat a doc_id stand side by side; those without one come
    first. An empty table gives an empty index and no files.

    Texts are encoded where they are read, and their ids are shuffled. Ranges of doc_id come
    from a quantile sketch of that column alone; a sort would encode every text twice to
    find them.

    ``folder`` is a URI that every executor reaches. A task that is tried again writes a
    new file; only files that the index names belong to the result.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx("doc_id", [i / parts for i in range(parts)], 20 * parts)).first()[0] or []
    encoded = rows.mapInArrow(partial(_encode, encoder=encoder, end_id=end_id, kind=np.uint32 if wide else np.uint16,
                                      bounds=bounds), "part int, doc_id long, ids binary")
    ordered = encoded.repartitionById(parts, "part").drop("part").sortWithinPartitions("doc_id")
    return reliable_checkpoint(ordered.mapInArrow(partial(_write, folder=folder, length=length, wide=wide), INDEX))


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    name, reader = None, None

    def values(batch: pa.RecordBatch) -> np.ndarray:
        return batch.column("ids").flatten().to_numpy()

    for batch in batches:
        for part in range(0, batch.num_rows, 512):
            rows = batch.slice(part, 512)
            found = []
            for file, offset, n in zip(*(rows.column(c).to_pylist() for c in ("file", "offset", "n_tokens"))):
                if file != name:
                    path = f"{root}/{file}"
                    source = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
                    name, reader = file, pa.ipc.open_file(source)
                    full = reader.schema.field("ids").type.list_size * BATCH_ROWS
                first, last = offset // full, (offset + n - 1) // full
                ids = np.concatenate([values(reader.get_batch(i)) for i in range(first, last + 1)]) \
                    if last > first else values(reader.get_batch(first))
                found.append(ids[offset - first * full:][:n].astype("<u4").tobytes())
            yield pa.record_batch([*rows.columns, pa.array(found, pa.binary())], [*rows.schema.names, "ids"])


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Add each indexed document's ids, read from the files, as little-endian 32-bit integers.

    Other columns of the index stay.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(partial(_read, folder=folder), f"{fields}, ids binary")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the ids of all documents before this one, over all files in order.

    Only the index is read. It has one row for each document and one file for each range of
    ids, so what is sorted in one task are the files' names and sizes.
    """
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    order = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    return index.join(F.broadcast(files), "file").withColumn("start", F.col("before") + F.col("offset")).drop("before")
