"""Token ids of documents in flat binary files, and reading them back.

``write`` deals the documents out by ascending id; each partition becomes one
``.bin`` file of unsigned little-endian ids (16 bits where the vocabulary
allows it, else 32) and one ``.idx`` file of 64-bit integers: the documents'
ids, then the offset of each document's first token in the file, and of the
end.  The returned list of files holds the number of tokens before each file,
so that ``base + offset`` is a document's place in the whole corpus.  Tasks
that run twice write files of their own; only those in the list count.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwise.llm.byte_bpe import ByteBpe
from tripwise.llm.common import staged
from tripwise.session import scratch_path, ship_by_value

ship_by_value(__name__)

FILES = "part int, bin string, idx string, id_bytes int, documents long, tokens long"


def _opened(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _mapped(uri: str, kind: str) -> np.ndarray:
    """The file's integers: memory-mapped where it is local, read otherwise."""
    store, path = _opened(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def write(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode ``documents`` (doc_id, text; null text counts as empty) and write their ids.

    Each document ends with ``end_id``.  Returns one row per file in the
    order of the documents: part, bin, idx, id_bytes, documents, tokens, base.
    An empty table gives no files.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "token-files")
    kind = "<u2" if max(end_id, *Tokenizer.from_file(tokenizer).get_vocab().values()) < 1 << 16 else "<u4"

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = ByteBpe.of(tokenizer), np.uint32(end_id).tobytes()
        part = TaskContext.get().partitionId()
        name = f"{folder}/{part:06d}-{uuid.uuid4().hex}"
        ids, ends, total, sink = [], [0], 0, None
        for batch in batches:
            if sink is None and len(batch):
                store, path = _opened(f"{name}.bin")
                store.create_dir(os.path.dirname(path), recursive=True)
                sink = store.open_output_stream(path)
            ids += batch["doc_id"].to_pylist()
            for text in batch["text"]:
                tokens = np.frombuffer(bpe.encode(text.as_py() or "") + end, "<u4")
                sink.write(tokens.astype(kind).tobytes())
                total += len(tokens)
                ends.append(total)
        if sink is not None:
            sink.close()
            store, path = _opened(f"{name}.idx")
            with store.open_output_stream(path) as index:
                index.write(np.array(ids + ends, "<i8").tobytes())
            yield pa.RecordBatch.from_pylist([{"part": part, "bin": f"{name}.bin", "idx": f"{name}.idx", "id_bytes": int(kind[-1]), "documents": len(ids), "tokens": total}], schema=_FILE_SCHEMA)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = staged(ordered.mapInArrow(put, FILES), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


_FILE_SCHEMA = pa.schema([("part", pa.int32()), ("bin", pa.string()), ("idx", pa.string()), ("id_bytes", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())])


def read(files: DataFrame, value: Callable[[np.ndarray], int] | None = None) -> DataFrame:
    """The documents in ``files``: doc_id, start (tokens of all documents before it), n_tokens, value.

    ``value`` makes a 64-bit integer of a document's ids where they lie, so
    that the ids themselves need not leave the task; without it, the column
    is null.
    """
    def get(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, index = _mapped(row["bin"], f"<u{row['id_bytes']}"), _mapped(row["idx"], "<i8")
                n = row["documents"]
                ids, ends = index[:n], index[n:]
                for a in range(0, n, 10_000):
                    b = min(n, a + 10_000)
                    found = [value(tokens[s:e]) for s, e in zip(ends[a:b], ends[a + 1 : b + 1])] if value else [None] * (b - a)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a:b]), pa.array(ends[a:b] + row["base"]), pa.array(np.diff(ends[a : b + 1])), pa.array(found, pa.int64())], ["doc_id", "start", "n_tokens", "value"])

    # with a number given, adaptive execution leaves the few small rows in as many tasks
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = files.repartition(tasks, "part")
    return dealt.mapInArrow(get, "doc_id long, start long, n_tokens long, value long")
