"""Token ids as Arrow files of equal-length sequences.

Documents are encoded in ``doc_id`` order and laid end to end. Each task writes
one shard: an Arrow IPC file whose record batches hold fixed-size lists, one of
ids and one of masks, so that a memory map gives any sequence without copying
or decoding. An index file beside it says where each document lies.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wakeline.sources.tables import shared_dir, stored

#: Sequences in one record batch.
BATCH_SEQUENCES = 256
#: Distinct chunks of text whose ids a worker remembers.
REMEMBERED_CHUNKS = 1_000_000
#: White space next to a space, where a text can't simply be cut at its spaces.
WIDE_SPACE = re.compile(r"\s | \s")
WORD_START = re.compile(r"(?<=\S)(?= \S)")
#: Put before every space to cut texts there; texts that hold it are cut otherwise.
CUT = "\x01"
#: Texts are encoded together up to about this many characters; a longer text alone.
CHARACTERS_AT_ONCE = 1 << 20


class Encoder:
    """Encodes texts with a byte-level tokenizer that never joins a word to the one before it.

    Such a tokenizer splits a text before every space that stands between two
    other characters, so the parts can be encoded one by one, and those seen
    before need not be encoded again. Where a tokenizer has other rules, every
    text is encoded in one piece.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        splitter = str(self.tokenizer.pre_tokenizer)
        self.by_word = "ByteLevel(add_prefix_space=False" in splitter and "use_regex=True" in splitter and not self.tokenizer.normalizer
        self._forget()

    def _forget(self) -> None:
        #: Number of each known part; part ``i`` has the ids from ``ends[i]`` to ``ends[i + 1]``.
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, dtype=self.dtype), np.zeros(1, dtype=np.int64)

    def _parts(self, texts: pa.Array) -> pa.ListArray:
        """Each text in parts that the tokenizer encodes independently."""
        plain = texts.to_pylist()
        odd = [i for i, text in enumerate(plain) if not self.by_word or "<|" in text or CUT in text or WIDE_SPACE.search(text)]
        if not odd:
            return pc.split_pattern(pc.replace_substring(texts, " ", f"{CUT} "), CUT)
        cut = [text.replace(" ", f"{CUT} ").split(CUT) for text in plain]
        for i in odd:
            cut[i] = WORD_START.split(plain[i]) if self.by_word and "<|" not in plain[i] else [plain[i]]
        return pa.array(cut, pa.list_(pa.string()))

    def _numbers(self, parts: list[str]) -> np.ndarray:
        """The number of each part, after encoding those that are new."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self._forget()
        new = [part for part in parts if part not in self.known]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), dtype=self.dtype)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in encoded], dtype=np.int64)])
        return np.fromiter(map(self.known.__getitem__, parts), dtype=np.int64, count=len(parts))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without special tokens added; there are no NULL texts."""
        parts = self._parts(texts)
        distinct = parts.values.dictionary_encode()
        numbers = self._numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        # Where each id lies: the part's start, plus how far into the part it is.
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        edges = ends[parts.offsets.to_numpy()]
        return [ids[low:high] for low, high in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder per worker, so that tasks share what it remembers."""
    return Encoder(tokenizer_json)


class _ShardWriter:
    """Packs ids into sequences and writes full batches as they come."""

    def __init__(self, folder: str, length: int, dtype: np.dtype):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        # Each attempt of a task writes files of its own; only those of finished tasks are listed.
        self.name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}"
        self.length, self.waiting, self.n_waiting, self.n_tokens = length, [], 0, 0
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = files.open_output_stream(f"{root}/{self.name}.tokens.arrow")
        self.writer = pa.ipc.new_file(self.stream, self.schema)
        self.index_stream = files.open_output_stream(f"{root}/{self.name}.documents.arrow")
        self.index_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        self.index = pa.ipc.new_file(self.index_stream, self.index_schema)

    def add(self, doc_ids: list[int | None], documents: list[np.ndarray]) -> None:
        sizes = np.array([len(ids) for ids in documents], dtype=np.int64)
        starts = self.n_tokens + np.cumsum(sizes) - sizes
        columns = [pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(sizes)]
        self.index.write_batch(pa.record_batch(columns, schema=self.index_schema))
        self.n_tokens += int(sizes.sum())
        self.waiting += documents
        self.n_waiting += int(sizes.sum())
        if self.n_waiting >= self.length * BATCH_SEQUENCES:
            self._write(whole=True)

    def _write(self, whole: bool) -> None:
        """Writes all full sequences, and unless ``whole`` also the last one, padded."""
        ids = np.concatenate(self.waiting)
        kept = len(ids) // self.length * self.length if whole else len(ids)
        padded = -(-kept // self.length) * self.length
        self.waiting, self.n_waiting = [ids[kept:]], len(ids) - kept
        ids = np.pad(ids[:kept], (0, padded - kept))
        mask = np.arange(padded) < kept
        step = self.length * BATCH_SEQUENCES
        for at in range(0, padded, step):
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(part[at : at + step]), self.length) for part in (ids, mask)
            ]
            self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._write(whole=False)
        for part in (self.writer, self.stream, self.index, self.index_stream):
            part.close()


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int, length: int = 2048
) -> DataFrame:
    """Encodes every whole text, adds ``end_id`` after it, and writes shards to ``folder``.

    ``folder`` must be shared by all executors. Documents are ordered by
    ``doc_id``, NULL first, and repeated ids by text; NULL texts are empty. The
    last sequence of a shard is padded with id 0, which ``mask`` leaves out.
    Returns one row per shard: its number, its file ``name`` without ending,
    ``n_tokens``, and ``offset``, the ids in all shards before it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        rules = documents.sparkSession.sparkContext.broadcast(file.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, shard = None, None
        for batch in batches:
            encoder = encoder or _encoder(rules.value)
            shard = shard or _ShardWriter(folder, length, encoder.dtype)
            end = np.array([end_id], dtype=encoder.dtype)
            texts = pc.fill_null(batch.column("text"), "")
            size = np.cumsum(pc.binary_length(texts).to_numpy()) // CHARACTERS_AT_ONCE
            edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
            for low, high in zip(edges, edges[1:]):
                ids = encoder.encode(texts[low:high])
                shard.add(batch.column("doc_id")[low:high].to_pylist(), [np.concatenate([own, end]) for own in ids])
        if shard:
            shard.close()
            row = {"shard": [TaskContext.get().partitionId()], "name": [shard.name], "n_tokens": [shard.n_tokens]}
            yield pa.RecordBatch.from_pydict(row)

    ordered = (
        documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    shards = stored(ordered.mapInArrow(write, "shard long, name string, n_tokens long"), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("offset", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


class Shard:
    """Random access to a shard's sequences and documents through a memory map."""

    def __init__(self, folder: str, name: str):
        files, root = pyarrow.fs.FileSystem.from_uri(folder)

        def reader(kind: str) -> pa.ipc.RecordBatchFileReader:
            path = f"{root}/{name}.{kind}.arrow"
            local = isinstance(files, pyarrow.fs.LocalFileSystem)
            return pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))

        self.tokens, self.index = reader("tokens"), reader("documents")
        self.length = self.tokens.schema.field("ids").type.list_size
        #: The first sequence of each batch, and the number of all.
        self.firsts = np.cumsum([0, *(self.tokens.get_batch(i).num_rows for i in range(self.tokens.num_record_batches))])

    def __len__(self) -> int:
        return int(self.firsts[-1])

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view of the file."""
        at = int(np.searchsorted(self.firsts, i, side="right")) - 1
        batch, row = self.tokens.get_batch(at), i - int(self.firsts[at])
        return (
            batch.column("ids")[row].values.to_numpy(),
            batch.column("mask")[row].values.to_numpy(zero_copy_only=False),
        )

    def ids(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to ``stop``, in views of one batch at most each."""
        bounds = self.firsts * self.length
        for at in range(max(0, int(np.searchsorted(bounds, start, side="right")) - 1), len(bounds) - 1):
            if bounds[at] >= stop:
                break
            values = self.tokens.get_batch(at).column("ids").flatten().to_numpy()
            yield values[max(0, start - bounds[at]) : stop - bounds[at]]

    def documents(self) -> Iterator[dict]:
        for i in range(self.index.num_record_batches):
            yield from self.index.get_batch(i).to_pylist()


def read_documents(spark: SparkSession, shards: DataFrame, folder: str) -> DataFrame:
    """Reads the shards back: per document its ``start`` among all ids, ``n_tokens`` and the ids' ``ids_crc32``.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(folder, row["name"])
            found = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
            for document in shard.documents():
                crc = 0
                for ids in shard.ids(document["start"], document["start"] + document["n_tokens"]):
                    crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
                found["doc_id"].append(document["doc_id"])
                found["start"].append(row["offset"] + document["start"])
                found["n_tokens"].append(document["n_tokens"])
                found["ids_crc32"].append(crc)
            schema = pa.schema([(name, pa.int64()) for name in found])
            yield pa.RecordBatch.from_pydict(found, schema=schema)

    spread = shards.repartition(max(1, shards.count()), "shard")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize(documents: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Writes token files to a new folder of the shared location and describes every document from them.

    Returns the rows of ``read_documents`` with the ``folder``.
    """
    spark = documents.sparkSession
    folder = shared_dir(spark, "token-files")
    shards = write_token_files(documents, folder, tokenizer_path, end_id, length)
    return read_documents(spark, shards, folder).withColumn("folder", F.lit(folder))
