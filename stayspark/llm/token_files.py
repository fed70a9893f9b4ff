"""Token files: every document's token ids in its own zstandard frame, all frames sharing one trained dictionary.

Short documents compress badly alone, and frames over many documents must be
read whole to get one of them. A dictionary trained on serialized id arrays
gives small frames that can be read singly.

``write_token_files`` writes a folder with ``dictionary`` (one Parquet row: hash,
bytes) and ``shards`` (binary files, documents ascending by doc_id over all
shards). A shard holds, each followed by a line feed:

* one frame per document: its ids as little-endian unsigned integers of 2 bytes
  if the vocabulary allows it, else 4, the end id included;
* the index: per document its id, the frame's offset and length and the number of ids;
* a footer of fixed size: see ``FOOTER``.

``read_token_files`` reads the folder back with Spark; ``Shard`` opens a single file
anywhere and fetches single documents by offset.

Defined cases: a NULL text is empty, so it has the end id only. Documents
without doc_id come first. Rows that repeat a doc_id are all kept, in an order
given by their ids. An empty table gives an empty folder.
"""

from __future__ import annotations

import hashlib
import io
import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stayspark.llm.storage import Workspace, small_side

SHARD_BYTES = 16 << 20  # one task holds a whole shard, a few times over
DICTIONARY_BYTES = 112_640
SAMPLE_DOCUMENTS = 2_000  # the dictionary is trained on this many documents, picked by hash
SAMPLE_IDS = 2_048  # longer documents compress well without a dictionary and are not sampled
LEVEL = 3

# Shard number, ids in the shard, documents, documents without doc_id, offset of the index, bytes per id, dictionary's SHA-256.
FOOTER = ">QQQQQQ32s"
FOOTER_BYTES = struct.calcsize(FOOTER)
INDEX = np.dtype([("doc_id", "<i8"), ("offset", "<u8"), ("length", "<u4"), ("n_tokens", "<u4")])

BATCH_BYTES = 8 << 20  # texts encoded together
WORDS_AT_ONCE = 2_000
KEPT_WORDS = 600_000  # between batches
BLANK = r"[\t-\r\x1c- \x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


class _Encoder:
    """Texts to serialized ids, encoding each different word once as long as it is remembered.

    Byte-level vocabularies never join a word to the space after it. So a text can
    be cut before every space that no other blank precedes, and its ids are those of its
    parts. Other texts, and the texts of other tokenizers, are encoded whole.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.kind = f"<u{id_bytes(self.tokenizer)}"
        self.end = np.array([end_id], self.kind)
        config = json.loads(tokenizer_json)
        before = config["pre_tokenizer"] or {}
        self.by_word = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not config["normalizer"] and not config["truncation"] and not config["padding"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in config["added_tokens"]))
        self._forget()
        if self.by_word:
            special = {t["id"]: len(t["content"].encode()) for t in config["added_tokens"]}
            size = self.tokenizer.get_vocab_size()
            self.bytes_of = np.array([special.get(i) or len(self.tokenizer.id_to_token(i) or "") for i in range(size)])

    def _forget(self) -> None:
        self.words, self.pool = pa.array([], pa.string()), np.zeros(0, self.kind)
        self.starts = self.counts = np.zeros(0, np.int64)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.kind) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word after a space, one after the other, and how many each has.

        Words are encoded as one text, and its ids are dealt out by the bytes they stand for.
        """
        ids, counts = [np.zeros(0, self.kind)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = words.slice(start, WORDS_AT_ONCE)
            ids += self._ids([" " + " ".join(part.to_pylist())])
            ends = np.searchsorted(np.cumsum(self.bytes_of[ids[-1]]), np.cumsum(pc.binary_length(part).to_numpy() + 1)) + 1
            counts.append(np.diff(ends, prepend=0))
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """The numbers of ``words`` (all different) among the remembered ones, after encoding those that are new."""
        if len(self.words) > KEPT_WORDS:
            self._forget()
        number = pc.index_in(words, value_set=self.words)
        new = number.is_null().to_numpy(zero_copy_only=False)
        numbers = np.where(new, len(self.words) + np.cumsum(new) - 1, number.fill_null(0).to_numpy())
        fresh = words.filter(pa.array(new))
        ids, counts = self._of_words(fresh)
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(counts) - counts)
        self.counts, self.pool = np.append(self.counts, counts), np.append(self.pool, ids)
        self.words = pa.concat_arrays([self.words, fresh])
        return numbers

    def __call__(self, texts: pa.Array) -> list[bytes]:
        whole = np.ones(len(texts), bool)
        if self.by_word:
            whole = pc.match_substring_regex(texts, f"{BLANK} | $").to_numpy(zero_copy_only=False)
        out = np.empty(len(texts), object)
        out[whole] = [np.concatenate([ids, self.end]).tobytes() for ids in self._ids(texts.filter(pa.array(whole)).to_pylist())]
        cut = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        if not len(cut):
            return out.tolist()

        words, starts = cut.flatten(), np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy()))
        is_first = np.zeros(len(words), bool)
        is_first[starts[:-1]] = True
        others = words.filter(pa.array(~is_first)).dictionary_encode()
        numbers = self._learn(others.dictionary)
        first = self._ids(words.take(pa.array(starts[:-1])).to_pylist())
        pool = np.concatenate([self.pool, *first, self.end])
        # Place in the pool and number of ids of every different word, every text's first word, and the end id.
        sizes_of = np.concatenate([self.counts[numbers], [len(f) for f in first], [1]]).astype(np.int64)
        later = len(self.pool) + np.cumsum(sizes_of[len(numbers):]) - sizes_of[len(numbers):]
        places = np.append(self.starts[numbers], later)
        index = np.empty(len(words), np.int64)
        index[~is_first], index[is_first] = others.indices.to_numpy(), len(numbers) + np.arange(len(first))
        index = np.insert(index, starts[1:], len(places) - 1)
        borders = (starts + np.arange(len(starts))).tolist()
        done = []
        for begin, end in zip(borders, borders[1:], strict=False):
            sizes = sizes_of[index[begin:end]]
            ends = np.cumsum(sizes)
            done.append(pool[np.repeat(places[index[begin:end]] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        out[~whole] = done
        return out.tolist()


def _give_back() -> None:
    """Return freed buffers to the system, as Python processes outlive their tasks and would hold them beside the next stage's."""
    pa.default_memory_pool().release_unused()


def id_bytes(tokenizer: Tokenizer) -> int:
    """Bytes that hold any id of the vocabulary."""
    return 2 if max(tokenizer.get_vocab().values()) < 1 << 16 else 4


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """(doc_id, n_tokens, ids) of ``docs`` (doc_id, text): the serialized ids of each whole text and ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        encoder = _Encoder(tokenizer_json, end_id)
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            group = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BATCH_BYTES
            borders = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
            for start, end in zip(borders, borders[1:], strict=False):
                ids = encoder(texts.slice(start, end - start))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, end - start), pa.array([len(i) // encoder.end.itemsize for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "n_tokens", "ids"])
                _give_back()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids binary")


def _train(encoded: DataFrame) -> bytes:
    """A dictionary from a bounded sample of id arrays; the arrays themselves if they are too few to train on."""
    order = F.xxhash64("doc_id", "ids")
    # Few enough rows go on that the tasks' own first rows don't add up on the driver.
    share = min(1.0, 4 * SAMPLE_DOCUMENTS / max(1, encoded.count()))
    short = encoded.where(F.col("n_tokens").between(2, SAMPLE_IDS) & (F.pmod(order, F.lit(1 << 40)) <= int(share * (1 << 40))))
    picked = short.orderBy(order).limit(SAMPLE_DOCUMENTS)
    samples = [bytes(row.ids) for row in picked.select("ids").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, work: Workspace, end_id: int = 0,
                      shard_bytes: int = SHARD_BYTES) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids under ``path`` in ascending doc_id order."""
    encoded = work.save(encode_documents(docs, tokenizer_file, end_id), "encoded")
    raw = _train(encoded)
    digest = hashlib.sha256(raw).digest()
    width = id_bytes(Tokenizer.from_file(tokenizer_file))
    docs.sparkSession.createDataFrame([(digest.hex(), bytearray(raw))], "sha256 string, content binary").coalesce(1).write.parquet(
        os.path.join(path, "dictionary"))

    def pack(batches):
        dictionary = _dictionary(raw)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=True)
        index, offset, nameless = [], 0, 0
        for batch in batches:
            frames = []
            for doc_id, n_tokens, ids in zip(*[batch[c].to_pylist() for c in ("doc_id", "n_tokens", "ids")], strict=True):
                frame = compressor.compress(ids)
                frames.append(frame)
                nameless += doc_id is None
                index.append((doc_id or 0, offset, len(frame), n_tokens))
                offset += len(frame) + 1
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])
            _give_back()
        if index:
            rows = np.array(index, INDEX)
            footer = struct.pack(FOOTER, TaskContext.get().partitionId(), int(rows["n_tokens"].sum()), len(rows), nameless, offset, width, digest)
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes(), footer], pa.binary())], ["value"])

    stored = encoded.agg(F.sum(F.length("ids"))).first()[0] or 0
    in_order = encoded.withColumn("tie", F.xxhash64("ids")).repartitionByRange(1 + stored // shard_bytes, "doc_id", "tie")
    # The text writer puts the bytes of a row into the file as they are, through whatever file system the folder is on.
    in_order.sortWithinPartitions("doc_id", "tie").mapInArrow(pack, "value binary").select(F.col("value").cast("string")).write.option(
        "lineSep", "\n").text(os.path.join(path, "shards"))


class Shard:
    """One shard, from any seekable binary file. Only the footer and the index are read before a document is asked for."""

    def __init__(self, file, dictionary: bytes):
        self.file = file
        file.seek(-FOOTER_BYTES - 1, io.SEEK_END)
        self.number, self.n_tokens, count, self.nameless, at, self.width, digest = struct.unpack(FOOTER, file.read(FOOTER_BYTES))
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError("the shard was written with another dictionary")
        file.seek(at)
        self.index = np.frombuffer(file.read(count * INDEX.itemsize), INDEX)
        self.decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def ids(self, position: int) -> np.ndarray:
        """The ids of the document at ``position`` of the shard, as unsigned 32-bit integers."""
        entry = self.index[position]
        self.file.seek(int(entry["offset"]))
        return np.frombuffer(self.decompressor.decompress(self.file.read(int(entry["length"]))), f"<u{self.width}").astype("<u4")

    def find(self, doc_id: int) -> range:
        """The positions of ``doc_id`` in the shard."""
        first, last = (int(np.searchsorted(self.index["doc_id"][self.nameless:], doc_id, side)) for side in ("left", "right"))
        return range(self.nameless + first, self.nameless + last)


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    """The dictionary of the token files under ``path``."""
    return bytes(spark.read.parquet(os.path.join(path, "dictionary")).first().content)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document under ``path``.

    start: ids of all documents before it. ids: little-endian unsigned 32-bit integers.
    """
    raw = read_dictionary(spark, path)
    files = spark.read.format("binaryFile").load(os.path.join(path, "shards")).where("length > 0").select("content")

    def unpack(batches):
        for batch in batches:
            for content in batch["content"]:
                shard = Shard(pa.BufferReader(content.as_buffer()), raw)
                before = np.cumsum(shard.index["n_tokens"], dtype="i8") - shard.index["n_tokens"]
                for start in range(0, len(shard.index), 500):
                    rows = range(start, min(start + 500, len(shard.index)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([shard.number] * len(rows), pa.int64()),
                        pa.array([None if k < shard.nameless else int(shard.index["doc_id"][k]) for k in rows], pa.int64()),
                        pa.array(before[rows.start:rows.stop], pa.int64()),
                        pa.array(shard.index["n_tokens"][rows.start:rows.stop].astype("i8"), pa.int64()),
                        pa.array([shard.ids(k).tobytes() for k in rows], pa.binary()),
                    ], ["shard", "doc_id", "before", "n_tokens", "ids"])
                _give_back()

    number = lambda field: F.conv(F.hex(F.substring("content", -FOOTER_BYTES - 1 + 8 * field, 8)), 16, 10).cast("bigint")
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    starts = files.select(number(0).alias("number"), number(1).alias("n")).select(
        "number", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    documents = files.mapInArrow(unpack, "shard bigint, doc_id bigint, before bigint, n_tokens bigint, ids binary")
    return documents.join(small_side(starts), F.col("shard") == F.col("number")).select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids, read the files back and give each document's place, length and checksum."""
    work = Workspace(spark, "token_files")
    path = os.path.join(work.path, "files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), work)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
