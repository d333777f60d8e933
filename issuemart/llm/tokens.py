"""Token ids as Arrow files of equal-length sequences, and back.

A token table is a folder with one pair of Arrow IPC files per part:

* ``part-00000.arrow``: the ids of the part's documents end to end, cut into sequences of
  ``length`` ids (``ids``, fixed-size lists) with a ``mask`` that is false where the last
  sequence is filled up. All record batches but the last hold ``BATCH`` sequences, so
  sequence i is row i % BATCH of batch i // BATCH and is read without copying.
* ``part-00000.docs.arrow``: per document its id, first position and number of ids.

``manifest.json``, written last, lists the parts with their first positions. Parts follow
each other in ascending document id. The folder may be in any store that pyarrow opens.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuemart.session import checkpoint_dir, shuffle_partitions

LENGTH = 2048
BATCH = 256
END = 0
END_IDS = np.array([END], np.uint32)
CHARACTERS_AT_ONCE = 1 << 21
WORDS_AT_ONCE = 1 << 13  # unseen words that go to the tokenizers library in one call
KNOWN_CHARACTERS = 1 << 21  # of the words that an encoder meets before it forgets older ones, in UTF-8

_space_run = re.compile(r" \s")
# How byte-level tokenizers cut a text; merges never cross a cut.
_cuts = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_characters() -> dict[int, int]:
    """The visible character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: b for b in plain} | {b: 0x100 + i for i, b in enumerate(others)}


def strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


def flat_ids(column: pa.LargeBinaryArray) -> np.ndarray:
    """All ids of a new column of 32-bit integers in bytes, end to end."""
    return np.frombuffer(column.buffers()[2] or b"", np.uint32)


class Encoder:
    """Encodes whole texts as the tokenizers library does without adding special tokens.

    Byte-level tokenizers never merge across the start of a space, so for those each word is
    encoded once and then looked up. Arrow finds the distinct words of many texts and holds
    the known ones, which as Python objects would take several times the memory. Unseen words
    go to the library in groups, since it needs far more memory for tokens than for their ids.
    After every ``KNOWN_CHARACTERS`` of words, those not met since the time before are
    forgotten. Other tokenizers, and texts that hold an added token or a zero character, go to
    the library whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        ids = self.tokenizer.get_vocab(with_added_tokens=False)
        self.characters = byte_characters()
        self.by_word = (
            parts.get("normalizer") is None and parts.get("post_processor") is None
            and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and all(chr(c) in ids for c in self.characters.values())
        )
        self.unsplit = ["\0", *(token["content"] for token in parts.get("added_tokens", []))]
        self.pieces = Tokenizer(self.tokenizer.model)  # for text that is cut already
        self.pieces.pre_tokenizer = CharDelimiterSplit("\0")
        self.n_bytes = np.zeros(max(ids.values(), default=0) + 1, np.int64)  # of each token
        self.n_bytes[list(ids.values())] = list(map(len, ids))
        self._drop_words()

    def _drop_words(self) -> None:
        self.words, self.word_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())
        self.met = np.zeros(0, bool)  # for each word, whether a text held it since words were forgotten
        self.held = 0  # bytes of the words met

    def _words(self, met: bool) -> dict[str, bytes]:
        chosen = pa.array(self.met == met)
        return dict(zip(self.words.filter(chosen).to_pylist(), self.word_ids.filter(chosen).to_pylist(), strict=True))

    @property
    def known(self) -> dict[str, bytes]:
        """The words met since words were last forgotten, with their ids."""
        return self._words(True)

    @property
    def older(self) -> dict[str, bytes]:
        """The words that are forgotten next if no text holds them, with their ids."""
        return self._words(False)

    def _encode_pieces(self, pieces: list[str]) -> list[int]:
        line = "\0".join(pieces).encode().decode("latin-1").translate(self.characters | {0: 0})
        return self.pieces.encode_batch_fast([line], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> pa.LargeBinaryArray:
        """The ids of each word. Where words start with a space, all of them can be cut at once."""
        spaced = np.fromiter((word[:1] == " " and word[1:2].strip() != "" for word in words), bool, len(words))
        joined = [word for word, s in zip(words, spaced, strict=True) if s]
        others = [
            array("I", [token.id for part in _cuts.findall(word)
                        for token in self.tokenizer.model.tokenize(part.encode().decode("latin-1").translate(self.characters))]).tobytes()
            for word, s in zip(words, spaced, strict=True) if not s]
        found = pa.array(others, pa.large_binary())
        if joined:
            pieces = pa.array(_cuts.findall("".join(joined)), pa.large_string()).dictionary_encode()
            distinct = strings(pieces.dictionary)
            known = self._slices(np.array(self._encode_pieces(distinct), np.uint32), distinct)
            found = pa.concat_arrays([found, self._slices(flat_ids(known.take(pieces.indices)), joined)])
        places = np.empty(len(words), np.int64)
        places[np.argsort(spaced, kind="stable")] = np.arange(len(words))
        return found.take(pa.array(places))

    def _slices(self, ids: np.ndarray, texts: list[str]) -> pa.LargeBinaryArray:
        """Cut the ids of texts that follow each other, by the bytes that the texts and tokens have."""
        sizes = map(len, texts if "".join(texts).isascii() else map(str.encode, texts))
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(np.fromiter(sizes, np.int64, len(texts)))) + 1
        offsets = np.concatenate([[0], 4 * ends])
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])

    def _split(self, text: str) -> str:
        """The text with a zero character between its words."""
        return "\0".join(_cuts.findall(text)) if _space_run.search(text) else text.replace(" ", "\0 ")

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; a null text is empty."""
        waiting: list[str] = []
        held = 0
        for text in texts:
            waiting.append(text or "")
            held += len(waiting[-1])
            if held >= CHARACTERS_AT_ONCE:
                yield from self._encode(waiting)
                waiting, held = [], 0
        yield from self._encode(waiting)

    def _look_up(self, distinct: pa.LargeStringArray) -> np.ndarray:
        """The position of each of some distinct words in ``words``, where unseen ones are added."""
        at = pc.index_in(distinct, value_set=self.words)
        unseen = distinct.filter(at.is_null())
        groups = [self._encode_words(strings(unseen.slice(k, WORDS_AT_ONCE))) for k in range(0, len(unseen), WORDS_AT_ONCE)]
        at = at.fill_null(-1).to_numpy().astype(np.int64)
        at[at < 0] = len(self.words) + np.arange(len(unseen))
        self.words, self.word_ids = pa.concat_arrays([self.words, unseen]), pa.concat_arrays([self.word_ids, *groups])
        self.met = np.concatenate([self.met, np.zeros(len(unseen), bool)])
        self.held += pc.sum(pc.binary_length(distinct.filter(pa.array(~self.met[at])))).as_py() or 0
        self.met[at] = True
        return at

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = [not self.by_word or any(token in text for token in self.unsplit) for text in texts]
        split = ["" if w else self._split(text) for text, w in zip(texts, whole, strict=True)]
        words = pc.split_pattern(pa.array(split, pa.large_string()), "\0")
        coded = words.flatten().dictionary_encode()
        at = self._look_up(coded.dictionary)
        ids = self.word_ids.take(pa.array(at[coded.indices.to_numpy()]))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()] // 4
        every = flat_ids(ids)
        found = [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32) if w else every[start:end]
            for text, start, end, w in zip(texts, ends[:-1].tolist(), ends[1:].tolist(), whole, strict=True)]
        if self.held > KNOWN_CHARACTERS:
            met = pa.array(self.met)
            self.words, self.word_ids = self.words.filter(met), self.word_ids.filter(met)
            self.met, self.held = np.zeros(len(self.words), bool), 0
        return found

    def forget(self) -> None:
        """Free the memory of all known words, since idle Python workers stay for other tasks."""
        self._drop_words()
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of this Python process, so that it lives as long as Spark keeps the worker.

    Tasks call :meth:`Encoder.forget` at their end.
    """
    return Encoder(definition)


def read_definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


class SequenceWriter:
    """Writes ids to one part's file, a batch of sequences at a time."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int) -> None:
        self.dtype, self.length, self.waiting, self.held = dtype, length, [], 0
        self.kinds = [pa.list_(pa.from_numpy_dtype(dtype), length), pa.list_(pa.bool_(), length)]
        self.schema = pa.schema([("ids", self.kinds[0]), ("mask", self.kinds[1])])
        self.file = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.dtype))
        self.held += len(ids)
        if self.held >= BATCH * self.length:
            ids = np.concatenate(self.waiting)
            full = len(ids) // (BATCH * self.length) * BATCH * self.length
            for at in range(0, full, BATCH * self.length):
                self._write(ids[at:at + BATCH * self.length], BATCH * self.length)
            self.waiting, self.held = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < real)]
        lists = [pa.FixedSizeListArray.from_arrays(c, type=kind) for c, kind in zip(columns, self.kinds, strict=True)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            rest = np.zeros(-(-self.held // self.length) * self.length, self.dtype)
            rest[:self.held] = np.concatenate(self.waiting)
            self._write(rest, self.held)
        self.file.close()


class SequenceReader:
    """Random access to one part: single sequences without a copy, or any span of ids."""

    def __init__(self, source: pa.NativeFile) -> None:
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.at, self.batch = -1, None

    def _load(self, batch: int) -> pa.RecordBatch:
        if batch != self.at:
            self.at, self.batch = batch, self.file.get_batch(batch)
        return self.batch

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``."""
        ids, mask = self._load(i // BATCH).columns
        return ids[i % BATCH].values.to_numpy(), mask[i % BATCH].values.to_numpy(zero_copy_only=False)

    def span(self, start: int, count: int) -> np.ndarray:
        step, found = BATCH * self.length, []
        for batch in range(start // step, -(-(start + count) // step)):
            ids = self._load(batch).column(0).flatten().to_numpy()
            found.append(ids[max(0, start - batch * step):start + count - batch * step])
        return np.concatenate(found) if len(found) > 1 else found[0] if found else np.zeros(0, np.uint32)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, text: str = "text", key: str = "doc_id",
                 length: int = LENGTH) -> None:
    """Encode every whole text, append ``END``, and write a token table to the new ``folder``.

    A null text is empty, so it has only the end id. ``key`` holds integers; null ones come
    first. Tasks write under a name of their own and rename at the end, so a repeated task
    replaces its part whole.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_file))
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition.value)
        dtype = np.dtype(np.uint16 if encode.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        store, root = fs.FileSystem.from_uri(folder)
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        name, own = f"{root}/part-{part:05d}", f"{root}/_attempt-{attempt}"
        found = []
        with store.open_output_stream(f"{own}.arrow") as sink:
            writer = SequenceWriter(sink, dtype, length)
            for batch in batches:
                counts = []
                for ids in encode(batch["text"]):
                    writer.add(ids)
                    writer.add(END_IDS)
                    counts.append(len(ids) + 1)
                found.append(pa.table({"doc_id": pa.array(batch["doc_id"], pa.int64(), from_pandas=True),
                                       "n_tokens": pa.array(counts, pa.int64())}))
            writer.close()
        encode.forget()
        none = pa.table({"doc_id": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64())})
        docs = pa.concat_tables([none, *found])
        counts = docs["n_tokens"].to_numpy()
        docs = docs.append_column("start", pa.array(np.cumsum(counts) - counts, pa.int64()))
        with store.open_output_stream(f"{own}.docs.arrow") as sink, pa.ipc.new_file(sink, docs.schema) as out:
            out.write_table(docs)
        store.move(f"{own}.arrow", f"{name}.arrow")
        store.move(f"{own}.docs.arrow", f"{name}.docs.arrow")
        yield pd.DataFrame({"part": [part], "n_tokens": [counts.sum()]})

    ordered = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
    parts = ordered.mapInPandas(write, "part int, n_tokens long").checkpoint().orderBy("part").collect()
    start, manifest = 0, []
    for p in parts:
        manifest.append({"part": p["part"], "start": start})
        start += p["n_tokens"]
    with store.open_output_stream(f"{root}/manifest.json") as out:
        out.write(json.dumps(manifest).encode())


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a token table: ``doc_id``, ``start`` (ids before it in the whole table),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/manifest.json") as f:
        parts = json.loads(f.read())
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not parts:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for part, first in (row for batch in batches for row in batch[["part", "start"]].itertuples(index=False)):
            name = f"{root}/part-{part:05d}"
            with store.open_input_file(f"{name}.docs.arrow") as f:
                docs = pa.ipc.open_file(f).read_all().to_pandas()
            with store.open_input_file(f"{name}.arrow") as f:
                ids = SequenceReader(f)
                docs["ids_crc32"] = [zlib.crc32(ids.span(s, n).astype("<u4").tobytes()) for s, n in
                                     zip(docs["start"], docs["n_tokens"], strict=True)]
            docs["start"] += first
            docs["doc_id"] = docs["doc_id"].astype("Int64")
            yield docs[["doc_id", "start", "n_tokens", "ids_crc32"]]

    listed = spark.createDataFrame([(p["part"], p["start"]) for p in parts], "part int, start long")
    return listed.repartition(len(parts)).mapInPandas(read, schema)
