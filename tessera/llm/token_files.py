"""Token ids in seekable binary files.

A file is a sequence of independent Zstandard frames followed by a seek table, as
in the seekable format of the Zstandard project.  Each document is one frame that
holds its token ids as little-endian unsigned 32-bit integers.  One more frame
lists the documents' ids in the same order (little-endian signed 64-bit integers,
then a byte per document that is 1 where the id is null).  The seek table is a
skippable frame with the compressed size, the plain size and a checksum (the low
32 bits of XXH64) of every frame, so a reader fetches and decompresses only the
documents it wants, and notices damage.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.common import saved
from tessera.storage import new_dir

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
#: Encoded words are remembered up to this many per Python worker (about 200 MB), and
#: only words of at most so many characters: in unspaced text a "word" is a whole document.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 64
#: Texts whose new words are encoded in one call.
TOGETHER = 200
#: Words of these characters look the same to every Unicode version and are composed
#: already; ``<`` is left out because special tokens begin with it.
PLAIN_WORD = re.compile(r"[!-;=-~\u00a1-\u012f\u0131-\u017e]+")
#: Rows that a reading task returns at a time.
READ_ROWS = 1_000


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to an open binary stream, one frame each."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        self.packer = zstandard.ZstdCompressor(level=3)
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list[int | None] = []

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.stream.write(packed)
        self.entries.append((len(packed), len(data), checksum(data)))

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        self._frame(tokens)
        self.ids.append(doc_id)

    def finish(self) -> None:
        self._frame(
            np.array([i or 0 for i in self.ids], "<i8").tobytes() + bytes(i is None for i in self.ids)
        )
        table = np.array(self.entries, ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), 1 << 7, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table) + len(footer)) + table + footer)


class TokenFile:
    """Reads single documents of a token file by position or by id."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream = stream
        size = stream.seek(0, 2)
        stream.seek(size - 9)
        count, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE_MAGIC or not flags >> 7:
            raise ValueError("not a token file: the seek table is missing")
        stream.seek(size - 9 - count * ENTRY.itemsize)
        self.entries = np.frombuffer(stream.read(count * ENTRY.itemsize), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        index, n = self._frame(count - 1), count - 1
        ids = np.frombuffer(index[: 8 * n], "<i8").tolist()
        self.ids = [None if null else i for i, null in zip(ids, index[8 * n :], strict=True)]

    def __len__(self) -> int:
        return len(self.ids)

    def _frame(self, n: int) -> bytes:
        entry = self.entries[n]
        self.stream.seek(int(self.starts[n]))
        data = zstandard.ZstdDecompressor().decompress(self.stream.read(int(entry["packed"])))
        if checksum(data) != entry["checksum"]:
            raise ValueError(f"frame {n} is damaged")
        return data

    def tokens(self, n: int) -> bytes:
        """The token ids of the ``n``-th document, as 32-bit integers."""
        return self._frame(n)

    def find(self, doc_id: int | None) -> list[bytes]:
        """The token ids of every document with this id."""
        return [self.tokens(n) for n, i in enumerate(self.ids) if i == doc_id]


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


class PieceEncoder:
    """Encodes plain words by the pieces that the tokenizer's split pattern cuts them into.

    Names with different endings share pieces, and a bare model skips the normalizer and
    the pattern, which cost more than the merges.
    """

    def __init__(self, definition: dict, cached: int) -> None:
        self.cached = cached
        split, to_bytes = definition["pre_tokenizer"]["pretokenizers"]
        self.cut = regex.compile(split["pattern"]["Regex"]).findall
        self.lower = any(n["type"] == "Lowercase" for n in definition["normalizer"]["normalizers"])
        self.model = Tokenizer.from_str(json.dumps(definition | {"normalizer": None, "pre_tokenizer": to_bytes, "added_tokens": []}))
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, tokenizer: str, cached: int) -> PieceEncoder | None:
        """An encoder for this definition, or None if its parts are not those assumed here."""
        definition = json.loads(tokenizer)
        steps = (definition.get("normalizer") or {}).get("normalizers", [])
        cuts = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
        fits = (
            all(n["type"] in ("NFC", "Lowercase") or (n["type"] == "Replace" and n["pattern"] == {"Regex": "\\s+"}) for n in steps)
            and [c["type"] for c in cuts] == ["Split", "ByteLevel"]
            and (cuts[0]["behavior"], cuts[0]["invert"], "Regex" in cuts[0]["pattern"]) == ("Removed", True, True)
            and not cuts[1]["add_prefix_space"]
            and not cuts[1]["use_regex"]
            and definition.get("post_processor") is None
        )
        return cls(definition, cached) if steps and fits else None

    def encode(self, words: list[str]) -> list[bytes]:
        pieces = [self.cut(word.lower() if self.lower else word) for word in words]
        if len(self.known) > self.cached:
            self.known = {}
        new = list(set().union(*pieces).difference(self.known))
        for piece, found in zip(new, self.model.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[piece] = array("I", found.ids).tobytes()
        known = self.known
        return [known[cut[0]] if len(cut) == 1 else b"".join([known[piece] for piece in cut]) for cut in pieces]


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words seen before.

    For tokenizers whose pieces never span white space, so that the ids of a text
    are those of its words in order.
    """

    def __init__(self, tokenizer: str, cached: int = CACHED_WORDS) -> None:
        self.cached = cached
        # Spark keeps the cores busy; a thread pool in each task would only contend for them.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.pieces = PieceEncoder.of(tokenizer, cached)
        self.known: dict[str, bytes] = {"": b""}

    def _learn(self, new: set[str]) -> None:
        plain = [w for w in new if len(w) <= CACHED_LENGTH and PLAIN_WORD.fullmatch(w)] if self.pieces else []
        if plain:
            self.known.update(zip(plain, self.pieces.encode(plain), strict=True))
        other = list(new.difference(plain))
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[word] = array("I", found.ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of every text, as little-endian 32-bit integers."""
        for at in range(0, len(texts), TOGETHER):
            group = [text.replace("\n", " ").split(" ") for text in texts[at : at + TOGETHER]]
            if len(self.known) > self.cached:
                self.known = {"": b""}
            new = set().union(*group).difference(self.known)
            self._learn(new)
            for words in group:
                yield b"".join([self.known[word] for word in words])
            for word in new:
                if len(word) > CACHED_LENGTH:
                    del self.known[word]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str, cached: int = CACHED_WORDS) -> WordEncoder:
    """The encoder of a Python worker, whose later tasks start with the words it knows, up to ``cached``."""
    return WordEncoder(tokenizer, cached)


def write(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``doc_id, text`` into token files in ascending ``doc_id`` order.

    ``tokenizer`` is the JSON definition of a tokenizer whose pieces never span white
    space; ``end_id`` follows every document.  Null ids come first, equal ids are
    ordered by text, and a null text counts as empty.  Returns the files written, one
    row each: ``file, part, start`` (tokens in the files before it), ``n_docs,
    n_tokens``.  Only files in that table belong to the output: a task that is run
    again writes a file of a new name.
    """
    folder = folder or new_dir(docs.sparkSession, "tokens")
    end = np.array([end_id], "<u4").tobytes()

    def write_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches := iter(batches), None)
        if batch is None:
            return
        part, encoder = TaskContext.get().partitionId(), word_encoder(tokenizer)
        fs, path = open_folder(folder)
        fs.create_dir(path, recursive=True)
        name, n_tokens = f"part-{part:06d}-{uuid.uuid4().hex}.tokens", 0
        with fs.open_output_stream(f"{path}/{name}") as stream:
            writer = TokenFileWriter(stream)
            while batch is not None:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for doc_id, tokens in zip(ids, encoder.encode([t or "" for t in texts]), strict=True):
                    writer.add(doc_id, tokens + end)
                    n_tokens += len(tokens) // 4 + 1
                batch = next(batches, None)
            writer.finish()
        row = {"file": f"{folder}/{name}", "part": part, "n_docs": len(writer.ids), "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    files = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_part, "file string, part long, n_docs long, n_tokens long"
    )
    files = saved(files, "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read(files: DataFrame) -> DataFrame:
    """Every document of the files that ``write`` returned: ``doc_id, start, tokens``.

    ``start`` counts the token ids of all documents before it.  ``tokens`` holds the
    ids as little-endian 32-bit integers.
    """

    def read_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            fs, path = open_folder(row["file"])
            with fs.open_input_file(path) as stream:
                file, start = TokenFile(stream), row["start"]
                for first in range(0, len(file), READ_ROWS):
                    tokens = [file.tokens(n) for n in range(first, min(first + READ_ROWS, len(file)))]
                    starts = start + np.concatenate([[0], np.cumsum([len(t) // 4 for t in tokens])])
                    start = int(starts[-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.ids[first : first + READ_ROWS], pa.int64()), pa.array(starts[:-1], pa.int64()), pa.array(tokens, pa.binary())],
                        ["doc_id", "start", "tokens"],
                    )

    turns = files.withColumn("turn", (F.row_number().over(Window.orderBy("part")) - 1).cast("int"))
    spread = turns.repartitionById(max(1, files.count()), F.col("turn"))  # a task for each file
    return spread.select("file", "start").mapInArrow(read_parts, "doc_id long, start long, tokens binary")


def load_tokenizer(path: str) -> str:
    """A tokenizer's JSON definition, which travels to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


