"""Token files that can be read one document at a time.

A file holds the token ids of documents in ascending order of doc_id, as
little-endian unsigned 32-bit integers in independent Zstandard frames.  The
first frame is a directory of (doc_id, number of ids); each document follows
in frames of its own.  A seek table at the end, in the public seekable
Zstandard format, gives the size and checksum of every frame, so a reader
fetches and decompresses only the documents it wants, and any Zstandard tool
can unpack the file.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termsmith.session import scratch_path, stored

END_ID = 2
MAX_FRAME_IDS = 1 << 24
MAX_KNOWN_WORDS = 1_000_000
TEXTS_AT_ONCE = 256
#: New words that the tokenizer gets in one row, and the character between them.
WORDS_IN_ROW, APART = 256, "\x01"

#: Seekable format: marks of the table and of its last bytes, and the flag for checksums.
TABLE_MARK, END_MARK, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
NO_ID = -(1 << 63)


def stem_and_marks(word: str) -> tuple[str, str]:
    """A word up to its last letter, in lower case if it is ASCII, and the punctuation after that; other words whole."""
    stem = word.rstrip(punctuation)
    if not stem[-1:].isalpha():
        return word, ""
    return stem.lower() if stem.isascii() else stem, word[len(stem) :]


class WordEncoder:
    """Encodes texts word by word, and each word once.

    The tokenizer folds case, splits at white space and then between letters
    and marks, so the ids of a text are those of its words in order, and those
    of "Word," are those of "word" and ",".  Words that hold the name of a
    control token in any case stay whole, as only its exact spelling counts.
    New words go to the tokenizer in rows, set apart by a mark.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {"": b""}
        self.mark = self.tokenizer.encode(APART, add_special_tokens=False).ids
        self.controls = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > MAX_KNOWN_WORDS:
            self.known = {"": b""}
        new = {word: stem_and_marks(word) for word in set().union(*split).difference(self.known)}
        folded = " ".join(new).lower()
        for control in self.controls:
            if control in folded:
                new.update((word, (word, "")) for word in new if control in word.lower())
        self._learn([*{part for parts in new.values() for part in parts}.difference(self.known)])
        for word, (stem, marks) in new.items():
            self.known[word] = self.known[stem] + self.known[marks]
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, words: list[str]) -> None:
        alone = [word for word in words if len(self.mark) != 1 or APART in word]
        for word, found in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            self.known[word] = array("I", found.ids).tobytes()
        words = [word for word in words if word not in self.known]
        rows = [words[at : at + WORDS_IN_ROW] for at in range(0, len(words), WORDS_IN_ROW)]
        joined = [f" {APART} ".join(row) for row in rows]
        for row, found in zip(rows, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(ids == self.mark[0])
            data, bounds = ids.tobytes(), [-4, *(4 * ends).tolist(), 4 * len(ids)]
            self.known.update((word, data[at + 4 : to]) for word, at, to in zip(row, bounds[:-1], bounds[1:], strict=True))


@lru_cache(1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder a worker process, which keeps its words from task to task."""
    return WordEncoder(definition)


class TokenFileWriter:
    """Collects compressed documents and writes them with directory and seek table."""

    def __init__(self):
        self.frames: list[bytes] = []
        self.table: list[bytes] = []
        self.documents: list[tuple[int, int]] = []
        self.compressor = zstandard.ZstdCompressor(level=1)

    def _frame(self, data: bytes) -> tuple[bytes, bytes]:
        packed = self.compressor.compress(data)
        return packed, struct.pack("<III", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        for at in range(0, max(len(ids), 1), 4 * MAX_FRAME_IDS):
            packed, entry = self._frame(ids[at : at + 4 * MAX_FRAME_IDS])
            self.frames.append(packed)
            self.table.append(entry)

    def write(self, path: str, attempt: int) -> None:
        """Write beside the final name and move there, so that readers see whole files only."""
        directory, entry = self._frame(np.array(self.documents, "<i8").tobytes())
        table = entry + b"".join(self.table)
        end = struct.pack("<IBI", len(self.table) + 1, CHECKSUMS, END_MARK)
        files, name = FileSystem.from_uri(path)
        with files.open_output_stream(f"{name}.{attempt}") as out:
            out.write(directory)
            for frame in self.frames:
                out.write(frame)
            out.write(struct.pack("<II", TABLE_MARK, len(table) + len(end)) + table + end)
        files.move(f"{name}.{attempt}", name)


class TokenFile:
    """Reads documents by their place in the file."""

    def __init__(self, path: str):
        files, name = FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        n_frames, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != END_MARK:
            raise ValueError(f"{path} has no seek table")
        self.table = np.frombuffer(self.file.read_at(12 * n_frames, size - 9 - 12 * n_frames), "<u4").reshape(-1, 3)
        self.offsets = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        self.documents = np.frombuffer(self._frame(0), "<i8").reshape(-1, 2)
        frames = np.maximum(-(-self.documents[:, 1] // MAX_FRAME_IDS), 1)
        self.first_frame = np.concatenate([[1], 1 + np.cumsum(frames)])

    def _frame(self, k: int) -> bytes:
        packed, size, checksum = map(int, self.table[k])
        data = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.offsets[k])), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def ids(self, place: int) -> bytes:
        """The ids of the document at this place, four bytes each."""
        return b"".join(self._frame(k) for k in range(self.first_frame[place], self.first_frame[place + 1]))


def write_token_files(documents: DataFrame, definition: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode documents (doc_id, text) into token files in a new ``folder``.

    definition: a tokenizer in the JSON form of the tokenizers library, which
    must split at white space.  A null text is an empty one and every document
    ends with ``end_id``.  Returns a row for each file: shard (ascending with
    doc_id), path, n_documents and n_ids.  Rows may repeat; documents without
    an id come first.  An empty table gives no file.
    """
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])
    end = np.array([end_id], "<u4").tobytes()

    def write(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = word_encoder(definition), TokenFileWriter()
        for batch in parts:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                texts = rows.column("text").fill_null("").to_pylist()
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                    writer.add(doc_id, ids + end)
        if writer.documents:
            task = TaskContext.get()
            path = f"{folder}/{task.partitionId():06d}.tokens"
            writer.write(path, task.taskAttemptId())
            yield pa.RecordBatch.from_pydict({"shard": [task.partitionId()], "path": [path], "n_documents": [len(writer.documents)], "n_ids": [sum(n for _, n in writer.documents)]})

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "shard long, path string, n_documents long, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in the files that write_token_files returned.

    start counts the ids of all documents before it; ids holds four bytes an id.
    """

    def read(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                file = TokenFile(path)
                starts = start + np.cumsum(file.documents[:, 1]) - file.documents[:, 1]
                for at in range(0, len(starts), TEXTS_AT_ONCE):
                    places = range(at, min(at + TEXTS_AT_ONCE, len(starts)))
                    doc_ids = pa.array(file.documents[places.start : places.stop, 0], mask=file.documents[places.start : places.stop, 0] == NO_ID)
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(starts[places.start : places.stop]), pa.array(map(file.ids, places), pa.binary())], ["doc_id", "start", "ids"])

    before = F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("shard", "path", F.coalesce(before, F.lit(0)).alias("start"))
    # A number of partitions keeps Spark from merging these few short rows into one task.
    return placed.repartition(max(files.count(), 1), "path").select("path", "start").mapInArrow(read, "doc_id long, start long, ids binary")


def new_folder(documents: DataFrame) -> str:
    """An unused folder for token files under the shared checkpoint folder."""
    return scratch_path(documents.sparkSession, "tokens")
