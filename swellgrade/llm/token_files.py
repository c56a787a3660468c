"""Token-id files: one zstandard frame per document and a seek table at the end.

A file is a row of independent zstandard frames followed by a skippable frame
with every frame's compressed size, decompressed size and checksum (the public
seekable format of zstandard). Any zstandard reader decompresses the whole
file; a reader with the seek table decompresses only the documents it wants.
Frame i holds the token ids of the i-th document (unsigned 32-bit,
little-endian); the last frame lists the document ids (signed 64-bit).
"""

from __future__ import annotations

import gc
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.llm.ordering import block_of, block_starts
from swellgrade.sources.sinks import fresh_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC, WITH_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
LEVEL = 3
# Distinct words, and distinct pieces of words, whose ids a worker remembers; as many older ones wait to be used again.
MOST_REMEMBERED = 100_000
# How a byte-level pre-tokenizer splits text, and the characters that stand for bytes in
# its vocabulary: printable Latin-1 characters for themselves, the others for 256 and up.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_NAMES = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
_SPACE_NAME = chr(_BYTE_NAMES[ord(" ")])
_INNER_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}] (?:[\t-\r\x1c-\x20\x{85}\p{Z}]|\z)"
PART_BYTES = 5_000_000
# Marks after a word; they form a piece of their own.
_MARKS = ".,;:!?"


def _is_plain(word: str) -> bool:
    """Whether a word consists of letters, marks, or letters and then marks."""
    letters = word.rstrip(_MARKS)
    return not letters or letters.isalpha()


class _Remembered(dict[str, bytes]):
    """Token ids by word, found at the first lookup. When full, it forgets those unused since it was last full."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_REMEMBERED:
            self.older = self.copy()
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            ids = self.find(word)
        self[word] = ids
        return ids


class _Letters(dict[str, str | None]):
    """The vocabulary's name for the bytes of a letter; None for what the library doesn't take for one."""

    def __init__(self, pieces: Callable[[str], list[tuple[str, tuple[int, int]]]]):
        self.pieces = pieces

    def __missing__(self, char: str) -> str | None:
        first, *more = self.pieces(f"a{char}")
        name = self[char] = None if more else first[0][1:]
        return name


class _SplitAlike(dict[str, bool]):
    """Whether the library cuts text around a character as `_PIECE` does; their Unicode versions differ."""

    def __init__(self, pieces: Callable[[str], list[tuple[str, tuple[int, int]]]]):
        self.pieces = pieces

    def __missing__(self, char: str) -> bool:
        text = f" a{char}1{char} !{char}"
        alike = self[char] = [text[start:end] for _, (start, end) in self.pieces(text)] == _PIECE.findall(text)
        return alike


class TextEncoder:
    """Token ids of texts by the tokenizers library, as little-endian bytes.

    A byte-level pre-tokenizer always starts a new piece at a space that has a
    word on at least one side, so texts are cut there and each distinct word is
    looked up once for each part of a batch. Texts with spaces inside
    longer white space are encoded whole.
    """

    _of_path: dict[str, TextEncoder] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The ids of special tokens inside a text come from the library's own search for them.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel" and self.tokenizer.normalizer is None
        self.by_word = self.by_word and not any(" " in token or _is_plain(token) for token in self.special)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.after_space = _Remembered(self._after_space)
        self.pieces = _Remembered(lambda piece: self._ids(piece.encode().decode("latin-1").translate(_BYTE_NAMES)))
        if self.by_word:
            self.letters = _Letters(self.tokenizer.pre_tokenizer.pre_tokenize_str)
            self.split_alike = _SplitAlike(self.tokenizer.pre_tokenizer.pre_tokenize_str)

    @classmethod
    def load(cls, path: str) -> TextEncoder:
        """The encoder of a file, kept for later tasks of the same worker."""
        if path not in cls._of_path:
            cls._of_path[path] = cls(path)
        return cls._of_path[path]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text."""
        if not self.by_word:
            yield from map(self._whole, texts.to_pylist())
            return
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype("int64"))
        start = 0
        while start < len(texts):  # parts of bounded size, or one longer text
            stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PART_BYTES, "right")))
            yield from self._encode_part(texts.slice(start, stop - start))
            start = stop

    def _encode_part(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.match_substring_regex(texts, _INNER_SPACE).to_pylist()
        words = pc.split_pattern(texts, " ")
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        words = words.flatten()
        distinct = words.dictionary_encode()
        ids = [self.after_space[word] for word in distinct.dictionary.to_numpy(zero_copy_only=False)]
        places = distinct.indices.to_numpy()
        start = 0
        for i, end in enumerate(ends.tolist()):
            if whole[i]:
                yield self._whole(texts[i].as_py())
            else:
                yield self._word(words[start].as_py()) + b"".join(map(ids.__getitem__, places[start + 1 : end].tolist()))
            start = end

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _ids(self, named: str) -> bytes:
        """Ids of one piece, its bytes named as in the vocabulary."""
        return b"".join([self.id_bytes[token.id] for token in self.tokenizer.model.tokenize(named)])

    def _after_space(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        if letters.isalpha():  # most words
            names = [letters] if letters.isascii() else [self.letters[char] for char in letters]
            if None not in names:
                if len(letters) < len(word):
                    return self.after_space[letters] + self.pieces[word[len(letters) :]]
                return self._ids(_SPACE_NAME + "".join(names))
        return self._word(f" {word}")

    def _word(self, word: str) -> bytes:
        if any(token in word for token in self.special) or not (word.isascii() or all([self.split_alike[char] for char in word])):
            return self._whole(word)
        return b"".join([self.pieces[piece] for piece in _PIECE.findall(word)])


def checksum(data: bytes) -> int:
    """The seek table's checksum: the low half of the XXH64 of the decompressed data."""
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def seek_table(entries: list[tuple[int, int, int]]) -> bytes:
    """The trailing frame for (compressed size, decompressed size, checksum) of every frame."""
    body = b"".join(struct.pack("<III", *entry) for entry in entries)
    body += struct.pack("<IBI", len(entries), WITH_CHECKSUMS, SEEK_TABLE_MAGIC)
    return struct.pack("<II", SKIPPABLE_MAGIC, len(body)) + body


def filesystem_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}")


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        files, inside = filesystem_of(path)
        self.file = files.open_input_file(inside)
        size = self.file.size()
        count, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_TABLE_MAGIC or not flags & WITH_CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table = np.frombuffer(self.file.read_at(12 * count, size - 9 - 12 * count), dtype="<u4").reshape(count, 3)
        self.sizes, self.checksums = table[:, :2].astype("int64"), table[:, 2]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])
        self.doc_ids = np.frombuffer(self.frame(count - 1), dtype="<i8")

    def frame(self, i: int) -> bytes:
        """The decompressed frame i; fails if it isn't what was written."""
        packed = self.file.read_at(int(self.sizes[i, 0]), int(self.starts[i]))
        data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.sizes[i, 1])) if self.sizes[i, 1] else b""
        if checksum(data) != self.checksums[i]:
            raise ValueError(f"frame {i} has a wrong checksum")
        return data

    def tokens(self, position: int) -> np.ndarray:
        """The token ids of the document at a position of `doc_ids`."""
        return np.frombuffer(self.frame(position), dtype="<u4")


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, n_tokens, checksum, frame): each text's ids and the end id, compressed where the text lies."""
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder.load(tokenizer_path), zstandard.ZstdCompressor(level=LEVEL)
        gc.freeze()  # the remembered ids hold no cycles, and searching them again and again takes a third of the time
        gc.disable()
        try:
            for batch in batches:
                rows = []
                for text_ids in encoder.encode(batch["text"]):
                    ids = text_ids + end
                    rows.append((len(ids) // 4, checksum(ids), packer.compress(ids)))
                n_tokens, checksums, frames = zip(*rows, strict=True) if rows else ((), (), ())
                columns = [batch["doc_id"], pa.array(n_tokens, pa.int64()), pa.array(checksums, pa.int64()), pa.array(frames, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "checksum", "frame"])
        finally:
            # Spark keeps the worker for later tasks, which need the memory for themselves.
            gc.unfreeze()
            gc.enable()
            pa.default_memory_pool().release_unused()

    known = docs.where(F.col("doc_id").isNotNull())
    texts = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, checksum long, frame binary")


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents in ascending id order; one row (file, path, start, n_docs, n_tokens) per file.

    Files are numbered in id order. A null text is an empty one; rows that
    share an id are all written, in the order of their frames; rows without an
    id are left out. Only compressed frames are shuffled. A task that runs
    again writes the same bytes under the same name, and a name appears only
    when its file is complete.
    """
    starts = block_starts(docs, "doc_id")
    encoded = encode_documents(docs, tokenizer_path, end_id)
    placed = encoded.withColumn("file", block_of(F.col("doc_id"), starts)).repartition("file").sortWithinPartitions("file", "doc_id", "frame")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, inside = filesystem_of(folder)
        files.create_dir(inside, recursive=True)
        current, made = None, []
        for batch in batches:
            for number, part in batch.groupby("file", sort=False):
                if current is None or current.number != number:
                    if current is not None:
                        made.append(current.close())
                    current = _FileWriter(files, inside, int(number))
                current.add(part)
        if current is not None:
            made.append(current.close())
        yield pd.DataFrame(made, columns=["file", "n_docs", "n_tokens"])

    # One row per file, and files are bounded in number.
    written = sorted(tuple(row) for row in placed.mapInPandas(write, "file int, n_docs long, n_tokens long").collect())
    rows, start = [], 0
    for number, n_docs, n_tokens in written:
        rows.append((number, f"{folder}/{_name(number)}", start, n_docs, n_tokens))
        start += n_tokens
    return docs.sparkSession.createDataFrame(rows, "file int, path string, start long, n_docs long, n_tokens long")


def _name(number: int) -> str:
    return f"tokens-{number:06d}.zst"


class _FileWriter:
    """Writes one file: frames go out as they come, the ids and the seek table at the end."""

    def __init__(self, files: fs.FileSystem, folder: str, number: int):
        self.files, self.folder, self.number = files, folder, number
        self.unfinished = f"{folder}/.{number}-{uuid.uuid4().hex}"
        self.out = files.open_output_stream(self.unfinished)
        self.ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, part: pd.DataFrame) -> None:
        for doc_id, n_tokens, check, frame in zip(part["doc_id"], part["n_tokens"], part["checksum"], part["frame"], strict=True):
            self.out.write(frame)
            self.ids.append(doc_id)
            self.entries.append((len(frame), 4 * n_tokens, check))

    def close(self) -> tuple[int, int, int]:
        ids = np.array(self.ids, dtype="<i8").tobytes()
        frame = zstandard.ZstdCompressor(level=LEVEL).compress(ids)
        self.out.write(frame)
        self.out.write(seek_table([*self.entries, (len(frame), len(ids), checksum(ids))]))
        self.out.close()
        self.files.move(self.unfinished, f"{self.folder}/{_name(self.number)}")
        return self.number, len(self.ids), sum(size for _, size, _ in self.entries) // 4


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files, read back: its place in the whole stream, length and checksum of its ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                opened, rows = TokenFile(path), []
                for i, doc_id in enumerate(opened.doc_ids):
                    ids = opened.frame(i)
                    rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), path, i))
                    start += len(ids) // 4
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32", "path", "frame"])

    spread = files.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long, path string, frame int")


def tokenized_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents under the shared folder, and read them back from the files."""
    return tokenize(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_dir)


def tokenize(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`tokenized_documents` for any table with doc_id and text."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_token_files(write_token_files(docs.select("doc_id", "text"), tokenizer, fresh_path(spark, "token-files")))
