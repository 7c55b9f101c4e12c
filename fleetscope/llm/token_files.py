"""Token ids of a corpus as Arrow files of equal-length sequences.

All documents, in ascending doc_id order, form one stream of ids: each text's
ids, then an end id. The stream is cut into sequences of one length and stored in
Arrow IPC files, one per range of doc_ids. A record batch holds a fixed number of
sequences in two fixed-size-list columns, ``ids`` and ``mask`` (false where the
last sequence of a file is padded). So sequence n of a file lies at a known place,
and a memory-mapped file gives it without a copy. Beside each file lies its
index: doc_id, start and n_tokens of every document in it.

Files carry a name of their own per task attempt, and the returned table names
those of the attempts that succeeded, so a repeated task does no harm.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.words import text_blocks
from fleetscope.session import WorkTables

SEQUENCE = 2048
#: Sequences per record batch.
BATCH = 256
#: Bytes of words and ids that a task remembers; it starts over beyond that, which bounds its memory.
KNOWN_BYTES = 120_000_000
#: What a remembered word takes beyond its own bytes, and words that the tokenizer gets in one call.
OVERHEAD, CALL_WORDS = 170, 20_000
#: Kinds of bytes. Letters, marks and single digits are parts that many tokenizers encode alone; a word with
#: any other byte stays whole. Apostrophes may belong to the letters after them, and bars may enclose a special token.
BLANK, LETTER, DIGIT, MARK, OTHER = range(5)
_WORDS = bytes(BLANK if byte in b" \t\n\r\x0b\x0c" else OTHER for byte in range(256))
_PARTS = bytes(LETTER if chr(byte) in "abcdefghijklmnopqrstuvwxyz\xc3" else DIGIT if byte in b"0123456789"
               else MARK if 0x20 < byte < 0x7F and byte not in b"'|" and not chr(byte).isalpha() else _WORDS[byte] for byte in range(256))
#: The byte after 0xC3, of the letters from U+00C0 to U+00FF: in lower case, and its kind.
_LOWER = np.array([byte + 0x20 if 0x80 <= byte < 0x9F and byte != 0x97 else byte for byte in range(256)], np.uint8)
_ACCENTED = np.array([LETTER if 0x9F <= byte < 0xC0 and byte != 0xB7 else OTHER for byte in range(256)], np.uint8)
#: Second bytes of letters that byte-level vocabularies write as another character than Latin-1 does.
_BYTE_CHARACTERS = {0x9F: 321, 0xA0: 322, 0xAD: 323}


class WordEncoder:
    """Ids of whole texts, for tokenizers that never join text across white space.

    Equal words get equal ids, so each distinct word is encoded once. Where the
    tokenizer ignores case and splits letters from digits and marks, the same holds
    for those parts, so "Word," costs nothing once "word" and "," are known.
    A block of texts is split, and its ids are put together, as whole arrays.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = id_type(max(self.tokenizer.get_vocab_size(), end_id + 1))
        self.end = np.array([end_id], self.dtype)
        self._forget()
        # The same merges for parts that are split already, and the ids that end a part.
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_part = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_part[[number for token, number in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        self.by_parts = True
        probe = "Abé,c12 --ßàíüÉ"
        data = np.frombuffer(probe.encode(), np.uint8)
        found = self.encode(data, np.array([0, len(data)]))[0].tolist()
        self.by_parts = all(found == [*self.tokenizer.encode(text, add_special_tokens=False).ids, end_id]
                            for text in (probe, probe.replace(",", " , ")))
        self._forget()

    def _forget(self) -> None:
        """Start over with the end id alone, as number 0 of what is known."""
        self.known: dict[bytes, int] = {}
        self.ids, self.starts, self.held = self.end, np.array([0, 1]), 0

    def _learn_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts by the tokenizer's merges alone, which see each byte as one character, and where each part's end."""
        text = b" ".join(parts).decode("latin-1")
        for byte, character in _BYTE_CHARACTERS.items():
            text = text.replace(chr(byte), chr(character))
        ids = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
        return ids, np.flatnonzero(self.ends_part[ids]) + 1

    def _learn_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words by the whole tokenizer, and where each word's end."""
        found = [word.ids for word in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        return np.array([number for ids in found for number in ids], self.dtype), np.cumsum([len(ids) for ids in found])

    def _learn(self, words: list[bytes], are_parts: bool) -> np.ndarray:
        """Remember the ids of new words; returns the words' numbers."""
        first, held = len(self.starts) - 1, len(self.ids)
        found, places = [self.ids], [self.starts]
        for at in range(0, len(words), CALL_WORDS):
            some = words[at:at + CALL_WORDS]
            ids, ends = self._learn_parts(some) if are_parts else self._learn_words(some)
            if len(ends) != len(some):  # this tokenizer doesn't mark the ends of parts
                ids, ends = self._learn_words(some)
            found.append(ids)
            places.append(ends + held)
            held += len(ids)
            self.held += sum(map(len, some)) + ids.nbytes + OVERHEAD * len(some)
        self.ids, self.starts = np.concatenate(found), np.concatenate(places)
        numbers = range(first, first + len(words))
        self.known.update(zip(words, numbers))
        return np.array(numbers, np.int64)

    def _kinds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes to encode, in lower case if that changes no id, and the kind of each."""
        if not self.by_parts:
            return data, np.frombuffer(data.tobytes().translate(_WORDS), np.uint8)
        text = data.tobytes()
        lower = np.frombuffer(bytearray(text.lower()), np.uint8)
        accented = np.flatnonzero(lower[:-1] == 0xC3) + 1
        lower[accented] = _LOWER[lower[accented]]
        # Special tokens are found before case is dropped, so texts that may hold one keep theirs.
        at = text.find(b"<|")
        while at >= 0:
            row = np.searchsorted(offsets, at, side="right")
            lower[offsets[row - 1]:offsets[row]] = data[offsets[row - 1]:offsets[row]]
            at = text.find(b"<|", offsets[row])
        kinds = np.frombuffer(bytearray(lower.tobytes().translate(_PARTS)), np.uint8)
        kinds[accented] = _ACCENTED[lower[accented]]
        return lower, kinds

    def _split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Words or parts of words in text order, whether each is a whole word, and each text's first one."""
        data, kinds = self._kinds(data, offsets)
        change = np.ones(len(data) + 1, bool)
        np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
        change[:-1] |= kinds == DIGIT
        change[offsets] = True
        edges = np.flatnonzero(change)
        kind = kinds[edges[:-1]]
        filled = kind != BLANK
        starts, sizes, kind = edges[:-1][filled], np.diff(edges)[filled], kind[filled]
        places = np.concatenate([[0], np.cumsum(sizes)])  # among the bytes that aren't blank
        whole = kind == OTHER
        if whole.any():
            opens = np.ones(len(starts), bool)  # a word, after a blank or at the start of a text
            opens[1:] = starts[1:] != starts[:-1] + sizes[:-1]
            first = np.searchsorted(starts, offsets[:-1])
            opens[first[first < len(starts)]] = True
            word = np.cumsum(opens) - 1
            whole = np.bincount(word[whole], minlength=word[-1] + 1)[word] > 0
            keep = opens | ~whole
            starts, whole, places = starts[keep], whole[keep], np.append(places[:-1][keep], places[-1])
        filled_bytes = data.tobytes().translate(None, b" \t\n\r\x0b\x0c")
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(filled_bytes)])
        return words, whole, np.searchsorted(starts, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts that lie in ``data`` between ``offsets``, an end id after each, and the number of ids of each text."""
        if self.held > KNOWN_BYTES:
            self._forget()
        words, whole, first = self._split(data, offsets)
        coded = words.dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        is_whole = np.zeros(len(distinct), bool)
        is_whole[codes[whole]] = True
        for are_parts in (True, False):
            new = np.flatnonzero((numbers < 0) & (is_whole != are_parts))
            numbers[new] = self._learn(distinct[new].tolist(), are_parts)
        known = pa.Array.from_buffers(pa.large_binary(), len(self.starts) - 1,
                                      [None, pa.py_buffer(self.starts * self.dtype.itemsize), pa.py_buffer(self.ids)])
        taken = known.take(pa.array(np.insert(numbers[codes], first[1:], 0)))
        ends = np.frombuffer(taken.buffers()[1], np.int64)[first[1:] + np.arange(1, len(first))] // self.dtype.itemsize
        return np.frombuffer(taken.buffers()[2], self.dtype, ends[-1]), np.diff(ends, prepend=0)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer_json, end_id)


def id_type(vocabulary: int) -> np.dtype:
    """The smallest little-endian type that holds every id."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def _write(folder: str, tokenizer, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value, end_id)
        values = pa.from_numpy_dtype(encoder.dtype)
        schema = pa.schema([("ids", pa.list_(values, length)), ("mask", pa.list_(pa.bool_(), length))])
        store, root = pa.fs.FileSystem.from_uri(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        docs, sizes, waiting, held = [], [], [], 0

        def batch_of(ids: np.ndarray) -> pa.RecordBatch:
            padded = np.zeros(-(-len(ids) // length) * length, encoder.dtype)
            padded[:len(ids)] = ids
            columns = [pa.array(padded, values), pa.array(np.arange(len(padded)) < len(ids))]
            return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(c, length) for c in columns], schema=schema)

        sink = writer = None
        for batch in batches:
            if writer is None:
                sink = store.open_output_stream(f"{root}/{name}.arrow")
                writer = pa.ipc.new_file(sink, schema)
            docs.append(batch.column(0))
            for _, data, offsets in text_blocks(batch.column(1)):
                ids, counts = encoder.encode(data, offsets)
                sizes.append(counts)
                waiting.append(ids)
                held += len(ids)
                if held >= BATCH * length:
                    stream = np.concatenate(waiting)
                    full = len(stream) // (BATCH * length) * BATCH * length
                    for at in range(0, full, BATCH * length):
                        writer.write_batch(batch_of(stream[at:at + BATCH * length]))
                    waiting = [stream[full:].copy()]
                    held = len(waiting[0])
        if writer is None:
            return
        if held:
            writer.write_batch(batch_of(np.concatenate(waiting)))
        writer.close()
        sink.close()
        sizes = np.concatenate(sizes)
        index = pa.table({"doc_id": pa.chunked_array(docs), "start": np.cumsum(sizes) - sizes, "n_tokens": sizes})
        with store.open_output_stream(f"{root}/{name}.index.arrow") as out, pa.ipc.new_file(out, index.schema) as rows:
            rows.write_table(index)
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          "path": [f"{folder}/{name}"], "n_tokens": [int(sizes.sum())]})

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, length: int = SEQUENCE) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files below ``folder``; one row (part, path, n_tokens) per file, in stream order.

    ``folder`` must be one that all executors reach. Null texts count as empty:
    they give the end id alone. Rows of one doc_id stay together, in any order;
    rows without a doc_id come first. An empty table writes no file.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    store, root = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(_write(folder, tokenizer, end_id, length), "part int, path string, n_tokens long")


def open_tokens(path: str) -> pa.ipc.RecordBatchFileReader:
    """The token file at ``path`` (without suffix); local files are memory-mapped."""
    store, inner = pa.fs.FileSystem.from_uri(f"{path}.arrow")
    local = isinstance(store, pa.fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(inner) if local else store.open_input_file(inner))


def token_slices(reader: pa.ipc.RecordBatchFileReader, start: int, count: int) -> Iterator[np.ndarray]:
    """Views of ``count`` ids from ``start`` on, one per record batch they touch."""
    held = len(reader.get_batch(0)) * reader.schema.field("ids").type.list_size  # all batches but the last are alike
    while count > 0:
        number, skip = divmod(start, held)
        ids = reader.get_batch(number).column(0).flatten().to_numpy(zero_copy_only=True)[skip:skip + count]
        yield ids
        start, count = start + len(ids), count - len(ids)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            store, inner = pa.fs.FileSystem.from_uri(f"{path}.index.arrow")
            with store.open_input_file(inner) as source:
                index = pa.ipc.open_file(source).read_all().combine_chunks()
            reader, sums = open_tokens(path), []
            for start, count in zip(index["start"].to_pylist(), index["n_tokens"].to_pylist()):
                total = 0
                for ids in token_slices(reader, start, count):
                    total = zlib.crc32(ids.astype("<u4").tobytes(), total)
                sums.append(total)
            starts = index["start"].to_numpy() + first
            yield from pa.table({"doc_id": index["doc_id"], "start": starts, "n_tokens": index["n_tokens"],
                                 "ids_crc32": pa.array(sums, pa.int64())}).to_batches(max_chunksize=10_000)


def read_documents(files: DataFrame) -> DataFrame:
    """Every document of the files that ``write_token_files`` returned, read back from them.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end
    id) and ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"), "part")
    # A stated number of partitions is kept, so the files are read side by side.
    return (placed.repartitionByRange(max(1, files.count()), "part").select("path", "first")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def encode_corpus(docs: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = SEQUENCE) -> DataFrame:
    """Write the token files of ``docs`` in the session's shared work folder and list their documents."""
    tables = WorkTables(docs.sparkSession, "token-files")
    files = tables.save(write_token_files(docs, tokenizer_path, f"{tables.folder}/ids", end_id, length), "files")
    return read_documents(files)
