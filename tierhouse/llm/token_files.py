"""Token ids of a corpus in flat binary files that training jobs memory-map.

A folder holds pairs of files. ``tokens-*.bin`` is the ids of consecutive documents, back to
back, as little-endian unsigned integers of 16 bits, or of 32 if the vocabulary needs them.
``tokens-*.idx`` is where each document starts in it, counted in ids, as 64-bit integers, with
the file's length as a last entry.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierhouse.llm.running_totals import add_bases
from tierhouse.llm.tables import new_folder, open_store, read_table, stored

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
#: Bytes of words that a Python worker remembers, and the longest word among them. Texts without
#: spaces are one word each, and these do not come again.
REMEMBERED_BYTES = 1 << 28
LONGEST_REMEMBERED = 64
#: What Python keeps for each word besides its letters, its ids included.
WORD_OVERHEAD = 200
MARKS = (b",", b".")


class Encoder:
    """Token ids of whole texts.

    When the tokenizer drops white space and so encodes each word by itself, the ids of a
    word are remembered. Otherwise texts are encoded whole. A comma or full stop after a letter
    is a token of its own to such a tokenizer, so the word is looked up without it.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.width = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        ids = self._ids
        self.by_word = ids(" ab\n cd.,") == ids("ab") + ids("cd.,") and not ids(" \n")
        self.by_word &= all(ids(f"it's{mark}") == ids("it's") + ids(mark) for mark in ",.")
        self.any_case = ids("ABCDEFGHIJKLMNOPQRSTUVWXYZ") == ids("abcdefghijklmnopqrstuvwxyz")
        letters = ("abcdefghijklmnopqrstuvwxyz", "the", "tokens")
        self.by_letters = self.by_word and all(self._letter_ids(w) == ids(w) for w in letters)
        self.words: dict[bytes, bytes] = {}
        self.held = 0

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_ids(self, word: str) -> list[int]:
        """Ids of a word of a-z alone, which has nothing to normalize or to split first."""
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as they stand in the files."""
        if not self.by_word:
            return np.array(self._ids(text.decode()), self.width).tobytes()
        if self.any_case and b"<|" not in text:  # special tokens are told by their case
            text = text.lower()
        words = text.split()
        new = set(words).difference(self.words)
        if self.held > REMEMBERED_BYTES:
            self.words.clear()
            new, self.held = set(words), 0
        marked = [w for w in new if w[-1:] in MARKS and w[-2:-1].isalpha()]
        learned = list(new.difference(marked).union(w[:-1] for w in marked).union(MARKS).difference(self.words))
        self._learn(learned)
        self.words.update((w, self.words[w[:-1]] + self.words[w[-1:]]) for w in marked)
        found = b"".join(map(self.words.__getitem__, words))
        new = learned + marked
        self.held += sum(map(len, new)) + WORD_OVERHEAD * len(new)
        for word in [w for w in new if len(w) > LONGEST_REMEMBERED]:
            self.held -= len(word) + WORD_OVERHEAD
            del self.words[word]
        return found

    def _learn(self, words: list[bytes]) -> None:
        plain = [w for w in words if self.by_letters and w.isalpha() and w.islower()]
        words = [*plain, *set(words).difference(plain)]
        found = self.tokenizer.encode_batch([w.decode() for w in words[len(plain) :]], add_special_tokens=False)
        ids = [*(self._letter_ids(w.decode()) for w in plain), *(e.ids for e in found)]
        flat = np.fromiter(chain.from_iterable(ids), self.width).tobytes()
        ends = [0, *accumulate(len(i) * self.width.itemsize for i in ids)]
        self.words.update((w, flat[a:b]) for w, a, b in zip(words, ends, ends[1:]))


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _write_partition(definition: str, folder: str, end_id: int, keys: list[str]):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, width = encoder(definition).encode, encoder(definition).width
        end, part = np.array([end_id], width).tobytes(), TaskContext.get().partitionId()
        # A task that runs again writes files of its own; the stored index names those that count.
        name = f"tokens-{part:05d}-{uuid.uuid4().hex[:8]}"
        store, path = open_store(folder)
        starts, total = [0], 0
        with store.open_output_stream(f"{path}/{name}.bin") as out:
            for frame in frames:
                first = total
                for text in frame["text"]:
                    ids = encode(text or b"") + end
                    out.write(ids)
                    total += len(ids) // width.itemsize
                    starts.append(total)
                ends = np.array(starts[len(starts) - len(frame) :], np.int64)
                before = np.r_[first, ends][:-1]
                position = np.arange(len(starts) - 1 - len(frame), len(starts) - 1)
                yield frame[keys].assign(
                    file=name, part=part, preceding=before, position=position, slot=position, n_tokens=ends - before
                )
        with store.open_output_stream(f"{path}/{name}.idx") as out:
            out.write(np.array(starts, "<i8").tobytes())

    return run


def write_token_files(docs: DataFrame, order: list[str], definition: str, folder: str, end_id: int) -> DataFrame:
    """Write the ids of every text of ``docs`` to ``folder`` in the order of the columns ``order``.

    Returns an index: the other columns of ``docs``, ``file``, ``slot`` (the document's number in
    the file) and ``start``, the number of ids of all documents before it. Each task encodes
    a range of documents and writes one pair of files; bases of the files are prefix sums of
    their lengths. A NULL text is written as an empty one, which has only the end id. No
    documents make no rows. ``folder`` is a path that all executors can write to.
    """
    keys = [c for c in docs.columns if c != "text"]
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    fields = docs.select(keys).selectExpr(
        "*", "'' file", "0 part", "0L preceding", "0L position", "0L slot", "0L n_tokens"
    )
    ranged = docs.withColumn("text", F.col("text").cast("binary")).repartitionByRange(*order).sortWithinPartitions(*order)
    index = stored(ranged.mapInPandas(_write_partition(definition, folder, end_id, keys), fields.schema), "token-index")
    return add_bases(index, "n_tokens").withColumnRenamed("preceding", "start").drop("position", "n_tokens")


class TokenFile:
    """One pair of files, memory-mapped where the store is a file system, else read by range."""

    def __init__(self, folder: str, name: str, width: np.dtype):
        store, path = open_store(folder)
        with store.open_input_file(f"{path}/{name}.idx") as f:
            self.starts = np.frombuffer(f.read(), "<i8")
        self.width, self.ids = width, None
        if isinstance(store, fs.LocalFileSystem) and self.starts[-1]:
            self.ids = np.memmap(f"{path}/{name}.bin", width, "r")
        else:
            self.file = store.open_input_file(f"{path}/{name}.bin")

    def __getitem__(self, slot: int) -> np.ndarray:
        """The ids of a document, with the end id."""
        a, b = self.starts[slot], self.starts[slot + 1]
        if self.ids is not None:
            return self.ids[a:b]
        return np.frombuffer(self.file.read_at(int(b - a) * self.width.itemsize, int(a) * self.width.itemsize), self.width)


def summarize_token_files(index: DataFrame, folder: str, width: np.dtype) -> DataFrame:
    """``index`` with each document's ``n_tokens`` and ``ids_crc32``, both read from the files.

    The checksum is over the ids as little-endian 32-bit integers, whatever width is stored.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file = None, None
        for frame in frames:
            lengths, sums = [], []
            for at, slot in zip(frame["file"], frame["slot"]):
                if at != name:
                    name, file = at, TokenFile(folder, at, width)
                ids = file[slot]
                lengths.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield frame.assign(n_tokens=np.array(lengths, np.int64), ids_crc32=np.array(sums, np.int64))

    return index.mapInPandas(run, index.selectExpr("*", "0L n_tokens", "0L ids_crc32").schema)


def _write_and_read(spark: SparkSession, docs: DataFrame, order: list[str], tokenizer_dir: str | None) -> DataFrame:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)) as f:
        definition = f.read()
    folder = new_folder(spark, "tokens")
    index = write_token_files(docs, order, definition, folder, END_OF_DOCUMENT)
    found = summarize_token_files(index, folder, encoder(definition).width)
    return found.select("doc_id", "start", "n_tokens", "ids_crc32", F.concat(F.lit(f"{folder}/"), "file").alias("file"), "slot")


def tokenize_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files in the order of their ids, and report what the files hold of each."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("tie"))
    return _write_and_read(spark, docs, ["doc_id", "tie"], tokenizer_dir)


def tokenize_in_stored_order(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Like ``tokenize_documents``, for documents read from files, in the order in which these hold them."""
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("stored_in"), F.col("_metadata.row_index").alias("row"))
    return _write_and_read(spark, rows, ["stored_in", "row"], tokenizer_dir)
