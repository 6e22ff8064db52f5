"""Token-id files: Huffman-coded blocks of token ids with random access.

Documents are tokenized once, token ids are counted over the whole corpus, and
the counts give one canonical, length-limited Huffman code. The ids are written
in ascending doc_id order as Parquet files whose rows are independent blocks: the
packed bits, the documents and their lengths, and the bit offset of every
``STRIDE``-th id. Those checkpoints let a reader decode all stretches of a block
side by side by table look-up, or start in its middle. The code itself is its
list of code lengths, one per token id.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import saved

MAX_CODE_BITS = 16
STRIDE = 512
CHUNK_TEXTS = 500
BLOCK_TOKENS = 1 << 20
CACHED_WORDS = 1_500_000
LINE_WORDS = 4096
# A control character between spaces, which ends each word of a line.
MARK = b" \x01 "

BLOCKS = ("file int, start_in_file long, n_tokens long, doc_ids array<long>, lengths array<long>, "
          "checkpoints array<long>, bits binary")


# Tokenizing ------------------------------------------------------------------

class WordEncoder:
    """Token ids of texts by a tokenizer that drops white space, each distinct word encoded once.

    Equal to encoding the whole text: such a tokenizer cuts at every white
    space, so the ids of a text are those of its words in turn.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        self.words: dict[bytes, bytes] = {}
        mark = self._ids(MARK.decode())
        self.mark = mark[0] if len(mark) == 1 else -1

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, packed as ``dtype``."""
        split = [t.split() for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = list(set().union(*split) - self.words.keys())
        for at in range(0, len(new), LINE_WORDS):
            self._learn(new[at:at + LINE_WORDS])
        known = self.words.__getitem__
        return [b"".join(map(known, words)) for words in split]

    def _learn(self, words: list[bytes]) -> None:
        """Encode ``words`` as one line in which a mark follows each of them."""
        line = b"".join([w + MARK for w in words]).decode("utf-8", "replace")
        ids = np.array(self._ids(line), self.dtype)
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) != len(words):
            # A word holds the mark itself, or the tokenizer has no id for it.
            self.words.update((w, np.array(self._ids(w.decode("utf-8", "replace")), self.dtype).tobytes()) for w in words)
            return
        packed, begin, size = ids.tobytes(), 0, self.dtype.itemsize
        for word, end in zip(words, (ends * size).tolist()):
            self.words[word] = packed[begin:end]
            begin = end + size

    def _ids(self, text: str) -> list[int]:
        # The batch call is the one that can leave out the places of tokens in the text.
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each worker process, whose cache serves all of its tasks."""
    return WordEncoder(tokenizer_json)


def id_type(size: int) -> np.dtype:
    """The smallest little-endian type that holds ids below ``size``."""
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of every row of ``docs``: the packed ids of the whole text, then ``end_id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            # The words of a few texts at a time are held.
            for at in range(0, batch.num_rows, CHUNK_TEXTS):
                part = batch.slice(at, CHUNK_TEXTS)
                ids = encoder.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([i + end for i in ids], pa.binary())], ["doc_id", "ids"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(run, "doc_id long, ids binary")


# The code --------------------------------------------------------------------

def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits by package-merge; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 3:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    level, single = weights, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        even = len(level) // 2 * 2
        both = np.concatenate([weights, level[:even:2] + level[1:even:2]])
        order = np.argsort(both, kind="stable")
        level = both[order]
        single.append(order < len(weights))
    take = 2 * len(used) - 2
    for flags in reversed(single):
        singles = int(flags[:take].sum())
        lengths[used[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


@dataclass(frozen=True)
class HuffmanCode:
    """Canonical codes, and the table that maps the next bits to an id and its length."""

    lengths: np.ndarray
    bits: int
    codes: np.ndarray
    table_ids: np.ndarray
    table_lengths: np.ndarray

    @staticmethod
    def of(lengths: np.ndarray) -> HuffmanCode:
        bits = int(max(1, lengths.max(initial=1)))
        ids = np.lexsort((np.arange(len(lengths)), lengths))
        ids = ids[lengths[ids] > 0]
        spans = np.int64(1) << (bits - lengths[ids].astype(np.int64))
        codes = np.zeros(len(lengths), np.uint64)
        codes[ids] = (np.cumsum(spans) - spans) // spans
        table = np.zeros((2, 1 << bits), np.int64)
        table[:, :spans.sum()] = np.repeat(ids, spans), np.repeat(lengths[ids], spans)
        return HuffmanCode(lengths, bits, codes, table[0].astype(np.uint32), table[1])

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits of ``ids``, and the bit offset of every ``STRIDE``-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        lengths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(lengths)
        begins = ends - lengths
        # A code starts in one 32-bit word and may run into the next.
        value = self.codes[ids] << (64 - (begins & 31) - lengths).astype(np.uint64)
        word = begins >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        last = np.append(first[1:], len(ids)) - 1
        words = np.zeros(int(word[-1]) + 2, np.uint64)
        words[word[first]] = np.add.reduceat(value >> np.uint64(32), first)
        words[word[first] + 1] += value[last] & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], begins[::STRIDE]

    def decode(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block, all stretches between checkpoints at once."""
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out = np.zeros((STRIDE, len(checkpoints)), np.uint32)
        at, last = np.array(checkpoints, np.int64), 8 * len(data)
        for row in out:
            seen = (window[at >> 3] >> (32 - self.bits - (at & 7)).astype(np.uint32)) & np.uint32((1 << self.bits) - 1)
            row[:] = self.table_ids[seen]
            at = np.minimum(at + self.table_lengths[seen], last)
        return out.T.reshape(-1)[:n]


def count_ids(tokens: DataFrame, dtype: np.dtype, size: int) -> np.ndarray:
    """How often each token id occurs; a row for each id and task is all that is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype), minlength=size)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = tokens.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


# Files -----------------------------------------------------------------------

@dataclass(frozen=True)
class TokenFiles:
    """A written set of token files: its blocks, and the code lengths to read them with."""

    blocks: DataFrame
    lengths: np.ndarray


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int = 1, files: int | None = None) -> TokenFiles:
    """Tokenize ``docs`` (doc_id, text) and write the ids in ascending doc_id order.

    Each document ends with ``end_id``; null and empty texts have that id alone.
    Null doc_ids come first, repeated rows are all written. ``files`` (default:
    the session's shuffle partitions) is how many ranges of doc_ids there are. An
    empty table gives no blocks. Of the corpus, only the counts by token id and the
    bounds of the ranges reach the driver.
    """
    size = max(word_encoder(tokenizer_json).tokenizer.get_vocab_size(), end_id + 1)
    dtype = id_type(size)
    tokens = saved(tokenize(docs, tokenizer_json, end_id), "tokens")
    lengths = code_lengths(count_ids(tokens, dtype, size))
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(tokens.approxQuantile("doc_id", [i / files for i in range(1, files)], 0.1 / files)))
    file = F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode.of(lengths)
        schema = pa.schema([("file", pa.int32()), ("start_in_file", pa.int64()), ("n_tokens", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("checkpoints", pa.list_(pa.int64())), ("bits", pa.binary())])

        def block(file, start, docs, ids):
            data, checkpoints = code.encode(np.frombuffer(b"".join(ids), dtype))
            sizes = [len(i) // dtype.itemsize for i in ids]
            return pa.RecordBatch.from_pylist([{
                "file": file, "start_in_file": start, "n_tokens": sum(sizes), "doc_ids": docs, "lengths": sizes,
                "checkpoints": checkpoints.tolist(), "bits": data}], schema)

        current, start, held, doc_ids, ids = None, 0, 0, [], []
        for batch in batches:
            for f, doc_id, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (f != current or held >= BLOCK_TOKENS):
                    yield block(current, start, doc_ids, ids)
                    start, held, doc_ids, ids = start + held, 0, [], []
                if f != current:
                    current, start = f, 0
                doc_ids.append(doc_id)
                ids.append(packed)
                held += len(packed) // dtype.itemsize
        if ids:
            yield block(current, start, doc_ids, ids)

    placed = (tokens.select(F.coalesce(file, F.lit(0)).alias("file"), "doc_id", "ids")
              .repartition(files, "file").sortWithinPartitions("file", "doc_id", "ids"))
    return TokenFiles(saved(placed.mapInArrow(run, BLOCKS), "token-files", "uncompressed"), lengths)


def read_token_files(written: TokenFiles, columns: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """Decode every document and return doc_id, start and what ``columns`` makes of its ids.

    ``start`` counts the ids of all documents before it. ``columns`` takes a
    document's ids as unsigned 32-bit integers and returns the values of
    ``schema``, such as ``"ids array<int>"``.
    """
    per_file = written.blocks.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()
    starts, total = {}, 0
    for r in sorted(per_file, key=lambda r: r["file"]):
        starts[r["file"]], total = total, total + r["n"]
    lengths, out = written.lengths, f"doc_id long, start long, {schema}"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    arrow = to_arrow_schema(StructType.fromDDL(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode.of(lengths)
        for batch in batches:
            for b in batch.to_pylist():
                ids = code.decode(b["bits"], np.array(b["checkpoints"], np.int64), b["n_tokens"])
                ends = np.cumsum(b["lengths"]).tolist()
                start, rows = starts[b["file"]] + b["start_in_file"], []
                for doc_id, begin, end in zip(b["doc_ids"], [0, *ends], ends):
                    rows.append((doc_id, start + begin, *columns(ids[begin:end])))
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), arrow)], schema=arrow)

    return written.blocks.mapInArrow(run, out)


def tokenizer_text(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file's contents, from ``path`` or from folder TOKENIZER_DIR; workers get it with the job."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
