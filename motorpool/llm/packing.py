"""Packing of documents into training sequences that keep the corpus mixture.

Every source is a queue of its documents' tokens. A sequence visits the queues in a
round and takes from each what it is owed: the source's share of all tokens, less what
it has been served before. That deficit, always under a token or so, carries over from
sequence to sequence.

The n-th token of a source with T tokens is due at ``(n - 1/2) / T`` of the whole, and
serving tokens in the order they are due is the same schedule. So any task can work out
what each source has been served before sequence w from w and the totals alone, and
deficits carry over partitions without one task that deals out everything.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorpool.llm.corpus import corpus_table, hand_back_memory, utf8
from motorpool.llm.tokens import encoder, forget_words
from motorpool.session import stored

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 2


class Schedule:
    """How many tokens each source has been served before each sequence."""

    def __init__(self, totals: list[int], capacity: int):
        self.totals = np.array(totals, np.int64)
        self.capacity, self.all = capacity, int(self.totals.sum())
        self.known: dict[int, np.ndarray] = {}

    def served(self, sequences: int) -> np.ndarray:
        """Tokens of each source among the first ``sequences * capacity`` that are due."""
        if sequences * self.capacity >= self.all:
            return self.totals
        if sequences not in self.known:
            if len(self.known) > 20_000:
                self.known.clear()
            self.known[sequences] = self.count(sequences * self.capacity)
        return self.known[sequences]

    def count(self, goal: int) -> np.ndarray:
        had = np.clip(np.round(goal / self.all * self.totals).astype(np.int64), 0, self.totals)
        last_source = len(had) - 1
        while True:
            latest = np.where(had > 0, (had - 0.5) / self.totals, -1.0)
            upcoming = np.where(had < self.totals, (had + 0.5) / self.totals, 2.0)
            i = last_source - int(np.argmax(latest[::-1]))  # of equal times, the last source
            j = int(np.argmin(upcoming))
            over = int(had.sum()) - goal
            if over == 0 and (latest[i], i) <= (upcoming[j], j):
                return had
            if over >= 0:
                had[i] -= 1
            if over <= 0:
                had[j] += 1

    def cuts(self, source: int, start: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """(sequence, offset there, first token, tokens) of a stretch of a source's queue."""
        sequence = max(0, int(start / self.totals[source] * self.all / self.capacity) - 1)
        while self.served(sequence)[source] > start:
            sequence -= 1
        end = start + length
        while start < end:
            before, after = self.served(sequence), self.served(sequence + 1)
            if after[source] > start:
                upto = min(end, int(after[source]))
                offset = int((after - before)[:source].sum()) + start - int(before[source])
                yield sequence, offset, start, upto - start
                start = upto
            sequence += 1


def tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids of each document and its place in its source's queue within one task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, part = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        queued: dict[str | None, int] = {}
        for batch in batches:
            ids, starts = [], []
            for text, source in zip(utf8(batch.column("text")), batch.column("source").to_pylist()):
                ids.append(np.frombuffer(words.encode(text) + end, "<u4").astype(small).tobytes())
                starts.append(queued.get(source, 0))
                queued[source] = starts[-1] + len(ids[-1]) // width
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // width for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())],
                ["doc_id", "source", "part", "start_in_part", "doc_tokens", "ids"])
            hand_back_memory()

    small = id_type(tokenizer, end_id)
    width = np.dtype(small).itemsize
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(
        encode, f"doc_id {kind}, source string, part int, start_in_part bigint, doc_tokens bigint, ids binary")


def id_type(tokenizer: str, end_id: int) -> str:
    """The narrowest type that holds every id, for the stored copy."""
    return "<u2" if max(encoder(tokenizer).whole.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents laid out in sequences of ``capacity`` tokens.

    ``docs`` needs doc_id, source and text; other columns are ignored. ``tokenizer`` is
    a tokenizer file that the executors can read. Each document's tokens, followed by
    ``end_id``, are cut where a sequence has taken the source's share, and lie in exactly
    one piece each. All sequences are full but the last, which is to be padded.

    Returns doc_id, source, start and length (tokens of the document before the piece, and
    in it), tokens (binary, little-endian unsigned 32-bit ids), doc_tokens, sequence_id and
    offset. A null or empty text is its end id alone; a null source is a source; rows that
    repeat a doc_id are separate documents; an empty table gives no rows.

    The sources of a mixture are taken to be few: their token totals, one number for each,
    are kept by every task.
    """
    staged = stored(tokenised(docs, tokenizer, end_id), "token-ids")
    parts = staged.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = stored(parts.withColumn("queued", F.coalesce(F.sum("tokens").over(before), F.lit(0))), "token-queues")
    totals = {r[0]: r[1] for r in queues.groupBy("source").agg(F.sum("tokens")).collect()}
    order = sorted(totals, key=lambda s: (s is not None, s or ""))
    number, small = {s: i for i, s in enumerate(order)}, id_type(tokenizer, end_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()  # of no more use once all texts are encoded
        schedule = Schedule([totals[s] for s in order], capacity)
        for batch in batches:
            rows, pieces = [], []
            for row, (source, at, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("source", "at", "ids")))):
                tokens = np.frombuffer(ids, small).astype("<u4")
                for sequence, offset, first, length in schedule.cuts(number[source], at, len(tokens)):
                    rows.append(row)
                    pieces.append((first - at, length, tokens[first - at:first - at + length].tobytes(), len(tokens), sequence, offset))
            start, length, tokens, total, sequence, offset = zip(*pieces) if pieces else [()] * 6
            of = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("source").take(of), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(tokens, pa.binary()), pa.array(total, pa.int64()),
                 pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                ["doc_id", "source", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
            hand_back_memory()

    placed = staged.alias("d").join(
        queues.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.part") == F.col("q.part")))
    placed = placed.select("doc_id", "d.source", (F.col("queued") + F.col("start_in_part")).alias("at"), "ids")
    kind = dict(docs.dtypes)["doc_id"]
    return placed.mapInArrow(cut, f"doc_id {kind}, source string, start bigint, length bigint, tokens binary, "
                                  "doc_tokens bigint, sequence_id bigint, offset bigint")


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack(corpus_table(spark, tables, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")
