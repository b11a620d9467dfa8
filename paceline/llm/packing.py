"""Token sequences for training, packed in several context sizes.

Every document goes to the smallest context size that holds it; longer ones are
cut at the largest. Windows are filled from the longest size down: a window
starts with the longest waiting document, its gap takes the longest ones that
fit, from shorter sizes too, and one more is cut to fill the last of it. So each
window is full, and its length is a power of two. Sequences of one size are
grouped into steps with the same number of tokens.

Each task packs the documents of its own partition as they stream by and holds
a bounded number of tokens at a time; only its last windows are shorter.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paceline.llm.tokens import BatchTokenizer

#: Tokens that wait in a task before windows are filled, and that remain for later ones.
_WAITING = 1 << 20
_REMAINING = 1 << 17


class Packer:
    """Fills windows with pieces of waiting documents.

    A piece is (document, start, ids); it is placed as a row of `rows`:
    (document, start, ids, document length, sequence, offset, context, step).
    """

    def __init__(self, longest: int, step_tokens: int, first_sequence: int = 0) -> None:
        self.longest, self.step_tokens = longest, step_tokens
        self.waiting: list[tuple[int, int, int, object, np.ndarray]] = []
        self.tokens, self.serial = 0, 0
        self.first = self.sequence = first_sequence
        self.made: Counter[int] = Counter()
        self.rows: list[tuple] = []

    def add(self, document: object, ids: np.ndarray) -> None:
        whole = len(ids) // self.longest * self.longest
        for start in range(0, whole, self.longest):
            self._emit([(document, start, ids[start : start + self.longest], len(ids))], self.longest)
        if len(ids) > whole:
            self._wait(document, whole, ids)
        if self.tokens >= _WAITING:
            self.fill(_REMAINING)

    def _wait(self, document: object, start: int, ids: np.ndarray) -> None:
        self.serial += 1
        insort(self.waiting, (len(ids) - start, self.serial, start, document, ids), key=lambda x: x[:2])
        self.tokens += len(ids) - start

    def fill(self, remaining: int = 0) -> None:
        """Fill windows until no more than `remaining` tokens wait."""
        while self.tokens > remaining:
            # the smallest context size for the longest document, or what is left
            size = min(1 << (self.waiting[-1][0] - 1).bit_length(), 1 << (self.tokens.bit_length() - 1), self.longest)
            gap, pieces = size, []
            while gap:
                at = bisect_right(self.waiting, gap, key=lambda x: x[0]) - 1
                length, _, start, document, ids = self.waiting.pop(max(at, 0))
                self.tokens -= length
                taken = min(length, gap)
                pieces.append((document, start, ids[start : start + taken], len(ids)))
                if taken < length:
                    self._wait(document, start + taken, ids)
                gap -= taken
            self._emit(pieces, size)

    def _emit(self, pieces: list[tuple], size: int) -> None:
        step, offset = self.made[size] * size // self.step_tokens, 0
        for document, start, ids, length in pieces:
            self.rows.append((document, start, ids.tobytes(), length, self.sequence, offset, size, self.first + step))
            offset += len(ids)
        self.made[size] += 1
        self.sequence += 1


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, longest: int = 4096, step_tokens: int = 1 << 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into full sequences; one row per piece of a document.

    Columns: id, start (the document's tokens before the piece), ids (its token
    ids, 4 little-endian bytes each), doc_tokens, sequence_id, offset in the
    sequence, context (the sequence's length, a power of two up to `longest`)
    and step: sequences with equal context and step belong together and hold
    `step_tokens` tokens, the last of a task fewer. Every document ends with
    `end_id`, so null and empty texts have that one token. Repeated rows are
    packed as documents of their own; other columns are ignored.
    """
    kind = dict(documents.dtypes)[id_column]
    names = [id_column, "start", "ids", "doc_tokens", "sequence_id", "offset", "context", "step"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(tokenizer_file)
        packer = Packer(longest, step_tokens, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], np.uint32)

        def done() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [()] * len(names)
            packer.rows = []
            types = [id_type, pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                for document, ids in zip(part.column(0).to_pylist(), tokenizer.encode(part.column(1)), strict=True):
                    packer.add(document, np.concatenate([ids, end]))
                if packer.rows:
                    yield done()
        packer.fill()
        if packer.rows:
            yield done()

    schema = f"`{id_column}` {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step long"
    return documents.select(id_column, text_column).mapInArrow(pack, schema)
