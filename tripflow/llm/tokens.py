"""Token counts of whole texts under a published tokenizer.

The driver reads the tokenizer's file and ships its bytes with the task, so
executors need no copy of it. Texts are encoded in Arrow functions that return
lengths only, in batches of about equal bytes. They are cut where the tokenizer
can have no token across the cut, so a piece has the same number of tokens
wherever it stands, and a worker encodes a repeated piece only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.batches import texts
from tripflow.sources.files import load_table

BATCH_BYTES = 1 << 18
PIECE_CHARS = 1 << 16
#: Characters of pieces whose lengths a worker remembers before it starts afresh.
KNOWN_CHARS = 1 << 24
#: Tokens that fit the model's window.
TOKEN_LIMIT = 1024

# A single space before a plain letter begins a new pre-token, whatever follows.
_SAFE_CUT = re.compile(r"(?<=[A-Za-z0-9.,;:!?]) (?=[A-Za-z])")
_CUT_BEFORE_SPACE = re.compile(r"(?<=[A-Za-z0-9.,;:!?])(?= [A-Za-z])")


def pieces(text: str, keep_space: bool = True, most: int = PIECE_CHARS) -> list[str]:
    """``text`` cut at safe spaces into pieces of about ``most`` characters.

    A stretch without a safe space stays whole, however long it is.
    """
    out, at = [], 0
    while len(text) - at > most:
        cut = _SAFE_CUT.search(text, at + most)
        if cut is None:
            break
        out.append(text[at:cut.start()])
        at = cut.start() if keep_space else cut.end()
    return [*out, text[at:]]


def _encoder(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens."""
    if name.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_proto=data)
        return lambda batch: [len(ids) for ids in model.encode(batch, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    model = Tokenizer.from_str(data.decode())
    model.no_truncation()
    model.no_padding()
    return lambda batch: [len(e) for e in model.encode_batch_fast(batch, add_special_tokens=False)]


class _Lengths:
    """Numbers of tokens of pieces, each encoded when it is first met."""

    def __init__(self, encode: Callable[[list[str]], list[int]]):
        self.encode, self.known, self.chars = encode, {}, 0

    def totals(self, texts: list[list[str]]) -> list[int]:
        """The number of tokens of each list of pieces."""
        if self.chars > KNOWN_CHARS:
            self.known, self.chars = {}, 0
        new = [piece for piece in set().union(*texts) if piece not in self.known]
        self.known.update(zip(new, self.encode(new)))
        self.chars += sum(map(len, new))
        return [sum(map(self.known.__getitem__, text)) for text in texts]


@lru_cache(maxsize=1)
def _lengths(name: str, data: bytes) -> _Lengths:
    """One memory of lengths for all tasks that a worker runs."""
    return _Lengths(_encoder(name, data))


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of each row of ``documents``.

    ``tokenizer_path`` names a ``.json`` file of tokenizers or a ``.model``
    file of sentencepiece. No begin, end or padding tokens are added. A null
    text counts as empty; repeated rows each give a row; other columns are
    ignored.
    """
    name = os.path.basename(tokenizer_path)
    with open(tokenizer_path, "rb") as file:
        data = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_space = not name.endswith(".model")
        lengths, cut = _lengths(name, data), _CUT_BEFORE_SPACE if keep_space else _SAFE_CUT
        for batch in batches:
            column = pc.fill_null(batch.column("text"), "")
            tokens = np.zeros(len(column), dtype=np.int64)
            rows, waiting, size = [], [], 0

            def flush() -> None:
                np.add.at(tokens, rows, lengths.totals(waiting))
                rows.clear()
                waiting.clear()

            for row, text in enumerate(column):
                for piece in pieces(text.as_py(), keep_space):
                    rows.append(row)
                    waiting.append(cut.split(piece))
                    size += len(piece)
                    if size >= BATCH_BYTES:
                        flush()
                        size = 0
            if waiting:
                flush()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(column).cast(pa.int64()), pa.array(tokens),
                 pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return texts(documents).mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under the 50,000-entry byte-level BPE vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(load_table(spark, root, "documents"), path)
