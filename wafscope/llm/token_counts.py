"""Token counts of whole documents without building their token ids."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wafscope.llm.batches import text_slices, texts_of

#: No piece of the model holds a space after another character, so a text
#: falls apart exactly in front of every run of spaces (U+2581 counts as one).
PRE_TOKEN = re.compile("[ ▁]+[^ ▁]*")
#: Distinct pre-tokens a task remembers; it starts afresh beyond that.
REMEMBERED = 1_000_000


class PieceCounter:
    """Counts the pieces of each distinct pre-token once."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        # The model itself puts one space before a text; here it is explicit.
        frequencies = [Counter(PRE_TOKEN.findall(" " + text)) if text else {} for text in texts]
        if len(self.pieces) > REMEMBERED:
            self.pieces = {}
        new = list({token for found in frequencies for token in found if token not in self.pieces})
        self.pieces.update(zip(new, map(len, self.model.encode([token[1:] for token in new]))))
        self.pieces |= {" ": 1, "▁": 1}  # a text's last space; without its space nothing would be left to count
        pieces = self.pieces
        return [sum(n * pieces[token] for token, n in found.items()) for found in frequencies]


def count_tokens(docs: DataFrame, model_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``n_tokens`` of every row's whole text, as the SentencePiece model splits it.

    Each task counts the pieces of every distinct pre-token once, joins them to
    the pre-token frequencies of each document and sums.  Rows are neither
    shuffled nor dropped: a null id stays null, repeated rows each get their
    count, and null or empty texts have 0 tokens.  Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model_file)
        for batch in text_slices(batches, "text"):
            tokens = pa.array(counter.count(texts_of(batch, "text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], tokens], ["id", "n_bytes", "n_tokens"])

    text = F.col(text_column)
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                       F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_column))
