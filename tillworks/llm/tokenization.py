"""BPE encoding and decoding of a corpus. No step shuffles; only the tokenizer file is broadcast.

Each input row produces one output row, even if its id is null or duplicated. Empty input gives empty output, and
other columns are ignored.
"""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tillworks.llm.batches import map_slices
from tillworks.llm.columns import column, select_id_and_text
from tillworks.llm.word_bpe import WordBpe, tokenizer_for


def _select_valid_utf8_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return select_id_and_text(docs, id_col, text_col).withColumn(
        "text", make_valid_utf8("text")
    )


def _decode_sequences(
    tokenizer: WordBpe, sequences: pa.ListArray, spelled: bool
) -> pa.Array:
    offsets = sequences.offsets.to_numpy()
    ids = sequences.values[offsets[0] : offsets[-1]].fill_null(-1).to_numpy()
    texts = [
        tokenizer.decode(ids[start:end], spelled)
        for start, end in pairwise(offsets - offsets[0])
    ]
    return pa.array(texts, pa.string())


def encode(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and the token `ids` of its full text. Null or empty text gives an empty array.

    `tokenizer_json` is the content of a tokenizer file. Invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = tokenizer_for(broadcast_json.value).encode(batch["text"].to_pylist())
        return pa.record_batch({"id": batch["id"], "ids": ids})

    texts = _select_valid_utf8_texts(docs, id_col, text_col)
    return map_slices(texts, "text", encode_batch, "id long, ids array<int>").toDF(
        id_col, "ids"
    )


def decode(
    sequences: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    ids_col: str = "ids",
    spelled: bool = False,
) -> DataFrame:
    """Return each row's id and the `decoded` text of its token ids: the normalised words, separated by spaces.

    With `spelled`, the text lists the raw vocabulary tokens, which is what the `tokenizers` library returns for a
    file without a decoder. A null array decodes to an empty string; null and unknown token ids are skipped.
    """
    broadcast_json = sequences.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = _decode_sequences(
            tokenizer_for(broadcast_json.value), batch["ids"], spelled
        )
        return pa.record_batch({"id": batch["id"], "text": texts})

    ids_df = sequences.select(
        column(id_col).cast("long").alias("id"),
        column(ids_col).cast("array<int>").alias("ids"),
    )
    return map_slices(ids_df, "ids", decode_batch, "id long, text string").toDF(
        id_col, "decoded"
    )


def round_trip(
    docs: DataFrame,
    tokenizer_json: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    spelled: bool = False,
) -> DataFrame:
    """Encode and decode in one pass, returning each row's id, its `ids` and the `decoded` text a model will see."""
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def round_trip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizer = tokenizer_for(broadcast_json.value)
        ids = tokenizer.encode(batch["text"].to_pylist())
        return pa.record_batch(
            {
                "id": batch["id"],
                "ids": ids,
                "text": _decode_sequences(tokenizer, ids, spelled),
            }
        )

    texts = _select_valid_utf8_texts(docs, id_col, text_col)
    result = map_slices(
        texts, "text", round_trip_batch, "id long, ids array<int>, text string"
    )
    return result.toDF(id_col, "ids", "decoded")
