"""Packing documents into sequences of power-of-two lengths."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrow import columns, slices
from staylens.llm.tokens import WordIds, read_tokenizer

#: Text bytes tokenised at once; pieces of text that repeat within them are looked up once.
SLICE_BYTES = 4 << 20


def pack_documents(docs: DataFrame, tokenizer: str, longest: int = 4096, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cuts documents into pieces whose lengths are powers of two, each a sequence of its own.

    A document's token ids, followed by `end_id`, are cut into as many pieces of `longest` ids as
    fit and one piece for each binary digit of the rest, the larger ones first (Pouransari et al.,
    2024). No sequence holds parts of two documents and none needs padding. Batches are drawn from
    one `bucket`, the length of a piece; write the result with partitionBy("bucket") for that.

    Returns for each piece doc_id, start (ids of the document before it), length, ids (32-bit
    little-endian), doc_tokens (of the document, with the end), sequence_id, offset (always 0) and
    bucket. Null or empty texts give the single id `end_id`; repeated rows are packed each.
    """
    if longest & (longest - 1):
        raise ValueError(f"longest has to be a power of two, not {longest}")
    docs = columns(docs, id_col, text_col)
    model = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    end = np.uint32(end_id).tobytes()

    def cut(batches):
        encode = WordIds(model.value)
        for batch in slices(batches, limit=SLICE_BYTES):
            rows, start, length, ids, total = [], [], [], [], []
            for row, held in enumerate(encode(batch.column(1))):
                held += end
                n, at = len(held) // 4, 0
                for size in piece_lengths(n, longest):
                    rows.append(row), start.append(at), length.append(size), total.append(n)
                    ids.append(held[4 * at : 4 * (at + size)])
                    at += size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), *(pa.array(x, pa.int64()) for x in (start, length)), pa.array(ids, pa.binary()), pa.array(total, pa.int64())],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long"), "bucket": F.col("length")})


def piece_lengths(n: int, longest: int) -> list[int]:
    """The lengths into which n ids are cut."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
