"""Token counts of the sections of a text, as the tokens fall when it is encoded whole.

Encoding sections on their own gives other tokens than encoding the text they make up. Here
each text is encoded once, and its tokens are attributed to sections by their places. A token
that crosses a boundary counts for the section that holds most of its bytes, and for the earlier
one if they are equal. Tokens outside all sections are counted under section -1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.llm.byte_bpe import encode

COUNTS = "array<struct<section:int,n_tokens:long>>"


def join_fields(rows: DataFrame, fields: list[str], text: str = "text", sections: str = "sections", between: str = "\n") -> DataFrame:
    """Add one text made of several columns, and the byte spans of its fields. Null fields are empty."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields]
    at, spans = F.lit(0), []
    for value in values:
        end = at + F.octet_length(value)
        spans.append(F.struct(at.alias("start"), end.alias("end")))
        at = end + len(between.encode())
    return rows.withColumns({text: F.concat_ws(between, *values), sections: F.array(*spans)})


def line_sections(data: np.ndarray) -> np.ndarray:
    """Starts and ends of the lines of a text in bytes, each with its line feed."""
    ends = np.union1d(np.flatnonzero(data == ord("\n")) + 1, [len(data)] if len(data) else []).astype(np.int64)
    return np.stack([np.append(0, ends)[:len(ends)], ends], 1)


def attribute(ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """The section of each token. ``spans`` are sorted and don't overlap."""
    starts = np.append(0, ends)[:len(ends)]
    if not len(spans):
        return np.full(len(ends), -1)
    first = np.searchsorted(spans[:, 1], starts, "right")
    last = np.maximum(np.searchsorted(spans[:, 0], ends, "left") - 1, first)
    best, most = np.full(len(ends), -1), np.zeros(len(ends), np.int64)
    for step in range(int((last - first).max(initial=0)) + 1):
        at = np.minimum(first + step, len(spans) - 1)
        shared = np.where(first + step <= last, np.minimum(ends, spans[at, 1]) - np.maximum(starts, spans[at, 0]), 0)
        better = (shared > most) & (first + step < len(spans))
        best[better], most[better] = at[better], shared[better]
    return best


def section_tokens(docs: DataFrame, ranks_file: str, text: str = "text", sections: str | None = None, out: str = "section_tokens") -> DataFrame:
    """Add the number of tokens of each section that has any.

    ``sections`` names a column of byte spans (start, end), sorted and without overlap, as
    ``join_fields`` makes them; without it, each line is a section. Null texts have no tokens;
    with null sections all tokens lie outside.
    """
    kept = [c for c in docs.columns if c != out]
    held = docs.select(F.struct(*kept).alias("row"), F.coalesce(text, F.lit("")).alias("text"), (F.col(sections) if sections else F.lit(None)
                       .cast("array<struct<start:int,end:int>>")).alias("spans"))
    added = docs.sparkSession.createDataFrame([], f"`{out}` {COUNTS}").schema
    schema = T.StructType([*docs.select(*kept).schema, *added])
    kind = pa.list_(pa.struct({"section": pa.int32(), "n_tokens": pa.int64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans, ends = batch.column("text").cast(pa.binary()), batch.column("spans"), batch.column("token_ends")
            counts, sizes = [], [0]
            for k in range(len(batch)):
                if sections:
                    given = spans[k].values
                    cuts = np.stack([given.field(c).to_numpy() for c in (0, 1)], 1) if given is not None else np.zeros((0, 2), int)
                else:
                    cuts = line_sections(np.frombuffer(texts[k].as_buffer(), np.uint8))
                places = attribute(ends[k].values.to_numpy().astype(np.int64), cuts)
                section, times = np.unique(places, return_counts=True)
                counts.append((section, times))
                sizes.append(sizes[-1] + len(section))
            section, times = (np.concatenate([c[i] for c in counts] or [np.zeros(0, int)]) for i in (0, 1))
            values = pa.StructArray.from_arrays([pa.array(section, pa.int32()), pa.array(times, pa.int64())], fields=list(kind.value_type))
            lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([*batch.column("row").flatten(), lists], names=[*kept, out])

    return encode(held, ranks_file).mapInArrow(run, schema)
