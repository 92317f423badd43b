"""Token counts per document section or field, computed by offset mapping.

Tokenizing each part of a text separately changes the tokens at the boundaries, so the counts would
not sum to what a model sees. Instead, each document is tokenized once and the tokens' character
spans are joined to the parts' spans. Both sides are in the same task and the tokens are sorted, so
the interval join is a binary search and requires no shuffle.

A token that crosses a boundary is attributed to the part containing its ``first``, ``middle`` or
``last`` character, depending on ``rule``. For an even-length token, ``middle`` uses the earlier of
the two middle characters. If the parts cover the text without overlap, their counts sum to the
document total under every rule.
"""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.llm.corpus import clean_text, read_table, select_texts
from showtally.llm.tasks import (
    Batches,
    sizes_to_offsets,
    list_parts,
    map_batches,
    iter_text_chunks,
)
from showtally.llm.tokenizing import read_tokenizer, get_worker_encoder

SENTENCE_END_PATTERN = r"[.!?] +|\n"

_ANCHOR_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: starts + (ends - starts - 1) // 2,
    "last": lambda starts, ends: ends - 1,
}
_SPAN_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long, "
    "n_tokens long, n_crossing long, doc_tokens long"
)


def count_span_tokens(
    documents: DataFrame,
    spans: Column,
    rule: str = "middle",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count tokens per input row and span, given an array of ``struct<name, start, end>``.

    ``section`` is the span's array index, ``n_tokens`` its token count under ``rule``,
    ``n_crossing`` the number of tokens only partly inside it, and ``doc_tokens`` the document total.

    Spans are zero-based, end-exclusive code point ranges. They may overlap or leave gaps, and are
    clipped to the text. A null bound defaults to the start or end of the text, and a reversed span
    is empty. A row without spans gets one unnamed span covering its full text. Null ids and
    duplicate rows are preserved, and null text is treated as empty.
    """
    df = documents.select(
        F.col("doc_id").cast("long"),
        clean_text(F.col("text")).alias("text"),
        spans.alias("spans"),
    )

    def make_span(name: Column, start: Column, end: Column) -> Column:
        return F.struct(
            name.cast("string").alias("name"),
            F.coalesce(start.cast("long"), F.lit(0)).alias("start"),
            F.coalesce(end.cast("long"), F.octet_length("text")).alias("end"),
        )

    input_spans = F.transform(
        "spans", lambda span: make_span(span["name"], span["start"], span["end"])
    )
    default_spans = F.array(make_span(*[F.lit(None)] * 3))
    df = df.withColumn(
        "spans", F.when(F.size("spans") > 0, input_spans).otherwise(default_spans)
    )
    return _attribute_tokens_to_spans(
        df, lambda chunk: chunk["spans"], rule, tokenizer_path
    )


def count_field_tokens(
    documents: DataFrame,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Like ``count_span_tokens``, with one span per field after concatenating with ``separator``.

    Each separator belongs to the preceding field, and null fields are treated as empty.
    """
    parts = [clean_text(documents[name]) for name in fields]
    parts = [F.concat(part, F.lit(separator)) for part in parts[:-1]] + parts[-1:]
    spans, start = [], F.lit(0)
    for name, part in zip(fields, parts):
        end = start + F.length(part)
        spans.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    concatenated = documents.select("doc_id", F.concat(*parts), F.array(*spans))
    concatenated = concatenated.toDF("doc_id", "text", "spans")
    return count_span_tokens(concatenated, F.col("spans"), rule, tokenizer_path)


def count_section_tokens(
    documents: DataFrame,
    end_pattern: str = SENTENCE_END_PATTERN,
    rule: str = "middle",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Like ``count_span_tokens``, for unnamed sections terminated by a Python regex match.

    The last section extends to the end of the text, so an empty text has one empty section.
    """
    pattern = re.compile(end_pattern)

    def find_section_ends(text: str) -> list[int]:
        ends = [match.end() for match in pattern.finditer(text)]
        return ends if ends[-1:] == [len(text)] else [*ends, len(text)]

    def build_section_spans(chunk: pa.RecordBatch) -> pa.Array:
        ends, offsets = list_parts(
            pa.array(map(find_section_ends, chunk["text"].to_pylist()))
        )
        starts = np.roll(ends.to_numpy(), 1)
        starts[offsets[:-1]] = 0
        field_arrays = [pa.nulls(len(ends), pa.string()), starts, ends]
        spans = pa.StructArray.from_arrays(field_arrays, ["name", "start", "end"])
        return pa.ListArray.from_arrays(offsets, spans)

    return _attribute_tokens_to_spans(
        select_texts(documents), build_section_spans, rule, tokenizer_path
    ).drop("name")


def _attribute_tokens_to_spans(
    df: DataFrame,
    get_spans: Callable[[pa.RecordBatch], pa.Array],
    rule: str,
    tokenizer_path: str | None,
) -> DataFrame:
    if rule not in _ANCHOR_RULES:
        raise ValueError(f"the rule must be one of {', '.join(_ANCHOR_RULES)}")
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def count_tokens(batches: Batches) -> Iterator[dict]:
        for chunk in iter_text_chunks(batches):
            starts, ends, token_offsets = get_worker_encoder(
                broadcast_tokenizer.value
            ).spans(chunk["text"])
            spans, span_offsets = list_parts(get_spans(chunk))
            doc_indices = np.repeat(np.arange(len(chunk)), np.diff(span_offsets))
            lengths = pc.utf8_length(chunk["text"]).to_numpy()
            span_starts = np.clip(
                spans.field("start").to_numpy(), 0, lengths[doc_indices]
            )
            span_ends = np.clip(
                spans.field("end").to_numpy(), span_starts, lengths[doc_indices]
            )
            doc_starts = sizes_to_offsets(lengths)[doc_indices]
            yield {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "section": np.arange(len(doc_indices)) - span_offsets[doc_indices],
                "name": spans.field("name"),
                "start": span_starts,
                "end": span_ends,
                "doc_tokens": np.diff(token_offsets)[doc_indices],
                **_interval_join(
                    starts, ends, span_starts + doc_starts, span_ends + doc_starts, rule
                ),
            }

    return map_batches(df, count_tokens, _SPAN_COUNTS_SCHEMA)


def _interval_join(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    rule: str,
) -> dict[str, np.ndarray]:
    anchors = _ANCHOR_RULES[rule](
        token_starts, np.maximum(token_ends, token_starts + 1)
    )
    num_overlapping = token_starts.searchsorted(span_ends) - token_ends.searchsorted(
        span_starts, "right"
    )
    num_contained = np.maximum(
        token_ends.searchsorted(span_ends, "right")
        - token_starts.searchsorted(span_starts),
        0,
    )
    return {
        "n_tokens": anchors.searchsorted(span_ends) - anchors.searchsorted(span_starts),
        "n_crossing": np.where(
            span_starts < span_ends, num_overlapping - num_contained, 0
        ),
    }


def query_sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sentence token counts for each document, for truncating to a token budget."""
    return count_section_tokens(read_table(spark, data_dir, "documents"), rule="last")
