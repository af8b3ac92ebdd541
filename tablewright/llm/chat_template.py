"""Format canonical turns as ChatML with a loss mask, and parse them back.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Within the text, any ``<`` followed by zero or
more backslashes and ``|`` is escaped with an extra backslash. This escapes every control token, is
reversible, and leaves ordinary text unchanged. Roles are percent-encoded.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import lengths_to_offsets

START, END = "<|im_start|>", "<|im_end|>"


def format_chats(
    chats: DataFrame, loss_role: str = "assistant", key: Sequence[str] = ("conv_id",)
) -> DataFrame:
    """Format each ``(*key, turns)`` row as ChatML, returning ``(*key, text, loss_spans)``.

    ``loss_spans`` holds the ``(start, end)`` code point offsets, end exclusive, of the text of each
    ``loss_role`` turn. Null roles and texts are treated as empty, and null or empty ``turns``
    produce an empty text. Rows are formatted independently regardless of id, other columns are
    ignored, and empty input produces an empty result. Concatenating the texts of a conversation's
    parts gives the text of the full conversation.
    """

    def format_turn(turn: Column) -> Column:
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.struct(
            F.concat(F.lit(START), F.url_encode(role), F.lit("\n")).alias("head"),
            escape_control_tokens(text).alias("body"),
            (role == loss_role).alias("bears_loss"),
        )

    def build_loss_span(part: Column, turn_end: Column) -> Column:
        end = turn_end - len(f"{END}\n")
        span = F.struct((end - F.length(part["body"])).alias("start"), end.alias("end"))
        return F.when(part["bears_loss"], span)

    parts = F.transform(F.coalesce("turns", F.array()), format_turn)
    blocks = F.transform(
        "parts", lambda p: F.concat(p["head"], p["body"], F.lit(f"{END}\n"))
    )
    end_offsets = F.arrow_udf(_compute_cumulative_sums, "array<long>")(
        F.transform(blocks, F.length)
    )
    offsets_df = chats.select(*key, parts.alias("parts")).withColumn(
        "ends", end_offsets
    )
    return offsets_df.select(
        *key,
        F.array_join(blocks, "").alias("text"),
        F.array_compact(F.zip_with("parts", "ends", build_loss_span)).alias(
            "loss_spans"
        ),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse ChatML text back into an array of ``(role, text)``."""

    def parse_turn(block: Column) -> Column:
        header_end = F.instr(block, "\n")
        role = F.substring(block, len(START) + 1, header_end - len(START) - 1)
        content = unescape(F.substr(block, header_end + 1))
        return F.struct(F.url_decode(role).alias("role"), content.alias("text"))

    return F.transform(F.array_remove(F.split(text, rf"\Q{END}\E\n"), ""), parse_turn)


def extract_loss_texts(text: Column | str, loss_spans: Column | str) -> Column:
    """Return an array with the unescaped text of each loss span."""
    return F.transform(
        F.arrow_udf(_slice_spans, "array<string>")(text, loss_spans), unescape
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape ChatML control tokens in ``text``."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape_control_tokens``."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


# These two are Arrow UDFs because the SQL equivalents take quadratic time in the number of turns.
def _compute_cumulative_sums(lists: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(lists).to_numpy()
    offsets = lengths_to_offsets(lengths)
    prefix_sums = lengths_to_offsets(lists.flatten().to_numpy())
    return pa.ListArray.from_arrays(
        offsets, prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths)
    )


def _slice_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip((text.as_py() or "" for text in texts), spans.to_pylist())
    substrings = (
        [text[span["start"] : span["end"]] for span in row_spans or []]
        for text, row_spans in rows
    )
    return pa.array(substrings, pa.list_(pa.string()))
