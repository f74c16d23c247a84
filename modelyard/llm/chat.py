"""Format conversations for fine-tuning, with a loss mask that selects assistant responses.

Each conversation is rendered as a single text and tokenized once. Turn delimiters are special
tokens, so no token crosses a turn boundary. The mask is derived from token offsets, using binary
search to find the tokens in each assistant span.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from modelyard.llm.batches import slice_batches
from modelyard.llm.corpus import text_or_empty
from modelyard.llm.subwords import (
    BYTE_TOKENIZER,
    CachingEncoder,
    resolve_tokenizer_path,
)

# Start and end tokens for each role.
CHAT_TEMPLATE = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Other roles are rendered with an explicit role name: [ROLE]tool[TEXT]...[/TEXT].
ROLE = "[ROLE]"
TEXT = "[TEXT]"
TEXT_END = "[/TEXT]"
SPECIAL_TOKENS = (
    *(token for pair in CHAT_TEMPLATE.values() for token in pair),
    ROLE,
    TEXT,
    TEXT_END,
)

FORMATTED_SCHEMA = "text string, ids array<int>, loss_mask array<boolean>"
DECODED_SCHEMA = (
    "turns array<struct<role string, text string>>, loss_text string, n_chars long"
)

_SPECIAL_TOKEN_REGEX = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ROLE_BY_START_TOKEN = {
    start_token: role for role, (start_token, _) in CHAT_TEMPLATE.items()
}


def _create_encoder(tokenizer: str | None) -> CachingEncoder:
    return CachingEncoder(
        resolve_tokenizer_path(tokenizer, BYTE_TOKENIZER), SPECIAL_TOKENS
    )


def _escape_control_strings(text: Column, control_strings: list[str]) -> Column:
    """Double existing backslashes and insert one after each control string's first character."""
    pattern = "|".join(rf"(?=\Q{control}\E)." for control in control_strings)
    return regexp_replace(text, rf"\\|{pattern}", r"$0\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _render_conversations(
    turns_df: DataFrame, control_strings: list[str], mask_end: bool
) -> DataFrame:
    """Return ``conv_id``, the rendered ``text``, and each turn's length and loss span."""
    role = coalesce(col("role"), lit(""))
    prefix = concat(
        lit(ROLE), _escape_control_strings(role, control_strings), lit(TEXT)
    )
    suffix = lit(TEXT_END)
    for name, (start_token, end_token) in CHAT_TEMPLATE.items():
        prefix = when(role == name, start_token).otherwise(prefix)
        suffix = when(role == name, end_token).otherwise(suffix)
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        (role == "assistant").alias("answers"),
        role.alias("role"),
        concat(
            prefix, _escape_control_strings(text_or_empty(), control_strings), suffix
        ).alias("text"),
    )
    grouped_df = turns_df.groupBy("conv_id").agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    prefix_len, suffix_len = map(len, CHAT_TEMPLATE["assistant"])

    def build_turn_layout(turn: Column) -> Column:
        length = F.length(turn["text"])
        loss_len = when(
            turn["role"] == "assistant",
            length - prefix_len - (0 if mask_end else suffix_len),
        )
        return array(length, lit(prefix_len), coalesce(loss_len, lit(0)))

    return grouped_df.select(
        "conv_id",
        array_join("turns.text", "").alias("text"),
        transform("turns", build_turn_layout).alias("layout"),
    )


def loss_mask(token_spans: np.ndarray, loss_spans: np.ndarray) -> np.ndarray:
    """Flag the tokens that overlap a loss span. Both inputs are sorted (start, end) rows."""
    loss_spans = loss_spans[loss_spans[:, 0] < loss_spans[:, 1]]
    start = np.searchsorted(token_spans[:, 1], loss_spans[:, 0], side="right")
    stop = np.searchsorted(token_spans[:, 0], loss_spans[:, 1], side="left")
    size = len(token_spans) + 1
    deltas = np.bincount(start, minlength=size) - np.bincount(stop, minlength=size)
    return np.cumsum(deltas)[:-1] > 0


def _encode(
    tokenizer: Tokenizer, text: str, layout: list
) -> tuple[np.ndarray, np.ndarray]:
    encoding = tokenizer.encode(text, add_special_tokens=False)
    length, prefix_len, loss_len = np.array(layout, np.int64).T
    start = np.cumsum(length) - length + prefix_len
    token_spans = np.array(encoding.offsets, np.int64)
    mask = loss_mask(token_spans, np.column_stack([start, start + loss_len]))
    return np.array(encoding.ids, np.int32), mask


def format_conversations(
    turns_df: DataFrame, tokenizer: str | None = None, mask_end: bool = False
) -> DataFrame:
    """Return one row per conversation with ``conv_id``, ``text``, ``ids`` and ``loss_mask``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are ordered by turn, nulls last. Ties put assistant rows last, then sort by role and
    rendered text. Rows are not deduplicated. A null role or text is treated as empty, and all rows
    with a null ``conv_id`` form one conversation. Each conversation is tokenized whole, so it must
    fit in a task's memory.

    Template and tokenizer special tokens are escaped inside texts to prevent turn injection. With
    ``mask_end``, the assistant's end token is also included in the loss, which teaches the model
    to stop. ``SPECIAL_TOKENS`` are assigned ids after the tokenizer's existing vocabulary.
    """
    encoder = _create_encoder(tokenizer)
    control_strings = [
        token.content for token in encoder.tokenizer.get_added_tokens_decoder().values()
    ]
    encoder_bc = encoder.broadcast(turns_df.sparkSession)
    schema = StructType(
        [turns_df.schema["conv_id"], *StructType.fromDDL(FORMATTED_SCHEMA)]
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder_bc.value.tokenizer.post_processor = (
            None  # Avoid trimming spaces from the offsets.
        )
        for batch in slice_batches(batches):
            rendered = zip(
                batch.column("text").to_pylist(), batch.column("layout").to_pylist()
            )
            ids, masks = zip(
                *(_encode(encoder_bc.value.tokenizer, *row) for row in rendered)
            )
            columns = [
                batch.column("conv_id"),
                batch.column("text"),
                pa.array(ids),
                pa.array(masks),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return _render_conversations(
        turns_df, sorted(control_strings), mask_end
    ).mapInArrow(encode_partition, schema)


def parse_turns(text: str) -> list[dict[str, str]]:
    """Parse a rendered conversation into the ``role`` and ``text`` of each turn."""
    parts = _SPECIAL_TOKEN_REGEX.split(text)
    turns, custom_role = [], ""
    for token, content in zip(parts[1::2], parts[2::2]):
        if token == ROLE:
            custom_role = unescape(content)
        elif token == TEXT or token in _ROLE_BY_START_TOKEN:
            turns.append(
                {
                    "role": _ROLE_BY_START_TOKEN.get(token, custom_role),
                    "text": unescape(content),
                }
            )
    return turns


def decode_conversations(
    formatted_df: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Reconstruct conversations from token ids and loss masks alone, to audit the model's input.

    Returns one row per conversation with ``conv_id``, ``turns``, the unescaped ``loss_text``
    selected by the mask, and the total length ``n_chars``. Exact if the tokenizer is lossless.
    """
    encoder_bc = _create_encoder(tokenizer).broadcast(formatted_df.sparkSession)
    schema = StructType(
        [formatted_df.schema["conv_id"], *StructType.fromDDL(DECODED_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def decode(ids: pa.Array) -> str:
        return encoder_bc.value.tokenizer.decode(
            ids.to_numpy().tolist(), skip_special_tokens=False
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, ids, mask in zip(*batch.columns):
                text = decode(ids.values)
                rows.append(
                    {
                        "conv_id": conv_id.as_py(),
                        "turns": parse_turns(text),
                        "loss_text": unescape(decode(ids.values.filter(mask.values))),
                        "n_chars": len(text),
                    }
                )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return formatted_df.select("conv_id", "ids", "loss_mask").mapInArrow(
        decode_partition, schema
    )
