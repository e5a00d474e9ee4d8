"""Byte-level BPE tokenization that encodes each distinct word only once per corpus.

Blocks of documents are split into pre-tokens. Each block is exploded into one row per distinct word
and retains the word positions. Words are deduplicated across the corpus and encoded, then the token
IDs are joined back and reassembled within each block. Texts and positions are never shuffled, and
even the most frequent word produces only one row per block.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    from_json,
    get,
    lit,
    make_valid_utf8,
    raise_error,
    transform,
)

from textlens.llm.common.arrays import lengths_to_offsets
from textlens.llm.common.blocks import Block, BlockTable
from textlens.llm.common.documents import key_documents
from textlens.llm.common.texts import (
    to_binary_array,
    bytes_and_offsets,
    dictionary_encode,
    to_list_array,
    slice_by_size,
)
from textlens.llm.common.workspace import CheckpointWorkspace, store
from textlens.llm.pretokens import character_classes, split_pretokens

BLOCK_BYTES = 32_000_000
TOKENS_PER_SLICE = 500_000
# Token IDs are joined back in this many sequential passes to reduce shuffle disk usage.
N_JOIN_PASSES = 2
WORD_FIELDS = "block long, slot int, word binary"


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary mapping each token's bytes to its merge rank, which is also its ID."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        """Load a local `.tiktoken` file. The file is only needed on the driver."""
        with open(path, "rb") as file:
            pairs = [line.split() for line in file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def token_table(self) -> Column:
        """Build a constant array of token bytes indexed by token ID, with null for unused IDs."""
        tokens = {
            rank: base64.b64encode(token).decode() for token, rank in self.ranks.items()
        }
        tokens_json = json.dumps([tokens.get(rank) for rank in range(max(tokens) + 1)])
        return from_json(lit(tokens_json), "array<binary>")


def _encode_word(word_col: str, tokenizer: Tokenizer) -> Column:
    """Apply BPE merges to each word's bytes without further pre-tokenization."""

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = tiktoken.Encoding(
            "words",
            pat_str=r"(?s).+",
            mergeable_ranks=tokenizer.ranks,
            special_tokens={},
        )
        for words in batches:
            yield pa.array(
                map(encoder.encode_ordinary, words.to_pylist()), pa.list_(pa.int32())
            )

    return encode_batches(col(word_col).cast("string"))


def _build_word_blocks(df: DataFrame, block_bytes: int) -> BlockTable:
    """Build dictionary-encoded blocks, where `slots` maps each position to a distinct word."""
    classes = character_classes()

    def build(table: pa.Table) -> Block:
        words, lengths = zip(
            *(split_pretokens(texts, classes) for texts in table["text"].chunks)
        )
        distinct_words, word_indices = dictionary_encode(pa.chunked_array(words))
        # Sort by descending frequency, then alphabetically, so the indices and words compress best.
        sort_keys = pa.table(
            {"rarity": -np.bincount(word_indices), "word": distinct_words}
        )
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        word_bytes, offsets = bytes_and_offsets(distinct_words.take(order))
        return {
            "no_id": table["no_id"].to_numpy(),
            "id": table["id"].to_numpy(),
            "lengths": np.concatenate(lengths),
            "slots": np.argsort(order).astype(np.int32)[word_indices],
            "spellings": word_bytes,
            "word_lengths": np.diff(offsets),
        }

    text = make_valid_utf8("text").alias("text")
    return BlockTable.cut(
        key_documents(df).select("key.no_id", "key.id", text), build, block_bytes
    )


def _explode_words(number: int, block: Block) -> Sequence:
    words = to_binary_array(
        block["spellings"], lengths_to_offsets(block["word_lengths"])
    )
    return np.full(len(words), number), np.arange(len(words)), words


def _reassemble(block: Block, encoded: pa.Table) -> Sequence:
    ids_by_slot = encoded.sort_by("slot")["ids"].combine_chunks()
    offsets = lengths_to_offsets(block["lengths"])
    chunks = []
    for doc_slice in slice_by_size(block["lengths"], TOKENS_PER_SLICE):
        bounds = offsets[doc_slice.start : doc_slice.stop + 1]
        tokens = ids_by_slot.take(block["slots"][bounds[0] : bounds[-1]])
        chunks.append(
            to_list_array(tokens.values, tokens.offsets.to_numpy()[bounds - bounds[0]])
        )
    return pa.array(block["id"], mask=block["no_id"]), pa.chunked_array(chunks)


def encode(
    df: DataFrame, tokenizer: Tokenizer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, matching tiktoken without special tokens.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, so `doc_id` may be null or duplicated. `block_bytes` only limits memory
    usage per task.
    """
    blocks = _build_word_blocks(df, block_bytes)
    words_df = blocks.rows(_explode_words, WORD_FIELDS).select("word").distinct()
    with CheckpointWorkspace(df.sparkSession) as workspace:
        lookup_df = words_df.withColumn("ids", _encode_word("word", tokenizer))
        lookup_df = workspace.store_bucketed(lookup_df, "word")
        joined_dfs = [
            store(
                part.rows(_explode_words, WORD_FIELDS)
                .join(lookup_df, "word")
                .drop("word")
            )
            for part in blocks.parts(N_JOIN_PASSES)
        ]
    encoded_df = reduce(DataFrame.union, joined_dfs)
    return blocks.meet(encoded_df, _reassemble, "doc_id long, token_ids array<int>")


def decode(token_ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ID arrays to bytes. A null array returns null; an unknown ID fails the job.

    This is a map-side join against the token lookup table. The table has a fixed size, so it is
    sent to every task. Indexing it by ID preserves token order and avoids a shuffle.
    """
    lookup = tokenizer.token_table().cast("array<string>")
    id_error = raise_error("A token id is null or not in the tokenizer")
    tokens = transform(
        token_ids, lambda token_id: coalesce(get(lookup, token_id), id_error)
    )
    return array_join(tokens, "").cast("binary")
