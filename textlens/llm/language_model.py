"""Score documents with a corpus-wide n-gram model stored in sharded Elias-Fano tries.

The model is not pruned, so it grows with the corpus and is never broadcast. Words are sharded by
hash and longer n-grams by their first two words. Each block of documents looks up its distinct
n-grams in those shards and interpolates the quantized probabilities they return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, isnull, when

from textlens.llm import elias_fano
from textlens.llm.common.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    mix64,
    lengths_to_offsets,
    row_sums,
    sorted_groups,
)
from textlens.llm.common.blocks import (
    Block,
    BlockTable,
    Columns,
    process_shard_requests,
    restore_request_order,
    map_shards,
    unpack_chunks,
)
from textlens.llm.common.documents import key_documents
from textlens.llm.common.texts import NON_WHITESPACE_PATTERN, TokenizedTexts
from textlens.llm.common.workspace import CheckpointWorkspace, store
from textlens.llm.elias_fano import EliasFano
from textlens.llm.ngram_trie import (
    NO_WORD,
    Arrays,
    Smoothing,
    build_trie,
    lookup_ngrams,
    load_arrays,
    save_arrays,
)
from textlens.plans.scratch import create_scratch_dir
from textlens.sources.documents import read_document, write_document
from textlens.sources.paths import is_missing_or_empty, resolve_path

# Hash of the end-of-document token, which is also the context for the next document's first word.
END_TOKEN = 0
SCORE_FIELDS = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class TaskSizes:
    """Settings that limit memory and shuffle usage. They do not affect the scores.

    Attributes:
        block_bytes: Bytes of text per block. Each block is held in memory by one task.
        tokens_per_shard: Training tokens per trie. Each trie is built in memory by one task.
        scoring_passes: Number of passes to split scoring into, to reduce shuffle storage.
    """

    block_bytes: int = 8_000_000
    tokens_per_shard: int = 1_200_000
    scoring_passes: int = 2


@dataclass(frozen=True)
class ShardFiles:
    """File metadata for a sharded table. `total` is the sum of its counts."""

    prefix: str
    n_shards: int
    empty: list[int]
    total: int

    def open(self, shard: int) -> Arrays | None:
        """Load a shard's arrays, or return None if the shard is empty."""
        return (
            None if shard in self.empty else load_arrays(f"{self.prefix}-{shard}.arrow")
        )


@dataclass(frozen=True)
class NgramModel:
    """Parameters and shard locations of a trained n-gram model."""

    order: int
    smoothing: Smoothing
    vocabulary: ShardFiles
    tries: ShardFiles
    n_types: int

    @property
    def n_tokens(self) -> int:
        """Number of training tokens, including one end token per document."""
        return self.vocabulary.total


def _build_token_block(rows: pa.Table) -> Block:
    """Dictionary-encode texts as distinct `words` and `tokens` indices, prepending an end token."""
    hashes, lengths = [np.array([END_TOKEN])], []
    for texts in rows["text"].chunks:
        words = TokenizedTexts.split(texts, NON_WHITESPACE_PATTERN)
        hashes.append(
            np.insert(
                (words.hashes() >> 1).view(np.int64), words.offsets[1:], END_TOKEN
            )
        )
        lengths.append(words.counts + 1)
    encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
    return {
        "no_id": rows["no_id"].to_numpy(),
        "id": rows["id"].to_numpy(),
        "lengths": np.concatenate(lengths),
        "tokens": encoded.indices.to_numpy(),
        "words": encoded.dictionary.to_numpy(),
    }


def _build_token_blocks(docs: DataFrame, sizes: TaskSizes) -> BlockTable:
    texts = key_documents(docs).select("key.no_id", "key.id", "text")
    return BlockTable.cut(texts, _build_token_block, sizes.block_bytes)


def _write_shards(
    chunks: DataFrame,
    n_keys: int,
    build_shard: Callable[[Columns, np.ndarray], Arrays],
    prefix: str,
    n_shards: int,
    sizes: TaskSizes,
) -> tuple[ShardFiles, int]:
    """Sum the last column grouped by the first `n_keys` columns, then build and save each shard.

    Returns:
        The shard file metadata and the number of distinct keys.
    """

    def write_shard(shard: int, batches: Iterator[pa.Table]) -> Iterator[Sequence]:
        merged = []
        for batch in batches:
            entries = np.concatenate([*merged, unpack_chunks(batch)], axis=1)
            unique_idx, groups = sorted_groups(*entries[:n_keys])
            merged = [
                np.vstack([entries[:-1, unique_idx], group_sums(entries[-1], groups)])
            ]
        *columns, counts = merged[0]
        save_arrays(build_shard(columns, counts), f"{prefix}-{shard}.arrow")
        yield [shard], [len(counts)], [counts.sum()]

    shard_stats = map_shards(
        chunks, write_shard, "id long, n_keys long, total long", sizes.tokens_per_shard
    )
    empty_ids_expr = collect_list(when(isnull("total"), col("id")))
    # Materialize the stats to release shuffle files that would otherwise stay on disk during scoring.
    with CheckpointWorkspace(chunks.sparkSession) as workspace:
        shards = workspace.spark.range(n_shards).join(
            workspace.store(shard_stats), "id", "left"
        )
        empty_ids, total, n_distinct = shards.agg(
            empty_ids_expr, F.sum("total"), F.sum("n_keys")
        ).first()
    return ShardFiles(prefix, n_shards, sorted(empty_ids), total or 0), n_distinct or 0


def _with_word_ids(
    blocks: BlockTable, vocabulary: ShardFiles, sizes: TaskSizes
) -> BlockTable:
    """Replace each block's word hashes with vocabulary IDs and add their training `counts`."""
    n_shards = vocabulary.n_shards

    def build_requests(block: Block) -> tuple[np.ndarray, Columns]:
        return block["words"] % n_shards, [block["words"]]

    def lookup_words(shard: int, columns: Columns) -> Columns:
        ids_and_counts = np.zeros((2, len(columns[0])), np.int64)
        arrays = vocabulary.open(shard)
        if arrays:
            indices, found = EliasFano(arrays["hashes"]).successor(columns[0])
            ids_and_counts[:, found] = (
                indices[found] * n_shards + shard + 1,
                arrays["counts"][indices[found]],
            )
        return ids_and_counts

    def apply_responses(block: Block, responses: pa.Table) -> Block:
        ids, counts = restore_request_order(responses, build_requests(block)[0], 2)
        return {**block, "words": ids, "counts": counts}

    return blocks.revise(
        process_shard_requests(
            blocks.send(build_requests), lookup_words, sizes.tokens_per_shard
        ),
        apply_responses,
    )


@dataclass(frozen=True)
class _BlockNgrams:
    """The distinct n-grams starting in a block. N-grams never extend past the end of a document."""

    words: Columns
    first_counts: np.ndarray
    shards: np.ndarray
    groups: np.ndarray

    @classmethod
    def of(cls, block: Block, order: int, n_shards: int) -> _BlockNgrams:
        tokens = block["tokens"]
        end_token = tokens[0]
        pad_token = len(block["words"])
        token_columns = [tokens[:-1], tokens[1:]]
        for _ in range(order - 2):
            is_past_end = (token_columns[-1] == end_token) | (
                token_columns[-1] == pad_token
            )
            token_columns.append(
                np.where(is_past_end, pad_token, np.roll(token_columns[-1], -1))
            )
        unique_idx, groups = sorted_groups(*token_columns)
        ids = np.append(block["words"], NO_WORD)
        words = [ids[column[unique_idx]] for column in token_columns]
        bigram_hashes = mix64(
            words[0].view(np.uint64) * GOLDEN_GAMMA + words[1].view(np.uint64)
        )
        shards = (bigram_hashes % n_shards).view(np.int64)
        return cls(words, block["counts"][token_columns[0][unique_idx]], shards, groups)


def train_model(
    docs: DataFrame,
    model_dir: str | None = None,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    sizes: TaskSizes = TaskSizes(),
) -> NgramModel:
    """Train an n-gram model on all rows. Null or empty text contributes only an end token.

    Tokens are split on ASCII whitespace, with A-Z lowercased, and identified by a 63-bit hash.

    Args:
        docs: Training documents. Duplicate rows are counted each time.
        model_dir: New or empty output directory that all executors can access through PyArrow.
            Defaults to a scratch directory that lasts for the lifetime of the application.
        order: Maximum n-gram length, at least 2.
        smoothing: Settings for estimating and quantizing probabilities.
        sizes: Settings that limit per-task memory usage.
    """
    if order < 2:
        raise ValueError(f"The order must be 2 or more, not {order}")
    if model_dir and not is_missing_or_empty(docs.sparkSession, model_dir):
        raise FileExistsError(f"{model_dir} is not empty, so it is left alone")
    file_system, path = resolve_path(
        docs.sparkSession, model_dir or create_scratch_dir(docs.sparkSession)
    )
    file_system.mkdirs(path)
    uri = file_system.makeQualified(path).toUri().toString()

    blocks = _build_token_blocks(docs, sizes)
    n_trie_shards = blocks.shard_count(sizes.tokens_per_shard)
    n_word_shards = blocks.shard_count(8 * sizes.tokens_per_shard)

    def count_words(block: Block) -> tuple[np.ndarray, Columns]:
        return block["words"] % n_word_shards, [
            block["words"],
            np.bincount(block["tokens"][1:]),
        ]

    def build_vocabulary_shard(columns: Columns, counts: np.ndarray) -> Arrays:
        return {"hashes": elias_fano.encode(columns[0]), "counts": counts}

    def count_ngrams(block: Block) -> tuple[np.ndarray, Columns]:
        ngrams = _BlockNgrams.of(block, order, n_trie_shards)
        return ngrams.shards, [
            *ngrams.words,
            ngrams.first_counts,
            np.bincount(ngrams.groups),
        ]

    def build_trie_shard(columns: Columns, counts: np.ndarray) -> Arrays:
        return build_trie(columns[:order], counts, columns[order], smoothing)

    vocabulary, n_types = _write_shards(
        blocks.send(count_words),
        1,
        build_vocabulary_shard,
        f"{uri}/words",
        n_word_shards,
        sizes,
    )
    blocks = _with_word_ids(blocks, vocabulary, sizes)
    tries, _ = _write_shards(
        blocks.send(count_ngrams),
        order,
        build_trie_shard,
        f"{uri}/grams",
        n_trie_shards,
        sizes,
    )
    blocks.close()
    model = NgramModel(order, smoothing, vocabulary, tries, n_types)
    write_document(docs.sparkSession, asdict(model), f"{path.toString()}/manifest")
    return model


def load_model(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load a model saved by `train_model` from its manifest, without reading the shards."""
    manifest = read_document(spark, f"{model_dir}/manifest")
    field_types = {
        "smoothing": Smoothing,
        "vocabulary": ShardFiles,
        "tries": ShardFiles,
    }
    return NgramModel(
        **manifest | {name: cls(**manifest[name]) for name, cls in field_types.items()}
    )


def score_documents(
    docs: DataFrame, model: NgramModel, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Score each row's full text, followed by an end token.

    Returns:
        One row per input row with `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens) and two
        log10 probabilities: `base_score` under a unigram model with add-0.5 smoothing (including
        the unknown token), and `score` under the full model. Null text is scored as empty text.
    """
    order = model.order
    smoothing = model.smoothing
    tries = model.tries
    n_codes = 2 * order - 3

    def build_requests(block: Block) -> tuple[np.ndarray, Columns]:
        ngrams = _BlockNgrams.of(block, order, tries.n_shards)
        return ngrams.shards, ngrams.words

    def lookup_codes(shard: int, words: Columns) -> Columns:
        levels = tries.open(shard)
        if not levels:
            return np.zeros((n_codes, len(words[0])), np.int64)
        unique_idx, groups = sorted_groups(*words)
        return lookup_ngrams(levels, [column[unique_idx] for column in words])[
            :, groups
        ]

    def score_block(block: Block, responses: pa.Table) -> Sequence:
        ngrams = _BlockNgrams.of(block, order, tries.n_shards)
        codebook = smoothing.codebook()
        codes = restore_request_order(responses, ngrams.shards, n_codes)
        prev_tokens = block["tokens"][:-1]
        tokens = block["tokens"][1:]
        unigram_probs = (block["counts"] + 0.5) / (
            model.n_tokens + 0.5 * (model.n_types + 1)
        )

        probs = smoothing.backoff(block["counts"])[prev_tokens] * unigram_probs[tokens]
        probs += codebook[codes[0]][ngrams.groups]
        for lag in range(1, order - 1):
            lagged_groups = np.roll(ngrams.groups, lag)
            backoffs = codebook[codes[2 * lag - 1]]
            ngram_probs = codebook[codes[2 * lag]]
            probs = (
                ngram_probs[lagged_groups]
                + np.where(backoffs > 0, backoffs, 1)[lagged_groups] * probs
            )

        offsets = lengths_to_offsets(block["lengths"])
        return (
            pa.array(block["id"], mask=block["no_id"]),
            block["lengths"],
            row_sums((block["counts"] > 0)[tokens], offsets),
            row_sums(np.log10(unigram_probs)[tokens], offsets),
            row_sums(np.log10(np.minimum(probs, 1)), offsets),
        )

    blocks = _with_word_ids(_build_token_blocks(docs, sizes), model.vocabulary, sizes)
    scores = []
    for batch in blocks.parts(sizes.scoring_passes):
        responses = process_shard_requests(
            batch.send(build_requests), lookup_codes, sizes.tokens_per_shard
        )
        scores.append(store(batch.meet(responses, score_block, SCORE_FIELDS)))
    blocks.close()
    return reduce(DataFrame.union, scores)
