"""Elias-Fano trie for one shard of an n-gram model (Pibiri and Venturini, 2017).

Level `k` stores the distinct `k`-grams in sorted order. Its `pointers` give the offset of each
n-gram's children in the next level. Its `words` hold each n-gram's last word id plus the last value
stored for the previous context. Both sequences are therefore monotonic, and looking up a word in a
context takes one successor search. Word ids start at 1; 0 terminates a shorter n-gram.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from textlens.llm import elias_fano
from textlens.llm.common.arrays import run_start_mask, lengths_to_offsets
from textlens.llm.elias_fano import EliasFano

NO_WORD = 0
# The smallest nonzero quantized probability is 10 ** -MAX_LOG10_RANGE.
MAX_LOG10_RANGE = 16

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Smoothing:
    """Interpolated n-gram smoothing and quantization of its terms.

    Uses `P(w | h) = (c(h w) + m P(w | shorter h)) / (c(h) + m)`, as in Witten-Bell smoothing, but
    estimates the number of distinct continuations `m` by Heaps' law: `strength * c(h) ** growth`.
    This requires no counts from other shards.

    Attributes:
        strength: Weight of the lower-order model for a context seen once.
        growth: Exponent, from 0 to 1, by which that weight scales with the context count.
        bits: Bits per quantized value. With 8, a probability of 0.1 has at most 4% error.
    """

    strength: float = 8.0
    growth: float = 0.7
    bits: int = 8

    def variety(self, context_counts: np.ndarray) -> np.ndarray:
        """Estimate `m`, the number of distinct continuations of each context."""
        return self.strength * np.maximum(context_counts, 1) ** self.growth

    def share(self, counts: np.ndarray, context_counts: np.ndarray) -> np.ndarray:
        """Return each n-gram's discounted probability, excluding the lower-order term."""
        return counts / (context_counts + self.variety(context_counts))

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight of each context, which is 1 for an unseen context."""
        return self.share(self.variety(context_counts), context_counts)

    def quantize(self, probs: np.ndarray) -> np.ndarray:
        """Quantize probabilities, with higher precision for larger values. 0 and 1 are exact."""
        max_code = 2**self.bits - 1
        steps = np.rint(
            (max_code - 1) * np.sqrt(np.minimum(-np.log10(probs) / MAX_LOG10_RANGE, 1))
        )
        return (max_code - steps).astype(np.min_scalar_type(max_code))

    def codebook(self) -> np.ndarray:
        """Return the lookup table from quantized code to probability."""
        return np.r_[
            0, 10 ** (-MAX_LOG10_RANGE * np.linspace(1, 0, 2**self.bits - 1) ** 2)
        ]


def build_trie(
    ngrams: Sequence[np.ndarray],
    counts: np.ndarray,
    first_word_counts: np.ndarray,
    smoothing: Smoothing,
) -> Arrays:
    """Build the trie levels from sorted, distinct n-grams, given as one column per word position.

    N-grams that share their first two words must all be passed together. `first_word_counts` holds
    the corpus-wide count of each n-gram's first word.
    """
    is_new_node = run_start_mask(ngrams[0])
    levels = {"words1": elias_fano.encode(ngrams[0][is_new_node])}
    nodes = np.cumsum(is_new_node) - 1
    context_counts = first_word_counts[is_new_node]
    for order, words in enumerate(ngrams[1:], 2):
        is_new_node = (is_new_node | run_start_mask(words)) & (words != NO_WORD)
        parents = nodes[is_new_node]
        last_words = words[is_new_node]
        node_counts = np.add.reduceat(
            counts * (words != NO_WORD), np.flatnonzero(is_new_node)
        )
        n_children = np.bincount(parents, minlength=len(context_counts))
        max_word_ids = np.zeros(len(context_counts), np.int64)
        np.maximum.at(max_word_ids, parents, last_words)

        discounted_probs = smoothing.share(node_counts, context_counts[parents])
        backoffs = smoothing.backoff(context_counts * (n_children > 0))
        levels[f"pointers{order - 1}"] = elias_fano.encode(
            lengths_to_offsets(n_children)
        )
        levels[f"backoffs{order - 1}"] = smoothing.quantize(backoffs)
        levels[f"words{order}"] = elias_fano.encode(
            lengths_to_offsets(max_word_ids)[parents] + last_words
        )
        levels[f"shares{order}"] = smoothing.quantize(discounted_probs)
        nodes = np.cumsum(is_new_node) - 1
        context_counts = node_counts
    return levels


def lookup_ngrams(levels: Arrays, ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Look up each n-gram in the trie.

    Returns:
        Quantized codes for the discounted probability of the leading bigram, then the context's
        backoff weight and the discounted probability for each later word. Missing entries are 0.
    """
    codes = np.zeros((2 * len(ngrams) - 2, len(ngrams[0])), np.int64)
    nodes, found = EliasFano(levels["words1"]).successor(ngrams[0])
    rows, nodes = np.flatnonzero(found), nodes[found]
    for order, query_words in enumerate(ngrams[1:], 2):
        pointers = EliasFano(levels[f"pointers{order - 1}"])
        words = EliasFano(levels[f"words{order}"])
        codes[2 * order - 4, rows] = levels[f"backoffs{order - 1}"][nodes]

        is_new_context = run_start_mask(nodes)
        contexts = nodes[is_new_context]
        context_indices = np.cumsum(is_new_context) - 1
        starts = pointers[contexts]
        ends = pointers[contexts + 1]
        bases = np.zeros(len(contexts), np.int64)
        bases[starts > 0] = words[starts[starts > 0] - 1]
        nodes, found = words.successor(bases[context_indices] + query_words[rows])
        found &= (nodes < ends[context_indices]) & (query_words[rows] != NO_WORD)
        rows, nodes = rows[found], nodes[found]
        codes[2 * order - 3, rows] = levels[f"shares{order}"][nodes]
    return codes[1:]


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    is_local = isinstance(file_system, fs.LocalFileSystem)
    return fs.LocalFileSystem(use_mmap=True) if is_local else file_system, path


def save_arrays(arrays: Arrays, uri: str) -> None:
    """Write the arrays to an Arrow file atomically, so that task retries are safe."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    file_system, path = _resolve_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)
    file_system.move(temp_path, path)


def load_arrays(uri: str) -> Arrays:
    """Load saved arrays as views, memory-mapping local files and downloading remote ones."""
    file_system, path = _resolve_uri(uri)
    batch = pa.ipc.open_file(file_system.open_input_file(path)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}
