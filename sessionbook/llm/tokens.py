"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sessionbook.llm.arrays import (
    counts_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from sessionbook.llm.frames import (
    Batches,
    map_batches,
    iter_text_chunks,
    valid_utf8_text,
)

# Pre-tokenization pattern for byte-level BPE. Whitespace is first consumed in fixed-size chunks,
# because a run of a million characters would overflow the regex engine's stack.
_SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?:\s{256}(?=\s\s))*+\s+(?!\S)|\s"
)


class BytePairs(NamedTuple):
    """The vocabulary of a byte-level BPE tokenizer."""

    ranks: dict[bytes, int]
    special_tokens: dict[str, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "BytePairs":
        """Read a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Its merges are later applied by ``tiktoken``, which gives the same ids five times as fast.
        A file for which it would not is refused. Executors do not need the file.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        if (
            config["normalizer"]
            or model["type"] != "BPE"
            or pre_tokenizer | required_settings != pre_tokenizer
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merged_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        if merged_ids != sorted(set(merged_ids)):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")

        # The vocabulary maps printable non-space bytes to themselves and the rest to U+0100 onward.
        printable_bytes = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        remapped_bytes = [byte for byte in range(256) if byte not in printable_bytes]
        codepoint_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ranks = {
            token.translate(codepoint_to_byte).encode("latin-1"): rank
            for token, rank in model["vocab"].items()
            if token not in special_tokens
        }
        return cls(ranks, special_tokens)

    def encoding(self) -> tiktoken.Encoding:
        """Return an encoder for this vocabulary."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special_tokens,
        )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: BytePairs, max_length: int, eos_id: int
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each document's pieces.

    Each document is tokenized and terminated with ``eos_id``; null text is treated as empty. Only
    documents longer than ``max_length`` are split, and every piece but the first is full. ``ids``
    holds little-endian uint32 values. Each row is treated as a separate document regardless of its
    id, and other columns are dropped.
    """

    def tokenize_batches(batches: Batches) -> Batches:
        encode = vocabulary.encoding().encode_to_numpy
        eos = np.array([eos_id], "<u4")
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].fill_null("").to_pylist()
            tokens = [encode(text, allowed_special="all") for text in texts]
            token_ids = np.concatenate(
                [part for doc_tokens in tokens for part in (doc_tokens, eos)],
                dtype="<u4",
            )
            doc_lengths = np.array([len(doc_tokens) + 1 for doc_tokens in tokens])
            yield _build_pieces_batch(
                chunk["doc_id"], token_ids, doc_lengths, max_length
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        docs.select(col("doc_id").cast("long"), valid_utf8_text()),
        tokenize_batches,
        schema,
    )


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_length)
    rows = offsets_to_row_indices(counts_to_offsets(n_pieces))
    piece_indices = concat_ranges(0, n_pieces)
    ends = doc_lengths[rows] - (n_pieces[rows] - 1 - piece_indices) * max_length
    starts = np.maximum(ends - max_length, 0)
    offsets = (token_ids.itemsize * counts_to_offsets(ends - starts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.BinaryArray.from_buffers(pa.binary(), len(rows), buffers),
        }
    )
