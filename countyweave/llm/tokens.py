"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from countyweave.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    limit_arrow_batch_size,
    get_text_buffers,
    slice_texts,
)

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
MAX_WORD_LENGTH = 1024
# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into the fewest pieces of at most ``max_length`` tokens.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` offset in the document, ``length`` and
    ``ids`` as little-endian uint32. Only a document's first piece can be partial. No shuffle is required, and the
    tokenizer JSON is serialized with the tasks, so the file only needs to exist on the driver.

    A null or empty text produces only ``end_id``. Each row is tokenized independently and without truncation,
    including duplicates and rows with a null id. Empty input returns no rows. Other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("A piece must have room for a token.")
    limit_arrow_batch_size(docs.sparkSession)
    definition = Path(tokenizer_file).read_text("utf-8")
    tokenize_batches = partial(
        _piece_batches, definition=definition, end_id=end_id, max_length=max_length
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


class BatchEncoder:
    """Encoder that matches the output of a ``tokenizers`` definition but encodes each distinct word once per batch.

    Plain byte-level BPE never merges across the boundary before a word's leading space, so texts can be split
    there. Distinct words are encoded with the faster ``tiktoken``, using the same vocabulary. Very long
    segments and all other tokenizer types fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._tokenizer = None
        config = json.loads(definition)
        ranks = _byte_ranks(config)
        self.merger = None
        if ranks is None:
            return
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.merger = tiktoken.Encoding(
            "words",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        vocab = ranks | {
            content.encode(): token_id for content, token_id in added_tokens.items()
        }
        self.token_bytes = np.zeros(max(vocab.values()) + 1, np.int32)
        self.token_bytes[list(vocab.values())] = [len(token) for token in vocab]
        is_word_start = [
            bytes([byte]).isalnum()
            or (byte >= 0xC0 and byte not in WHITESPACE_LEAD_BYTES)
            for byte in range(256)
        ]
        self.opens_word = np.array(is_word_start)

    @property
    def tokenizer(self) -> Tokenizer:
        """The fallback ``tokenizers`` tokenizer, loaded lazily to save memory."""
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and their offsets: each text's start, then the final end."""
        if self.merger is None:
            encoded = self._encode_each(texts.fill_null(""))
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        content, offsets = get_text_buffers(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = (content[:-1] == ord(" ")) & self.opens_word[content[1:]]
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(content, boundaries).dictionary_encode()
        dictionary = segments.dictionary.cast(pa.large_string())
        dict_bytes, dict_offsets = get_text_buffers(dictionary)
        sizes = np.diff(dict_offsets)
        second_bytes = dict_bytes.take(dict_offsets[:-1] + 1, mode="clip")
        is_word = (
            (dict_bytes[dict_offsets[:-1]] == ord(" "))
            & self.opens_word[second_bytes]
            & (sizes > 1)
            & (sizes <= MAX_WORD_LENGTH)
        )
        token_lookup = pa.concat_arrays(
            [
                self._merge(dictionary.filter(is_word)),
                self._encode_each(dictionary.filter(~is_word)),
            ]
        )
        lookup_idx = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        encoded = token_lookup.take(lookup_idx[segments.indices.to_numpy()])
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode the concatenated words in one call, then split the ids per word using token byte lengths."""
        content, offsets = get_text_buffers(words)
        ids = self.merger.encode_to_numpy(
            content.tobytes().decode(), allowed_special="all"
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets), ids
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encoded = [
            (
                self.merger.encode(text, allowed_special="all")
                if self.merger is not None and len(text) <= MAX_WORD_LENGTH
                else self.tokenizer.encode(text, add_special_tokens=False).ids
            )
            for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.large_list(pa.uint32()))


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids. Return None unless the tokenizer is a plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and definition["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and all(
            token["content"].startswith("<") and " " not in token["content"]
            for token in added_tokens
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None
    merged_tokens = [
        "".join(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    if (np.diff([model["vocab"][token] for token in merged_tokens]) <= 0).any():
        return None
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(
        zip(
            [*printable, *range(256, 256 + len(unprintable))],
            printable + unprintable,
            strict=True,
        )
    )
    tokens = [*map(chr, byte_decoder), *merged_tokens]
    if not model["vocab"].keys() >= set(tokens):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _piece_batches(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or BatchEncoder(definition)
        for batch_slice in slice_texts(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][batch_slice])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
            )
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
            )
            start = np.maximum(end - max_length, 0)
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][batch_slice].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(
                        ids_with_eos,
                        ids_with_eos.itemsize * sizes_to_offsets(end - start),
                    ).cast(pa.binary()),
                }
            )
