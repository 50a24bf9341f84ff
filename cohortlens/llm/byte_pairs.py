"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
import string
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortlens.llm.batches import lengths_to_offsets, cache_per_worker, unpack_binary
from cohortlens.llm.fragments import FragmentEncoder, flatten_id_lists

# Recommended slice size for encoding. Larger slices need fewer lookups but use more memory.
TEXT_BYTES_PER_SLICE = 4 * 2**20

_WORDS_PER_STRING = 64

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class BytePairEncoder:
    """Encoder that matches the tokenizer's output on whole texts, without special tokens, truncation or padding.

    A byte-level tokenizer never merges across the end of a run of letters, or across the start of a space followed by
    a visible character, so texts are split at those boundaries. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._fragments = FragmentEncoder(self._encode_all)

        config = json.loads(tokenizer_json)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        letters = set(string.ascii_letters.encode())
        visible = (
            set(range(0x21, 0x100))
            - set(_UNICODE_SPACE_LEAD_BYTES)
            - {token[0] for token in added_tokens}
        )
        delimiters = set(range(0x80)) - letters - set(b"".join(added_tokens))
        self._can_cut = _splits_at_word_boundaries(config)
        self._is_letter, self._is_stop, self._is_visible = (
            bytes(self._can_cut and value in byte_set for value in range(256))
            for byte_set in (letters, delimiters, visible)
        )
        # Byte-level vocabularies represent each byte as one character.
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        lengths |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning a flat array of token ids and each text's offsets into it."""
        data, offsets = unpack_binary(texts)
        raw = data.tobytes()
        tables = (self._is_letter, self._is_stop, self._is_visible)
        is_letter, is_delimiter, is_visible = (
            np.frombuffer(raw.translate(table), bool) for table in tables
        )
        is_word_start = (data[1:-1] == ord(" ")) & is_visible[2:]
        # A trailing space in one text must not start the first word of the next.
        is_word_start[offsets[(offsets >= 2) & (offsets < len(data))] - 2] = False
        split_after = is_letter[:-1] & is_delimiter[1:]
        split_after[:-1] |= is_word_start
        return self._fragments.encode(data, offsets, split_after)

    def _encode_all(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode fragments, appending each that starts a word to the previous one, as long texts tokenize faster."""
        texts = [fragment.decode(errors="replace") for fragment in fragments]
        if not self._can_cut:
            return self._tokenized(texts)
        data, offsets = unpack_binary(pa.array(texts, pa.large_string()))
        data = np.append(data, 0)
        starts = offsets[:-1]
        is_visible = np.frombuffer(self._is_visible, bool)
        is_word_start = (
            (data[starts] == ord(" "))
            & is_visible[data[starts + 1]]
            & (np.diff(offsets) > 1)
        )
        chunk_starts = np.flatnonzero(
            ~is_word_start | (np.arange(len(texts)) % _WORDS_PER_STRING == 0)
        )
        ids, _ = self._tokenized(
            [
                "".join(texts[start:stop])
                for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
            ]
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _tokenized(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flatten_id_lists(
            [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], BytePairEncoder]:
    """Return an encoder getter for use in tasks. The file is read on the driver, so executors don't need it."""
    return cache_per_worker(
        spark, BytePairEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens_are_plain = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or not added_tokens_are_plain
        or config["normalizer"] is not None
    ):
        return False
    model = config["model"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    return not has_affixes and all(
        byte in model["vocab"] for byte in ByteLevel.alphabet()
    )
