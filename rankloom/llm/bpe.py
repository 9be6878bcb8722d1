"""Byte-pair encoding and decoding as column expressions. Neither requires a shuffle.

Both support byte-level BPE files from the ``tokenizers`` library and match its output. That library
runs the file's normalizer and pre-tokenizer; :mod:`rankloom.llm.merges` applies the BPE merges.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rankloom.llm.merges import MergeTable
from rankloom.llm.tasks import (
    WorkerSingleton,
    sizes_to_offsets,
    from_buffers,
    map_slices,
    iter_slices,
    to_buffers,
)
from rankloom.llm.text import sanitize_text
from rankloom.llm.vocabulary import (
    CHAR_TO_BYTE,
    ENCODER_SLICE_BYTES,
    PACKED_ID,
    Vocabulary,
    with_piece_cache,
    load_tokenizer,
    pack_id_lists,
    word_splitter,
)


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as token ids, packed as little-endian unsigned 32-bit integers.

    No special tokens are added, but any that appear literally in the text are encoded as such.
    Null or empty text produces no ids, and long text is never truncated. Rows are encoded
    independently, so duplicate texts get identical ids regardless of other columns.

    Raises:
        ValueError: If the tokenizer file is not plain byte-level BPE.
    """
    _require_supported(vocabulary)
    encoder = WorkerSingleton(SpeculativeEncoder, vocabulary.content)

    def encode_slice(texts: pa.Array) -> pa.Array:
        return encoder.get().encode(texts)

    return map_slices(
        encode_slice, sanitize_text(text), "binary", max_bytes=ENCODER_SLICE_BYTES
    )


def decode(packed: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed ids, keeping special tokens and skipping unknown ids. Null gives empty text."""
    _require_supported(vocabulary)
    decoder = WorkerSingleton(Decoder, vocabulary.content)
    return map_slices(
        lambda ids: decoder.get().decode(ids), _coalesce_to_empty(packed), "string"
    )


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode in one worker instead of two; return a struct of ``ids``, ``decoded``."""
    _require_supported(vocabulary)
    encoder = WorkerSingleton(SpeculativeEncoder, vocabulary.content)
    decoder = WorkerSingleton(Decoder, vocabulary.content)

    def round_trip_slice(texts: pa.Array) -> pa.Array:
        ids = encoder.get().encode(texts)
        decoded = pa.concat_arrays(
            [decoder.get().decode(ids[rows]) for rows in iter_slices(ids)]
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    schema = "struct<ids: binary, decoded: string>"
    return map_slices(
        round_trip_slice, sanitize_text(text), schema, max_bytes=ENCODER_SLICE_BYTES
    )


def unpack_ids(packed: Column | str) -> Column:
    """Convert packed ids to an ``array<int>``. Null becomes an empty array."""

    def unpack_slice(column: pa.Array) -> pa.Array:
        ids, offsets = _to_ids(column)
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    return map_slices(unpack_slice, _coalesce_to_empty(packed), "array<int>")


def pack_ids(ids: Column | str) -> Column:
    """Pack an array of ids as binary, treating null arrays as empty and dropping null elements."""

    def pack_slice(column: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(pc.list_value_length(column).to_numpy())
        return from_buffers(column.flatten().to_numpy().astype(PACKED_ID), offsets)

    return map_slices(pack_slice, F.coalesce(F.array_compact(ids), F.array()), "binary")


def count_ids(packed: Column | str) -> Column:
    """Return the number of ids in a packed value."""
    return (F.octet_length(packed) / PACKED_ID.itemsize).cast("bigint")


class SpeculativeEncoder:
    """Worker-side encoder that converts a column of texts to a column of packed ids."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        tokenizer = load_tokenizer(content)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(
            np.array(merges, np.int64).reshape(-1, 3), max(vocab.values()) + 1
        )
        self._inner_symbol, self._last_symbol = np.zeros(
            (2, ord(max(CHAR_TO_BYTE)) + 1), np.int64
        )
        for char in CHAR_TO_BYTE:
            self._inner_symbol[ord(char)] = vocab[char]
            self._last_symbol[ord(char)] = vocab[
                char + (model["end_of_word_suffix"] or "")
            ]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._split = word_splitter(tokenizer)
        self.encode = with_piece_cache(tokenizer, self._encode_pieces)

    def spell(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Convert pre-tokenized words to a flat array of base symbol ids and the word offsets."""
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        offsets = sizes_to_offsets(list(map(len, words)))
        symbols = self._inner_symbol[code_points]
        symbols[offsets[1:] - 1] = self._last_symbol[code_points[offsets[1:] - 1]]
        return symbols, offsets

    def _encode_pieces(self, pieces: list[str]) -> pa.Array:
        # A unit is a word or a special token id. Deduplicate units so each is encoded only once.
        unit_to_index = {
            token_id: index for index, token_id in enumerate(self._special.values())
        }
        unit_indices, piece_offsets = [], [0]
        for piece in pieces:
            for i, part in enumerate(self._special_pattern.split(piece)):
                for unit in [self._special[part]] if i % 2 else self._split(part):
                    unit_indices.append(
                        unit_to_index.setdefault(unit, len(unit_to_index))
                    )
            piece_offsets.append(len(unit_indices))
        tokens, offsets = self.merges.encode(
            *self.spell(list(unit_to_index)[len(self._special) :])
        )
        special_ids = pack_id_lists([[token_id] for token_id in self._special.values()])
        encoded = pa.concat_arrays(
            [special_ids, from_buffers(tokens.astype(PACKED_ID), offsets)]
        )
        ids, unit_offsets = to_buffers(encoded.take(pa.array(unit_indices, pa.int64())))
        return from_buffers(ids, unit_offsets[piece_offsets])


class Decoder:
    """Worker-side decoder that converts a column of packed ids to a column of texts."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        }
        id_to_token |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        # When no decoder is configured, the library joins the token strings with spaces.
        to_bytes, self._gap = (
            (_token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
        )
        all_ids = range(max(id_to_token) + 2)
        self._is_known = np.array([i in id_to_token for i in all_ids])
        self._bytes = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in all_ids], pa.binary()
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode packed ids to text, replacing incomplete UTF-8 sequences with U+FFFD."""
        ids, offsets = _to_ids(packed)
        is_known = self._is_known.take(ids, mode="clip")
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_known), offsets)
        tokens = pa.ListArray.from_arrays(offsets, self._bytes.take(ids[is_known]))
        joined = pc.binary_join(tokens, self._gap).to_pylist()
        return pa.array(
            [text.decode(errors="replace").encode() for text in joined], pa.string()
        )


def _to_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_buffers(packed)
    if (offsets % PACKED_ID.itemsize).any():
        raise ValueError(f"packed ids must take {PACKED_ID.itemsize} bytes each")
    return data.view(PACKED_ID), offsets // PACKED_ID.itemsize


def _coalesce_to_empty(packed: Column | str) -> Column:
    return F.coalesce(packed, F.lit(b""))


def _token_to_bytes(name: str) -> bytes:
    return (
        bytes(map(CHAR_TO_BYTE.get, name))
        if {*name} <= CHAR_TO_BYTE.keys()
        else name.encode()
    )


def _require_supported(vocabulary: Vocabulary) -> None:
    if vocabulary.library != "tokenizers":
        raise ValueError("byte-pair coding needs a .json tokenizer file")
    spec = json.loads(vocabulary.content)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    decoder = spec["decoder"]
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    match_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if spec["normalizer"] else []),
    )
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "byte-level words": last_pre_tokenizer.get("type") == "ByteLevel",
        "a byte-level decoder or none": not decoder or decoder["type"] == "ByteLevel",
        "added tokens that match literally": not any(
            token[flag] for token in spec["added_tokens"] for flag in match_flags
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"byte-pair coding needs {' and '.join(unmet)}")
