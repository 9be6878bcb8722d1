"""Load tokenizer files and encode text, with caching so that cost scales with distinct words."""

import hashlib
import itertools
import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rankloom.llm.tasks import (
    WorkerSingleton,
    sizes_to_offsets,
    from_buffers,
    iter_slices,
    to_buffers,
)

# Token ids are packed into binary values, one little-endian uint32 per id.
PACKED_ID = np.dtype("<u4")
LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
PUNCTUATION = b".,;:!?#$%&*"
# In a byte-level vocabulary, visible Latin-1 bytes map to themselves and the remaining bytes map to
# code points starting at 256.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in VISIBLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*VISIBLE_BYTES}))
}
# Latin-1 letters with an optional leading space, which the byte-level pre-tokenizer never splits.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]*")
# Above these limits a worker evicts the newer half of its cache, which holds the rarer pieces.
MEMO_PIECES = 850_000
PIECE_CACHE_BYTES = 40 << 20
# Each encoder call scans the whole cache, so pass this much text per call to amortize the scan.
# Cache misses are then encoded in much smaller batches.
ENCODER_SLICE_BYTES = 4 << 20
ENCODE_BATCH_BYTES = 128 << 10

Encoder = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, shipped to executors so they need no local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.json`` or ``.model`` file. The folder defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in LIBRARIES:
            raise ValueError(
                f"a tokenizer file must end in one of {list(LIBRARIES)}: {path}"
            )
        return cls(LIBRARIES[path.suffix], path.read_bytes())

    def digest(self) -> str:
        """Return a SHA-256 hash of the file contents and the tokenizer library version."""
        library_version = f"{self.library} {version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def size(self) -> int:
        """Return the vocabulary size, defined as the largest token id plus one."""
        if self.library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self.content).get_piece_size()
        return max(load_tokenizer(self.content).get_vocab().values()) + 1

    def library_encoder(self) -> WorkerSingleton[Encoder]:
        """Return an encoder that packs the library's token ids, without adding special tokens."""
        return WorkerSingleton(_build_library_encoder, self.library, self.content)


def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer from ``.json`` file contents, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes a text and pre-tokenizes it into words."""
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    if tokenizer.pre_tokenizer is None:
        return lambda text: [normalize(text)]
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def with_piece_cache(
    tokenizer: Tokenizer, encode: Callable[[list[str]], pa.Array]
) -> Encoder:
    """Add batching and a per-piece cache to ``encode``. Skip the cache if words can span pieces."""
    batched_encoder = _with_batching(encode)
    return (
        _PieceCache(batched_encoder)
        if _respects_piece_boundaries(tokenizer)
        else batched_encoder
    )


def pack_id_lists(rows: list[list[int]]) -> pa.Array:
    """Pack lists of token ids into an Arrow binary array."""
    ids = np.fromiter(itertools.chain.from_iterable(rows), PACKED_ID)
    return from_buffers(ids, sizes_to_offsets(list(map(len, rows))))


def _build_library_encoder(library: str, content: bytes) -> Encoder:
    if library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=content)
        return _with_batching(
            lambda texts: pack_id_lists(processor.encode(texts, num_threads=1))
        )
    tokenizer = load_tokenizer(content)

    def encode(texts: list[str]) -> pa.Array:
        # With pretokenized input, a single call runs each item through the full pipeline separately.
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return from_buffers(
            np.array(encoding.ids, PACKED_ID), sizes_to_offsets(token_counts)
        )

    return with_piece_cache(tokenizer, _with_plain_word_fast_path(tokenizer, encode))


def _with_plain_word_fast_path(
    tokenizer: Tokenizer, encode: Callable[[list[str]], pa.Array]
) -> Callable[[list[str]], pa.Array]:
    """Pass plain words directly to the tokenizer model if preprocessing only remaps their bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    tokenize = tokenizer.model.tokenize
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
        or any(PLAIN_WORD.fullmatch(token.content) for token in added_tokens)
    ):
        return encode
    byte_to_char = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)

    def encode_with_fast_path(texts: list[str]) -> pa.Array:
        is_plain = np.array(
            [PLAIN_WORD.fullmatch(text) is not None for text in texts], bool
        )
        words, other_texts = (
            list(itertools.compress(texts, mask)) for mask in (is_plain, ~is_plain)
        )
        mapped_words = (
            word.encode().decode("latin-1").translate(byte_to_char) for word in words
        )
        plain_ids = pack_id_lists(
            [[token.id for token in tokenize(word)] for word in mapped_words]
        )
        restore_indices = np.argsort(np.argsort(is_plain, kind="stable"))
        return pa.concat_arrays([encode(other_texts), plain_ids]).take(restore_indices)

    return encode_with_fast_path


def _with_batching(encode: Callable[[list[str]], pa.Array]) -> Encoder:
    def encode_in_batches(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        batches = (
            texts[rows].to_numpy(zero_copy_only=False)
            for rows in iter_slices(texts, ENCODE_BATCH_BYTES)
        )
        return pa.concat_arrays(
            [pack_id_lists([]), *(encode(batch.tolist()) for batch in batches)]
        )

    return encode_in_batches


class _PieceCache:
    """Encoder that splits texts into roughly word-sized pieces and encodes only cache misses."""

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._pieces = self._ids = pack_id_lists([])

    def __call__(self, texts: pa.Array) -> pa.Array:
        while (
            len(self._ids) > MEMO_PIECES
            or self._pieces.nbytes + self._ids.nbytes > PIECE_CACHE_BYTES
        ):
            midpoint = len(self._ids) // 2
            self._pieces, self._ids = self._pieces[:midpoint], self._ids[:midpoint]
        data, text_offsets = to_buffers(texts)
        piece_offsets = _piece_bounds(data, text_offsets)
        dict_array = from_buffers(data, piece_offsets).dictionary_encode()
        ids, id_offsets = to_buffers(
            self._recall(dict_array.dictionary).take(dict_array.indices)
        )
        return from_buffers(
            ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)]
        )

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding and caching any misses.

        The hash index is built on the input rather than the cache, as it is the smaller side.
        """
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        return self._ids.take(cache_indices)


def _piece_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of piece boundaries.

    A piece ends at the end of a text, before whitespace, or between a letter and punctuation.
    """
    byte_classes = np.zeros(256, np.uint8)
    (
        byte_classes[list(b" \t\n\v\f\r")],
        byte_classes[list(string.ascii_letters.encode())],
    ) = (1, 2)
    byte_classes[list(PUNCTUATION)] = 3
    is_space, is_letter, is_punct = byte_classes[data] == np.array(
        [[1], [2], [3]], np.uint8
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    # Whitespace runs must not be split, and all non-ASCII whitespace has one of these lead bytes.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    is_boundary[1:-1] |= is_punct[1:] & is_letter[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _respects_piece_boundaries(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits at every piece boundary, sampling each character class."""

    def split_pieces(text: str) -> list[str]:
        data, offsets = to_buffers(pa.array([text]))
        return (
            from_buffers(data, _piece_bounds(data, offsets))
            .cast(pa.string())
            .to_pylist()
        )

    for token in tokenizer.get_added_tokens_decoder().values():
        is_one_piece = (
            split_pieces(token.content) == token.content.split() == [token.content]
        )
        if token.lstrip or token.rstrip or token.single_word or not is_one_piece:
            return False
    split_words = word_splitter(tokenizer)
    contexts = ["a", "Ab", "1", ".", "'s", "é", "\u0301", "中"]
    separators = [
        " ",
        "  ",
        "\t",
        "\n",
        "\n\n",
        "\r\n",
        " \n ",
        "\v",
        "\f",
        *PUNCTUATION.decode(),
    ]
    sample = (
        " ".join(map("".join, itertools.product(contexts, separators, contexts))) + " "
    )
    return split_words(sample) == [
        word for piece in split_pieces(sample) for word in split_words(piece)
    ]
