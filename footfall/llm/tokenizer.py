"""Batch encoding of text to token ids using a pretrained tokenizer file.

Most words in a batch repeat. If the tokenizer file guarantees that tokens never cross word
boundaries, each distinct word is encoded once and its ids are reused. Otherwise, each text is
encoded in full. Both paths match the output of the tokenizer's own library, without added special
tokens, truncation or padding.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable, Sequence
from importlib import metadata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from footfall.llm.arrays import Ragged, to_byte_arrays, lengths_to_offsets, slices

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

# The byte-level BPE pre-tokenization pattern, and the bytes that these tokenizers leave unescaped.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Limit the input per call: the libraries use about 100 times the input size in memory.
_BYTES_PER_CALL = 1 << 18


class Tokenizer:
    """A tokenizer whose file content is serialized with the job, so executors need no copy."""

    def __init__(self, content: bytes, library: str) -> None:
        self.content = content
        self.library = library
        self._encoder = None

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.content, self.library)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> "Tokenizer":
        """Load a ``.json`` or ``.model`` file from ``folder``, which defaults to TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_bytes(), _LIBRARY_BY_EXTENSION[path.suffix])

    @property
    def version(self) -> str:
        """A hash of the file content and the tokenizer library's name and version."""
        library_version = f"{self.library} {metadata.version(self.library)}"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    @property
    def size(self) -> int:
        return self._loaded().size

    def encode(self, texts: pa.Array) -> Ragged:
        return self._loaded().encode(texts.cast(pa.string()))

    def _loaded(self) -> "_PieceEncoder | _JsonEncoder":
        if self._encoder is None:
            encoder_cls = (
                _PieceEncoder if self.library == "sentencepiece" else _JsonEncoder
            )
            self._encoder = encoder_cls(self.content)
        return self._encoder


class _PieceEncoder:
    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self.model.get_piece_size()
        ids = list(range(self.size))
        # Integer scores are merge ranks; sums of other scores could round differently per word.
        self.keeps_words_apart = (
            all(score.is_integer() for score in self.model.get_score(ids))
            and not any(
                "▁" in piece.lstrip("▁") for piece in self.model.id_to_piece(ids)
            )
            and self.model.normalize(" a  ﬁ\n") == "▁▁a▁▁ﬁ\n"
        )

    def encode(self, texts: pa.Array) -> Ragged:
        if not self.keeps_words_apart:
            return self._whole(texts)
        # The model prepends a space to every input, so strip each word's own leading space.
        prefixed = pc.binary_join_element_wise(" ", texts, "")
        return _encode_by_word(
            prefixed, lambda words: self._whole(pc.utf8_slice_codeunits(words, 1))
        )

    def _whole(self, texts: pa.Array) -> Ragged:
        return _encode_in_batches(
            texts, lambda batch: self.model.encode(batch, num_threads=1)
        )


class _JsonEncoder:
    _BETWEEN_WORDS = "\uffff"

    def __init__(self, content: bytes) -> None:
        self.model = tokenizers.Tokenizer.from_buffer(content)
        self.model.no_truncation()
        self.model.no_padding()
        self.size = self.model.get_vocab_size()
        config = json.loads(content)
        self.special = [re.escape(token["content"]) for token in config["added_tokens"]]
        self.fast = None
        if ranks := _byte_level_ranks(config):
            self.fast = tiktoken.Encoding(
                "words",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={self._BETWEEN_WORDS: self.size},
            )

    def encode(self, texts: pa.Array) -> Ragged:
        return _encode_by_word(texts, self._words) if self.fast else self._whole(texts)

    def _whole(self, texts: pa.Array) -> Ragged:
        def encode_batch(batch: list[str]) -> list[list[int]]:
            return [
                self.model.encode(text, add_special_tokens=False).ids for text in batch
            ]

        return _encode_in_batches(texts, encode_batch)

    def _words(self, words: pa.Array) -> Ragged:
        """Encode words with tiktoken where possible; it applies the same merges five times as fast.

        Fall back to the original tokenizer for special tokens, very long words, and Unicode
        characters recent enough that the two libraries could disagree on what is a letter.
        """
        needs_fallback = pc.match_substring_regex(
            words, "|".join([r"[^\x00-\x{7bf}]", *self.special])
        )
        needs_fallback = pc.or_(
            needs_fallback, pc.greater(pc.binary_length(words), 256)
        )
        fast_path_words = words.filter(pc.invert(needs_fallback)).to_numpy(
            zero_copy_only=False
        )
        joined = self._BETWEEN_WORDS.join([*fast_path_words, ""])
        ids = self.fast.encode_to_numpy(joined, allowed_special="all")
        lengths = np.diff(np.flatnonzero(ids == self.size), prepend=-1) - 1

        fallback_ids = self._whole(words.filter(needs_fallback))
        combined_ids = Ragged(
            np.concatenate([ids[ids != self.size], fallback_ids.values]),
            lengths_to_offsets(np.concatenate([lengths, fallback_ids.lengths])),
        )
        return combined_ids.take(
            pc.rank(needs_fallback, tiebreaker="first").to_numpy() - 1
        )


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    escaped_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {256 + index: byte for index, byte in enumerate(escaped_bytes)}
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *byte_decoder]), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in zip(tokens, ids)
    }


def _encode_by_word(texts: pa.Array, encode: Callable[[pa.Array], Ragged]) -> Ragged:
    """Split texts before each space known to follow a word, and encode each distinct part once."""
    text_bytes = to_byte_arrays(texts)
    spaces = np.flatnonzero((text_bytes.values == ord(" ")) & text_bytes.fits(2))
    prev1, prev2, prev3 = (
        text_bytes.values.take(spaces - lag, mode="clip") for lag in (1, 2, 3)
    )
    # Non-ASCII whitespace and the SentencePiece marker have UTF-8 lead byte C2, E1, E2 or E3.
    follows_word = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[spaces[follows_word]] = is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    words = Ragged(text_bytes.values, boundaries).to_binary().dictionary_encode()
    ids = encode(words.dictionary.cast(pa.string())).take(words.indices.to_numpy())
    return Ragged(
        ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
    )


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], Sequence[list[int]]]
) -> Ragged:
    ids, lengths = [np.empty(0, np.uint32)], []
    for start, end in slices(to_byte_arrays(texts).offsets, _BYTES_PER_CALL):
        encoded = encode(texts[start:end].to_numpy(zero_copy_only=False).tolist())
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        lengths.extend(map(len, encoded))
    return Ragged(np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64)))
