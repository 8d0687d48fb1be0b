"""Encode text with a pretrained BPE tokenizer, using a fast path for pre-tokens that map to a single token."""

from __future__ import annotations

import hashlib
import json
import os
import string
import unicodedata
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapledger.errors import BadArgument
from tapledger.llm.batches import (
    TRAILING_PUNCTUATION,
    RaggedArray,
    lengths_to_offsets,
    split_into_pieces,
    segment_sums,
    get_text_buffers,
)
from tapledger.llm.merges import MergeTable

_PIECE_CACHE_SIZE = 50_000
_MAX_WORD_BYTES = 48
_BASIC_PLANE = 0x10000
_HANGUL_JAMO = range(0x1100, 0x1200)
_PROBE_TEXT = "It's  two spaces,\ta tab \n and\n\n1234 Wörter, camelCase (sic)... … 日本語 é !?\nWe'll end. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_single_token_entries(tokenizer: Tokenizer) -> dict[str, int]:
    """Map each pre-token that encodes to exactly one token to its token id.

    Vocabulary membership is not sufficient, because higher-priority merges can make an entry
    unreachable. Each entry is therefore verified once with the ``tokenizers`` library.
    """
    model = tokenizer.model
    token_to_id = tokenizer.get_vocab(with_added_tokens=False)
    suffix = model.end_of_word_suffix or ""
    entries = {
        entry.removesuffix(suffix): id_
        for entry, id_ in token_to_id.items()
        if entry.endswith(suffix)
    }
    return {
        entry: id_
        for entry, id_ in entries.items()
        if [token.id for token in model.tokenize(entry)] == [id_]
    }


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data needed by tasks. Safe to broadcast, since its size depends only on the tokenizer file."""

    definition: str
    whole_tokens: dict[str, int]
    merges: np.ndarray
    special_strings_are_text: bool

    @classmethod
    def load(cls, path: str, special_strings_are_text: bool = False) -> Vocabulary:
        """Load a ``tokenizer.json`` file. It must define a plain BPE model whose tokens never cross word boundaries."""
        try:
            return cls._of(
                Path(path).read_bytes().decode("utf-8", "replace"),
                special_strings_are_text,
            )
        except BadArgument as error:
            raise BadArgument(f"{path}: {error}") from None

    @classmethod
    @lru_cache(maxsize=2)
    def _of(cls, definition: str, special_strings_are_text: bool) -> Vocabulary:
        model = (
            json.loads(definition)["model"]
            if definition.lstrip().startswith("{")
            else {}
        )
        if (
            model.get("type") != "BPE"
            or model.get("dropout")
            or model.get("continuing_subword_prefix")
        ):
            raise BadArgument("not a tokenizer.json file with a plain BPE model")
        token_to_id = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            np.int32,
        )
        whole_tokens = find_single_token_entries(Tokenizer.from_str(definition))
        vocabulary = cls(
            definition, whole_tokens, merges.reshape(-1, 3), special_strings_are_text
        )
        if not vocabulary.encoder.agrees_with_library():
            raise BadArgument("its tokens depend on neighbouring words")
        return vocabulary

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.definition.encode()).hexdigest()

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder for this vocabulary, created lazily in each process."""
        return Encoder(self)

    def __reduce__(self) -> tuple:
        return Vocabulary, (
            self.definition,
            self.whole_tokens,
            self.merges,
            self.special_strings_are_text,
        )


class Encoder:
    """BPE encoder that matches the ``tokenizers`` library's output but encodes each distinct word once per batch.

    A word of plain letters is one pre-token, so the library is needed only for each letter's pre-tokenized form.
    These words take a vectorized path: a single-token lookup, followed by BPE merges for the misses.
    Other pieces of text are pre-tokenized by the library and go through the same two steps one at a time.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = vocabulary.special_strings_are_text
        self._added = list(self.tokenizer.get_added_tokens_decoder().values())
        self._whole_tokens = vocabulary.whole_tokens
        self._whole_keys = pa.array(list(vocabulary.whole_tokens), pa.large_binary())
        self._whole_ids = np.array(list(vocabulary.whole_tokens.values()), np.int32)
        self._short_piece_ids = lru_cache(_PIECE_CACHE_SIZE)(self._piece_ids)
        self._spelling = lru_cache(_BASIC_PLANE)(self._find_spelling)

        token_to_id = self.tokenizer.get_vocab()
        suffix = self.tokenizer.model.end_of_word_suffix or ""
        self.n_ids = max(token_to_id.values()) + 1
        self._merges = MergeTable(vocabulary.merges, self.n_ids)
        # Token id of each pre-token character before merging, in non-final and word-final position.
        self._inner_ids, self._last_ids = np.full((2, _BASIC_PLANE), -1, np.int32)
        for symbol in (
            token
            for token in token_to_id
            if len(token) == 1
            and ord(token) < _BASIC_PLANE
            and token + suffix in token_to_id
        ):
            self._inner_ids[ord(symbol)], self._last_ids[ord(symbol)] = (
                token_to_id[symbol],
                token_to_id[symbol + suffix],
            )

    def agrees_with_library(self) -> bool:
        """Check whether text can be split at word boundaries without changing its tokenization."""
        separators = set(TRAILING_PUNCTUATION + string.whitespace)
        for token in self._added:
            if (
                token.lstrip
                or token.rstrip
                or token.content.isalpha()
                or separators & set(token.content)
            ):
                return False
        expected = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        probe = pa.array([_PROBE_TEXT], pa.large_string())
        return (
            self.tokenizer.pre_tokenizer is not None
            and self.encode(probe).values.tolist() == expected
        )

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return the token count of each text."""
        pieces = split_into_pieces(texts)
        return segment_sums(
            self._ids_of_pieces(pieces.distinct).sizes.take(pieces.codes), pieces.bounds
        )

    def encode(self, texts: pa.LargeStringArray) -> RaggedArray:
        """Return the token ids of each text."""
        pieces = split_into_pieces(texts)
        ids_by_piece = self._ids_of_pieces(pieces.distinct).take(pieces.codes)
        return RaggedArray(ids_by_piece.values, ids_by_piece.bounds[pieces.bounds])

    def _ids_of_pieces(self, pieces: pa.Array) -> RaggedArray:
        word_indices, pre_tokens = self._plain_words(pieces)
        lookup_indices = pc.fill_null(
            pc.index_in(pre_tokens, self._whole_keys), -1
        ).to_numpy()
        single_token_ids = RaggedArray.of_rows(
            self._whole_ids[lookup_indices[lookup_indices >= 0], None]
        )

        characters = _code_points(
            pre_tokens.filter(lookup_indices < 0).cast(pa.large_string())
        )
        symbols = self._inner_ids.take(characters.values)
        last_indices = characters.bounds[1:] - 1
        symbols[last_indices] = self._last_ids.take(characters.values[last_indices])
        merged_ids = self._merges.apply(RaggedArray(symbols, characters.bounds))

        fallback_indices = np.delete(np.arange(len(pieces)), word_indices)
        fallback_id_lists = [
            (
                self._short_piece_ids(piece)
                if len(piece) <= _MAX_WORD_BYTES
                else self._piece_ids(piece)
            )
            for piece in pieces.take(fallback_indices).to_pylist()
        ]
        fallback_ids = RaggedArray.of_arrow(
            pa.array(fallback_id_lists, pa.large_list(pa.int32()))
        )
        return RaggedArray.gathered(
            [
                (word_indices[lookup_indices >= 0], single_token_ids),
                (word_indices[lookup_indices < 0], merged_ids),
                (fallback_indices, fallback_ids),
            ]
        )

    def _plain_words(self, pieces: pa.Array) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Return the indices and pre-tokens of short pieces made of plain letters with an optional leading space."""
        characters = _code_points(pieces)
        codes = np.minimum(characters.values, _BASIC_PLANE - 1)
        is_used = np.bincount(codes) > 0
        char_forms = [
            self._spelling(chr(code)).encode() for code in np.flatnonzero(is_used)
        ]
        alphabet = RaggedArray(
            np.frombuffer(b"".join(char_forms), np.uint8),
            lengths_to_offsets([len(form) for form in char_forms]),
        )
        mapped_chars = alphabet.take((np.cumsum(is_used) - 1).take(codes))

        starts = characters.bounds[:-1]
        has_space = codes[starts] == ord(" ")
        n_letters = segment_sums(mapped_chars.sizes > 0, characters.bounds)
        is_short = pc.binary_length(pieces).to_numpy() <= _MAX_WORD_BYTES
        word_indices = np.flatnonzero(
            is_short & (n_letters > 0) & (n_letters + has_space == characters.sizes)
        )

        space_marker = "".join(self._pre_tokens(" a")).removesuffix(self._spelling("a"))
        prefixes = pa.array([b"", space_marker.encode()], pa.large_binary()).take(
            has_space[word_indices].astype(np.int8)
        )
        unprefixed_words = (
            RaggedArray(mapped_chars.values, mapped_chars.bounds[characters.bounds])
            .as_binary()
            .take(word_indices)
        )
        return word_indices, pc.binary_join_element_wise(
            prefixes, unprefixed_words, pa.scalar(b"", pa.large_binary())
        )

    def _find_spelling(self, character: str) -> str:
        """Return a plain letter's context-independent pre-tokenized form, or an empty string for other characters."""
        is_letter = (
            unicodedata.category(character) in ("Lu", "Ll", "Lo")
            and ord(character) not in _HANGUL_JAMO
        )
        if not is_letter or not unicodedata.is_normalized("NFKC", character):
            return ""
        form, context = (
            "".join(self._pre_tokens(letter)) for letter in (character, "a")
        )
        has_ids = all(
            ord(symbol) < _BASIC_PLANE and self._inner_ids[ord(symbol)] >= 0
            for symbol in form
        )
        return (
            form
            if has_ids
            and self._pre_tokens(f"a{character}a") == [context + form + context]
            else ""
        )

    def _normalised(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _pre_tokens(self, text: str) -> list[str]:
        return [
            pre_token
            for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(
                self._normalised(text)
            )
        ]

    def _piece_ids(self, piece: str) -> list[int]:
        if any(
            token.content in (self._normalised(piece) if token.normalized else piece)
            for token in self._added
        ):
            return self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = []
        for pre_token in self._pre_tokens(piece):
            if pre_token in self._whole_tokens:
                ids.append(self._whole_tokens[pre_token])
            else:
                ids += [token.id for token in self.tokenizer.model.tokenize(pre_token)]
        return ids


def _code_points(texts: pa.LargeStringArray) -> RaggedArray:
    content, _ = get_text_buffers(texts)
    characters = np.frombuffer(str(content, "utf-8").encode("utf-32-le"), "<i4")
    return RaggedArray(characters, lengths_to_offsets(pc.utf8_length(texts).to_numpy()))
