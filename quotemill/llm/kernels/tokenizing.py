"""Wrappers for pretrained tokenizers, shipped to executors as the contents of their vocabulary files."""

import base64
import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from quotemill.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from quotemill.llm.kernels.text import CASED_WHITESPACE_SPLIT_TABLE, Words

# Pre-tokenization regex for byte-level rank files. Long whitespace runs are matched in fixed-size chunks, which
# produces the same splits without overflowing the regex engine's stack.
RANK_FILE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
MAX_VOCABULARY_BYTES = 256 * 1024 * 1024
_MAX_CACHE_BYTES = 128 * 1024 * 1024
_BYTES_PER_CACHED_WORD = 130
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE_TEXT = (
    "It's 12 o'clock,\tsaid  Zoë.\n\n\u0301Next\r\n(line)\x0b\x0cend "
)


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file. Relative paths are resolved against the TOKENIZER_DIR environment variable, if set."""
    file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return file.read_text(encoding="utf-8")


class JsonTokenizer:
    """Wraps a Hugging Face ``tokenizers`` tokenizer. Never adds special tokens, pads or truncates."""

    def __init__(self, definition: str):
        self._definition = definition
        self._remembered: dict[bytes, bytes] = {}
        self._room = _MAX_CACHE_BYTES

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _drops_spaces(self) -> bool:
        """Whether whitespace is only a delimiter, so that a text's token ids are the concatenated ids of its words."""
        return self._is_sum_of(_WHITESPACE_PROBE_TEXT, _WHITESPACE_PROBE_TEXT.split())

    @cached_property
    def _closing_marks(self) -> bytes:
        """Punctuation that the tokenizer always splits before. Pre-splitting there yields fewer distinct words."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

        def is_split_char(char: str) -> bool:
            ids_match = (
                self._is_sum_of(f"word{char}{suffix}", ["word", char + suffix])
                for suffix in ("", char, "s", "1")
            )
            return (
                char not in added_token_chars
                and len(pre_tokenizer.pre_tokenize_str(f"word{char}")) > 1
                and all(ids_match)
            )

        return "".join(
            filter(is_split_char, string.punctuation if pre_tokenizer else "")
        ).encode()

    def _is_sum_of(self, text: str, parts: list[str]) -> bool:
        return self._encode(text).ids == list(
            chain.from_iterable(self._encode(part).ids for part in parts)
        )

    @property
    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def _encode(self, text: str | list[str]):
        return self._tokenizer.encode(
            text, is_pretokenized=isinstance(text, list), add_special_tokens=False
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token, in code points."""
        offsets = np.array(self._encode(text).offsets, np.int64).reshape(-1, 2)
        return offsets[:, 0], offsets[:, 1]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize UTF-8 texts and return their token ids as a ragged array."""
        if not self._drops_spaces:
            ids_per_text = [
                np.array(self._encode(text.decode(errors="replace")).ids, np.uint32)
                for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words = Words.of(texts, CASED_WHITESPACE_SPLIT_TABLE, self._closing_marks)
        encoded = self._word_ids(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        token_counts = np.fromiter(map(len, encoded), np.int64) // 4
        lengths = token_counts[words.codes]
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(lengths_to_offsets(token_counts)[words.codes], lengths)
        ]
        return ids, lengths_to_offsets(lengths)[words.offsets]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct word, caching the first (typically most frequent) words a process sees."""
        encoded = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._encode(
                [words[i].decode(errors="replace") for i in batch_indices]
            )
            ids = np.array(encoding.ids, np.uint32).tobytes()
            byte_offsets = (
                4
                * np.searchsorted(encoding.word_ids, np.arange(len(batch_indices) + 1))
            ).tolist()
            for i, start, end in zip(batch_indices, byte_offsets, byte_offsets[1:]):
                encoded[i] = ids[start:end]
                if self._room > 0:
                    self._remembered[words[i]] = encoded[i]
                    self._room -= _BYTES_PER_CACHED_WORD + len(words[i]) + end - start
        return encoded


class RankTokenizer:
    """Wraps a byte-level ``tiktoken`` tokenizer, without special tokens."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, self._definition.splitlines())
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=RANK_FILE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _shapes(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables by token id: the number of characters that start in the token, and whether it starts mid-character."""
        char_counts, starts_mid_char = np.zeros(
            (2, max(self._ranks.values()) + 1), np.int64
        )
        for token, rank in self._ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            char_counts[rank], starts_mid_char[rank] = is_continuation.count(
                False
            ), any(is_continuation[:1])
        return char_counts, starts_mid_char

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each token, in code points. Partial characters are spanned in full."""
        ids = np.array(self._encoding.encode_ordinary(text), np.int64)
        char_counts, starts_mid_char = (table[ids] for table in self._shapes)
        ends = np.cumsum(char_counts)
        return ends - char_counts - starts_mid_char, ends


def get_tokenizer_class(path: str) -> type[JsonTokenizer | RankTokenizer]:
    """Return ``RankTokenizer`` for a ``.tiktoken`` rank file, otherwise ``JsonTokenizer`` for a ``tokenizers`` JSON file."""
    return RankTokenizer if str(path).endswith(".tiktoken") else JsonTokenizer
