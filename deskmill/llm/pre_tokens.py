"""Normalize and pre-tokenize text block by block, as configured in a tokenizer file."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Any

import regex
from tokenizers import Tokenizer

BLOCK_CHARACTERS = 65_536
# Characters of lookahead the patterns need to match a contraction such as 'll.
LOOKAHEAD = 4
# Split pattern of the ByteLevel pre-tokenizer, used unless use_regex is disabled.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class WordSplitter:
    """Apply the normalizer and pre-tokenizer defined in a ``tokenizer.json``.

    Characters in Unicode 3.2 behave the same across Unicode versions, so blocks containing only those use a Python
    fast path. Blocks with newer characters fall back to the tokenizers library, whose Unicode tables differ.
    """

    def __init__(self, settings: Mapping[str, Any], tokenizer: Tokenizer) -> None:
        self._steps = [
            _build_normalizer(step)
            for step in _flatten_steps(settings["normalizer"], "normalizers")
        ]
        self._pattern = regex.compile(
            _word_pattern(_flatten_steps(settings["pre_tokenizer"], "pretokenizers"))
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        stable_chars = (
            char
            for char in map(chr, range(0x10000))
            if unicodedata.ucd_3_2_0.category(char)[0] != "C"
        )
        self._newer = re.compile(f"[^\\x00-\\xff{re.escape(''.join(stable_chars))}]")

    def stream(
        self, text: str, block_size: int = BLOCK_CHARACTERS
    ) -> Iterator[tuple[list[str], str]]:
        """Yield, for each block, the words that end in it and any trailing partial word.

        The partial word continues in the next item yielded.
        """
        start, carryover = 0, ""
        while (end := _find_safe_boundary(text, start + block_size)) < len(text):
            buffer = carryover + self._normalize(text[start:end])
            words = []
            partial_word = ""
            start = end
            carryover = ""
            safe_end = len(buffer) - LOOKAHEAD
            for word_start, word_end in self._spans(buffer):
                if word_end > safe_end:
                    split_index = max(word_start, safe_end - LOOKAHEAD)
                    partial_word = buffer[word_start:split_index]
                    carryover = buffer[split_index:]
                    break
                words.append(buffer[word_start:word_end])
            yield words, partial_word
        yield self._words(carryover + self._normalize(text[start:])), ""

    def _normalize(self, text: str) -> str:
        if self._steps and self._newer.search(text):
            return self._normalizer.normalize_str(text)
        for step in self._steps:
            text = step(text)
        return text

    def _spans(self, text: str) -> list[tuple[int, int]]:
        if self._newer.search(text):
            return [span for _, span in self._pre_tokenizer.pre_tokenize_str(text)]
        return [word.span() for word in self._pattern.finditer(text)]

    def _words(self, text: str) -> list[str]:
        if self._newer.search(text):
            return [text[start:end] for start, end in self._spans(text)]
        return self._pattern.findall(text)


def _find_safe_boundary(text: str, start: int) -> int:
    """Return the first offset from ``start`` not before a combining mark, whitespace or non-initial Hangul jamo."""
    for offset in range(start, len(text)):
        char = text[offset]
        if not (
            unicodedata.category(char)[0] == "M"
            or char.isspace()
            or 0x1160 <= ord(char) <= 0x11FF
        ):
            return offset
    return len(text)


def _flatten_steps(
    step: Mapping[str, Any] | None, sequence_key: str
) -> list[Mapping[str, Any]]:
    return [] if step is None else step.get(sequence_key, [step])


def _build_normalizer(step: Mapping[str, Any]) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # The Lowercase normalizer works per character, so it does not apply the Greek final sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"[^\S ]\s*| \s+").sub, " ")
    raise ValueError(f"unsupported normalizer {step}")


def _word_pattern(steps: list[Mapping[str, Any]]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer {steps}")
