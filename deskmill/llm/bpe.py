"""Encode and decode a corpus with a byte-pair encoding (BPE) tokenizer.

Each task streams its texts through `pre_tokens` and the state machines in `transducer`. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskmill.llm.batches import to_list_array, sizes_to_offsets, split_batches, spans
from deskmill.llm.corpus import select_texts
from deskmill.llm.pre_tokens import BLOCK_CHARACTERS, WordSplitter
from deskmill.llm.transducer import MergeTransducer, StreamingDetokenizer

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
REMAPPED_BYTES = dict(enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100))
BYTE_TO_UNICODE = {byte: chr(byte) for byte in PRINTABLE_BYTES} | {
    byte: chr(code) for code, byte in REMAPPED_BYTES.items()
}

MEMO_WORDS, MEMO_WORD_LENGTH = 600_000, 48
BLOCK_TOKENS = 65_536
TOKENS_PER_SLICE = 1_000_000


@dataclass(frozen=True)
class BpeModel:
    """A byte-level BPE tokenizer with an optional end-of-word suffix."""

    tokens: list[str]
    merges: list[tuple[int, int, int]]
    special: dict[str, int]
    word_end: str
    has_decoder: bool
    splitter: WordSplitter

    @classmethod
    def load(cls, path: str) -> BpeModel:
        """Load a local ``tokenizer.json``, ignoring its truncation, padding and template settings."""
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        vocabulary = tokenizer.get_vocab()
        added = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            tokens=[
                tokenizer.id_to_token(token_id) or ""
                for token_id in range(max(vocabulary.values()) + 1)
            ],
            merges=[
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in pairs
            ],
            special={token["content"]: token["id"] for token in added},
            word_end=model.get("end_of_word_suffix") or "",
            has_decoder=tokenizer.decoder is not None,
            splitter=WordSplitter(config, tokenizer),
        )

    def transducer(self) -> MergeTransducer:
        """Build a transducer that encodes words as token ids."""
        ids = {token: token_id for token_id, token in enumerate(self.tokens)}
        inner, final = (
            [ids[BYTE_TO_UNICODE[byte] + suffix] for byte in range(256)]
            for suffix in ("", self.word_end)
        )
        return MergeTransducer(self.merges, inner, final)

    def assembler(self, readable: bool = False) -> StreamingDetokenizer:
        """Build a streaming detokenizer; see `decode`."""
        if not (readable or self.has_decoder):
            return StreamingDetokenizer(
                np.array([f"{token} ".encode() for token in self.tokens], object), b" "
            )
        separator = b" " if self.word_end else b""

        def token_to_bytes(token: str) -> bytes:
            if token in self.special:
                return token.encode() + separator
            stripped = token.removesuffix(self.word_end)
            return stripped.translate(REMAPPED_BYTES).encode("latin-1") + (
                separator if stripped != token else b""
            )

        return StreamingDetokenizer(
            np.array([token_to_bytes(token) for token in self.tokens], object),
            separator,
        )


def encode(docs_df: DataFrame, model: BpeModel) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text. Null or empty text yields no tokens.

    No special tokens are added, but those that appear literally in the text are recognised.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(model)
        for batch in split_batches(batches):
            ids, offsets = array("i"), [0]
            for text in batch["text"].to_pylist():
                for packed_ids in encoder.stream(text):
                    ids.frombytes(packed_ids)
                offsets.append(len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_list_array(np.asarray(ids), offsets),
                }
            )

    return select_texts(docs_df).mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>"
    )


def decode(encoded_df: DataFrame, model: BpeModel, readable: bool = False) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``. Null lists and null or unknown ids produce no text.

    If the tokenizer file has no decoder, the text is the token strings joined by spaces. Set ``readable``
    to reconstruct the encoded words instead. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detokenizer = model.assembler(readable)

        def decode_ids(ids: np.ndarray) -> str:
            starts = range(0, len(ids), BLOCK_TOKENS)
            return "".join(
                detokenizer.feed(ids[i : i + BLOCK_TOKENS], i == starts[-1])
                for i in starts
            )

        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, end in spans(sizes, TOKENS_PER_SLICE):
                rows = batch[start:end]
                ids = np.split(
                    rows["ids"].flatten().fill_null(-1).to_numpy(),
                    sizes_to_offsets(sizes[start:end])[1:-1],
                )
                yield rows.append_column(
                    "text", pa.array(map(decode_ids, ids), pa.string())
                )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        decode_batches, "doc_id bigint, ids array<int>, text string"
    )


class TextEncoder(dict):
    """Streams texts through the transducer. The underlying dict caches the token ids of recent short words."""

    def __init__(self, model: BpeModel) -> None:
        self._splitter = model.splitter
        self._transducer = model.transducer()
        self._special = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in model.special.items()
        }
        self._stops = re.compile(
            "|".join(map(re.escape, sorted(model.special, key=len, reverse=True)))
            or "(?!)"
        )

    def stream(self, text: str, block_size: int = BLOCK_CHARACTERS) -> Iterator[bytes]:
        """Yield the text's token ids as packed 32-bit integers, one block at a time."""
        start = 0
        for match in self._stops.finditer(text):
            yield from self._stream_ordinary(text[start : match.start()], block_size)
            yield self._special[match[0]]
            start = match.end()
        yield from self._stream_ordinary(text[start:], block_size)

    def _stream_ordinary(self, text: str, block_size: int) -> Iterator[bytes]:
        for words, partial_word in self._splitter.stream(text, block_size):
            if words and self._transducer.held:
                yield self._feed(words.pop(0), ends_word=True)
            yield b"".join(map(self.__getitem__, words))
            yield self._feed(partial_word, ends_word=False)

    def _feed(self, text: str, ends_word: bool) -> bytes:
        return array("i", self._transducer.feed(text.encode(), ends_word)).tobytes()

    def __missing__(self, word: str) -> bytes:
        packed_ids = self._feed(word, ends_word=True)
        if len(word) <= MEMO_WORD_LENGTH:
            if len(self) >= MEMO_WORDS:
                self.clear()
            self[word] = packed_ids
        return packed_ids
