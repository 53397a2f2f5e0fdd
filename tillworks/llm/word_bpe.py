"""Byte-level BPE encoding and decoding for vocabularies with an end-of-word suffix, in the `tokenizers` file format."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillworks.llm.merge_transducer import MergeTransducer
from tillworks.llm.ragged import lengths_to_offsets, concat_ranges

# The pre-tokenizer pattern that this module implements, and the contraction suffixes it splits off.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)

# Text below the combining marks (U+0300) is already in NFC, and all Unicode versions lowercase it the same way.
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u02ff]")
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]")

_CHUNK_CHARS = 1 << 18
_BYTES_PER_BATCH = 3 << 20
_IDS_PER_BATCH = 1 << 16


def read_tokenizer_file(file_name: str, directory: str | None = None) -> str:
    """Read a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def _build_byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte: itself if visible, otherwise a placeholder from U+0100 up."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(placeholders)
        for byte in range(256)
    ]


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class WordBpe:
    """A tokenizer that produces the same ids as the `tokenizers` library, which it uses only for Unicode handling."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        suffix = model.get("end_of_word_suffix")
        vocabulary = model["vocab"]
        if not suffix or json.dumps(_WORD_PATTERN) not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError(
                "Only byte-level BPE vocabularies that drop white space and mark word ends are supported"
            )
        self._unicode = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._classes = np.zeros(0x110000, np.uint8)
        self._ascii_classes = self._classes_of(np.arange(128)).tobytes() + bytes(128)
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._special_ids)) or '(?!)'})"
        )

        alphabet = _build_byte_alphabet()
        char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
        token_to_id = vocabulary | self._special_ids
        tokens = sorted(token_to_id, key=token_to_id.get)
        raw_bytes = [
            token.removesuffix(suffix).translate(char_to_byte).encode("latin-1")
            for token in tokens
        ]
        ends_word = [
            token.endswith(suffix) or token in self._special_ids for token in tokens
        ]
        self.token_bytes = pa.array(
            [raw + b" " * ends for raw, ends in zip(raw_bytes, ends_word)],
            pa.large_binary(),
        )
        self._spellings = pa.array(
            [f"{token} ".encode() for token in tokens], pa.large_binary()
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.transducer = MergeTransducer(
            np.array(
                [
                    (vocabulary[left], vocabulary[right], vocabulary[left + right])
                    for left, right in pairs
                ]
            ),
            np.array([len(raw) for raw in raw_bytes]),
            np.array([vocabulary[character] for character in alphabet], np.int32),
            np.array(
                [vocabulary[character + suffix] for character in alphabet], np.int32
            ),
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class, inferred by probing the pre-tokenizer on first use and cached."""
        class_by_word_count = {2: _SPACE, 1: _LETTER, 4: _NUMBER, 3: _OTHER}
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ):
            words = self._unicode.pre_tokenizer.pre_tokenize_str(
                f"a{chr(code_point) * 2}a"
            )
            self._classes[code_point] = class_by_word_count[len(words)]
        return self._classes[code_points]

    def _passages(self, text: str) -> Iterator[tuple[bytes, int]]:
        """Yield normalised chunks split at whitespace, each with the id of the special token that follows it, or -1."""
        parts = self._special.split(text)
        for segment, special_token in zip(parts[::2], [*parts[1::2], None]):
            start = 0
            while boundary := _WHITESPACE_PATTERN.search(segment, start + _CHUNK_CHARS):
                yield self._normalised(segment[start : boundary.start()]), -1
                start = boundary.start()
            yield self._normalised(segment[start:]), self._special_ids.get(
                special_token, -1
            )

    def _normalised(self, text: str) -> bytes:
        return (
            self._unicode.normalizer.normalize_str(text)
            if _NON_LATIN_PATTERN.search(text)
            else text.lower()
        ).encode()

    def _words(self, text: bytes) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Return the start offsets and bytes of the words in a normalised text, which must end in two spaces."""
        data = np.frombuffer(text, np.uint8)
        classes = np.frombuffer(
            bytearray(text).translate(self._ascii_classes), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        is_lead_byte = data[non_ascii] >= 0xC0
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = self._classes_of(code_points)[np.cumsum(is_lead_byte) - 1]

        in_word = classes != _SPACE
        is_start = in_word & ((classes != np.roll(classes, 1)) | (classes == _NUMBER))
        is_start[non_ascii[~is_lead_byte]] = False
        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = np.logical_and.reduce(
                [data[apostrophes + i] == byte for i, byte in enumerate(suffix, 1)]
            )
            suffix_ends = apostrophes[matches] + 1 + len(suffix)
            is_start[apostrophes[matches] + 1] = False
            is_start[suffix_ends] = in_word[suffix_ends]

        offsets = np.flatnonzero(np.append(is_start[in_word], True))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])]
        return np.flatnonzero(is_start), pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )

    def _encode_passages(
        self, chunks: Sequence[bytes], special_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per chunk. Each distinct word is encoded only once."""
        starts, words = self._words(b" ".join(chunks) + b"  ")
        ids = np.empty(0, np.int32)
        id_offsets = np.zeros(1, np.int64)
        if len(words):
            dict_encoded = words.dictionary_encode()
            emitted = self.transducer.stable_tokens(
                *_get_bytes_and_offsets(dict_encoded.dictionary)
            )
            tokens, word_indices = map(np.concatenate, zip(*emitted))
            counts = np.bincount(word_indices)
            occurrences = dict_encoded.indices.to_numpy()
            tokens = tokens[np.argsort(word_indices, kind="stable")]
            ids = tokens[
                concat_ranges(
                    lengths_to_offsets(counts)[occurrences], counts[occurrences]
                )
            ]
            id_offsets = lengths_to_offsets(counts[occurrences])
        bounds = id_offsets[
            np.searchsorted(
                starts, lengths_to_offsets([len(chunk) + 1 for chunk in chunks])
            )
        ]
        has_special = special_ids >= 0
        return (
            np.insert(ids, bounds[1:][has_special], special_ids[has_special]),
            np.diff(bounds) + has_special,
        )

    def _loads(self, texts: Sequence[str]) -> Iterator[list[tuple[int, bytes, int]]]:
        """Yield (text index, chunk, special token id) tuples in batches of a few megabytes."""
        batch, size = [], 0
        for text_index, text in enumerate(texts):
            for chunk, special_id in self._passages(text):
                batch.append((text_index, chunk, special_id))
                size += len(chunk) + 16
                if size >= _BYTES_PER_BATCH:
                    yield batch
                    batch, size = [], 0
        if batch:
            yield batch

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each text. Special tokens in the text map to their own ids; none are added."""
        id_arrays = [np.empty(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        for batch in self._loads(texts):
            text_indices, chunks, special_ids = zip(*batch)
            ids, chunk_counts = self._encode_passages(chunks, np.array(special_ids))
            id_arrays.append(ids)
            np.add.at(counts, list(text_indices), chunk_counts)
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(counts), pa.int32()), np.concatenate(id_arrays)
        )

    def decoder(self, spelled: bool = False) -> Decoder:
        """Return a decoder that outputs the normalised words or, with `spelled`, the raw vocabulary tokens."""
        return Decoder(self._spellings if spelled else self.token_bytes)

    def decode(self, ids: np.ndarray, spelled: bool = False) -> str:
        """Decode a complete sequence of token ids to text."""
        decoder = self.decoder(spelled)
        parts = [
            decoder.feed(ids[start : start + _IDS_PER_BATCH])
            for start in range(0, len(ids), _IDS_PER_BATCH)
        ]
        return "".join(parts) + decoder.finish()


class Decoder:
    """An incremental decoder from token ids to text. It buffers any incomplete character or trailing space.

    Out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, token_bytes: pa.LargeBinaryArray):
        self._token_bytes = token_bytes
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._space_due = False

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next token ids and return the newly completed text."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._token_bytes))]
        if not len(valid_ids):
            return ""
        data, _ = _get_bytes_and_offsets(self._token_bytes.take(valid_ids))
        text = " " * self._space_due + self._characters.decode(data.tobytes())
        self._space_due = data[-1].item() == ord(" ")
        return text[:-1] if self._space_due else text

    def finish(self) -> str:
        """Flush any incomplete character at the end of the sequence."""
        return self._characters.decode(b"", final=True)


@lru_cache(maxsize=2)
def tokenizer_for(definition: str) -> WordBpe:
    """Return the tokenizer for the content of a tokenizer file, cached per process."""
    return WordBpe(definition)
