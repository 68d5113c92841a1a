"""Byte-pair encoding and decoding with a compiled tokenization automaton.

The merges in a tokenizer file are compiled once and shipped to the tasks; no shuffle is needed. Each task splits
its texts into chunks, pre-tokenizes each distinct chunk into words, and encodes the words with the automaton. The
``tokenizers`` package only handles normalization and pre-tokenization, so its Unicode tables define word boundaries.
"""

import json
import re
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column

from foliomark.llm.batches import apply_in_slices
from foliomark.llm.token_automaton import TokenAutomaton

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
) | {byte: byte for byte in _PRINTABLE_BYTES}
_ALPHABET = [
    chr(code_point)
    for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
]

# Pre-tokenization pattern for vocabularies with an end-of-word suffix. It drops whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Fast path: most chunks are a single word of lowercase Latin letters, which no supported normalizer changes.
_PLAIN_CHUNK_PATTERN = "^ ?[a-zß-öø-ÿ]+$"
_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Bytes that can start a whitespace character in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _get_stage_steps(stage: dict | None) -> list[dict]:
    return (
        []
        if stage is None
        else stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    )


def _check_supported(spec: dict) -> None:
    """Raise ``ValueError`` if the tokenizer is incompatible with chunking or has options that alter merge results."""
    model = spec["model"]
    pre_tokenizers = _get_stage_steps(spec["pre_tokenizer"])
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    supported = {
        "model": model["type"] == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "normalizer": all(
            step in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
            for step in _get_stage_steps(spec["normalizer"])
        )
        and (
            split in pre_tokenizers
            or collapse_whitespace not in _get_stage_steps(spec["normalizer"])
        ),
        "pre_tokenizer": pre_tokenizers[:-1] in ([], [split])
        and any(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in pre_tokenizers[-1:]
        ),
        "added_tokens": not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
    }
    if not all(supported.values()):
        raise ValueError(
            f"unsupported tokenizer: {', '.join(section for section, ok in supported.items() if not ok)}"
        )


def _get_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix. Ignores truncation, padding and templates."""

    def __init__(self, definition: str) -> None:
        """Compile a tokenizer from its JSON definition."""
        spec = json.loads(definition)
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix")
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        symbols = _ALPHABET + (
            [character + word_suffix for character in _ALPHABET] if word_suffix else []
        )
        self._automaton = TokenAutomaton(
            [vocabulary[symbol] for symbol in symbols],
            [
                (vocabulary[left], vocabulary[right], vocabulary[left + right])
                for left, right in merge_pairs
            ],
        )
        self._last_symbol_shift = len(symbols) - len(_ALPHABET)
        self._drops_spaces = len(_get_stage_steps(spec["pre_tokenizer"])) > 1
        self._added = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        hf_tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(spec | {"model": _EMPTY_BPE_MODEL, "added_tokens": []})
        )
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        id_to_bytes = {
            token_id: (
                token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                if spec["decoder"]
                else token.encode()
            )
            for token, token_id in vocabulary.items()
        } | {token_id: content for content, token_id in self._added.items()}
        self._labels = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )
        self._separator = b"" if spec["decoder"] else b" "

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Null texts produce empty lists."""
        chunks, chunk_offsets = self._chunks(texts.fill_null("").cast(pa.binary()))
        chunks = chunks.dictionary_encode()
        token_ids = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return _to_list_array(
            token_ids.offsets.to_numpy()[chunk_offsets], token_ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, matching the configured decoder. Unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._labels)))
        )
        offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))]
        offsets -= np.searchsorted(np.flatnonzero(token_bytes.is_null()), offsets)
        joined = pc.binary_join(
            _to_list_array(offsets, token_bytes.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at safe word boundaries and around added tokens. Return the chunks and each text's chunk offset."""
        data, offsets = _get_buffers(texts)
        is_letter = _IS_LETTER[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_indices[~_MAY_START_SPACE[data[space_indices + 1]]]] = True
        is_boundary[offsets] = True
        if self._added:
            added_pattern = re.compile(
                b"|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            )
            for text_span in zip(offsets[:-1], offsets[1:], strict=True):
                for start, end in map(
                    re.Match.span, added_pattern.finditer(data, *text_span)
                ):
                    is_boundary[start:end] = False
                    is_boundary[[start, end]] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(boundaries, offsets)

    def _words(self, chunk: str) -> list[bytes]:
        normalized = (
            self._normalizer.normalize_str(chunk)
            if self._normalizer is not None
            else chunk
        )
        words = self._pre_tokenizer.pre_tokenize_str(normalized)
        return [
            word.translate(_CODE_POINT_TO_BYTE).encode("latin-1") for word, _ in words
        ]

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        added = np.array(
            pc.is_in(chunks.cast(pa.binary()), pa.array(self._added, pa.binary()))
        )
        plain = (
            np.array(pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN)) & ~added
        )
        group_indices = [
            np.flatnonzero(mask) for mask in (added, plain, ~added & ~plain)
        ]
        added, plain, other = map(chunks.take, group_indices)
        plain = pc.ascii_ltrim_whitespace(plain) if self._drops_spaces else plain
        token_ids = [
            pa.array(
                [[self._added[chunk.encode()]] for chunk in added.to_pylist()],
                pa.list_(pa.int32()),
            ),
            self._encode_words(_to_list_array(np.arange(len(plain) + 1), plain)),
            self._encode_words(
                pa.array(map(self._words, other.to_pylist()), pa.list_(pa.binary()))
            ),
        ]
        return pa.concat_arrays(token_ids).take(
            np.argsort(np.concatenate(group_indices), kind="stable")
        )

    def _encode_words(self, chunks: pa.ListArray) -> pa.ListArray:
        data, offsets = _get_buffers(chunks.values)
        symbols = data.astype(np.uint16)
        symbols[offsets[1:] - 1] += self._last_symbol_shift
        token_ids, token_offsets = self._automaton.encode(symbols, offsets)
        return _to_list_array(token_offsets[chunks.offsets.to_numpy()], token_ids)


@lru_cache(maxsize=2)
def _compile_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def load_tokenizer(path: str) -> Tokenizer:
    """Load and compile a tokenizer file. Only the machine that submits the job needs the file."""
    return _compile_tokenizer(Path(path).read_text("utf-8"))


def encode(text: Column, tokenizer: Tokenizer) -> Column:
    """Encode a text column as an ``array<int>`` of token ids. Null and empty texts produce empty arrays.

    Added tokens that occur in the text map to their own ids. Rows are encoded independently, so duplicate rows,
    extra columns and empty tables need no special handling. Runtime is linear even if a text is one long word.
    """
    return apply_in_slices(tokenizer.encode, text, "array<int>")


def decode(ids: Column, tokenizer: Tokenizer) -> Column:
    """Decode token ids, keeping special tokens. Null and unknown ids are skipped; a null array decodes to ``""``."""
    return apply_in_slices(tokenizer.decode, ids, "string")


def round_trip(text: Column, tokenizer: Tokenizer) -> Column:
    """Encode and decode in one pass, returning a struct of ``packed_ids`` and the ``decoded`` text.

    The ids are packed as little-endian unsigned 32-bit integers, the format that training jobs memory-map.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        buffers = [
            pa.py_buffer(4 * ids.offsets.to_numpy()),
            pa.py_buffer(ids.values.to_numpy().astype("<u4")),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(ids), [None, *buffers])
        return pa.StructArray.from_arrays(
            [packed_ids, tokenizer.decode(ids)], ["packed_ids", "decoded"]
        )

    return apply_in_slices(encode_and_decode, text, "packed_ids binary, decoded string")
