"""Open-source tokenizers for Spark tasks, with a cache of previously encoded text fragments."""

import hashlib
import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tillhouse.llm.batches import (
    split_by_byte_size,
    from_bytes,
    lengths_to_offsets,
    utf8_bytes,
)

# Size of each worker's fragment cache, and of each text batch passed to the tokenizer library.
MEMORY_BYTES = 64 << 20
_ENCODE_BYTES = 64 << 10

# Tokenizer steps that never operate across the boundaries from ``_find_fragment_starts``.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_PRE_TOKENIZERS = (
    [{**_BYTE_LEVEL, "use_regex": True}],
    [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
)

_IS_ALPHANUMERIC = np.array([bytes([code]).isalnum() for code in range(256)])
_WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    chr(0x180E)
]
# Lookup table of the byte pairs that can end a whitespace character.
_ENDS_SPACE = np.zeros((256, 256), bool)
for _encoded in map(str.encode, _WHITE_SPACE):
    _ENDS_SPACE[_encoded[-2] if len(_encoded) > 1 else slice(None), _encoded[-1]] = True


class Tokenizer:
    """A broadcastable wrapper around a ``tokenizers`` .json or ``sentencepiece`` .model file.

    Texts are encoded in full, without BOS/EOS tokens, truncation or padding. Special token
    strings within a text follow the library's default behaviour.
    """

    def __init__(
        self, name: str, directory: str | None = None, memory_bytes: int = MEMORY_BYTES
    ):
        """Load the file ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = (
            Path(os.environ["TOKENIZER_DIR"] if directory is None else directory) / name
        )
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model tokenizer file, not {path}")
        self._definition = path.read_bytes()
        self._is_sentencepiece = path.suffix == ".model"
        self._memory_bytes = memory_bytes
        self._fragments = pa.array([], pa.string())
        self._fragment_ids = pa.array([], pa.list_(pa.uint32()))

    @property
    def version(self) -> str:
        """SHA-256 digest of the tokenizer file and the library's name and version."""
        library = sentencepiece if self._is_sentencepiece else tokenizers
        library_version = f"{library.__name__} {library.__version__}\n".encode()
        return hashlib.sha256(library_version + self._definition).hexdigest()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls.

        If the tokenizer config guarantees that no token spans a word boundary, texts are split
        at those boundaries and each distinct fragment is encoded only once. The ids are identical.
        """
        if not self._can_cut:
            return self._encode_whole(texts)
        data, offsets = utf8_bytes(texts)
        starts = _find_fragment_starts(data, offsets)
        fragments = from_bytes(data, starts).dictionary_encode()
        token_ids = self._recall(fragments.dictionary).take(fragments.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(starts, offsets)), token_ids.values
        )

    def _recall(self, unique_fragments: pa.Array) -> pa.ListArray:
        """Look up token ids in the fragment cache, encoding and caching any misses."""
        if self._fragments.nbytes + self._fragment_ids.nbytes > self._memory_bytes:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._fragments) // 2
            self._fragments, self._fragment_ids = (
                self._fragments[:half],
                self._fragment_ids[:half],
            )
        input_indices = (
            pc.index_in(self._fragments, unique_fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        uncached = unique_fragments.take(misses)
        self._fragment_ids = pa.concat_arrays(
            [self._fragment_ids, self._encode_whole(uncached)]
        )
        self._fragments = pa.concat_arrays([self._fragments, uncached])
        return self._fragment_ids.take(cache_indices)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        lengths, token_ids = [], [np.empty(0, np.uint32)]
        for start, stop in split_by_byte_size(texts, _ENCODE_BYTES):
            batch = texts[start:stop].to_pylist()
            if self._is_sentencepiece:
                batch_ids = self._library.encode(batch, num_threads=1)
            else:
                encodings = self._library.encode_batch_fast(
                    batch, add_special_tokens=False
                )
                batch_ids = [encoding.ids for encoding in encodings]
            lengths += map(len, batch_ids)
            token_ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
        offsets = lengths_to_offsets(np.array(lengths, np.int64)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(token_ids))

    @cached_property
    def _library(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if self._is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self._definition)
        # Disable the library's parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _can_cut(self) -> bool:
        if self._is_sentencepiece:
            return False
        config = json.loads(self._definition)
        return (
            all(
                step in _LOCAL_NORMALIZERS
                for step in _get_stage_steps(config["normalizer"])
            )
            and _get_stage_steps(config["pre_tokenizer"]) in _LOCAL_PRE_TOKENIZERS
            and not config["model"].get("dropout")
            and not any(map(_reaches_across_cuts, config["added_tokens"]))
        )


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _reaches_across_cuts(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return is_context_sensitive or any(
        char in added_token["content"] for char in " \n.,"
    )


def _find_fragment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries and of whitespace, commas or periods after a word."""
    is_start = np.zeros(len(data) + 1, bool)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_start[space_offsets] = ~_ENDS_SPACE[
        padded[space_offsets], padded[space_offsets + 1]
    ]
    punctuation_offsets = np.flatnonzero((data == ord(",")) | (data == ord(".")))
    is_start[punctuation_offsets] = _IS_ALPHANUMERIC[padded[punctuation_offsets + 1]]
    is_start[offsets] = True
    return np.flatnonzero(is_start)
