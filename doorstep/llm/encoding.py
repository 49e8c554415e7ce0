"""Text encoding with a ``tokenizers`` vocabulary, caching the token ids of frequent words."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from doorstep.llm.arrays import split_texts, flatten_bytes

BATCH_BYTES = 4 << 20
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32
# Latin and Cyrillic letters that no normalizer combines with adjacent characters.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įĲ-žЀ-џ]+")
_BLANKS, _MARKS = " \n", '.,;:!?"()#$%&*/-'

# The split pattern used by CLIP-style word-level BPE vocabularies.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer and pre-tokenizer configs (in vocabulary file format) that split at word boundaries.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
# Steps whose output for a word does not depend on its position.
_NEUTRAL_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], TextEncoder]:
    """Broadcast a vocabulary file and return a getter for each worker process's encoder."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create_encoder() -> TextEncoder:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_or_create_encoder


class TextEncoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer is known to encode words independently, texts are split into words and only
    cache misses are tokenized. Plain words go directly to the tokenizer's model, which is several
    times faster than the full pipeline. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default because each task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        char_map = (
            _spellings(tokenizer)
            if _encodes_words_independently(json.loads(definition))
            else {}
        )
        self._cuts = (
            _make_word_boundary_predicate(char_map) if char_map else np.zeros_like
        )
        self._known = _WordIdCache(tokenizer, char_map)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        data, offsets = flatten_bytes(texts)
        id_chunks = [np.zeros(0, np.uint32)]
        token_offsets = np.zeros_like(offsets)
        for words, boundaries in split_texts(data, offsets, self._cuts, BATCH_BYTES):
            distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            encoded_words = pa.array(
                list(map(self._known.__getitem__, distinct_words)), pa.large_binary()
            )
            packed_ids, word_offsets = flatten_bytes(encoded_words.take(words.indices))
            id_chunks.append(packed_ids.view(np.uint32))
            token_offsets += (
                word_offsets[np.searchsorted(boundaries[:-1], offsets)] // 4
            )
        return np.concatenate(id_chunks), token_offsets


class _WordIdCache(dict):
    """Bounded cache of packed token ids by word. Never evicts, as frequent words appear early."""

    def __init__(self, tokenizer: Tokenizer, char_map: dict[int, str]):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = char_map

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if self._spellings and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        packed_ids = array("I", ids).tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH and len(self) < _MAX_CACHED_WORDS:
            self[word] = packed_ids
        return packed_ids


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain-word code point to its normalized, pre-tokenized form."""

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    code_points = (
        code for code in range(0x500) if _PLAIN_WORD.fullmatch(chr(code) + "a")
    )
    return {code: preprocess(chr(code)) for code in code_points}


def _make_word_boundary_predicate(
    code_points: Iterable[int],
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vectorized predicate that detects word boundaries from byte pairs.

    Boundaries fall between a visible character and whitespace, between a letter and punctuation,
    and between a line ending and the next word.
    """
    whitespace_bit = 1
    punctuation_bit = 2
    word_bit = 4
    visible_ascii = slice(ord("!"), ord("~") + 1)
    # Bitmasks per byte pair: the character class that its second byte starts, and the classes
    # that can start a new segment after it.
    char_class, split_mask = np.zeros((2, 256, 256), np.uint8)
    char_class[:, list(_BLANKS.encode())], char_class[:, list(_MARKS.encode())] = (
        whitespace_bit,
        punctuation_bit,
    )
    split_mask[:, visible_ascii], split_mask[visible_ascii, ord("\n")] = (
        whitespace_bit,
        word_bit,
    )
    for letter in map(str.encode, filter(str.isalpha, map(chr, code_points))):
        char_class[:, letter[0]], split_mask[(..., *letter)] = (
            word_bit,
            whitespace_bit | punctuation_bit,
        )
    return lambda pairs: np.append(
        False, split_mask.take(pairs[:-1]) & char_class.take(pairs[1:])
    )


def _encodes_words_independently(definition: dict) -> bool:
    steps = [
        *_get_tokenizer_steps(definition["normalizer"]),
        *_get_tokenizer_steps(definition["pre_tokenizer"]),
    ]
    return (
        any(_matches_any_step(step, _SPLITTING_STEPS) for step in steps)
        and all(
            _matches_any_step(step, _SPLITTING_STEPS + _NEUTRAL_STEPS) for step in steps
        )
        and all(map(_is_split_safe_token, definition["added_tokens"]))
    )


def _is_split_safe_token(token: dict) -> bool:
    """Check that an added token cannot span a split, occur in a plain word or depend on context."""
    is_context_dependent = token["single_word"] or token["lstrip"] or token["rstrip"]
    boundary_chars = set(token["content"]) & set(_BLANKS + _MARKS)
    return not (is_context_dependent or boundary_chars or token["content"].isalpha())


def _get_tokenizer_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    return step.get("normalizers") or step.get("pretokenizers") or [step]


def _matches_any_step(step: dict, specs: tuple[dict, ...]) -> bool:
    step = {"use_regex": True} | step
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )
