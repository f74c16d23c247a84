"""Subword encoding with a pretrained tokenizer in the ``tokenizers`` library's JSON format."""

import os
from collections.abc import Callable
from functools import cached_property
from itertools import batched, chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from modelyard.llm.batches import (
    Words,
    to_bytes_array,
    hash_words,
    get_string_buffers,
    lengths_to_offsets,
    ship_package,
)
from modelyard.llm.runs import expand_ranges

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_WORDS = 1 << 21
MAX_CACHED_IDS = 8
WORDS_PER_BATCH = 256
# A rare word that encodes to a single token. Batches that contain it are encoded word by word.
WORD_DELIMITER = "^"
# A plain word is Latin letters plus an optional trailing punctuation mark. For many tokenizers,
# only the lowercased letters need to be encoded.
TRAILING_PUNCTUATION = ".,"
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{TRAILING_PUNCTUATION}]?$"
# The lowercase Latin-1 letters that are unchanged by Unicode normalisation.
LOWERCASE_LETTERS = "".join(
    c for c in map(chr, range(256)) if c.islower() and c not in "ªµº"
)
LOWERCASE_WORD_PATTERN = f"^[{LOWERCASE_LETTERS}]+$"


def resolve_tokenizer_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path to ``default_name`` in ``TOKENIZER_DIR``."""
    if path:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to where {default_name} is."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], default_name)


def _split_packed_ids(packed: bytes, ends: np.ndarray, gap: int = 0) -> list[bytes]:
    """Split packed token ids at ``ends``, skipping ``gap`` ids between consecutive segments."""
    starts = np.append(0, ends[:-1] + gap) * TOKEN_ID_DTYPE.itemsize
    bounds = zip(starts.tolist(), (ends * TOKEN_ID_DTYPE.itemsize).tolist())
    return [packed[start:end] for start, end in bounds]


class _MergeOnlyEncoder:
    """Encodes words made of ``LOWERCASE_LETTERS`` by applying only the BPE merges.

    Normalisation and pre-tokenization leave such words intact but take 75% of the tokenizer's time.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._merge = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        letter_mappings = (
            (letter, "".join(part for part, _ in pre_tokenize(letter)))
            for letter in LOWERCASE_LETTERS
        )
        self._spelling = {ord(letter): mapped for letter, mapped in letter_mappings}

    def __call__(self, words: list[bytes]) -> list[bytes]:
        texts = b" ".join(words).decode().split(" ")
        tokens = [
            self._merge(t if t.isascii() else t.translate(self._spelling))
            for t in texts
        ]
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(tokens)), TOKEN_ID_DTYPE
        )
        return _split_packed_ids(ids.tobytes(), np.cumsum(list(map(len, tokens))))


class _TokenCache:
    """Direct-mapped cache of token ids by word hash. A new entry evicts the one in its slot."""

    def __init__(self, max_token_id: int):
        self._hashes = np.zeros(REMEMBERED_WORDS, np.uint64)
        self._lengths = np.zeros(REMEMBERED_WORDS, np.uint8)
        self._ids = np.zeros(
            (REMEMBERED_WORDS, MAX_CACHED_IDS), np.min_scalar_type(max_token_id)
        )

    def recall(
        self,
        words: pa.Array,
        hashes: np.ndarray,
        encode: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the packed token ids of each word, calling ``encode`` for cache misses."""
        slots = (hashes % np.uint64(REMEMBERED_WORDS)).view(np.int64)
        is_hit = self._hashes.take(slots) == hashes
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        lengths = self._lengths.take(slots[hits])
        ids = self._ids.take(
            expand_ranges(slots[hits] * MAX_CACHED_IDS, lengths)
        ).astype(TOKEN_ID_DTYPE)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(ids),
        ]
        cached = pa.Array.from_buffers(pa.large_binary(), len(hits), buffers)
        encoded = encode(words.take(misses))
        self._keep(slots[misses], hashes[misses], encoded)
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays([cached, encoded]).take(inverse_order)

    def _keep(self, slots: np.ndarray, hashes: np.ndarray, encoded: pa.Array) -> None:
        packed, offsets = get_string_buffers(encoded)
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        cacheable = np.flatnonzero(np.diff(offsets) <= MAX_CACHED_IDS)
        self._hashes[slots[cacheable]] = hashes[cacheable]
        stored = cacheable[self._hashes.take(slots[cacheable]) == hashes[cacheable]]
        self._lengths[slots[stored]] = lengths = np.diff(offsets)[stored]
        ids = packed.view(TOKEN_ID_DTYPE)[expand_ranges(offsets[stored], lengths)]
        self._ids.ravel()[expand_ranges(slots[stored] * MAX_CACHED_IDS, lengths)] = ids


class CachingEncoder:
    """A tokenizer wrapper with a fixed-size cache of token ids per word.

    Cached words are identified only by their 64-bit hashes.
    """

    def __init__(self, path: str, special_tokens: tuple[str, ...] = ()):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_tokens = special_tokens

    def __getstate__(self) -> dict:
        return {
            name: self.__dict__[name] for name in ("_definition", "_special_tokens")
        }

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        # A Spark task has one core, but the library defaults to one thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder so that workers reuse it, and its cache, across tasks."""
        ship_package(spark)
        return spark.sparkContext.broadcast(self)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(self._special_tokens))
        return tokenizer

    @cached_property
    def drops_white_space(self) -> bool:
        """Whether encoding a text is equivalent to concatenating the token ids of its words."""
        words = ["It's", "a", "<b>", "42", "naïve", "test,", "...", "end"]
        per_word_ids = b"".join(self._encode(words))
        full_text_ids = self._encode(
            [f"{sep}{sep.join(words)}{sep * 2}" for sep in " \t\n\v\f\r"]
        )
        return all(ids == per_word_ids for ids in full_text_ids)

    @cached_property
    def _divider_id(self) -> int | None:
        ids = self.tokenizer.encode(WORD_DELIMITER, add_special_tokens=False).ids
        return ids[0] if len(ids) == 1 and self.drops_white_space else None

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _encode_apart(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids. One delimited string costs half as much as per-word calls."""
        if self._divider_id is not None:
            (packed,) = self._encode(
                [f" {WORD_DELIMITER} ".encode().join(words).decode(errors="replace")]
            )
            delimiter_idx = np.flatnonzero(
                np.frombuffer(packed, TOKEN_ID_DTYPE) == self._divider_id
            )
            if len(delimiter_idx) == len(words) - 1:
                return _split_packed_ids(
                    packed,
                    np.append(delimiter_idx, len(packed) // TOKEN_ID_DTYPE.itemsize),
                    gap=1,
                )
        return self._encode([word.decode(errors="replace") for word in words])

    @cached_property
    def _encode_bare(self) -> Callable[[list[bytes]], list[bytes]]:
        """The encoder for ``LOWERCASE_LETTERS`` words: the fast path if it matches this tokenizer."""
        tokenizer = self.tokenizer
        if not tokenizer.pre_tokenizer or not getattr(
            tokenizer.model, "end_of_word_suffix", None
        ):
            return self._encode_apart
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if any(set(token) <= set(LOWERCASE_LETTERS) for token in added_tokens):
            return self._encode_apart
        fast_encoder = _MergeOnlyEncoder(tokenizer)
        probe_words = [*LOWERCASE_LETTERS, LOWERCASE_LETTERS, "naïve", "straße"]
        is_equivalent = fast_encoder(
            [word.encode() for word in probe_words]
        ) == self._encode(probe_words)
        return fast_encoder if is_equivalent else self._encode_apart

    @cached_property
    def _mark_ids(self) -> dict[str, bytes] | None:
        """The token ids of each ``TRAILING_PUNCTUATION`` mark.

        ``None`` unless a plain word encodes as its lowercased letters followed by its punctuation.
        """
        punctuation_ids = dict(
            zip(TRAILING_PUNCTUATION, self._encode(list(TRAILING_PUNCTUATION)))
        )
        for word in ("Naïve", "END", "a", "Straße", "café", "Été", "ÀØÞ"):
            (stem_ids,) = self._encode([word.lower()])
            expected = [stem_ids, *(stem_ids + ids for ids in punctuation_ids.values())]
            if (
                self._encode([word, *(word + mark for mark in punctuation_ids)])
                != expected
            ):
                return None
        return punctuation_ids

    @cached_property
    def _memory(self) -> _TokenCache:
        return _TokenCache(max(self.tokenizer.get_vocab().values()))

    def encode_spellings(
        self, words: pa.Array, hashes: np.ndarray | None = None
    ) -> pa.Array:
        """Encode each word separately as packed ``TOKEN_ID_DTYPE`` ids. Pass ``hashes`` if precomputed."""
        hashes = hash_words(words) if hashes is None else hashes
        encode = self._encode_new if self._mark_ids is None else self._encode_by_stems
        return self._memory.recall(words, hashes, encode)

    def _encode_by_stems(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        lowercased = pc.utf8_lower(
            pc.ascii_rtrim(words.filter(is_plain), TRAILING_PUNCTUATION)
        )
        dict_encoded = pc.replace_with_mask(
            words, is_plain, lowercased
        ).dictionary_encode()
        suffix_ids = empty = pa.scalar(b"", pa.large_binary())
        for mark, ids in self._mark_ids.items():
            has_mark = pc.and_(is_plain, pc.ends_with(words, mark))
            suffix_ids = pc.if_else(
                has_mark, pa.scalar(ids, pa.large_binary()), suffix_ids
            )
        stems = dict_encoded.dictionary
        stem_ids = self._memory.recall(stems, hash_words(stems), self._encode_new)
        return pc.binary_join_element_wise(
            stem_ids.take(dict_encoded.indices), suffix_ids, empty
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        word_bytes, ids = to_bytes_array(words), []
        is_lowercase = np.asarray(
            pc.match_substring_regex(words, LOWERCASE_WORD_PATTERN), bool
        )
        for encode, mask in (
            (self._encode_apart, ~is_lowercase),
            (self._encode_bare, is_lowercase),
        ):
            for batch in batched(word_bytes[mask].tolist(), WORDS_PER_BATCH):
                ids += encode(list(batch))
        inverse_order = (
            np.where(
                is_lowercase,
                np.cumsum(is_lowercase) + (~is_lowercase).sum(),
                np.cumsum(~is_lowercase),
            )
            - 1
        )
        return pa.array(ids, pa.large_binary()).take(inverse_order)

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word separately and return the flat token ids and per-text offsets."""
        encoded = self.encode_spellings(words.spellings, words.hashes)
        packed, offsets = get_string_buffers(encoded.take(words.index))
        return (
            packed.view(TOKEN_ID_DTYPE),
            offsets[words.starts] // TOKEN_ID_DTYPE.itemsize,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and per-text offsets, without adding special tokens."""
        if self.drops_white_space:
            return self.encode_words(Words.of(texts))
        packed = self._encode(texts.fill_null("").to_pylist())
        lengths = np.array(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in packed], np.int64
        )
        return np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE), lengths_to_offsets(
            lengths
        )
