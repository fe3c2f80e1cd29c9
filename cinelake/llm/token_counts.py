"""Exact byte-pair encoding (BPE) that skips the merge loop where possible.

Most pre-tokens in real text are vocabulary entries. An entry does not always encode to its own id,
so each is encoded once up front. Entries that round-trip are *whole tokens* and are counted with a
lookup. Only the remaining pre-tokens go through the merge loop.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cinelake.llm.batches import (
    with_arrow_columns,
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    interleave,
    sanitize_text,
)
from cinelake.llm.byte_pairs import ID_TYPE, MergeTable
from cinelake.llm.tables import resolve_tokenizer_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Per-task cache limit, covering both chunks and their token ids. Entries are never evicted.
MAX_CACHE_BYTES = 12_000_000

# Words of up to this many characters use the vectorized merge; longer ones are merged individually.
MAX_WORD_LENGTH = 32

# Context characters for checking that a letter always maps to the same symbols. The last two can
# compose into Hangul syllables.
NEIGHBOURS = "a\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL SYLLABLE GA}"

# Byte lookup tables for splitting text. A definite non-space byte never starts Unicode whitespace.
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r"))
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
IS_DEFINITE_NON_SPACE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

# A supported tokenizer must encode this text identically with and without chunking.
PROBE_TEXT = "It's 12  o'clock, \n\n they said:\tÉ\u0301\u00a0 中文 (ok)!\nEnd.\r\n x "


def count_tokens(
    docs: DataFrame, tokenizer: str | os.PathLike = DEFAULT_TOKENIZER
) -> DataFrame:
    """Add `n_tokens`, the token count of each text under the given `tokenizers` file.

    No special tokens are added, but any that appear in the text are counted as such. Null and empty
    texts have a count of 0.
    """
    encoder = load_encoder(resolve_tokenizer_path(tokenizer))
    return with_arrow_columns(
        docs,
        lambda texts: {"n_tokens": encoder.count(texts)},
        "n_tokens bigint",
        sanitize_text(),
    )


@functools.lru_cache(maxsize=4)
def load_encoder(path: str) -> ChunkedEncoder:
    """Load an encoder from a file. It embeds the vocabulary, so executors do not need the file."""
    return ChunkedEncoder(Path(path).read_text("utf-8"))


def find_single_id_pretokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Map each pre-token that encodes to a single token id to that id."""
    model = tokenizer.model
    suffix = tokenizer.model.end_of_word_suffix or ""
    entries = tokenizer.get_vocab(with_added_tokens=False).items()
    candidates = {
        entry.removesuffix(suffix): id_
        for entry, id_ in entries
        if entry.endswith(suffix)
    }
    return {
        pre_token: id_
        for pre_token, id_ in candidates.items()
        if [token.id for token in model.tokenize(pre_token)] == [id_]
    }


class ChunkedEncoder:
    """Batch encoder for BPE tokenizers whose pre-tokens end at whitespace.

    Texts are split into *chunks* at guaranteed pre-token boundaries: the last whitespace before a
    word, and a comma or period after a letter. Each distinct chunk is encoded only once.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or model.get("dropout")
            or model.get("continuing_subword_prefix")
        ):
            raise ValueError(
                "The tokenizer must be a byte-pair encoding without dropout or prefix"
            )
        if not config["pre_tokenizer"] or any(map(_depends_on_context, added_tokens)):
            raise ValueError(
                "The tokenizer must split texts at white space and punctuation"
            )
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = re.compile(
            "|".join(re.escape(token["content"]) for token in added_tokens) or "(?!)"
        )
        # Whitespace before a special token ends a separately tokenized segment, so don't split there.
        self.may_follow_cut = IS_DEFINITE_NON_SPACE.copy()
        self.may_follow_cut[
            [token["content"].encode()[0] for token in added_tokens]
        ] = False

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.merges = MergeTable(vocab, merges)
        self.alphabet = {
            token: vocab[token]
            for token in vocab
            if len(token) == 1 and token + suffix in vocab
        }
        self.at_word_end = np.zeros(max(self.alphabet.values(), default=0) + 1, ID_TYPE)
        self.at_word_end[[*self.alphabet.values()]] = [
            vocab[char + suffix] for char in self.alphabet
        ]

        self.whole_tokens = find_single_id_pretokens(self.tokenizer)
        encodable_words = [
            word for word in self.whole_tokens if self.alphabet.keys() >= set(word)
        ]
        symbols = [
            [*map(self.alphabet.get, word[:-1]), vocab[word[-1] + suffix]]
            for word in encodable_words
        ]
        self.whole_words = _pack_ids(symbols)
        self.whole_ids = _pack_ids(
            [[self.whole_tokens[word]] for word in encodable_words]
        )

        self.spellings: dict[int, list[int] | None] = {}
        self.known_chunks = self.known_ids = _pack_ids([])
        if self.encode(pa.array([PROBE_TEXT]))[0].tolist() != self._encode_plainly(
            PROBE_TEXT
        ):
            raise ValueError(
                "The tokenizer must split texts at white space and punctuation"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(self._encode_chunks(texts)[1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        chunk_ids, offsets = self._encode_chunks(texts)
        return flatten_bytes(chunk_ids.dictionary_decode())[0].view(ID_TYPE), offsets

    def _encode_chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, byte_offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data[:-1] <= 0x20)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = (
            IS_SPACE[data[spaces]] & self.may_follow_cut[data[spaces + 1]]
        )
        punctuation = np.flatnonzero((data == ord(",")) | (data == ord(".")))
        is_boundary[punctuation] = IS_LETTER[data[punctuation - 1]]
        is_boundary[byte_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        packed_ids = _lookup_or_compute(
            chunks.dictionary, self.known_chunks, self.known_ids, self._encode_new
        )
        token_counts = (
            pc.binary_length(packed_ids).to_numpy() // ID_TYPE.itemsize
        ).take(chunks.indices)
        token_offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(chunk_offsets, byte_offsets)
        ]
        return pa.DictionaryArray.from_arrays(chunks.indices, packed_ids), token_offsets

    def _encode_new(self, chunks: pa.Array) -> pa.Array:
        """Encode uncached chunks. Most are a single plain word and take the vectorized path."""
        texts = chunks.cast(pa.large_string())
        is_plain, words = self._spell_plain_words(texts)
        plain_ids = _lookup_or_compute(
            words, self.whole_words, self.whole_ids, self.merges.merge
        )
        fallback_ids = _pack_ids(
            [self._encode_one(text) for text in texts.filter(~is_plain).to_pylist()]
        )
        ids = interleave(
            (np.flatnonzero(is_plain), plain_ids),
            (np.flatnonzero(~is_plain), fallback_ids),
        )
        cache_parts = [self.known_chunks, chunks], [self.known_ids, ids]
        if (
            sum(part.nbytes for parts in cache_parts for part in parts)
            <= MAX_CACHE_BYTES
        ):
            self.known_chunks, self.known_ids = map(pa.concat_arrays, cache_parts)
        return ids

    def _spell_plain_words(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the chunks that are plain words, and the symbol ids of those chunks.

        A plain word contains only context-independent letters, with an optional leading space.
        """
        code_points = np.frombuffer(
            str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(texts).to_numpy()
        characters = pa.array(code_points).dictionary_encode()
        char_symbols = [
            self._spelling(code_point)
            for code_point in characters.dictionary.to_pylist()
        ]

        starts = lengths_to_offsets(lengths)[:-1]
        is_invalid_space = code_points <= ord(" ")
        is_invalid_space[starts] &= lengths == 1
        needs_fallback = is_invalid_space | np.array(
            [ids is None for ids in char_symbols]
        ).take(characters.indices)
        is_plain = ~np.logical_or.reduceat(needs_fallback, starts) & (
            lengths <= MAX_WORD_LENGTH
        )

        plain_indices = characters.indices.filter(np.repeat(is_plain, lengths))
        data, byte_offsets = flatten_bytes(
            _pack_ids([ids or [] for ids in char_symbols]).take(plain_indices)
        )
        symbols = data.view(ID_TYPE).copy()
        word_offsets = (
            byte_offsets[lengths_to_offsets(lengths[is_plain])] // ID_TYPE.itemsize
        )
        symbols[word_offsets[1:] - 1] = self.at_word_end[symbols[word_offsets[1:] - 1]]
        return is_plain, to_binary_array(symbols, word_offsets)

    def _spelling(self, code_point: int) -> list[int] | None:
        """Return the symbol ids of a letter or leading space.

        Returns None unless probing the tokenizer shows that they are context-independent.
        """
        if code_point not in self.spellings:
            character = chr(code_point)
            pre_tokenize = self._pre_tokens
            normalized = "".join(pre_tokenize(f"{character}a")).removesuffix("a")
            is_plain = code_point <= ord(" ") and pre_tokenize(f"{character}a") == [
                f"{normalized}a"
            ]
            if character.isalpha():
                is_plain = all(
                    pre_tokenize(context + character + context)
                    == [normalized.join(pre_tokenize(context) * 2)]
                    for context in NEIGHBOURS
                )
            symbols = [*map(self.alphabet.get, normalized)]
            self.spellings[code_point] = (
                symbols if is_plain and None not in symbols else None
            )
        return self.spellings[code_point]

    def _pre_tokens(self, text: str) -> list[str]:
        if (normalizer := self.tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _encode_one(self, text: str) -> list[int]:
        if self.special.search(text):
            return self._encode_plainly(text)
        ids = []
        for pre_token in self._pre_tokens(text):
            if pre_token in self.whole_tokens:
                ids.append(self.whole_tokens[pre_token])
            else:
                ids += [token.id for token in self.tokenizer.model.tokenize(pre_token)]
        return ids

    def _encode_plainly(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _lookup_or_compute(
    lookup_keys: pa.Array,
    keys: pa.Array,
    values: pa.Array,
    compute: Callable[[pa.Array], pa.Array],
) -> pa.Array:
    """Return the value for each lookup key, calling `compute` for those missing from `keys`."""
    indices = pc.index_in(lookup_keys, keys).fill_null(-1).to_numpy()
    hits = np.flatnonzero(indices >= 0)
    misses = np.flatnonzero(indices < 0)
    computed = compute(lookup_keys.take(misses)) if misses.size else values[:0]
    return interleave((hits, values.take(indices[hits])), (misses, computed))


def _pack_ids(id_lists: list[list[int]]) -> pa.Array:
    """Pack each list of ids into a single binary value."""
    ids = np.fromiter(itertools.chain.from_iterable(id_lists), ID_TYPE)
    return to_binary_array(ids, lengths_to_offsets([*map(len, id_lists)]))


def _depends_on_context(token: dict) -> bool:
    """Return whether an added token can match anything but its literal text within one chunk."""
    has_match_options = (
        token["lstrip"]
        or token["rstrip"]
        or token["normalized"]
        or token["single_word"]
    )
    return has_match_options or bool(re.search(r"[\s,.]", token["content"]))
