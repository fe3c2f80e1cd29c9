"""Segment text into words that each use a single Unicode script."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    run_start_mask,
)

# Inclusive code point ranges for each script. Letters outside these ranges map to "Other".
SCRIPT_RANGES = {
    "Other": [],
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_SCRIPT = len(SCRIPT_RANGES)


def script_table() -> np.ndarray:
    """Map letters and combining marks to their script id, and other code points to `NO_SCRIPT`."""
    letter_mask = is_letter(np.arange(sys.maxunicode + 1, dtype="<u4"))
    table = np.where(letter_mask, 0, NO_SCRIPT).astype(np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            char_codes = np.arange(first, last + 1)
            non_letters = char_codes[~letter_mask[char_codes]].tolist()
            marks = [
                code
                for code in non_letters
                if unicodedata.category(chr(code))[0] == "M"
            ]
            table[char_codes[letter_mask[char_codes]]] = table[marks] = script_id
    return table


def is_letter(char_codes: np.ndarray) -> np.ndarray:
    return np.strings.isalpha(char_codes.view("<U1"))


class ScriptWords:
    """Words in a batch of texts, defined as same-script character runs with at least one letter.

    The words of text `i` have indices `bounds[i]` to `bounds[i+1]`. `start` and `end` are each
    word's code point offsets within its text. Words are dictionary-encoded so that each distinct
    word is processed once: `spelling` indexes into `spellings` (lowercase UTF-32), `scripts`
    (script ids) and `letters` (letter counts).
    """

    def __init__(self, texts: pa.Array, table: np.ndarray):
        joined = "".join(f"{text} " for text in pc.utf8_lower(texts).to_pylist())
        char_codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        script_ids = table[char_codes]
        run_offsets = np.append(
            np.flatnonzero(run_start_mask(script_ids)), len(char_codes)
        )
        word_runs = np.flatnonzero(script_ids[run_offsets[:-1]] != NO_SCRIPT)
        encoded = (
            to_binary_array(char_codes, run_offsets).take(word_runs).dictionary_encode()
        )

        self.spellings = encoded.dictionary
        vocab_chars, vocab_offsets = code_points(self.spellings)
        self.scripts = table[vocab_chars[vocab_offsets[:-1]]]
        self.letters = np.diff(
            lengths_to_offsets(is_letter(vocab_chars))[vocab_offsets]
        )

        has_letter = self.letters.take(encoded.indices) > 0
        self.spelling = encoded.indices.to_numpy()[has_letter]
        word_runs = word_runs[has_letter]
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        self.bounds = np.searchsorted(run_offsets[word_runs], text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(self.bounds))
        self.start = run_offsets[word_runs] - base_offsets
        self.end = run_offsets[word_runs + 1] - base_offsets


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten UTF-32 values into a code point array and the offsets that delimit each value."""
    data, byte_offsets = flatten_bytes(words)
    return data.view("<u4"), byte_offsets // 4
