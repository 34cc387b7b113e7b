"""Map Unicode letters to their scripts (writing systems)."""

from __future__ import annotations

import sys

import numpy as np

# Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1


def get_script_ids(code_points: np.ndarray) -> np.ndarray:
    """Return script ids, 1-based in ``SCRIPT_RANGES`` order, with ``NO_LETTER`` for non-letters."""
    lookup = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            lookup[first : last + 1] = script_id
    unique_code_points = np.flatnonzero(np.bincount(code_points)).tolist()
    lookup[[point for point in unique_code_points if not chr(point).isalpha()]] = (
        NO_LETTER
    )
    return lookup[code_points]
