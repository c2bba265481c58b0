"""Sound codes for matching misspelled category values.

The code is the classic four-character Soundex code with two rules that
matter for dirty input: leading characters outside A-Z are skipped (an accent
or digit in front does not hide the word), and H and W are treated like
vowels. Letters map to digits by the standard Soundex table, every other
character maps to 0, runs of equal digits collapse to one, the first digit is
replaced by the first letter, zeros are removed, and the result is padded with
zeros or cut to four characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Soundex digit for each letter A..Z (vowels, H, W and Y are 0).
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTER_DIGITS = "01230120022455012623010202"


def sound_code(c: Column) -> Column:
    """Four-character sound code of ``c``, or NULL when it holds no A-Z letter to start from."""
    word = F.regexp_replace(F.upper(c), r"^[^A-Z]+", "")
    digits = F.translate(F.regexp_replace(word, r"[^A-Z]", "0"), LETTERS, LETTER_DIGITS)
    collapsed = F.regexp_replace(digits, r"(\d)\1+", "$1")
    tail = F.regexp_replace(F.substring(collapsed, 2, 1 << 30), "0", "")
    code = F.substring(F.concat(F.substring(word, 1, 1), tail, F.lit("000")), 1, 4)
    return F.when(F.length(word) > 0, code)


def python_sound_code(text: str | None) -> str | None:
    """The same code computed in plain Python, for codes of a handful of probe words."""
    if text is None:
        return None
    word = text.upper()
    start = 0
    while start < len(word) and word[start] not in LETTERS:
        start += 1
    word = word[start:]
    if not word:
        return None
    digits = [LETTER_DIGITS[LETTERS.index(ch)] if ch in LETTERS else "0" for ch in word]
    collapsed = [d for i, d in enumerate(digits) if i == 0 or d != digits[i - 1]]
    tail = "".join(d for d in collapsed[1:] if d != "0")
    return (word[0] + tail + "000")[:4]


def code_agreement(code: Column, probe_code: str | None) -> Column:
    """Number of the four positions where ``code`` equals ``probe_code`` (0 without a code)."""
    if probe_code is None:
        return F.lit(0)
    hits = [
        F.when(F.substring(code, i + 1, 1) == F.lit(probe_code[i]), 1).otherwise(0)
        for i in range(4)
    ]
    return F.coalesce(hits[0] + hits[1] + hits[2] + hits[3], F.lit(0))
