"""Name match keys: position suffixes, transliteration, case and space.

Transliteration maps Latin letters with diacritics to their base letter.  The
mapping is generated from the Unicode decomposition data (every Latin letter
whose canonical decomposition is an ASCII letter followed by combining marks),
plus the letters that carry a stroke or are ligatures and so do not
decompose.  It runs as one JVM-side ``translate`` and a few ``replace`` calls.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from rinkgraph.functions.text import WS, col, present, strip_ws

# Letters without a decomposition that still have a plain-Latin spelling.
STROKE_LETTERS = {"ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D"}
LIGATURES = {"ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE"}

# Latin-1 Supplement, Latin Extended-A and -B, Latin Extended Additional.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def _decomposed_latin() -> dict[str, str]:
    table = {}
    for block in _LATIN_BLOCKS:
        for cp in block:
            ch = chr(cp)
            nfd = unicodedata.normalize("NFD", ch)
            base, marks = nfd[0], nfd[1:]
            if len(nfd) > 1 and base.isascii() and base.isalpha() and all(unicodedata.combining(m) for m in marks):
                table[ch] = base
    return table


def transliteration_table() -> dict[str, str]:
    """Single-character replacements (accented and stroke letters)."""
    table = _decomposed_latin()
    table.update(STROKE_LETTERS)
    return table


_TABLE = transliteration_table()
_SRC = "".join(_TABLE)
_DST = "".join(_TABLE[k] for k in _TABLE)


def transliterate(c: Column | str) -> Column:
    """Latin letters lose their diacritics; other characters pass unchanged."""
    out = F.translate(col(c), _SRC, _DST)
    for src, dst in LIGATURES.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def fold(c: Column | str) -> Column:
    """Transliterate, lowercase and trim: the key used to compare names."""
    return strip_ws(F.lower(transliterate(c)))


# A trailing playing position such as "(C)" or "(LW/RW)" with optional space.
POSITION_SUFFIX = rf"{WS}*\([A-Z/]+\){WS}*$"


def drop_position(c: Column | str) -> Column:
    return F.regexp_replace(col(c), POSITION_SUFFIX, "")


def player_name_key(first: Column | str, last: Column | str) -> Column:
    """Match key of a player record from its raw first and last name cells."""
    parts = [drop_position(strip_ws(F.coalesce(present(x), F.lit("nan")))) for x in (first, last)]
    return fold(F.concat_ws(" ", *parts))


def display_name(first: Column | str, last: Column | str) -> Column:
    """'first last' of the raw cells, missing parts as 'nan', the whole trimmed."""
    parts = [F.coalesce(present(x), F.lit("nan")) for x in (first, last)]
    return strip_ws(F.concat_ws(" ", *parts))
