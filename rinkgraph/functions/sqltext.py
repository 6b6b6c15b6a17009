"""The cleaning rules written as DuckDB SQL text.

The reference SQL of the queries (their ``*_SQL`` constants) states each
result over the raw tables, independently of the DataFrame code; these
fragments spell the shared cell rules the same way in SQL: missing tokens,
white-space trim, integer and decimal reading, node-key slugs.
"""

from __future__ import annotations

from rinkgraph.functions.text import MISSING_TOKENS, WS_CHARS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = " || ".join(f"chr({ord(c)})" for c in WS_CHARS)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def present(x: str) -> str:
    """The cell, or NULL when it is NULL or a missing token."""
    return f"(CASE WHEN ({x}) IS NULL OR ({x}) IN ({_TOKENS}) THEN NULL ELSE ({x}) END)"


def strip(x: str) -> str:
    """Trim white space of any kind."""
    return f"trim(({x}), {_WS})"


def clean(x: str) -> str:
    return strip(present(x))


def integer_of(t: str) -> str:
    """Integer of trimmed text: a finite decimal number truncated toward zero, else NULL."""
    return (f"(CASE WHEN regexp_full_match(({t}), '[+-]?[0-9]+') THEN TRY_CAST(({t}) AS BIGINT) "
            f"WHEN regexp_full_match(({t}), '{_NUMBER}') THEN TRY_CAST(trunc(TRY_CAST(({t}) AS DOUBLE)) AS BIGINT) END)")


def to_integer(x: str) -> str:
    return integer_of(clean(f"CAST(({x}) AS VARCHAR)"))


def to_decimal(x: str) -> str:
    t = clean(f"CAST(({x}) AS VARCHAR)")
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DECIMAL(18,6)) END)"


def slug(x: str) -> str:
    return f"regexp_replace({strip(x)}, '[^A-Za-z0-9_]', '_', 'g')"


def standard_date(x: str) -> str:
    """Strip leading '+', keep ten characters, accept only the YYYY-MM-DD shape."""
    t = f"substr(regexp_replace(({x}), '^[+]+', ''), 1, 10)"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN {t} END)"


def standard_id(x: str) -> str:
    """Numbers become plain integer text; other text is trimmed; empty is NULL."""
    t = strip(x)
    out = f"coalesce(CAST({integer_of(t)} AS VARCHAR), {t})"
    return f"nullif({out}, '')"


def player_rows(table: str = "player_dim") -> str:
    """Typed player records (the columns of the DataFrame reader), as a subquery."""
    ints = ", ".join(f"{to_integer(c)} AS {c.lower()}"
                     for c in ("HEIGHT_CM", "WEIGHT_KG", "DRAFT_YEAR", "DRAFT_ROUND", "DRAFT_OVERALL"))
    return (
        f"(SELECT * FROM (SELECT {to_integer('PLAYER_ID')} AS player_id, {clean('FIRST_NAME')} AS first_name, "
        f"{clean('LAST_NAME')} AS last_name, {present('DATE_OF_BIRTH')} AS date_of_birth, "
        f"{clean('PLACE_OF_BIRTH')} AS place_of_birth, {clean('NATIONALITY')} AS nationality, "
        f"{clean('SHOOTS')} AS shoots, {ints} FROM {table}) WHERE player_id IS NOT NULL)"
    )


def season_rows(table: str = "player_stats") -> str:
    """Typed season lines (the columns of the DataFrame reader), as a subquery."""
    ints = ", ".join(f"{to_integer(c)} AS {c.lower()}" for c in ("GP", "G", "A", "P", "PIM", "PLUS_MINUS"))
    return (
        f"(SELECT * FROM (SELECT {to_integer('PLAYER_ID')} AS player_id, {present('LEAGUE')} AS league, "
        f"{present('LEAGUE_YEAR')} AS league_year, {clean('TEAM_NAME')} AS team_name, "
        f"{clean('PRIMARY_POS')} AS primary_pos, {clean('PLAYER_URL')} AS player_url, {ints}, "
        f"{to_decimal('PPG')} AS ppg FROM {table}) "
        f"WHERE player_id IS NOT NULL AND league IS NOT NULL AND league_year IS NOT NULL)"
    )


# White space as a regular-expression class, for suffix patterns.
WS_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WS_CHARS) + "]"
_LETTERS = (("ø", "o"), ("Ø", "O"), ("ł", "l"), ("Ł", "L"), ("đ", "d"), ("Đ", "D"), ("ß", "ss"), ("ẞ", "SS"),
            ("æ", "ae"), ("Æ", "AE"))


def fold(x: str) -> str:
    """Transliterate (accents dropped, stroke letters and ligatures spelled out), lowercase, trim."""
    out = f"strip_accents({x})"
    for src, dst in _LETTERS:
        out = f"replace({out}, '{src}', '{dst}')"
    return strip(f"lower({out})")


def name_key(first: str, last: str) -> str:
    """Match key of a player record: position suffix dropped from each part, joined, folded."""
    parts = [f"regexp_replace({strip(f'coalesce({present(c)}, {chr(39)}nan{chr(39)})')}, "
             f"'{WS_CLASS}*\\([A-Z/]+\\){WS_CLASS}*$', '')" for c in (first, last)]
    return fold(f"{parts[0]} || ' ' || {parts[1]}")
