"""Column expressions for cleaning label text.

Every helper returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and runs the same on one core or a cluster.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Python's str.isspace() accepts (29 code points), so that
# stripping in Spark agrees with str.strip() on tabs, no-break spaces and the
# Unicode space separators.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Labels that the case records use to say "no data", compared after stripping
# edge white space and lower-casing.  Accents matter.
SIN_INFORMACION = "sin información"
MISSING_MARKERS = ("sin información", "desconocido", "no aplica", "no registra")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (inner spaces stay)."""
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def norm(c: Column) -> Column:
    """Stripped, lower-cased text: the comparison key for markers and spellings."""
    return F.lower(strip_ws(c))


def _accent_table() -> tuple[str, str]:
    # Precomposed letters of every script and their base letter, derived from
    # the Unicode canonical decomposition rather than written out by hand.
    src, dst = [], []
    for ch in map(chr, range(0x80, 0x30000)):
        if unicodedata.decomposition(ch)[:1] not in ("", "<"):
            base = [d for d in unicodedata.normalize("NFD", ch) if unicodedata.category(d)[0] != "M"]
            if len(base) == 1:
                src.append(ch)
                dst.append(base[0])
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()


def fold_accents(c: Column) -> Column:
    """Drop accents: map precomposed letters to their base letter and remove any
    free-standing combining mark, as canonical decomposition would."""
    return F.regexp_replace(F.translate(c, _ACCENT_SRC, _ACCENT_DST), r"\p{M}", "")


def spelling_key(c: Column) -> Column:
    """Key under which spellings that differ only in case, edge space or accents meet."""
    return fold_accents(norm(c))


def is_marker(c: Column, markers=MISSING_MARKERS, blanks: bool = True) -> Column:
    """True when the cell is blank or one of the missing-data markers; null stays null."""
    keys = list(markers) + ([""] if blanks else [])
    return norm(c).isin(keys)
