"""Text keys: white-space stripping, case folding and place keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks); NULL stays NULL."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def fold_case(c: ColumnOrName) -> Column:
    """Case-fold text for matching: upper- then lower-casing maps letters such
    as the sharp s to their full folded form, so ``Straße`` and ``STRASSE``
    compare equal.

    The optimizer rewrites ``lower(upper(x))`` to ``lower(x)``; the no-op
    ``translate`` between the two keeps both steps.
    """
    return F.lower(F.translate(F.upper(_col(c)), "", ""))


def place_key(
    name: ColumnOrName,
    state_abbr: ColumnOrName,
    suffix: str = "County",
    overrides: Mapping[str, str] | None = None,
    bare_endings: Sequence[str] = (" Borough", " Census Area"),
) -> Column:
    """Labour-area place key ``<name> <suffix>, <abbr>``.

    ``overrides`` maps a state abbreviation to its own suffix (Louisiana has
    parishes).  A name that already ends in one of ``bare_endings`` gets no
    suffix (``<name>, <abbr>``).  A NULL part gives a NULL key.
    """
    overrides = {"LA": "Parish"} if overrides is None else overrides
    name_c, abbr_c = _col(name), _col(state_abbr)
    word = F.lit(suffix)
    for abbr, other in overrides.items():
        word = F.when(abbr_c == F.lit(abbr), F.lit(other)).otherwise(word)
    bare = F.lit(False)
    for ending in bare_endings:
        bare = bare | name_c.endswith(ending)
    with_word = F.concat(name_c, F.lit(" "), word, F.lit(", "), abbr_c)
    without_word = F.concat(name_c, F.lit(", "), abbr_c)
    return F.when(name_c.isNull() | abbr_c.isNull(), F.lit(None).cast("string")).when(bare, without_word).otherwise(with_word)


def region_code(state: ColumnOrName, county: ColumnOrName) -> Column:
    """Five-digit region code text: state as two digits, county as three.

    The code is ``state * 1000 + county`` zero-padded to five digits, which
    equals the two-plus-three digit layout whenever ``county < 1000`` and
    stays a faithful integer otherwise.  A NULL or negative part gives NULL.
    """
    s, c = _col(state).cast("long"), _col(county).cast("long")
    valid = s.isNotNull() & c.isNotNull() & (s >= 0) & (c >= 0)
    return F.when(valid, F.format_string("%05d", s * 1000 + c))
