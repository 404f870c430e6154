"""Column -> Column text functions.

Every function here is built from Spark's own expressions (regexp_replace,
regexp_extract_all, higher-order array functions), so it runs inside the JVM,
works unchanged on streaming DataFrames, and returns null for null input
unless stated otherwise.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from .charclass import MARKS, NOT_W, NOT_WS, W, WS
from .lexicon import REPAIR_RULES

ColumnOrName = Column | str

# A token is a run of word characters, possibly joined by single apostrophes
# (ASCII or U+2019) with a word character on both sides; everything between
# tokens is a separate piece, so joining the pieces restores the text. Possessive
# quantifiers keep the matcher's stack flat on a token of any length.
TOKEN_OR_GAP = f"{W}++(?:['’]{W}++)*+|{NOT_W}++"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def apply_rules(c: ColumnOrName, rules: Iterable[tuple[str, str]]) -> Column:
    """Apply ordered (pattern, replacement) regex rules, each to the previous result.

    Patterns are Java regular expressions; ``$n`` in a replacement refers to group n.
    An empty rule list returns the column unchanged.
    """
    return reduce(
        lambda acc, rule: F.regexp_replace(acc, F.lit(rule[0]), F.lit(rule[1])),
        list(rules),
        _col(c),
    )


def repair_contractions(c: ColumnOrName, rules: Iterable[tuple[str, str]] | None = None) -> Column:
    """Restore missing apostrophes in informal contractions (``im`` -> ``I'm``).

    The default is the twelve fixed, case-sensitive whole-word rules.
    """
    return apply_rules(_col(c), REPAIR_RULES if rules is None else rules)


def lexicon_lookup(form: Column, lexicon: Mapping[str, str]) -> Column:
    """The expansion of a lower-case form, or null.

    The lexicon is a literal in the plan: short maps in an array, chosen by the form's
    checksum, so that a lookup costs the same for any number of forms.
    """
    n = len(lexicon) // 4 + 1
    maps: list[dict[str, str]] = [{} for _ in range(n)]
    for known, expansion in lexicon.items():
        maps[zlib.crc32(known.encode()) % n][known] = expansion
    table = F.from_json(F.lit(json.dumps(maps)), "array<map<string,string>>")
    return F.try_element_at(F.element_at(table, (F.crc32(form) % n).cast("int") + 1), form)


def expand_contractions(c: ColumnOrName, lexicon: Mapping[str, str]) -> Column:
    """Write contractions out in full from a lexicon of lower-case forms.

    The text is cut into tokens and gaps; a token whose lower-case form (with
    U+2019 read as an apostrophe) is a lexicon form becomes its expansion, as
    written in the lexicon. If every form has an apostrophe, texts without one
    are not tokenized.
    """
    col = _col(c)
    pieces = F.regexp_extract_all(col, F.lit(TOKEN_OR_GAP), 0)
    mapped = F.transform(
        pieces,
        lambda p: F.coalesce(lexicon_lookup(F.lower(F.translate(p, "’", "'")), lexicon), p),
    )
    expanded = F.array_join(mapped, "")
    return F.when(col.rlike("['’]"), expanded).otherwise(col) if all("'" in f for f in lexicon) else expanded


def lowercase(c: ColumnOrName) -> Column:
    """Unicode lower-casing (final sigma and multi-character mappings included)."""
    return F.lower(_col(c))


def normalize_whitespace(c: ColumnOrName) -> Column:
    """Collapse each whitespace run to one space and strip both ends."""
    return F.trim(F.regexp_replace(_col(c), F.lit(f"{WS}+"), F.lit(" ")))


def normalize_punctuation(c: ColumnOrName) -> Column:
    """Collapse runs of ``. ! ? ; ,`` to their last mark, then space out glued marks."""
    collapsed = F.regexp_replace(_col(c), F.lit(f"({MARKS}){{2,}}"), F.lit("$1"))
    return F.regexp_replace(collapsed, F.lit(f"({MARKS})(?={NOT_WS})"), F.lit("$1 "))


def text_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points."""
    return F.length(_col(c)).cast("bigint")


def strip_punctuation(c: ColumnOrName) -> Column:
    """Replace every Unicode punctuation character by a space, then collapse whitespace."""
    return normalize_whitespace(F.regexp_replace(_col(c), F.lit(r"\p{P}"), F.lit(" ")))


def has_content(c: ColumnOrName) -> Column:
    """True when the text holds at least one non-whitespace character (null is false)."""
    return F.coalesce(_col(c).rlike(NOT_WS), F.lit(False))


def coerce_text(c: ColumnOrName) -> Column:
    """Null becomes the empty string; any other value is cast to string."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def normalize_text(c: ColumnOrName, lexicon: Mapping[str, str]) -> Column:
    """The full normalisation: repair, expand, lower-case, whitespace, punctuation.

    Null counts as the empty string, so the result is never null. As one nested
    expression the repaired text is referenced several times by the expansion
    step; :func:`sentio.operators.clean.with_normalized` stages the same steps
    as separate projections so each runs once per row.
    """
    t = coerce_text(c)
    t = repair_contractions(t)
    t = expand_contractions(t, lexicon)
    t = lowercase(t)
    t = normalize_whitespace(t)
    return normalize_punctuation(t)
