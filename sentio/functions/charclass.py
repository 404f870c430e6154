"""Explicit character classes in Java regular-expression syntax.

Java's ``\\s`` and ``\\b`` differ from the Unicode-aware classes a text
pipeline expects, so every pattern in the library is built from these.
"""

# Whitespace: U+0009-000D, U+001C-0020, U+0085 and every Unicode separator (Zs, Zl, Zp).
WS = r"[\x09-\x0D\x1C-\x20\x85\p{Z}]"
NOT_WS = r"[^\x09-\x0D\x1C-\x20\x85\p{Z}]"

# Word character: a Unicode letter, a Unicode number or an underscore.
W = r"[\p{L}\p{N}_]"
NOT_W = r"[^\p{L}\p{N}_]"

# Punctuation marks that the punctuation step collapses and spaces out.
MARKS = r"[.!?;,]"


def whole_word(pattern: str) -> str:
    """Wrap ``pattern`` so it matches only with no word character on either side."""
    return f"(?<!{W})(?:{pattern})(?!{W})"
