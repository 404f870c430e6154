"""Fixed word lists and rule tables used by the text functions."""

from __future__ import annotations

from .charclass import WS, whole_word

# The twelve informal-contraction repair rules, in the order they run.
# "~" stands for zero or one whitespace character; each pattern must match
# as a whole word and is case-sensitive.
REPAIR_RULES_SPEC: list[tuple[str, str]] = [
    ("[iI]~m", "I'm"),
    ("[dD]on~t", "don't"),
    ("[dD]id~nt", "didn't"),
    ("[iI]~ve", "I've"),
    ("you~ve|Youve|Y~ve", "You've"),
    ("[wW]as~nt", "wasn't"),
    ("[dD]oes~nt", "doesn't"),
    ("[sS]hould~nt", "shouldn't"),
    ("[cC]an~t", "can't"),
    ("[wW]on~t", "won't"),
    ("[cC]ould~nt", "couldn't"),
    ("[wW]ould~nt", "wouldn't"),
]


def _expand(spec: str) -> str:
    return spec.replace("~", f"{WS}?")


def _leading(spec: str) -> str:
    """A class of the characters a match of ``spec`` can start with."""
    firsts = set()
    for alt in spec.split("|"):
        firsts.update(alt[1:alt.index("]")] if alt.startswith("[") else alt[0])
    return "[" + "".join(sorted(firsts)) + "]"


# (Java pattern, replacement) pairs ready for regexp_replace. The leading
# lookahead on the first letter lets the matcher skip most positions before
# it evaluates the whole-word lookbehind; it does not change what matches.
REPAIR_RULES: list[tuple[str, str]] = [
    (f"(?={_leading(spec)})" + whole_word(_expand(spec)), repl) for spec, repl in REPAIR_RULES_SPEC
]

# Field values that a headed CSV reader treats as missing, besides the empty string.
MISSING_TOKENS: list[str] = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Expected schema of the raw examples table, in column order.
EXAMPLES_SCHEMA: list[tuple[str, str]] = [
    ("example_id", "bigint"),
    ("split", "string"),
    ("text", "string"),
    ("label", "bigint"),
    ("author_id", "bigint"),
    ("posted_at", "timestamp"),
]

SPLITS = ("train", "validation", "test")
