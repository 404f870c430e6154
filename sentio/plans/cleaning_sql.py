"""DuckDB statements of what the per-row text jobs return, used to test them.

These are the steps a regular expression without look-around can state.
"""

TEXT_LENGTH_SQL = """
SELECT example_id, length(text) AS n_chars FROM examples
"""

NORMALIZE_WHITESPACE_SQL = r"""
SELECT example_id, trim(regexp_replace(text, '[\x09-\x0D\x1C-\x20\x{85}\pZ]+', ' ', 'g'), ' ') AS squeezed
FROM examples
"""

NORMALIZE_PUNCTUATION_SQL = r"""
SELECT example_id,
       regexp_replace(regexp_replace(text, '([.!?;,]){2,}', '\1', 'g'),
                      '([.!?;,])([^\x09-\x0D\x1C-\x20\x{85}\pZ])', '\1 \2', 'g') AS punctuated
FROM examples
"""

STRIP_PUNCTUATION_SQL = r"""
SELECT example_id,
       trim(regexp_replace(regexp_replace(text, '\pP', ' ', 'g'), '[\x09-\x0D\x1C-\x20\x{85}\pZ]+', ' ', 'g'), ' ')
           AS stripped
FROM examples
"""
