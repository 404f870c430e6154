"""DuckDB statements of what the repeated-text and leakage jobs return, used to test them."""

AUTHOR_SPLIT_LEAKAGE_SQL = """
WITH t AS (SELECT DISTINCT example_id, split, author_id FROM examples WHERE author_id IS NOT NULL),
g AS (SELECT author_id, count(*) AS n_examples, count(DISTINCT split) AS n_splits,
             count(*) FILTER (WHERE split = 'train') AS n_train,
             count(*) FILTER (WHERE split = 'validation') AS n_validation,
             count(*) FILTER (WHERE split = 'test') AS n_test
      FROM t GROUP BY author_id)
SELECT * FROM g WHERE n_splits >= 2
"""
