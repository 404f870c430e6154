"""DuckDB statements of what the sampling and rebalancing jobs return, used to test them."""

_TRAIN_VALID = """
  SELECT DISTINCT ON (example_id) example_id, label, text FROM examples
  WHERE split = 'train' AND label IN (SELECT label FROM label_names)
"""

SAMPLE_PER_CLASS_SQL = f"""
WITH t AS ({_TRAIN_VALID}),
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || example_id::VARCHAR), example_id) AS rn
      FROM t)
SELECT r.label, n.name AS emotion, CAST(rn AS INTEGER) AS rank, r.example_id, r.text
FROM r JOIN label_names n ON r.label = n.label WHERE rn <= 3
"""

ASSIGN_SPLITS_SQL = """
WITH t AS (SELECT DISTINCT ON (example_id) example_id, text FROM examples),
u AS (SELECT example_id,
             ('0x' || substr(md5('42:' || coalesce(text, '')), 1, 8))::UBIGINT / 4294967296.0 AS u FROM t)
SELECT example_id, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS new_split
FROM u
"""

ASSIGN_SPLITS_STRATIFIED_SQL = """
WITH t AS (SELECT DISTINCT ON (example_id) example_id, label FROM examples),
r AS (SELECT example_id, label,
             row_number() OVER (PARTITION BY label ORDER BY md5('42:' || example_id::VARCHAR), example_id) - 1 AS r,
             count(*) OVER (PARTITION BY label) AS m
      FROM t)
SELECT example_id, label,
       CASE WHEN r < floor(0.8 * m) THEN 'train' WHEN r < floor(0.9 * m) THEN 'validation' ELSE 'test' END
           AS new_split
FROM r
"""

_RANKED = f"""
  SELECT example_id, label,
         row_number() OVER (PARTITION BY label ORDER BY md5('42:' || example_id::VARCHAR), example_id) - 1 AS r,
         count(*) OVER (PARTITION BY label) AS m
  FROM ({_TRAIN_VALID})
"""

OVERSAMPLE_SQL = f"""
WITH r AS ({_RANKED}),
x AS (SELECT *, max(m) OVER () AS big FROM r)
SELECT example_id, label, CAST(unnest(range(1, big // m + CASE WHEN r < big % m THEN 1 ELSE 0 END + 1)) AS INTEGER)
           AS copy
FROM x
"""

UNDERSAMPLE_SQL = f"""
WITH r AS ({_RANKED}),
x AS (SELECT *, min(m) OVER () AS small FROM r)
SELECT example_id, label FROM x WHERE r < small
"""

CLASS_WEIGHTS_SQL = f"""
WITH g AS (SELECT label, count(*) AS n_rows FROM ({_TRAIN_VALID}) GROUP BY label)
SELECT label, n_rows,
       CAST((SELECT sum(n_rows) FROM g) AS DOUBLE) / ((SELECT count(*) FROM g) * n_rows) AS weight
FROM g
"""
