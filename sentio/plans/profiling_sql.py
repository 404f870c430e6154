"""DuckDB statements of what the profiling jobs return, used to test them.

Each view is named after a table; every statement reads only those views.
"""

SPLIT_SHAPES_SQL = """
SELECT split, count(*) AS n_rows, CAST(6 AS INTEGER) AS n_columns
FROM examples GROUP BY split
"""

MISSING_COUNTS_SQL = """
SELECT split,
       CAST(sum((example_id IS NULL)::INT + (split IS NULL)::INT + (text IS NULL)::INT
                + (label IS NULL)::INT + (author_id IS NULL)::INT + (posted_at IS NULL)::INT) AS BIGINT)
           AS missing_cells,
       CAST(sum((text IS NULL)::INT) AS BIGINT) AS missing_text,
       CAST(sum((label IS NULL)::INT) AS BIGINT) AS missing_label
FROM examples GROUP BY split
"""

SPLIT_PROFILE_SQL = """
SELECT split, count(*) AS n_rows, CAST(6 AS INTEGER) AS n_columns,
       CAST(sum((example_id IS NULL)::INT + (split IS NULL)::INT + (text IS NULL)::INT
                + (label IS NULL)::INT + (author_id IS NULL)::INT + (posted_at IS NULL)::INT) AS BIGINT)
           AS missing_cells,
       count(DISTINCT label) AS n_classes,
       avg(length(text)) AS mean_len,
       quantile_cont(length(text), 0.25) AS q1,
       quantile_cont(length(text), 0.5) AS median,
       quantile_cont(length(text), 0.75) AS q3,
       quantile_cont(length(text), 0.75) - quantile_cont(length(text), 0.25) AS iqr
FROM examples GROUP BY split
"""

CLASS_COUNTS_SQL = """
SELECT e.split, e.label, n.name AS emotion, count(*) AS n_rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY e.split) AS share
FROM examples e LEFT JOIN label_names n ON e.label = n.label
GROUP BY e.split, e.label, n.name
"""

LENGTH_STATS_SQL = """
SELECT split, label, count(text) AS n_text, avg(length(text)) AS mean_len,
       quantile_cont(length(text), 0.25) AS q1,
       quantile_cont(length(text), 0.5) AS median,
       quantile_cont(length(text), 0.75) AS q3,
       quantile_cont(length(text), 0.75) - quantile_cont(length(text), 0.25) AS iqr
FROM examples GROUP BY split, label
"""

DISTINCT_LABELS_SQL = """
SELECT split, emotion, CAST(row_number() OVER (PARTITION BY split ORDER BY emotion) AS INTEGER) AS position
FROM (SELECT DISTINCT e.split, n.name AS emotion FROM examples e JOIN label_names n ON e.label = n.label)
"""

COMPARE_DISTRIBUTIONS_SQL = """
WITH g AS (
  SELECT split, label, count(*) AS n_rows, avg(length(text)) AS mean_len,
         quantile_cont(length(text), 0.5) AS median_len
  FROM examples WHERE label IN (SELECT label FROM label_names) GROUP BY split, label),
s AS (
  SELECT *, CAST(n_rows AS DOUBLE) / sum(n_rows) OVER (PARTITION BY split) AS share,
         CAST(sum(n_rows) OVER (PARTITION BY label) AS DOUBLE) / sum(n_rows) OVER () AS share_all
  FROM g)
SELECT split, label, n_rows, share, share_all, share - share_all AS share_gap, mean_len, median_len FROM s
"""

LENGTH_HISTOGRAM_SQL = """
WITH l AS (SELECT split, length(text) AS len FROM examples WHERE text IS NOT NULL),
r AS (SELECT split, min(len) AS lo, max(len) AS hi FROM l GROUP BY split),
b AS (SELECT l.split, CASE WHEN lo = hi THEN 15 ELSE least((len - lo) * 30 // (hi - lo), 29) END AS bin
      FROM l JOIN r USING (split)),
c AS (SELECT split, bin, count(*) AS n FROM b GROUP BY split, bin),
g AS (SELECT split, CAST(t.bin AS INTEGER) AS bin,
             lo - CASE WHEN lo = hi THEN 0.5 ELSE 0.0 END AS lo2,
             (hi - lo + CASE WHEN lo = hi THEN 1.0 ELSE 0.0 END) / 30.0 AS w
      FROM r CROSS JOIN range(30) t(bin))
SELECT g.split, g.bin, lo2 + g.bin * w AS bin_start, lo2 + (g.bin + 1) * w AS bin_end,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM g LEFT JOIN c ON g.split = c.split AND g.bin = c.bin
"""

LENGTH_DENSITY_SQL = """
WITH l AS (SELECT split, length(text) AS len FROM examples WHERE text IS NOT NULL),
s AS (SELECT split, count(*) AS n, stddev_samp(len) AS sd, min(len) AS lo, max(len) AS hi
      FROM l GROUP BY split HAVING count(*) >= 2 AND stddev_samp(len) > 0),
g AS (SELECT split, n, lo, hi, sd * pow(n, -0.2) AS h, CAST(t.k AS INTEGER) AS k,
             lo + t.k * (hi - lo) / 199.0 AS x
      FROM s CROSS JOIN range(200) t(k)),
d AS (SELECT g.split, g.k, g.x, g.n, g.lo, g.hi,
             sum(exp(-((g.x - l.len) / g.h) * ((g.x - l.len) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
      FROM g JOIN l ON g.split = l.split GROUP BY g.split, g.k, g.x, g.n, g.lo, g.hi, g.h)
SELECT split, k, x, density, density * n * (hi - lo) / 30.0 AS scaled FROM d
"""

DECODE_LABELS_SQL = """
SELECT e.example_id, e.label, n.name AS emotion
FROM examples e LEFT JOIN label_names n ON e.label = n.label
"""
