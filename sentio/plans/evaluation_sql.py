"""DuckDB statements of what the evaluation jobs return, used to test them."""

_SCORED = """
  p AS (SELECT DISTINCT run_id, example_id, predicted FROM predictions),
  e AS (SELECT DISTINCT example_id, label FROM examples),
  s AS (SELECT p.run_id, e.label AS truth, p.predicted
        FROM p JOIN e ON p.example_id = e.example_id
        WHERE e.label IN (SELECT label FROM label_names))
"""

_REPORT = f"""
WITH {_SCORED},
labs AS (SELECT DISTINCT run_id, truth AS label FROM s
         UNION SELECT DISTINCT run_id, predicted FROM s WHERE predicted IS NOT NULL),
sup AS (SELECT run_id, truth AS label, count(*) AS support FROM s GROUP BY ALL),
prd AS (SELECT run_id, predicted AS label, count(*) AS npred FROM s WHERE predicted IS NOT NULL GROUP BY ALL),
hit AS (SELECT run_id, truth AS label, count(*) AS tp FROM s WHERE truth = predicted GROUP BY ALL),
per AS (SELECT l.run_id, l.label, coalesce(support, 0) AS support, coalesce(npred, 0) AS npred,
               coalesce(tp, 0) AS tp
        FROM labs l LEFT JOIN sup USING (run_id, label) LEFT JOIN prd USING (run_id, label)
             LEFT JOIN hit USING (run_id, label)),
pr AS (SELECT *, CASE WHEN npred = 0 THEN 0.0 ELSE tp / npred END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM pr)
"""

CLASSIFICATION_REPORT_SQL = _REPORT + """
SELECT run_id, label, CAST(support AS BIGINT) AS support, precision, recall, f1,
       CAST(sum(tp) OVER (PARTITION BY run_id) AS DOUBLE) / sum(support) OVER (PARTITION BY run_id) AS accuracy,
       avg(f1) OVER (PARTITION BY run_id) AS macro_f1
FROM f
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED},
grid AS (SELECT r.run_id, a.label AS truth, b.label AS predicted
         FROM (SELECT DISTINCT run_id FROM predictions) r CROSS JOIN label_names a CROSS JOIN label_names b)
SELECT g.run_id, g.truth, g.predicted, count(s.run_id) AS n_pairs
FROM grid g LEFT JOIN s ON g.run_id = s.run_id AND g.truth = s.truth AND g.predicted = s.predicted
GROUP BY g.run_id, g.truth, g.predicted
"""

COMPARE_MODELS_SQL = _REPORT + """,
o AS (SELECT run_id, sum(support) AS n_scored,
             CAST(sum(tp) AS DOUBLE) / sum(support) AS accuracy, avg(f1) AS macro_f1
      FROM f GROUP BY run_id)
SELECT m.run_id, m.model, m.status,
       (epoch_us(m.finished_at) - epoch_us(m.started_at)) / 1e6 AS train_seconds,
       m.peak_memory_mb, CAST(coalesce(o.n_scored, 0) AS BIGINT) AS n_scored, o.accuracy, o.macro_f1
FROM model_runs m LEFT JOIN o ON m.run_id = o.run_id
"""

PREDICTION_COVERAGE_SQL = """
WITH t AS (SELECT DISTINCT example_id FROM examples WHERE split = 'test'),
per AS (SELECT run_id, example_id, count(*) AS n_rows, bool_or(predicted IS NOT NULL) AS scored
        FROM predictions GROUP BY run_id, example_id),
agg AS (SELECT per.run_id,
               count(*) FILTER (WHERE t.example_id IS NOT NULL AND scored) AS n_scored,
               count(*) FILTER (WHERE t.example_id IS NOT NULL AND NOT scored) AS n_abstained,
               count(*) FILTER (WHERE t.example_id IS NULL) AS n_extra,
               sum(n_rows) - count(*) AS n_repeated
        FROM per LEFT JOIN t ON per.example_id = t.example_id GROUP BY per.run_id)
SELECT m.run_id, (SELECT count(*) FROM t) AS n_test,
       coalesce(n_scored, 0) AS n_scored, coalesce(n_abstained, 0) AS n_abstained,
       (SELECT count(*) FROM t) - coalesce(n_scored, 0) - coalesce(n_abstained, 0) AS n_missing,
       coalesce(n_extra, 0) AS n_extra, CAST(coalesce(n_repeated, 0) AS BIGINT) AS n_repeated
FROM model_runs m LEFT JOIN agg ON m.run_id = agg.run_id
"""
