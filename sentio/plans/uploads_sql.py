"""DuckDB statements of what the upload path jobs return, used to test them."""

UPLOAD_OUTPUT_PATHS_SQL = r"""
WITH f AS (SELECT file_id, path, regexp_extract(path, '[^/]*$') AS name FROM csv_files),
g AS (SELECT file_id, path, name, regexp_extract(name, '^.+(\.[^.]+)$', 1) AS suffix FROM f),
o AS (SELECT file_id, path,
             substr(path, 1, length(path) - length(name))
             || substr(name, 1, length(name) - length(suffix)) || '_clean' || suffix AS out_path
      FROM g)
SELECT file_id, path, out_path, count(*) OVER (PARTITION BY out_path) > 1 AS collides FROM o
"""
