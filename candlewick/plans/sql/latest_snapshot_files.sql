-- latest_snapshot_files: expected result in DuckDB SQL over the input tables.
WITH p AS (
    SELECT file_name,
           CASE WHEN regexp_matches(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$') THEN regexp_extract(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) END AS coin,
           CASE WHEN regexp_matches(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$')
                THEN CAST(try_strptime(regexp_extract(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '%Y-%m-%d') AS DATE) END AS snapshot_date
    FROM snapshot_files
),
ok AS (SELECT * FROM p WHERE snapshot_date IS NOT NULL)
SELECT file_name, coin, snapshot_date FROM ok WHERE snapshot_date = (SELECT max(snapshot_date) FROM ok)
