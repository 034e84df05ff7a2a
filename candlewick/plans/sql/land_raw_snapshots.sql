-- land_raw_snapshots: expected result in DuckDB SQL over the input tables.
WITH named AS (
    SELECT file_name, body, size_bytes, landed_at,
           regexp_extract(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS coin,
           CAST(try_strptime(regexp_extract(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '%Y-%m-%d') AS DATE)
               AS snapshot_date
    FROM snapshot_files WHERE regexp_matches(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$')
)
SELECT snapshot_date, coin, file_name, body, size_bytes, landed_at FROM named WHERE snapshot_date IS NOT NULL
