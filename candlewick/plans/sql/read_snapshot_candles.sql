-- read_snapshot_candles: expected result in DuckDB SQL over the input tables.
WITH named AS (
    SELECT file_name, body,
           regexp_extract(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) AS coin,
           CAST(try_strptime(regexp_extract(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2), '%Y-%m-%d') AS DATE) AS snapshot_date
    FROM snapshot_files WHERE regexp_matches(file_name, '^(.+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$')
),
ok AS (SELECT * FROM named WHERE snapshot_date IS NOT NULL),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elems
    FROM ok
),
screened AS (
    SELECT *,
           CASE WHEN coalesce(length(body), 0) = 0 THEN 'zero_bytes'
                WHEN NOT json_valid(body) THEN 'not_json'
                WHEN json_type(body) <> 'ARRAY'
                     OR list_bool_or(list_transform(elems, lambda x: coalesce(json_type(x), 'NULL') <> 'ARRAY')) THEN 'not_array'
                WHEN len(elems) = 0 THEN 'empty'
                WHEN list_max(list_transform(elems, lambda x: json_array_length(x))) <> 5 THEN 'wrong_width'
                WHEN NOT list_bool_or(list_transform(elems, lambda x: list_bool_or(list_transform([1, 2, 3, 4],
                         lambda i: coalesce(isfinite(TRY_CAST(json_extract_string(x, '$[' || i || ']') AS DOUBLE)), false))))) THEN 'no_price'
           END AS reason
    FROM parsed
),
rows AS (
    SELECT coin, snapshot_date, unnest(elems) AS e, unnest(generate_series(0, len(elems) - 1)) AS seq
    FROM screened WHERE reason IS NULL
)
SELECT coin, snapshot_date, CAST(seq AS BIGINT) AS seq,
       coalesce(TRY_CAST(json_extract_string(e, '$[0]') AS BIGINT),
                CASE WHEN CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$[0]') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e, '$[0]') AS DOUBLE) END = floor(CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$[0]') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e, '$[0]') AS DOUBLE) END) THEN CAST(CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$[0]') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e, '$[0]') AS DOUBLE) END AS BIGINT) END) AS timestamp_ms,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$[1]') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e, '$[1]') AS DOUBLE) END AS open, CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$[2]') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e, '$[2]') AS DOUBLE) END AS high, CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$[3]') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e, '$[3]') AS DOUBLE) END AS low, CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$[4]') AS DOUBLE)) THEN TRY_CAST(json_extract_string(e, '$[4]') AS DOUBLE) END AS close
FROM rows
