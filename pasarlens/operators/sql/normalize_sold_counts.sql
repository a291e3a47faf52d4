WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
                   || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
                   || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
                   || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS w),
d AS (SELECT DISTINCT source_file, file_pos, sold_count FROM raw_listings),
v AS (SELECT d.*, w, CASE WHEN ltrim(sold_count) LIKE '"%' THEN json_extract_string(sold_count, '$') END AS s
      FROM d, ws),
t AS (SELECT *, replace(trim(replace(trim(lower(s), w), '+', ''), w), '.', '') AS x FROM v),
u AS (SELECT *,
             CASE WHEN contains(x, 'jt') OR contains(x, 'juta') THEN 1000000
                  WHEN contains(x, 'rb') OR contains(x, 'ribu') THEN 1000 ELSE 1 END AS f,
             CASE WHEN contains(x, 'jt') OR contains(x, 'juta') THEN trim(regexp_replace(x, 'juta|jt', '', 'g'), w)
                  WHEN contains(x, 'rb') OR contains(x, 'ribu') THEN trim(regexp_replace(x, 'ribu|rb', '', 'g'), w)
                  ELSE x END AS n
      FROM t)
SELECT source_file, file_pos, sold_count AS sold_raw,
       CAST(CASE WHEN sold_count IS NULL OR trim(sold_count) = 'null' THEN 0
                 WHEN s IS NOT NULL THEN
                   CASE WHEN regexp_full_match(n, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                        THEN coalesce(TRY_CAST(trunc(CAST(n AS DECIMAL(38, 9)) * f) AS BIGINT), 0) ELSE 0 END
                 ELSE coalesce(TRY_CAST(trunc(TRY_CAST(sold_count AS DECIMAL(38, 9))) AS BIGINT), 0) END AS BIGINT) AS sold_count
FROM u
