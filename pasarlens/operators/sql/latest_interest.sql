WITH e AS (SELECT fetch_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, unnest(map_keys(data)) AS keyword,
                  unnest(map_values(data)) AS points FROM interest_fetches),
p AS (SELECT fetch_id, fetched_at, keyword, unnest(points) AS p FROM e),
c AS (SELECT keyword, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM p GROUP BY keyword)
SELECT p.keyword, CAST(p.p.date AS DATE) AS date, p.p.interest AS interest, p.fetch_id, p.fetched_at,
       p.fetched_at > TIMESTAMP '2026-07-05 00:00:00' - INTERVAL 24 HOURS AS fresh
FROM p JOIN c ON p.keyword = c.keyword AND p.fetch_id = c.fetch_id
