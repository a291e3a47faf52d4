WITH e AS (SELECT fetch_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, unnest(map_keys(data)) AS keyword,
                  unnest(map_values(data)) AS points FROM interest_fetches),
p AS (SELECT fetch_id, fetched_at, keyword, unnest(points) AS p FROM e)
SELECT fetch_id, fetched_at, keyword, CAST(p.date AS DATE) AS date, p.interest AS interest FROM p
