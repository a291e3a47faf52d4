WITH e AS (SELECT fetch_id, CAST(fetched_at AS TIMESTAMP) AS fetched_at, unnest(map_keys(data)) AS keyword,
                  unnest(map_values(data)) AS points FROM interest_fetches),
p AS (SELECT fetch_id, fetched_at, keyword, unnest(points) AS p FROM e),
c AS (SELECT keyword, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM p GROUP BY keyword),
i AS (SELECT p.keyword, CAST(date_trunc('week', CAST(p.p.date AS DATE)) AS DATE) AS week, avg(p.p.interest) AS interest
      FROM p JOIN c USING (keyword, fetch_id) WHERE p.p.date IS NOT NULL AND p.p.interest IS NOT NULL GROUP BY 1, 2),
o AS (SELECT product_url, CAST(date_trunc('week', observed_at) AS DATE) AS week,
             arg_max(struct_pack(t := lower(product_name), s := sold_count), observed_at) AS l
      FROM listing_observations GROUP BY 1, 2),
k AS (SELECT DISTINCT keyword, list_filter(string_split(lower(keyword), ' '), lambda w: w <> '') AS words FROM i),
s AS (SELECT k.keyword, o.week, avg(o.l.s) AS sold
      FROM o JOIN k ON len(k.words) > 0 AND len(list_filter(k.words, lambda w: NOT contains(o.l.t, w))) = 0 AND o.l.t IS NOT NULL
      GROUP BY 1, 2),
lags AS (SELECT i.*, unnest(range(0, 9)) AS lag FROM i),
j AS (SELECT lags.keyword, lags.lag, CASE WHEN s.sold IS NOT NULL THEN lags.interest END AS interest, s.sold
      FROM lags LEFT JOIN s ON s.keyword = lags.keyword AND s.week = lags.week + CAST(7 * lags.lag AS INTEGER))
SELECT keyword, CAST(lag AS INTEGER) AS lag, count(sold) AS weeks,
       CASE WHEN count(sold) >= 3 AND min(interest) < max(interest) AND min(sold) < max(sold) THEN corr(interest, sold) END AS correlation
FROM j GROUP BY 1, 2
