WITH daily AS (SELECT pickup_zone_id, pickup_date, is_post_congestion_pricing AS post, CAST(count(*) AS DOUBLE) AS n
               FROM ({{clean_trips}}) GROUP BY ALL),
s AS (SELECT pickup_zone_id, count_if(NOT post) AS nb, count_if(post) AS na,
             avg(n) FILTER (WHERE NOT post) AS mb, avg(n) FILTER (WHERE post) AS ma,
             var_samp(n) FILTER (WHERE NOT post) AS vb, var_samp(n) FILTER (WHERE post) AS va
      FROM daily GROUP BY pickup_zone_id),
e AS (SELECT *, vb / nb AS sb, va / na AS sa FROM s),
u AS (SELECT *, nb >= 2 AND na >= 2 AND sb + sa > 0 AS ok FROM e)
SELECT pickup_zone_id, CAST(nb AS BIGINT) AS days_before, CAST(na AS BIGINT) AS days_after, mb AS mean_before, ma AS mean_after,
       CASE WHEN ok THEN (ma - mb) / sqrt(sb + sa) END AS t_stat,
       CASE WHEN ok THEN (sb + sa) * (sb + sa) / (sb * sb / (nb - 1) + sa * sa / (na - 1)) END AS welch_df,
       CASE WHEN ok THEN abs((ma - mb) / sqrt(sb + sa)) > 1.96 END AS significant_95
FROM u
