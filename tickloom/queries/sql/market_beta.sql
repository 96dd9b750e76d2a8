-- uses: adjacent_returns
SELECT symbol, count(*) AS observations, if(min(m) < max(m), regr_intercept(r, m), NULL) AS alpha,
       if(min(m) < max(m), regr_slope(r, m), NULL) AS beta,
       if(min(m) < max(m) AND min(r) < max(r), regr_r2(r, m), NULL) AS r_squared
FROM adjacent_returns
JOIN (
    SELECT bucket, avg(r) AS m FROM adjacent_returns
    WHERE symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'default') GROUP BY 1
) USING (bucket)
GROUP BY 1
HAVING count(*) >= 10
