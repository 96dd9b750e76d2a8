-- uses: adjacent_returns
SELECT a.symbol, b.symbol AS other_symbol, count(*) AS common_bars,
       if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM adjacent_returns a JOIN adjacent_returns b ON b.bucket = a.bucket AND b.symbol <> a.symbol
GROUP BY 1, 2
HAVING count(*) >= 10
