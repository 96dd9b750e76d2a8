-- uses: priced_ticks, return_correlations
WITH RECURSIVE links AS MATERIALIZED (
    SELECT symbol, other_symbol FROM return_correlations WHERE correlation - 0.5 > 1e-9
), reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM priced_ticks
    UNION
    SELECT r.symbol, other_symbol FROM reachable r JOIN links l ON l.symbol = r.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY 1
