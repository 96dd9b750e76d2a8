-- uses: return_correlations
SELECT * FROM return_correlations WHERE symbol IN (SELECT symbol FROM watchlists WHERE list_name = 'default')
