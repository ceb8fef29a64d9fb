WITH links AS MATERIALIZED ($similar_tickers)
SELECT * FROM ($groups_of_links)
