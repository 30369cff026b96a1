-- uses: buyer_lags
SELECT * FROM buyer_lags WHERE season = 2020
