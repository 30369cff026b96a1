-- uses: seller_lags
SELECT * FROM seller_lags WHERE season <= 2019
