-- uses: buyer_tiers
SELECT * FROM buyer_tiers WHERE season <= 2019
