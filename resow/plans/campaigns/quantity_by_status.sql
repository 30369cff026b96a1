-- uses: campaign_fact
SELECT season, status, sum(qty) AS qty FROM campaign_fact GROUP BY ALL
