-- uses: status_kpis, book_seasons
WITH grown AS (
    SELECT this.*, (this.customers - earlier.customers) / earlier.customers AS count_growth,
           (this.volume - earlier.volume) / earlier.volume AS qty_growth
    FROM status_kpis this
    LEFT JOIN status_kpis earlier
        ON earlier.status = this.status AND earlier.season = this.season - 1
)
SELECT s.season,
       n.customers AS new_count, n.volume AS new_qty, n.mean_volume AS new_mean,
       n.max_volume AS new_max, n.min_volume AS new_min,
       n.count_growth AS new_count_growth, n.qty_growth AS new_qty_growth,
       k.customers AS retained_count, k.volume AS retained_qty, k.mean_volume AS retained_mean,
       k.max_volume AS retained_max, k.min_volume AS retained_min,
       k.count_growth AS retained_count_growth, k.qty_growth AS retained_qty_growth,
       b.customers AS regained_count, b.volume AS regained_qty, b.mean_volume AS regained_mean,
       b.max_volume AS regained_max, b.min_volume AS regained_min,
       b.count_growth AS regained_count_growth, b.qty_growth AS regained_qty_growth,
       c.customers AS churn_count, c.volume AS churn_qty, c.mean_volume AS churn_mean,
       c.max_volume AS churn_max, c.min_volume AS churn_min,
       c.count_growth AS churn_count_growth, c.qty_growth AS churn_qty_growth,
       c.customers / k.customers AS churn_vs_retained,
       c.customers / list_sum([n.customers, k.customers, b.customers]) AS churn_vs_others
FROM book_seasons s
LEFT JOIN grown n ON n.season = s.season AND n.status = 'new'
LEFT JOIN grown k ON k.season = s.season AND k.status = 'retained'
LEFT JOIN grown b ON b.season = s.season AND b.status = 'regained'
LEFT JOIN grown c ON c.season = s.season AND c.status = 'churn'
