-- uses: dataset_rows
-- order_lines: current_cohort_lines
SELECT * FROM dataset_rows WHERE season = 2020
