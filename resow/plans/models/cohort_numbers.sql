-- uses: dataset_numbers
-- order_lines: current_cohort_lines
-- The plain numbers of the scoring rows, from the current customers' lines alone.
SELECT customer_id, feature, number FROM dataset_numbers WHERE season = 2020
