-- uses: training_dataset
-- How the tables are laid out changes no row.
SELECT * FROM training_dataset
