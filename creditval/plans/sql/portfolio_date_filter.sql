-- Delivered rows observed on or after 2020-01-01, unchanged.
SELECT * FROM loan_portfolio WHERE obs_date >= DATE '2020-01-01'
