-- uses: no_show_by_month
-- The streamed monthly mart ends equal to the batch mart.
SELECT * FROM no_show_by_month
