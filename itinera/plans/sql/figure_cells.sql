-- Every figure of every raw master row.
SELECT row_seq AS id, column_name, x
FROM destination_figures UNPIVOT INCLUDE NULLS (x FOR column_name IN (attractiveness, cost, rating, visitors))
